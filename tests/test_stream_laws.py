"""Check that streaming results do not depend on batch boundaries, restarts or batch replays.

Each stream reads an edge-case table in batches, with a restart after every batch and a simulated crash after the second.
"""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from barlake.operators import summaries
from barlake.operators.screens import MAX_LISTED_SYMBOLS
from barlake.plans import streams as definitions
from barlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from barlake.sources.catalog import TABLE_SCHEMAS, load, table_path
from barlake.sources.tables import append_to_table, read_table_stream
from barlake.sources.versioned import VersionedTable
from barlake.streaming.aggregates import aggregate_trailing_weeks
from barlake.streaming.change_feed import (
    APPEND_FEED_SCHEMA,
    start_committed_changes,
    start_append_feed,
)
from barlake.streaming.followers import ALERTS_SCHEMA, start_alerts, start_deduplication
from barlake.streaming.sinks import start_table_sink
from barlake.streaming.upserts import (
    start_restating,
    start_summary_stream,
    make_summary_upsert_handler,
)
from barlake.workspace import get_shared_dir
from tests.helpers import (
    assert_same_rows,
    day,
    drop_last_batch_commit,
    make_df,
    run_sql,
    unreadable,
)

NUM_BATCHES = 3


class StreamFeeder:
    """Feeds tables to a streaming query one batch at a time."""

    def __init__(self, spark, data_dir, folder):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.checkpoint = str(folder / "checkpoint")
        self.output = str(folder / "output")
        self.pieces = {}

    def stream(self, table_name: str, order: tuple[str, ...] = ()):
        """Return the table as a stream whose rows arrive sorted by the `order` columns, or randomly if none are given."""
        arrow_table = pq.read_table(table_path(self.data_dir, table_name))
        arrow_table = arrow_table.take(
            np.random.default_rng(0).permutation(arrow_table.num_rows)
        )
        if order:
            arrow_table = arrow_table.sort_by(
                [(column, "ascending") for column in order]
            )
        self.pieces[table_name] = [
            arrow_table.take(indices)
            for indices in np.array_split(np.arange(arrow_table.num_rows), NUM_BATCHES)
        ]
        return read_table_stream(
            self.spark, str(self.folder / table_name), TABLE_SCHEMAS[table_name]
        )

    def run(self, start_query) -> None:
        for batch_index in range(NUM_BATCHES):
            for table_name, batches in self.pieces.items():
                pq.write_table(
                    batches[batch_index],
                    self.folder / table_name / f"{batch_index}.parquet",
                )
            start_query().awaitTermination()
            if batch_index == 1:
                drop_last_batch_commit(self.checkpoint)

    def check(self, actual_df, expected_sql: str) -> None:
        assert_same_rows(actual_df, run_sql(expected_sql, self.data_dir))


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamFeeder(spark, awkward_dir, tmp_path)


def run_summary_stream(
    feed: StreamFeeder, table_name: str, summary: summaries.IncrementalSummary
):
    stream_df = feed.stream(table_name)
    table = VersionedTable(feed.spark, feed.output, summary.schema)
    feed.run(lambda: start_summary_stream(stream_df, summary, table, feed.checkpoint))
    assert table.history().count() == NUM_BATCHES
    return table.read()


def test_live_totals_include_late_bars(feed):
    feed.check(
        run_summary_stream(feed, "silver_bars", summaries.build_daily_totals_summary()),
        definitions.GOLD_LIVE_TOTALS_STREAM_SQL,
    )


def test_fall_episodes_extend_and_merge_across_batches(feed):
    feed.check(
        run_summary_stream(feed, "gold_days", summaries.build_fall_episodes_summary()),
        definitions.FALL_EPISODES_STREAM_SQL,
    )


def test_late_bar_does_not_overwrite_newer_bar(feed):
    latest_bars_df = run_summary_stream(
        feed, "bronze_bars", summaries.build_latest_bars_summary()
    )
    feed.check(
        summaries.flag_stale_symbols(latest_bars_df),
        definitions.SYMBOL_FRESHNESS_STREAM_SQL,
    )


def test_duplicates_are_dropped_after_restart(spark, feed):
    bars_df = feed.stream("bronze_bars").drop("delivery")
    table = VersionedTable(spark, feed.output, BRONZE_SCHEMA)
    feed.run(lambda: start_deduplication(bars_df, table, feed.checkpoint))
    feed.check(table.read(), definitions.BARS_DEDUP_STREAM_SQL)


@pytest.mark.parametrize("unknown_symbols", [0, MAX_LISTED_SYMBOLS])
def test_alerts_are_emitted_exactly_once(spark, feed, unknown_symbols):
    gold_df = feed.stream("gold_days")
    watchlist_df = load(spark, feed.data_dir, "watchlist").union(
        spark.range(unknown_symbols).selectExpr("string(id)")
    )
    alerts_table = VersionedTable(spark, feed.output, ALERTS_SCHEMA)
    feed.run(lambda: start_alerts(gold_df, watchlist_df, alerts_table, feed.checkpoint))
    feed.check(alerts_table.read(), definitions.WATCHLIST_ALERT_STREAM_SQL)


def test_windows_are_emitted_exactly_once(spark, feed):
    windows_df = aggregate_trailing_weeks(feed.stream("silver_bars", order=("date",)))
    feed.run(lambda: start_table_sink(windows_df, feed.output, feed.checkpoint))
    feed.check(spark.read.parquet(feed.output), definitions.TRAILING_WEEKS_STREAM_SQL)


def test_each_restatement_batch_commits_one_version(spark, feed, gold):
    gold.append(load(spark, feed.data_dir, "gold_days"))
    restatements_df = feed.stream("restatements", order=("delivery", "restatement_id"))
    feed.run(lambda: start_restating(restatements_df, gold, feed.checkpoint))
    feed.check(gold.read(), definitions.RESTATEMENT_UPSERT_STREAM_SQL)
    assert gold.history().count() == 1 + NUM_BATCHES


def test_append_feed_handles_changes_and_commits_in_either_order(spark, feed):
    changes_df = feed.stream("gold_changes")
    commits_df = feed.stream("gold_commits", order=("version",))
    table = VersionedTable(spark, feed.output, APPEND_FEED_SCHEMA)
    feed.run(
        lambda: start_append_feed(changes_df, commits_df, 73, table, feed.checkpoint)
    )
    feed.check(table.read(), definitions.GOLD_TAIL_FROM_VERSION_SQL)


def test_totals_apply_retractions_that_arrive_before_their_inserts(spark, feed):
    changes_df = feed.stream("gold_changes")
    commits_df = feed.stream("gold_commits")
    summary = summaries.build_symbol_totals_summary()
    table = VersionedTable(spark, feed.output, summary.schema)
    feed.run(
        lambda: start_committed_changes(
            changes_df,
            commits_df,
            make_summary_upsert_handler(summary, table),
            feed.checkpoint,
        )
    )
    feed.check(
        table.read().filter("table_rows > 0"), definitions.CHANGE_FEED_TOTALS_STREAM_SQL
    )


@pytest.mark.parametrize("stream", ["deduplication", "live totals", "restatements"])
def test_batch_with_very_late_row_prunes_month_partitions_and_cleans_up_rdd_checkpoints(
    spark, tmp_path, stream
):
    def make_bar(day_offset: int, value: int) -> tuple:
        return day(day_offset), 1.0, 1.0, 1.0, 1.0, float(value), "A"

    def make_restatement(day_offset: int, value: int) -> tuple:
        return value, value, "A", str(day(day_offset)), "1", "1", str(value)

    def start_totals(stream_df, table, checkpoint):
        return start_summary_stream(
            stream_df, summaries.build_daily_totals_summary(), table, checkpoint
        )

    make_row, source_schema, target_schema, start_query = {
        "deduplication": (make_bar, SILVER_SCHEMA, SILVER_SCHEMA, start_deduplication),
        "live totals": (
            make_bar,
            SILVER_SCHEMA,
            summaries.DAILY_TOTALS_SCHEMA,
            start_totals,
        ),
        "restatements": (
            make_restatement,
            TABLE_SCHEMAS["restatements"],
            TABLE_SCHEMAS["gold_days"],
            start_restating,
        ),
    }[stream]
    source_path = str(tmp_path / "source")
    table = VersionedTable(spark, str(tmp_path / "table"), target_schema)

    def run_batch(day_offsets: list[int], value: int) -> None:
        append_to_table(
            make_df(
                spark,
                [make_row(day_offset, value) for day_offset in day_offsets],
                source_schema,
            ),
            source_path,
        )
        start_query(
            read_table_stream(spark, source_path, source_schema),
            table,
            str(tmp_path / "checkpoint"),
        ).awaitTermination()

    initial_rdd_checkpoints = set(Path(get_shared_dir(spark)).glob("*/rdd-*"))
    run_batch([0, 31, 62, 93], 1)
    with unreadable(Path(table.path).glob("*/*/stored_month=20220[23]/*.parquet")):
        run_batch([0, 93], 2)
        run_batch([94], 3)
    assert table.read().count() == (7 if stream == "deduplication" else 5)
    assert set(Path(get_shared_dir(spark)).glob("*/rdd-*")) <= initial_rdd_checkpoints

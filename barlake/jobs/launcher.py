"""Pipeline orchestration: end-to-end runs, per-delivery runs, runs with quarantine, and concurrent live streams."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from barlake.jobs.maintenance import (
    delete_big_moves,
    merge_corrections,
    upsert_late_bars,
)
from barlake.operators.screens import SCREEN_THRESHOLD, THRESHOLD_AFTER_DELETE, screen
from barlake.operators.trends import add_trend_lines
from barlake.reporting import report, report_history
from barlake.schemas import LOAD_TIME_SCHEMA, SILVER_SCHEMA, merge_schemas
from barlake.sources.files import FileSystem
from barlake.sources.landing import land_lines, land_rows
from barlake.sources.tables import create_empty_df
from barlake.sources.versioned import EMPTY_TABLE_VERSION, VersionedTable
from barlake.streaming.followers import start_tail
from barlake.streaming.medallion import (
    Lake,
    run_stages,
    start_aggregation,
    start_stages,
)
from barlake.streaming.sinks import process_all_available, running

# Trigger interval for live streams.
LIVE_INTERVAL = "200 milliseconds"


def run_pipeline(
    spark: SparkSession,
    lake: Lake,
    corrections: DataFrame,
    symbols: Sequence[str] | DataFrame,
) -> DataFrame:
    """Build a new gold table from landed files, delete large price moves and merge corrections, reporting each step.

    Reports are written in full to the lake's `reports` directory. Returns the final table with a `fitted` column
    holding the trend line for the given symbols.
    """
    gold = VersionedTable(spark, lake.gold)
    if gold.has_versions():
        raise FileExistsError(
            f"a full run starts from empty folders, but {lake.gold} has versions"
        )

    def report_screen(
        df: DataFrame, label: str, threshold: float = SCREEN_THRESHOLD
    ) -> None:
        report(
            f"Screen at {threshold:g} {label}",
            screen(df, threshold),
            f"{lake.reports}/{label.replace(' ', '-')}",
        )

    run_stages(spark, lake)
    report_screen(gold.read(), "as streamed")

    delete_commit = delete_big_moves(gold)
    after_delete_df = gold.read()
    report_screen(after_delete_df, "after the delete", THRESHOLD_AFTER_DELETE)
    report_screen(after_delete_df, "before the merge")

    merge_result = merge_corrections(gold, corrections)
    merged_df = gold.read()
    report("Ambiguous corrections", merge_result.refused, f"{lake.reports}/ambiguous")
    report_screen(merged_df, "after the merge")

    report_history(gold.history(), folder=f"{lake.reports}/history")
    if delete_commit.read_version != EMPTY_TABLE_VERSION:
        report(
            f"Version {delete_commit.read_version}, before the delete",
            gold.read(delete_commit.read_version),
        )
    return add_trend_lines(merged_df, symbols)


def run_guarded(spark: SparkSession, lake: Lake) -> None:
    """Process landed files through to gold, quarantining invalid lines before bronze and upserting late bars.

    Resumes from the lake's existing checkpoints. No other query for the three stages may run concurrently.
    """
    run_stages(spark, lake, guarded=True)
    upsert_late_bars(
        VersionedTable(spark, lake.gold), read_bars_with_delivery(spark, lake)
    )


def read_bars_with_delivery(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the silver bars with a `delivery` number that increases with each loaded batch."""
    schema = merge_schemas(SILVER_SCHEMA, LOAD_TIME_SCHEMA)
    silver_exists = FileSystem(spark, lake.silver).exists(lake.silver)
    silver_df = (
        spark.read.schema(schema).parquet(lake.silver)
        if silver_exists
        else create_empty_df(spark, schema)
    )
    return silver_df.select(
        *SILVER_SCHEMA.names,
        coalesce(unix_millis("loaded_at"), lit(0)).alias("delivery"),
    )


def run_by_delivery(
    spark: SparkSession,
    lake: Lake,
    lines_df: DataFrame,
    run_fn: Callable[[SparkSession, Lake], None] = run_stages,
) -> None:
    """Land lines one delivery at a time, calling `run_fn` after each to resume the stages and run to completion."""
    for _ in land_lines(lines_df, "delivery", lake.landing):
        run_fn(spark, lake)


def aggregate_by_delivery(
    spark: SparkSession, lake: Lake, bars_df: DataFrame
) -> VersionedTable:
    """Write bars to silver one delivery at a time, resuming the daily aggregation after each. Returns gold."""
    for _ in land_rows(bars_df, "delivery", lake.silver):
        start_aggregation(spark, lake).awaitTermination()
    return VersionedTable(spark, lake.gold)


def start_live_streams(
    spark: SparkSession,
    lake: Lake,
    tail_sink: VersionedTable | None = None,
    interval: str = LIVE_INTERVAL,
    **options,
) -> Iterator[StreamingQuery]:
    """Start the stages and the gold tail as concurrent long-running queries. `options` are passed to `start_stages`."""
    yield from start_stages(spark, lake, interval, **options)
    appends_df = VersionedTable(spark, lake.gold).follow_appends().drop("version")
    yield start_tail(appends_df, f"{lake.checkpoints}/tail", tail_sink, interval)


def run_live(
    spark: SparkSession,
    lake: Lake,
    land_files: Callable[[], Iterable[object] | None],
    tail_sink: VersionedTable | None = None,
) -> None:
    """Run all four streams while `land_files` writes input, and stop them once all of it is processed.

    If `land_files` yields in steps, the streams catch up after each, so lateness depends on the steps and not on timing.
    """
    with running(start_live_streams(spark, lake, tail_sink)) as queries:
        for _ in land_files() or ():
            process_all_available(queries)
        process_all_available(queries)


def correct_while_streaming(
    spark: SparkSession,
    lake: Lake,
    deliveries: Iterable[object],
    corrections: DataFrame,
) -> VersionedTable:
    """Delete large price moves and then merge corrections without stopping the daily aggregation. Returns gold.

    Each iteration of `deliveries` writes more bars to silver. The stream itself runs the delete before the second
    delivery and the merge before the third, so gold has a single writer and the result is deterministic. With fewer
    deliveries, any pending operations run after the last one.
    """
    gold = VersionedTable(spark, lake.gold)
    deliveries = iter(deliveries)
    pending_operations = deque()

    def apply_pending_operations() -> None:
        while pending_operations:
            pending_operations.popleft()()

    next(deliveries, None)
    with running(
        [
            start_aggregation(
                spark, lake, LIVE_INTERVAL, before_append=apply_pending_operations
            )
        ]
    ) as queries:
        for operation in (
            lambda: delete_big_moves(gold),
            lambda: merge_corrections(gold, corrections),
        ):
            process_all_available(queries)
            pending_operations.append(operation)
            next(deliveries, None)
        process_all_available(queries)
        for _ in deliveries:
            process_all_available(queries)
    apply_pending_operations()
    return gold

"""Medallion pipeline tests: late data, restarts, crash recovery and concurrent corrections."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path

import pytest

from barlake.jobs.launcher import correct_while_streaming, run_live
from barlake.jobs.maintenance import delete_big_moves
from barlake.operators.screens import is_big_move
from barlake.plans import shared_sql as sql
from barlake.plans.medallion import (
    BRONZE_CSV_INGEST_SQL,
    GOLD_LATE_DATA_SQL,
    medallion_live_feed,
)
from barlake.schemas import (
    BRONZE_SCHEMA,
    CORRECTIONS_SCHEMA,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
)
from barlake.sources.catalog import load
from barlake.sources.landing import land_deliveries, land_rows
from barlake.sources.tables import append_to_table, read_table
from barlake.sources.versioned import VersionedTable
from barlake.streaming.followers import start_tail
from barlake.streaming.medallion import (
    run_stages,
    start_aggregation,
    start_ingest,
    start_repair,
)
from barlake.streaming.sinks import STATE_STORE_DEFAULTS, process_all_available
from tests.examples import ALL_DAYS, CLOSED_DAYS, DIRTY_BARS_CSV
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    day,
    drop_last_batch_commit,
    make_df,
    write_csv_file,
    collect_rows,
    run_sql,
)
from tests.replay import land_files


def test_open_window_survives_restarts_and_late_bars_stay_in_silver(spark, lake, gold):
    def append_and_aggregate(*date_volumes: tuple):
        bars = [
            (date, 1.0, 1.0, 1.0, 1.0, volume, "A") for date, volume in date_volumes
        ]
        append_to_table(make_df(spark, bars, SILVER_SCHEMA), lake.silver)
        start_aggregation(spark, lake).awaitTermination()
        return dict(collect_rows(gold.read().select("timestamp", "volume_sum")))

    assert append_and_aggregate((day(0), 1.0), (day(1), 2.0), (None, 5.0)) == {
        make_timestamp(0): 1.0
    }
    assert append_and_aggregate((day(0), 100.0), (day(1), 20.0), (day(2), 3.0)) == {
        make_timestamp(0): 1.0,
        make_timestamp(1): 22.0,
    }
    assert read_table(spark, lake.silver, SILVER_SCHEMA).count() == 6
    assert (
        spark.read.format("statestore").load(f"{lake.checkpoints}/aggregation").count()
        == 1
    )


def test_replayed_batches_and_idle_runs_are_idempotent(spark, lake, gold):
    write_csv_file(lake.landing, "empty.csv", "")
    write_csv_file(lake.landing, "first.csv", DIRTY_BARS_CSV)
    run_stages(spark, lake)
    for stage in ("ingest", "repair", "aggregation"):
        drop_last_batch_commit(f"{lake.checkpoints}/{stage}")
    for _ in range(2):
        run_stages(spark, lake)
        assert (
            read_table(spark, lake.bronze, BRONZE_SCHEMA).count()
            == read_table(spark, lake.silver, SILVER_SCHEMA).count()
            == 10
        )
        assert_same_rows(gold.read(), CLOSED_DAYS)

    write_csv_file(lake.landing, "second.csv", "2022-01-05,1,1,1,1,1,AAA")
    run_stages(spark, lake)
    assert_same_rows(gold.read(), ALL_DAYS[:-1])
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in STATE_STORE_DEFAULTS
    )


def test_schema_evolution_propagates_new_columns_to_bronze_and_silver(spark, lake):
    input_files = [
        ("old", "2022-01-03,,1,1,2,1,A", None),
        ("new", "2022-01-04,3,1,1,1,1,B,X", "venue string"),
    ]
    for name, line, extra_columns in input_files:
        write_csv_file(lake.landing, f"{name}.csv", line)
        start_ingest(spark, lake, extra_columns=extra_columns).awaitTermination()
        start_repair(spark, lake).awaitTermination()
    silver_df = read_table(spark, lake.silver, SILVER_SCHEMA)
    assert_same_rows(
        silver_df.select("name", "open", "venue"), [("A", 2.0, None), ("B", 3.0, "X")]
    )
    with pytest.raises(ValueError, match="written by a stream"):
        append_to_table(silver_df, lake.silver)


def test_tail_prints_untruncated_values_and_continues_after_corrections(
    spark, lake, gold, tmp_path, capsys
):
    tail_table = VersionedTable(spark, str(tmp_path / "followed"))
    long_row = ("L" * 500, make_timestamp(5), 1.0, 1.0, 1.0)
    for rows in (CLOSED_DAYS, [long_row]):
        gold.append(make_df(spark, rows, GOLD_SCHEMA))
        delete_big_moves(gold)
        start_tail(
            gold.follow_appends().drop("version"), lake.checkpoints, tail_table
        ).awaitTermination()
    assert_same_rows(tail_table.read(), [*CLOSED_DAYS, long_row])
    assert long_row[0] in capsys.readouterr().out


def test_batches_without_closed_windows_commit_no_version(spark, lake, gold):
    for i, date in enumerate(["2022-01-03", "2022-01-03", "2022-01-04"]):
        write_csv_file(lake.landing, f"{i}.csv", f"{date},1,1,1,1,1,A")
        run_stages(spark, lake)
    assert collect_rows(gold.history().select("version", "rows_inserted")) == [(0, 1)]


def test_streams_process_files_arriving_every_second(spark, lake, gold, tmp_path):
    def produce_files():
        for i in range(4):
            write_csv_file(tmp_path, "file.csv", f"{day(i)},1,1,1,1,{i},A")
            Path(tmp_path, "file.csv").rename(Path(lake.landing, f"{i}.csv"))
            time.sleep(1)

    tail_table = VersionedTable(spark, str(tmp_path / "followed"))
    run_live(spark, lake, produce_files, tail_table)
    assert_same_rows(
        tail_table.read(),
        [("A", make_timestamp(i), 0.0, float(i), 0.0) for i in range(3)],
    )


def test_live_feed_of_real_files_drops_only_out_of_order_bars(
    spark, lake, gold, data_dir, tmp_path
):
    lines_df = load(spark, data_dir, "feed_lines")
    tail_table = VersionedTable(spark, str(tmp_path / "followed"))
    run_live(spark, lake, lambda: land_files(lines_df, lake.landing), tail_table)
    assert (
        len(list(Path(lake.landing).glob("*.csv")))
        == lines_df.select("file_id").distinct().count()
    )
    assert_same_rows(
        read_table(spark, lake.bronze, BRONZE_SCHEMA),
        run_sql(BRONZE_CSV_INGEST_SQL, data_dir),
    )
    assert_same_rows(tail_table.read(), gold.read())

    delivery_per_file_sql = "(SELECT * REPLACE (dense_rank() OVER (ORDER BY landed_at, file_id) AS delivery) FROM feed_lines)"
    bars_sql = sql.repaired(sql.parse_bars(delivery_per_file_sql))
    lower_bound, upper_bound = (
        run_sql(f"FROM {build_sql(bars_sql)}", data_dir)
        for build_sql in (sql.closed_days_on_time, sql.closed_days)
    )
    lower_bound, actual, upper_bound = (
        Counter(row[:2] for row in collect_rows(result))
        for result in (lower_bound, gold.read(), upper_bound)
    )
    assert lower_bound <= actual <= upper_bound


def test_delivery_lands_atomically_and_preserves_files_and_line_order(spark, lake):
    rows = [(1, 1, 2, "b"), (1, 1, 1, "a"), (1, None, 3, "c"), (2, 3, 4, "d")]
    lines_df = make_df(
        spark, rows, "delivery int, file_id long, line_id long, line string"
    )
    landing_snapshots = [
        sorted(
            file.read_text() for file in Path(lake.landing).glob("delivery=*/*/part-*")
        )
        for _ in land_deliveries(lines_df, lake.landing)
    ]
    assert landing_snapshots == [["a\nb\n", "c\n"], ["a\nb\n", "c\n", "d\n"]]


def test_small_files_are_compacted_without_being_split(spark, lake):
    rows = [(1, i % 500, -i, f"{i % 500},{2 - i // 500}") for i in range(1500)]
    lines_df = make_df(
        spark, rows, "delivery int, file_id long, line_id long, line string"
    )
    assert list(land_deliveries(lines_df, lake.landing)) == [1]
    part_files = [
        file.read_text().splitlines() for file in Path(lake.landing).rglob("part-*")
    ]
    assert len(part_files) < 32
    source_files = [
        lines[start : start + 3]
        for lines in part_files
        for start in range(0, len(lines), 3)
    ]
    assert sorted(source_files) == sorted(
        [f"{file_id},{position}" for position in range(3)] for file_id in range(500)
    )


def test_live_feed_matches_daily_aggregates_of_on_time_bars(spark, data_dir):
    on_time_sql = sql.closed_days_on_time(sql.repaired(sql.parse_bars("feed_lines")))
    assert_same_rows(
        medallion_live_feed(spark, data_dir), run_sql(f"FROM {on_time_sql}", data_dir)
    )


def test_gold_reads_are_snapshot_isolated_during_appends_and_corrections(
    spark, lake, gold, data_dir
):
    deliveries = land_rows(
        load(spark, data_dir, "silver_bars"), "delivery", lake.silver
    )
    observed_counts = set()
    with ThreadPoolExecutor() as pool:
        write_future = pool.submit(
            correct_while_streaming,
            spark,
            lake,
            deliveries,
            load(spark, data_dir, "corrections"),
        )
        while not write_future.done():
            observed_counts.add(gold.read().count())
    history = write_future.result().history().orderBy("version").collect()
    assert [commit.version for commit in history] == list(range(len(history)))
    snapshot_counts = list(
        accumulate(
            (commit.rows_inserted - commit.rows_deleted for commit in history),
            initial=0,
        )
    )
    assert (
        len(observed_counts) > 2
        and observed_counts <= set(snapshot_counts)
        and gold.read().count() == snapshot_counts[-1]
    )
    delete_commit, merge_commit = (
        commit for commit in history if commit.operation != "STREAMING UPDATE"
    )
    assert (
        delete_commit.rows_deleted
        == gold.read(delete_commit.read_version).filter(is_big_move()).count()
        > 0
    )
    assert merge_commit.rows_updated > 0 and merge_commit.rows_inserted > 0
    appended_count = sum(
        commit.rows_inserted
        for commit in history
        if commit.operation == "STREAMING UPDATE"
    )
    assert appended_count == run_sql(GOLD_LATE_DATA_SQL, data_dir).num_rows
    assert not spark.streams.active


@pytest.mark.parametrize(("count", "days_left"), [(1, []), (3, [1, 2, 3, 4])])
def test_fast_stream_does_not_change_which_days_are_corrected(
    spark, lake, count, days_left
):
    def generate_deliveries():
        for i in range(count):
            big_moves = [
                (day(2 * i + offset), 1.0, 1000.0, 1.0, 1000.0, 1, "A")
                for offset in range(2)
            ]
            append_to_table(
                make_df(spark, big_moves, SILVER_SCHEMA).coalesce(1), lake.silver
            )
            process_all_available(spark.streams.active)
            yield i

    gold = correct_while_streaming(
        spark, lake, generate_deliveries(), make_df(spark, [], CORRECTIONS_SCHEMA)
    )
    assert_same_rows(
        gold.read().select("timestamp"),
        [(make_timestamp(day_offset),) for day_offset in days_left],
    )
    correction_commits_df = (
        gold.history().filter("read_version = version - 1").orderBy("version")
    )
    assert [commit.operation for commit in correction_commits_df.collect()] == [
        "DELETE",
        "MERGE",
    ]

"""Tests for bar repair, daily aggregation, screens and schema evolution."""

import datetime as dt
import itertools

import pyarrow.parquet as pq
import pytest

from barlake.functions.dates import utc_midnight, utc_day
from barlake.operators import screens
from barlake.operators.daily import aggregate_days
from barlake.operators.repair import repair_bars
from barlake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, MOVE_COLUMN
from barlake.sources.csv_files import read_bars
from barlake.sources.tables import append_to_table, read_table
from tests.examples import ALL_DAYS, DIRTY_BARS_CSV
from tests.helpers import (
    INF,
    NAN,
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    day,
    make_df,
    write_csv_file,
    collect_rows,
    settings,
)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_repairs_and_aggregates_example_bars(spark, tmp_path, ansi):
    write_csv_file(tmp_path, "bars.csv", DIRTY_BARS_CSV)
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(
            aggregate_days(repair_bars(read_bars(spark, str(tmp_path)))), ALL_DAYS
        )


def test_repair_handles_every_combination_of_missing_values(spark):
    def fill_missing(value, fallback):
        return fallback if value is None or value is NAN else value

    bars, expected = [], []
    choices = [(None, NAN, value) for value in (0.0, INF, -1.0, 4.0, 5.0)]
    for open_, high, low, close, volume in itertools.product(*choices):
        bars.append((None, open_, high, low, close, volume, None))
        open_ = fill_missing(open_, close)
        high = fill_missing(high, low)
        expected.append(
            (
                None,
                open_,
                high,
                fill_missing(low, high),
                fill_missing(close, open_),
                fill_missing(volume, 0.0),
                None,
            )
        )
    repaired_df = repair_bars(make_df(spark, bars, BRONZE_SCHEMA))
    assert_same_rows(repaired_df, expected)
    assert_same_rows(repair_bars(repaired_df), expected)


def test_truncates_to_utc_day_before_and_after_epoch(spark):
    timestamps = [
        make_timestamp(0),
        make_timestamp(0, 23),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
        dt.datetime(9999, 12, 31, 23, 59, 59),
    ]
    days_df = make_df(spark, [(ts,) for ts in timestamps], "t timestamp").select(
        utc_day("t"), utc_midnight(utc_day("t"))
    )
    assert collect_rows(days_df) == [
        (ts.date(), dt.datetime.combine(ts, dt.time())) for ts in timestamps
    ]


def test_screen_is_strict_and_one_sided_while_big_move_is_two_sided(spark):
    cases = [
        (2.0, False, False),
        (2.5, True, True),
        (-2.0, False, False),
        (-9.0, False, True),
        (NAN, True, True),
    ]
    cases += [(None, False, False), (INF, True, True), (-INF, False, True)]
    moves_df = make_df(spark, cases, f"{MOVE_COLUMN} double")
    assert_same_rows(
        moves_df.select(MOVE_COLUMN, screens.passes_screen(), screens.is_big_move()),
        cases,
    )


def test_screen_finds_nan_omitted_from_parquet_statistics(spark, tmp_path):
    rows = [
        ("A", make_timestamp(0), 1.0, 1.0, 0.5),
        ("B", make_timestamp(0), 1.0, 1.0, NAN),
    ]
    pq.write_table(make_arrow_table(rows, GOLD_SCHEMA), tmp_path / "gold.parquet")
    assert_same_rows(screens.screen(spark.read.parquet(str(tmp_path))), rows[1:])


def test_select_symbols_does_not_truncate_large_watchlist(spark):
    names = [(f"S{i}",) for i in range(3 * screens.MAX_LISTED_SYMBOLS)]
    watchlist_df = make_df(spark, [*names[::2], names[0], (None,)], "name string")
    assert_same_rows(
        screens.select_symbols(
            make_df(spark, [*names, (None,)], "name string"), watchlist_df
        ),
        names[::2],
    )


@pytest.mark.parametrize("step", [1, -1])
def test_schema_evolution_adds_columns_by_name_without_rewriting_files(
    spark, tmp_path, step
):
    narrow_df = make_df(spark, [(day(0), "A")], "date date, name string")
    wide_df = make_df(
        spark, [("X", "B", day(1))], "venue string, name string, date date"
    )
    first_df, second_df = [narrow_df, wide_df][::step]
    append_to_table(first_df, str(tmp_path))
    original_files = {path: path.read_bytes() for path in tmp_path.glob("*.parquet")}
    append_to_table(second_df, str(tmp_path))
    assert_same_rows(
        read_table(spark, str(tmp_path), narrow_df.schema),
        [(day(0), "A", None), (day(1), "B", "X")],
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())

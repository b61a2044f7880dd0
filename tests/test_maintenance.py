"""Tests for deletes, merges and backfills on the example dataset."""

import pytest

from barlake.jobs import maintenance
from barlake.jobs.time_travel import audit_versions
from barlake.operators.daily import aggregate_days
from barlake.operators.screens import screen
from barlake.schemas import GOLD_SCHEMA, MOVE_COLUMN, SILVER_SCHEMA, SYMBOL_DAY_KEY
from barlake.sources.catalog import TABLE_SCHEMAS
from barlake.sources.csv_files import read_bars, read_corrections
from barlake.sources.versioned import VersionedTable
from tests.examples import ALL_DAYS, CORRECTIONS_CSV
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    day,
    make_df,
    write_csv_file,
    collect_rows,
)

SECOND_AAA_CORRECTION = "AAA,2022-01-10 00:00:00,9,9,2.5\n"


@pytest.fixture
def loaded(spark, gold):
    gold.append(make_df(spark, ALL_DAYS, GOLD_SCHEMA))
    return gold


@pytest.fixture
def corrections(spark, tmp_path):
    def make_corrections_df(extra_lines: str = ""):
        write_csv_file(
            tmp_path / "corrections", "file.csv", CORRECTIONS_CSV + extra_lines
        )
        return read_corrections(spark, str(tmp_path / "corrections"))

    return make_corrections_df


def collect_moves(table, symbol: str) -> list:
    return sorted(
        move
        for (move,) in collect_rows(
            table.read().filter(f"name = '{symbol}'").select(MOVE_COLUMN)
        )
    )


def test_delete_then_merge(loaded, corrections):
    maintenance.delete_big_moves(loaded)
    maintenance.merge_corrections(loaded, corrections())
    audit_columns = [
        "operation",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
        "table_rows",
        "screen_rows",
    ]
    assert collect_rows(
        audit_versions(loaded, range(3)).orderBy("version").select(audit_columns)
    ) == [
        ("WRITE", 9, 0, 0, 9, 3),
        ("DELETE", 0, 0, 3, 6, 0),
        ("MERGE", 1, 1, 0, 7, 2),
    ]
    assert_same_rows(
        screen(loaded.read()),
        [
            ("AAA", make_timestamp(1), 2.0, 100.0, 2.5),
            ("ZZZ", make_timestamp(0), 1.5, 20.0, 3.5),
        ],
    )


def test_delete_accounts_for_all_input_rows_and_is_idempotent(loaded):
    maintenance.delete_big_moves(loaded, limit=15)
    assert_same_rows(
        loaded.changes(after=0).select(GOLD_SCHEMA.names).union(loaded.read()), ALL_DAYS
    )
    assert collect_moves(loaded, "AAA") == [0.0, 15.0]
    assert maintenance.delete_big_moves(loaded, limit=15).rows_deleted == 0


def test_merge_by_symbol_updates_all_days_even_with_null_values(loaded, corrections):
    commit = maintenance.merge_corrections(loaded, corrections("BBB,,,,NA\n")).commit
    assert (commit.rows_updated, commit.rows_inserted) == (3, 1)
    assert (collect_moves(loaded, "AAA"), collect_moves(loaded, "BBB")) == (
        [2.5, 2.5],
        [None],
    )


def test_merge_by_symbol_and_day_inserts_missing_day(loaded, corrections):
    maintenance.merge_corrections(loaded, corrections(), SYMBOL_DAY_KEY)
    assert collect_moves(loaded, "AAA") == [0.0, 2.5, 15.0]
    maintenance.merge_corrections(loaded, corrections(), SYMBOL_DAY_KEY)
    assert_same_rows(loaded.read(2), loaded.read(1))


def test_merge_overwrites_only_selected_columns(loaded, corrections):
    maintenance.merge_corrections(
        loaded, corrections("BBB,,7,NA,9\n"), overwrite=["max_range", "volume_sum"]
    )
    assert collect_rows(loaded.read().filter("name = 'BBB'")) == [
        ("BBB", make_timestamp(0), 7.0, None, 0.0)
    ]


def test_delete_bars_recomputes_only_affected_days_and_is_idempotent(spark, lake, gold):
    volumes = [
        ("A", 0, 1.0),
        ("A", 0, -1.0),
        ("A", 0, -1.0),
        ("A", 40, 2.0),
        (None, 1, -5.0),
        ("B", 0, None),
    ]
    silver = VersionedTable(spark, lake.silver, SILVER_SCHEMA)
    silver.append(
        make_df(
            spark,
            [(day(n), 2.0, 2.0, 1.0, 1.0, volume, name) for name, n, volume in volumes],
            SILVER_SCHEMA,
        )
    )
    gold.append(aggregate_days(silver.read()))
    assert_same_rows(
        maintenance.delete_bars(silver, gold, "volume < 0").entries,
        [("A", make_timestamp(0), 2), (None, make_timestamp(1), 1)],
    )
    assert not len(maintenance.delete_bars(silver, gold, "volume < 0"))
    changes_df = gold.changes(after=0).select(
        "version", "change_type", "name", "volume_sum", MOVE_COLUMN
    )
    expected = [
        (1, "remove", "A", -1.0, 150.0),
        (1, "add", "A", 1.0, 50.0),
        (1, "remove", None, -5.0, 50.0),
    ]
    assert_same_rows(changes_df, expected)
    assert_same_rows(silver.read().select("volume"), [(1.0,), (2.0,), (None,)])
    assert_same_rows(gold.read(), aggregate_days(silver.read()))


def test_ambiguous_corrections_are_rejected_and_reported(loaded, corrections):
    result = maintenance.merge_corrections(loaded, corrections(SECOND_AAA_CORRECTION))
    assert (
        collect_rows(result.refused.select("name", "source_rows")) == [("AAA", 2)] * 2
    )
    assert (collect_moves(loaded, "AAA"), collect_moves(loaded, "ZZZ")) == (
        [0.0, 15.0],
        [3.5],
    )


def test_strict_merge_fails_only_on_duplicate_keys_matching_target(loaded, corrections):
    with pytest.raises(maintenance.AmbiguousMatchError, match="AAA"):
        maintenance.merge_corrections(
            loaded, corrections(SECOND_AAA_CORRECTION), strict=True
        )
    assert loaded.newest_version() == 0
    maintenance.merge_corrections(loaded, corrections("ZZZ,,,,1\n"), strict=True)
    assert collect_moves(loaded, "ZZZ") == [1.0, 3.5]


def test_restatements_with_invalid_dates_are_reported_unmodified(spark, loaded):
    records = [
        (1, 2, "AAA", "2022-01-03", "0", "0", "7"),
        (2, 1, "AAA", "2022-01-03", "0", "0", "8"),
        (3, 1, "AAA", "03.01.2022", "0", "0", "9"),
    ]
    result = maintenance.merge_restatements(
        loaded, make_df(spark, records, TABLE_SCHEMAS["restatements"])
    )
    assert collect_rows(result.refused) == records[2:]
    assert collect_moves(loaded, "AAA") == [0.0, 7.0]


def test_backfill_is_idempotent(spark, loaded, tmp_path):
    write_csv_file(
        tmp_path / "archive",
        "bars.csv",
        "2022-01-03,10,10,9,9,5,AAA\n2022-01-05,10,10,8,8,5,AAA\n,1,1,1,1,1,AAA",
    )
    for _ in range(2):
        maintenance.backfill(loaded, read_bars(spark, str(tmp_path / "archive")))
    assert collect_moves(loaded, "AAA") == [0.0, 10.0, 20.0]
    assert_same_rows(loaded.read(2), loaded.read(1))

"""End-to-end tests for the CLI commands on the example dataset."""

import pytest

from barlake.cli import COMMANDS, main
from barlake.jobs.derived import DERIVED_TABLES
from barlake.schemas import GOLD_SCHEMA
from barlake.sources.catalog import TABLE_SCHEMAS
from barlake.sources.versioned import VersionedTable
from tests.examples import ALL_DAYS, CLOSED_DAYS, CORRECTIONS_CSV, DIRTY_BARS_CSV
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    make_df,
    write_csv_file,
    collect_rows,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write the example files to the lake root and return a CLI runner that expands `@` to that path."""
    write_csv_file(tmp_path, "archive.csv", DIRTY_BARS_CSV)
    write_csv_file(tmp_path, "corrections.csv", CORRECTIONS_CSV)
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def names_in(spark, tmp_path):
    return lambda output_dir: sorted(
        row[0]
        for row in collect_rows(
            spark.read.parquet(str(tmp_path / output_dir)).select("name")
        )
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: barlake {name}" in capsys.readouterr().out


def test_individual_stages_load_archive_into_gold(run, gold, capsys):
    for command in (
        "export @/archive.csv @/landing --dates 1",
        "ingest @ --max-files 1",
        "repair @ --max-files 2",
    ):
        assert run(command) == 0
    assert run("aggregate @") == run("compact @ @/monthly") == 0
    assert_same_rows(gold.read(), CLOSED_DAYS)
    for is_first_run in (True, False):
        capsys.readouterr()
        run("tail @")
        assert ("GGG" in capsys.readouterr().out) == is_first_run


def test_corrections_and_time_travel(spark, run, gold, names_in, tmp_path):
    gold.append(make_df(spark, ALL_DAYS, GOLD_SCHEMA))
    run("screen @ --threshold 16 --output @/screened")
    assert names_in("screened") == ["DDD", "FFF"]
    run("delete @ --limit 16 --output @/left")
    assert names_in("left") == ["AAA"]
    run("merge @ @/corrections.csv --on name timestamp --output @/merged")
    assert names_in("merged") == ["AAA", "AAA", "ZZZ"]
    run("time-travel @ 0 --output @/past")
    assert names_in("past") == ["AAA", "DDD", "FFF"]
    run("trend @ AAA ZZZ --output @/chart")
    assert names_in("chart") == ["AAA", "AAA", "AAA", "ZZZ"]
    run("restore @ 0")
    run("retain @ 3 @/kept")
    assert_same_rows(VersionedTable(spark, str(tmp_path / "kept")).read(), ALL_DAYS)


def test_backfill_insert_and_delete_by_condition(run, gold):
    for command in (
        "backfill @ @/archive.csv",
        "insert @ @/corrections.csv",
        "delete @ --where name='ZZZ'",
        "snapshot @",
    ):
        assert run(command) == 0
    assert run("history @") == run("preview @") == 0
    assert_same_rows(
        gold.read(), [*ALL_DAYS[:-1], ("AAA", make_timestamp(7), 9.0, 9.0, 2.5)]
    )


def test_full_run_reports_every_step_and_requires_empty_directories(
    run, lake, gold, names_in, capsys
):
    write_csv_file(lake.landing, "bars.csv", DIRTY_BARS_CSV)
    assert run("full-run @ @/corrections.csv AAA") == 0
    stdout = capsys.readouterr().out
    for title in (
        "1.7 after the delete",
        "2 before the merge",
        "2 after the merge",
        "History",
        "before the delete",
    ):
        assert title in stdout
    assert gold.read().count() == 6
    assert names_in("reports/after-the-merge") == ["AAA", "ZZZ"]
    assert run("full-run @ @/corrections.csv AAA") == 1


def test_alert_and_derived_table_streams(spark, run, lake, gold, names_in, tmp_path):
    write_csv_file(
        lake.landing, "bars.csv", DIRTY_BARS_CSV + "\n2022-01-11,1,1,1,1,1,HHH" * 2
    )
    restatement = (1, 1, "ZZZ", "2022-01-03", "1", "1", "9")
    make_df(spark, [restatement], TABLE_SCHEMAS["restatements"]).write.parquet(
        str(tmp_path / "restatements")
    )
    for command in (
        "stages @",
        "delete @",
        "restate @ @/restatements",
        "alert @ AAA BBB ZZZ --output @/alerts",
    ):
        assert run(command) == 0
    assert names_in("alerts") == ["AAA"]
    run("alert @ AAA DDD --output @/more-alerts")
    assert names_in("more-alerts") == ["AAA", "DDD"]

    closed_day_symbols = [row[0] for row in CLOSED_DAYS]
    expected = {
        "distinct-bars": ["AAA", "AAA", *closed_day_symbols, "HHH", "Name"],
        "newest-bars": [*closed_day_symbols, "HHH"],
        "live-totals": ["AAA", *closed_day_symbols, "HHH"],
        "trailing-weeks": closed_day_symbols,
        "fall-episodes": ["AAA", "DDD"],
        "symbol-totals": [*closed_day_symbols, "ZZZ"],
    }
    for table_name in DERIVED_TABLES:
        assert run(f"derive @ {table_name} --output @/{table_name}") == 0
        assert names_in(table_name) == expected[table_name]


def test_guarded_run_quarantines_future_dates_and_merges_late_bars(
    spark, run, lake, gold
):
    def ingest_file(
        filename: str, *bars: tuple[str, int], command: str = "guarded-run @"
    ) -> dict:
        write_csv_file(
            lake.landing,
            filename,
            "\n".join(f"{date},1,1,1,1,{volume},A" for date, volume in bars),
        )
        assert run(command) == 0
        return dict(collect_rows(gold.read().select("timestamp", "volume_sum")))

    ingest_file("1.csv", ("2022-01-04", 1), ("2022-01-05", 2), command="stages @")
    daily_volumes = ingest_file(
        "2.csv",
        ("2252-01-05", 4),
        ("2022-01-04", 8),
        ("2022-01-03", 16),
        ("2022-01-05", 32),
    )
    assert daily_volumes == {make_timestamp(0): 16, make_timestamp(1): 9}
    assert ingest_file("3.csv", ("2022-01-06", 64), ("2022-01-07", 128)) == {
        **daily_volumes,
        make_timestamp(2): 34,
        make_timestamp(3): 64,
    }
    assert run("guarded-run @") == 0
    operations = [
        operation
        for (operation,) in collect_rows(
            gold.history().orderBy("version").select("operation")
        )
    ]
    assert operations == ["STREAMING UPDATE", "MERGE", "STREAMING UPDATE"]
    quarantined_df = spark.read.parquet(lake.quarantine).select("line", "reason")
    assert collect_rows(quarantined_df) == [("2252-01-05,1,1,1,1,4,A", "future_date")]


def test_merge_selected_columns_from_multiline_csv_then_revert(
    spark, run, gold, tmp_path
):
    gold.append(make_df(spark, ALL_DAYS, GOLD_SCHEMA))
    write_csv_file(
        tmp_path,
        "noted.csv",
        CORRECTIONS_CSV.splitlines()[0] + '\nBBB,,"see\nthe note",7,9',
    )
    assert run("merge @ @/noted.csv --overwrite volume_sum") == 0
    assert collect_rows(
        gold.changes(after=0).filter("change_type = 'add'").select(GOLD_SCHEMA.names)
    ) == [("BBB", make_timestamp(0), 3, 7, 0)]
    assert run("delete @ --where name='AAA'") == run("revert @ 1") == 0
    assert_same_rows(gold.read(), [row for row in ALL_DAYS if row[0] != "AAA"])


def test_query_command_runs_named_query(run, data_dir, names_in):
    run(f"query gold_preview {data_dir} --output @/preview")
    assert len(names_in("preview")) == 20


def test_user_errors_exit_with_one_line_message(spark, run, gold, capsys):
    assert run("screen @") == 1
    assert "nothing has been committed" in capsys.readouterr().err
    gold.append(make_df(spark, ALL_DAYS, GOLD_SCHEMA))
    expected_errors = {
        "time-travel @ 73": "version 73 is not in the history",
        "merge @ @/absent.csv": "Path does not exist",
        "delete @ --where nmae=1": "`nmae` cannot be resolved",
        "delete @ --output @": "already exists",
    }
    for command, message in expected_errors.items():
        assert run(command) == 1
        assert message in capsys.readouterr().err.splitlines()[-1]
    assert gold.newest_version() == 0

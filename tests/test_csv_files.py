"""Tests for reading and writing CSV. All malformed lines and records here are synthetic."""

import pytest

from barlake.functions.parsing import parse_lines
from barlake.operators.corrections import cast_corrections
from barlake.operators.lines import validate_lines
from barlake.schemas import CORRECTIONS_SCHEMA, GOLD_SCHEMA
from barlake.sources.csv_files import (
    read_bars,
    read_corrections,
    read_lines,
    write_corrections,
)
from barlake.workspace import materialize
from tests.helpers import (
    NAN,
    assert_same_rows,
    make_timestamp,
    day,
    make_df,
    write_csv_file,
    get_physical_plan,
    collect_rows,
    settings,
)

NULL_NUMERIC_FIELDS = (None,) * 5
EXPECTED_ROWS_BY_LINE = {
    "2022-01-03,1,2,3,4,5,A": (day(0), 1.0, 2.0, 3.0, 4.0, 5.0, "A"),
    ' 2022-01-03 , 1.5 ,NaN,1e2,"4",16777217, a ': (
        day(0),
        1.5,
        NAN,
        100.0,
        4.0,
        16777216.0,
        " a ",
    ),
    '2022-02-30,$5,NA,NULL,,"1,000",NA': (None, *NULL_NUMERIC_FIELDS, "NA"),
    '2022-01-03,,,,,,"A,""B""",extra': (day(0), *NULL_NUMERIC_FIELDS, 'A,"B"'),
    "2022-01-03,,,,,,A" + "," * 30_000: (day(0), *NULL_NUMERIC_FIELDS, "A"),
    "2022-01-03": (day(0), *NULL_NUMERIC_FIELDS, None),
    "2022-01-03,1f,12D,0x1p3,1e,+.5,A": (day(0), None, None, None, None, 0.5, "A"),
    "2022-01-03 junk,1,1,1,1,1,A": (None, *(1.0,) * 5, "A"),
    "2022-01-03Tx,1,1,1,1,1,A": (None, *(1.0,) * 5, "A"),
    "\t": (None, *NULL_NUMERIC_FIELDS, None),
    "# not a comment": (None, *NULL_NUMERIC_FIELDS, None),
    "date,open,high,low,close,volume,Name": (None, *NULL_NUMERIC_FIELDS, "Name"),
}


def test_malformed_fields_become_null_and_only_blank_lines_are_dropped(spark, tmp_path):
    write_csv_file(tmp_path, "bars.csv", "\n".join(["", *EXPECTED_ROWS_BY_LINE, "   "]))
    write_csv_file(tmp_path, "empty.csv", "")
    assert_same_rows(read_bars(spark, str(tmp_path)), EXPECTED_ROWS_BY_LINE.values())


def test_parse_lines_matches_file_reader(spark):
    lines_df = make_df(
        spark, [(line,) for line in EXPECTED_ROWS_BY_LINE], "line string"
    )
    assert_same_rows(
        parse_lines(lines_df).select("bar.*"), EXPECTED_ROWS_BY_LINE.values()
    )


def test_validation_quarantines_malformed_but_castable_values_and_parses_once(spark):
    expected_reasons = {
        f"2022-01-03,{number},1,1,1,1,A": "bad_number"
        for number in ("1f", "12D", "0x1p3")
    }
    expected_reasons |= {
        "2022-01-03 junk,1,1,1,1,1,A": "bad_date",
        "\t": "field_count",
        "2022-01-03,NA,,NaN,1,1,A": None,
    }
    lines_df = materialize(
        make_df(
            spark,
            [(line, make_timestamp(0)) for line in expected_reasons],
            "line string, landed_at timestamp",
        )
    )
    assert (
        dict(collect_rows(validate_lines(lines_df).select("line", "reason")))
        == expected_reasons
    )
    plan = get_physical_plan(
        validate_lines(lines_df).filter("reason IS NULL").select("bar.*")
    )
    assert plan.count("from_csv") == 1 and "Python" not in plan


def test_line_ids_preserve_file_order_across_partitions(spark, tmp_path):
    lines = [f"line {i}" for i in range(500)]
    write_csv_file(tmp_path, "archive.csv", "\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert [
            row.line
            for row in read_lines(spark, str(tmp_path)).orderBy("line_id").collect()
        ] == lines


def test_read_corrections_resolves_columns_by_header(spark, tmp_path):
    write_csv_file(
        tmp_path,
        "file.csv",
        "delta_total_percents,note,name,volume_sum,max_range,timestamp\n3,x,A,2,1,2022-01-03",
    )
    typed_df = cast_corrections(read_corrections(spark, str(tmp_path)))
    assert collect_rows(typed_df.select(GOLD_SCHEMA.names)) == [
        ("A", make_timestamp(0), 1.0, 2.0, 3.0)
    ]


def test_read_corrections_rejects_missing_required_column(spark, tmp_path):
    write_csv_file(
        tmp_path,
        "file.csv",
        "name,timestamp,max_range,delta_total_percents\nA,2022-01-03,1,3",
    )
    with pytest.raises(ValueError, match="lacks volume_sum"):
        read_corrections(spark, str(tmp_path))


def test_corrections_round_trip(spark, tmp_path):
    records = [
        (" A ", 'say "so"', "1,5", "two\nlines", "\\"),
        NULL_NUMERIC_FIELDS,
        tuple(CORRECTIONS_SCHEMA.names),
        ("NA",) * 5,
    ]
    write_corrections(
        make_df(spark, records, CORRECTIONS_SCHEMA), str(tmp_path / "out")
    )
    assert_same_rows(read_corrections(spark, str(tmp_path / "out")), records)


def test_unreadable_count_excludes_null_and_blank_fields(spark):
    expected_by_record = {
        ("NA", " 2022-01-03 16:00:00 ", " 1e1", "NaN", "-.5"): (
            "NA",
            make_timestamp(0, 16),
            10.0,
            NAN,
            -0.5,
            0,
        ),
        ("", "2022-02-30", "2,5", "NULL", "1d"): (*NULL_NUMERIC_FIELDS, 4),
        (" a", "03.01.2022", "", "  ", None): (" a", None, None, None, None, 1),
    }
    assert_same_rows(
        cast_corrections(
            make_df(spark, expected_by_record, CORRECTIONS_SCHEMA),
            count_unreadable=True,
        ),
        expected_by_record.values(),
    )

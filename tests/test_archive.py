"""Tests for the files written by the export, quarantine and compaction jobs."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from barlake.jobs.archive import compact_by_month, export_history, quarantine_lines
from barlake.plans.feed import FEED_QUARANTINE_SQL
from barlake.plans.shared_sql import parse_bars
from barlake.schemas import BRONZE_SCHEMA
from barlake.sources.catalog import load
from barlake.sources.landing import land_lines
from tests.helpers import (
    NO_AQE_CONF,
    assert_same_rows,
    make_df,
    collect_rows,
    run_sql,
    settings,
)


def test_export_partitions_by_batch_and_preserves_line_order(
    spark, awkward_dir, tmp_path
):
    with settings(spark, NO_AQE_CONF):
        exported_df = export_history(
            load(spark, awkward_dir, "history_lines"), str(tmp_path / "out")
        )
    lines_by_partition = {}
    for batch, line in collect_rows(
        exported_df.orderBy("position").select("batch", "line")
    ):
        lines_by_partition.setdefault(f"batch={batch}", []).append(line)
    assert {
        partition_dir.name for partition_dir in (tmp_path / "out").glob("batch=*")
    } == set(lines_by_partition)
    for partition_dir, lines in lines_by_partition.items():
        files = sorted((tmp_path / "out" / partition_dir).glob("part-*"))
        assert "".join(file.read_text() for file in files) == "".join(
            f"{line}\n" for line in lines
        )


def test_non_quarantined_lines_are_written_as_bars(spark, awkward_dir, tmp_path):
    quarantine_lines(load(spark, awkward_dir, "feed_lines"), str(tmp_path / "out"))
    valid_bars_sql = (
        f"{parse_bars('feed_lines')} ANTI JOIN ({FEED_QUARANTINE_SQL}) USING (line_id)"
    )
    expected = run_sql(
        f"SELECT {', '.join(BRONZE_SCHEMA.names)} FROM {valid_bars_sql}", awkward_dir
    )
    assert_same_rows(
        spark.read.schema(BRONZE_SCHEMA).parquet(
            str(tmp_path / "out" / "outcome=passed")
        ),
        expected,
    )


def test_compaction_preserves_rows_in_one_file_per_month_and_rejects_overwrite(
    spark, awkward_dir, tmp_path
):
    bars_df = load(spark, awkward_dir, "bronze_bars")
    output_dir = tmp_path / "compact"
    compacted_df = compact_by_month(bars_df, str(output_dir))
    assert_same_rows(compacted_df.drop("month"), bars_df)
    files_per_month = Counter(
        file.parent.name for file in output_dir.glob("month=*/*.parquet")
    )
    assert (
        list(files_per_month.values())
        == [1] * compacted_df.select("month").distinct().count()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        compact_by_month(bars_df, str(output_dir))


def test_loads_are_published_one_at_a_time_in_numeric_order(spark, tmp_path):
    lines_df = make_df(
        spark, [("c", 10), ("a", -1), ("b", 2)], "line string, delivery int"
    )
    snapshots = [
        (
            load_number,
            sorted(
                row.value
                for row in spark.read.text(
                    str(tmp_path), recursiveFileLookup=True
                ).collect()
            ),
        )
        for load_number in land_lines(lines_df, "delivery", str(tmp_path))
    ]
    assert snapshots == [(-1, ["a"]), (2, ["a", "b"]), (10, ["a", "b", "c"])]

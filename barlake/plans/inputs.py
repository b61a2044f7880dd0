"""Helpers that stage a data directory's tables as job inputs: CSV files and persisted gold tables."""

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.catalog import load
from barlake.sources.csv_files import read_corrections, write_corrections, write_lines
from barlake.sources.versioned import VersionedTable
from barlake.streaming.medallion import Lake
from barlake.workspace import new_scratch_path


def create_empty_lake(spark: SparkSession, **path_overrides: str) -> Lake:
    """Create a lake under a new scratch path, with optional overrides for individual directories."""
    return Lake.under(new_scratch_path(spark, "lake"), **path_overrides)


def create_lake_with_feed(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake and write all of `feed_lines` to its landing directory as headerless CSV files."""
    lake = create_empty_lake(spark)
    write_lines(load(spark, data_dir, "feed_lines"), lake.landing)
    return lake


def create_gold_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Create a versioned table with `gold_days` as version 0."""
    gold = VersionedTable(spark, new_scratch_path(spark, "gold"))
    gold.append(load(spark, data_dir, "gold_days"))
    return gold


def corrections_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `corrections` to CSV files with a header and read them back."""
    csv_dir = new_scratch_path(spark, "corrections")
    write_corrections(load(spark, data_dir, "corrections"), csv_dir)
    return read_corrections(spark, csv_dir)

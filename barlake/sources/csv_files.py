"""CSV readers and writers for headerless bar files and correction files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)

from barlake.functions.parsing import CSV_DIALECT, parse_timestamp
from barlake.operators.lines import parse_bars
from barlake.schemas import CORRECTIONS_SCHEMA
from barlake.sources.files import FileSystem
from barlake.sources.tables import rate_limit_options

# A directory like `landed_on=2025-03-17` records the original landing date, since copying resets modification times.
LANDING_DATE_COLUMN = "landed_on"

# Preserve whitespace around names, allow line breaks in quoted fields, and require the same header in all files.
CORRECTION_CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-blank line of the files under `path` into a bronze row. Malformed or missing fields are null."""
    return parse_bars(spark.read.text(path, recursiveFileLookup=True).toDF("line"))


def read_lines_stream(
    spark: SparkSession, landing_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream each `line` and its `landed_at` time from the files in `landing_dir`, creating the directory if needed."""
    FileSystem(spark, landing_dir).make_folder(landing_dir)
    partition_date = parse_timestamp(
        regexp_extract("_metadata.file_path", f"/{LANDING_DATE_COLUMN}=([^/]*)/", 1)
    )
    landed_at = coalesce(partition_date, "_metadata.file_modification_time")
    raw_df = spark.readStream.options(**rate_limit_options(max_files)).text(
        landing_dir, recursiveFileLookup=True
    )
    return raw_df.select(col("value").alias("line"), landed_at.alias("landed_at"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` of the files under `path` verbatim, with a `line_id` that sorts by file, then position."""
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return spark.read.text(path, recursiveFileLookup=True).select(
        line_id.alias("line_id"), col("value").alias("line")
    )


def write_lines(
    lines_df: DataFrame, output_dir: str, split_by: str | None = None
) -> None:
    """Write the `line` column verbatim to a new directory, partitioned by `split_by` if given."""
    partition_columns = [split_by] if split_by else []
    lines_df.select("line", *partition_columns).write.partitionBy(
        partition_columns
    ).text(output_dir)


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read correction records as strings. Column names come from the header, which must include all gold columns.

    Multiline CSV is not splittable, so one task reads each file. Provide large inputs as a directory of files.
    """
    corrections_df = spark.read.options(**CORRECTION_CSV_OPTIONS).csv(path)
    missing_columns = [
        name for name in CORRECTIONS_SCHEMA.names if name not in corrections_df.columns
    ]
    if missing_columns:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_columns)}")
    return corrections_df


def write_corrections(corrections_df: DataFrame, output_dir: str) -> None:
    """Write correction records to a new directory as CSV files with a header."""
    corrections_df.write.options(**CORRECTION_CSV_OPTIONS).csv(output_dir)

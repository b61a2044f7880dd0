"""Replay stored rows as streaming input, one load at a time.

A single Spark job writes all loads to a hidden staging directory. Each load is then published by a rename, so a
stream never sees a partially written file or an incomplete load.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from barlake.sources.csv_files import LANDING_DATE_COLUMN
from barlake.sources.files import FileSystem

# A file stream lists all landed files on every trigger, and listing more than 32 directories requires a Spark job.
BUNDLES_PER_DELIVERY = 16


def land_lines(
    lines_df: DataFrame, load_column: str, landing_dir: str
) -> Iterator[int]:
    """Write the `line` column verbatim as headerless CSV files. Each iteration publishes a load and yields its ID.

    If the input has a `landed_on` column, the files are also partitioned by it.
    """
    partition_columns = (
        [load_column, LANDING_DATE_COLUMN]
        if LANDING_DATE_COLUMN in lines_df.columns
        else [load_column]
    )
    return _land_partitions(
        lines_df.select("line", *partition_columns),
        "text",
        partition_columns,
        landing_dir,
    )


def land_deliveries(lines_df: DataFrame, landing_dir: str) -> Iterator[int]:
    """Land the files identified by `file_id`. Each iteration publishes the next `delivery` and yields its ID.

    A delivery's files are concatenated into a few bundles, with each file intact and ordered by `line_id`. This keeps
    the driver's listing and tracking overhead independent of the file count. Large bundles are split across tasks.
    """
    partition_columns = ["delivery", "bundle"]
    bundled_df = lines_df.withColumn(
        "bundle", pmod("file_id", lit(BUNDLES_PER_DELIVERY))
    )
    sorted_df = bundled_df.repartitionByRange(
        *partition_columns, "file_id"
    ).sortWithinPartitions(*partition_columns, "file_id", "line_id")
    return _land_partitions(
        sorted_df.select("line", *partition_columns),
        "text",
        partition_columns,
        landing_dir,
    )


def land_rows(df: DataFrame, load_column: str, table_path: str) -> Iterator[int]:
    """Append rows to a Parquet table partitioned by load. Each iteration publishes the next load and yields its ID."""
    return _land_partitions(df, "parquet", [load_column], table_path)


def _land_partitions(
    df: DataFrame, file_format: str, partition_columns: list[str], target_dir: str
) -> Iterator[int]:
    fs = FileSystem(df.sparkSession, target_dir)
    load_column = partition_columns[0]
    with fs.staging(target_dir) as staging_dir:
        df.write.format(file_format).partitionBy(partition_columns).save(staging_dir)
        for load_id in fs.partitions(staging_dir, load_column):
            partition_name = f"{load_column}={load_id}"
            if not fs.publish(
                f"{staging_dir}/{partition_name}", f"{target_dir}/{partition_name}"
            ):
                raise FileExistsError(
                    f"{partition_name} has already landed in {target_dir}"
                )
            yield load_id

"""Append-only Parquet tables with additive schema evolution, supporting batch and streaming reads."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barlake.schemas import merge_schemas
from barlake.sources.files import FileSystem


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins and unions with it."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def append_to_table(df: DataFrame, path: str) -> None:
    """Append rows to a table, creating it if needed. New columns are accepted without rewriting existing files.

    Tables written by a streaming file sink are rejected, because readers ignore files missing from the sink's log.
    """
    if FileSystem(df.sparkSession, path).exists(f"{path}/_spark_metadata"):
        raise ValueError(
            f"{path} is written by a stream; rows appended in a batch would never be read"
        )
    df.write.mode("append").parquet(path)


def table_schema(
    spark: SparkSession, path: str, base_schema: StructType, without: Sequence[str] = ()
) -> StructType:
    """Return `base_schema` extended with the stored columns not listed in `without`. Reads every Parquet footer."""
    if not FileSystem(spark, path).exists(path):
        return base_schema
    try:
        stored_df = spark.read.parquet(
            path, mergeSchema=True, pathGlobFilter="*.parquet"
        )
        return merge_schemas(base_schema, stored_df.drop(*without).schema)
    except AnalysisException as error:
        # The table has no data files. Match on the message, as Spark sets no error class for streaming sink tables.
        if "Unable to infer schema" in str(error):
            return base_schema
        raise


def read_table(spark: SparkSession, path: str, base_schema: StructType) -> DataFrame:
    """Read a table with its merged schema, matching columns by name. Columns added later are null in older rows."""
    return spark.read.schema(table_schema(spark, path, base_schema)).parquet(path)


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream a table's existing rows and subsequent appends with the given schema.

    The table need not exist yet, so a reader may start before the writer. `max_files` limits the files per
    micro-batch; the rest are deferred to later batches.
    """
    fs = FileSystem(spark, path)
    if fs.is_file(path):
        # Spark only streams from directories and globs, so convert a single file path to a glob that matches only it.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    elif not fs.exists(path):
        fs.make_folder(path)
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit_options(max_files))
        .parquet(path)
    )


def rate_limit_options(max_files: int | None) -> dict[str, int]:
    """Return file source options that limit each micro-batch to `max_files` files, if set."""
    return {"maxFilesPerTrigger": max_files} if max_files else {}

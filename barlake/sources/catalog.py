"""Catalog of the tables in a data directory, each stored as a file or directory named `<table_name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FloatType, LongType, StringType, TimestampType

from barlake.schemas import (
    BRONZE_SCHEMA,
    CHANGE_SCHEMA,
    COMMIT_SCHEMA,
    CORRECTIONS_SCHEMA,
    DELIVERY_SCHEMA,
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    struct,
    merge_schemas,
)
from barlake.sources.tables import read_table_stream

TABLE_SCHEMAS = {
    # Raw lines from landed CSV files, and from a vendor archive in its original order.
    "feed_lines": merge_schemas(
        struct(line_id=LongType(), file_id=LongType()),
        DELIVERY_SCHEMA,
        struct(landed_at=TimestampType(), line=StringType()),
    ),
    "history_lines": struct(line_id=LongType(), line=StringType()),
    # Typed bars before and after the feed added two columns, repaired bars, and daily metrics.
    "bronze_bars": merge_schemas(BRONZE_SCHEMA, DELIVERY_SCHEMA),
    "bronze_wide_bars": merge_schemas(
        BRONZE_SCHEMA,
        struct(adj_close=FloatType(), venue=StringType()),
        DELIVERY_SCHEMA,
    ),
    "silver_bars": merge_schemas(SILVER_SCHEMA, DELIVERY_SCHEMA),
    "gold_days": GOLD_SCHEMA,
    # Commit log and row-level change log of a versioned gold table.
    "gold_commits": COMMIT_SCHEMA,
    "gold_changes": merge_schemas(CHANGE_SCHEMA, GOLD_SCHEMA),
    # Manually entered records, as strings: one corrections file and an ongoing feed of single-day restatements.
    "corrections": CORRECTIONS_SCHEMA,
    "restatements": merge_schemas(
        struct(restatement_id=LongType()), DELIVERY_SCHEMA, CORRECTIONS_SCHEMA
    ),
    # Symbols to chart and alert on.
    "watchlist": struct(name=StringType()),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a catalog table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a catalog table with its declared schema to avoid schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a catalog table as a stream."""
    return read_table_stream(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )

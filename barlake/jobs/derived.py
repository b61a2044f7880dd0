"""Derived tables maintained incrementally by streaming from a lake's bronze, silver or gold table."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake.operators import summaries
from barlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from barlake.sources.tables import read_table_stream
from barlake.sources.versioned import VersionedTable
from barlake.streaming.aggregates import aggregate_trailing_weeks
from barlake.streaming.followers import start_deduplication
from barlake.streaming.medallion import Lake
from barlake.streaming.sinks import start_versioned_sink
from barlake.streaming.upserts import start_summary_stream

DERIVED_TABLES = (
    "distinct-bars",
    "newest-bars",
    "live-totals",
    "trailing-weeks",
    "fall-episodes",
    "symbol-totals",
)


def start_derived_stream(
    spark: SparkSession, lake: Lake, table_name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one of `DERIVED_TABLES` as a versioned table at `derived/<table_name>`."""
    path = f"{lake.derived}/{table_name}"
    checkpoint = f"{lake.checkpoints}/{table_name}"
    match table_name:
        case "distinct-bars":
            bars_df = read_table_stream(spark, lake.bronze, BRONZE_SCHEMA)
            return start_deduplication(
                bars_df,
                VersionedTable(spark, path, BRONZE_SCHEMA),
                checkpoint,
                interval,
            )
        case "trailing-weeks":
            windowed_df = aggregate_trailing_weeks(
                read_table_stream(spark, lake.silver, SILVER_SCHEMA)
            )
            return start_versioned_sink(
                windowed_df,
                VersionedTable(spark, path, windowed_df.schema),
                checkpoint,
                interval,
            )
        case "newest-bars":
            source_df = read_table_stream(spark, lake.bronze, BRONZE_SCHEMA)
            summary = summaries.build_latest_bars_summary()
        case "live-totals":
            source_df = read_table_stream(spark, lake.silver, SILVER_SCHEMA)
            summary = summaries.build_daily_totals_summary()
        case "fall-episodes":
            source_df = VersionedTable(spark, lake.gold).follow_appends()
            summary = summaries.build_fall_episodes_summary()
        case "symbol-totals":
            source_df = VersionedTable(spark, lake.gold).follow_changes()
            summary = summaries.build_symbol_totals_summary()
        case _:
            raise ValueError(f"{table_name} is not one of {', '.join(DERIVED_TABLES)}")
    return start_summary_stream(
        source_df,
        summary,
        VersionedTable(spark, path, summary.schema),
        checkpoint,
        interval,
    )

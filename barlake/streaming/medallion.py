"""The three medallion stages from CSV to gold. They share only tables, so each can run, stop and resume separately."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barlake.operators.lines import validate_lines, parse_bars
from barlake.operators.repair import repair_bars
from barlake.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, merge_schemas
from barlake.sources.csv_files import read_lines_stream
from barlake.sources.tables import read_table_stream, table_schema
from barlake.sources.versioned import VersionedTable
from barlake.streaming.aggregates import WATERMARK_DELAY, aggregate_daily_windows
from barlake.streaming.sinks import start_table_sink, start_versioned_sink


@dataclass(frozen=True)
class Lake:
    """Paths of the CSV landing zone, the tables and the streaming checkpoints."""

    landing: str
    quarantine: str
    bronze: str
    silver: str
    gold: str
    derived: str
    reports: str
    checkpoints: str

    @classmethod
    def under(cls, root: str, **overrides: str) -> "Lake":
        """Create a lake whose paths are subdirectories of `root`, unless overridden by keyword."""
        return cls(
            **{field.name: f"{root}/{field.name}" for field in fields(cls)} | overrides
        )


def start_ingest(
    spark: SparkSession,
    lake: Lake,
    interval: str | None = None,
    extra_columns: str | None = None,
    guarded: bool = False,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest landed CSV files into bronze, producing one typed row per non-blank line, even if it is malformed.

    If `guarded`, skip the invalid lines that `start_quarantine` stores. Fields after the seventh are ignored until
    declared in `extra_columns`, e.g. "adj_close float, venue string"; existing bronze rows are null in those columns.
    `max_files` splits a backlog into batches so that a failure does not lose all progress.
    """
    lines = read_lines_stream(spark, lake.landing, max_files)
    schema = _feed_schema(extra_columns)
    bars = (
        validate_lines(lines, schema).filter("reason IS NULL").select("bar.*")
        if guarded
        else parse_bars(lines, schema)
    )
    return start_table_sink(bars, lake.bronze, f"{lake.checkpoints}/ingest", interval)


def start_quarantine(
    spark: SparkSession,
    lake: Lake,
    interval: str | None = None,
    extra_columns: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Quarantine each landed CSV `line` that fails validation, along with its `landed_at` and failure `reason`."""
    validated_df = validate_lines(
        read_lines_stream(spark, lake.landing, max_files), _feed_schema(extra_columns)
    )
    invalid_df = validated_df.filter("reason IS NOT NULL").drop("bar")
    return start_table_sink(
        invalid_df, lake.quarantine, f"{lake.checkpoints}/quarantine", interval
    )


def start_repair(
    spark: SparkSession,
    lake: Lake,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream all bronze bars to silver, filling missing values. New bronze columns are picked up on the next start.

    All bars in a batch get the same `loaded_at`, which is used downstream to identify late arrivals.
    """
    bars = read_table_stream(
        spark, lake.bronze, table_schema(spark, lake.bronze, BRONZE_SCHEMA), max_files
    )
    repaired_df = repair_bars(bars).withColumn("loaded_at", current_timestamp())
    return start_table_sink(
        repaired_df, lake.silver, f"{lake.checkpoints}/repair", interval
    )


def start_aggregation(
    spark: SparkSession,
    lake: Lake,
    interval: str | None = None,
    delay: str = WATERMARK_DELAY,
    before_append: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Aggregate silver into gold. Each symbol-day stays in state until a date at least `delay` later is seen."""
    daily_df = aggregate_daily_windows(
        read_table_stream(spark, lake.silver, SILVER_SCHEMA), delay
    )
    gold = VersionedTable(spark, lake.gold)
    return start_versioned_sink(
        daily_df, gold, f"{lake.checkpoints}/aggregation", interval, before_append
    )


def start_stages(
    spark: SparkSession,
    lake: Lake,
    interval: str | None = None,
    guarded: bool = False,
    max_files: int | None = None,
) -> Iterator[StreamingQuery]:
    """Lazily start and yield the stages in order: quarantine if `guarded`, then ingest, repair and aggregation.

    `max_files` does not apply to aggregation, where splitting a batch out of date order would turn bars into late data.
    """
    if guarded:
        yield start_quarantine(spark, lake, interval, max_files=max_files)
    yield start_ingest(spark, lake, interval, guarded=guarded, max_files=max_files)
    # When aggregation runs concurrently, the repair stage must not split the ingest batches either.
    yield start_repair(spark, lake, interval, None if interval else max_files)
    yield start_aggregation(spark, lake, interval)


def run_stages(
    spark: SparkSession, lake: Lake, guarded: bool = False, max_files: int | None = None
) -> None:
    """Process all landed files through to gold, then stop."""
    for stage in start_stages(spark, lake, None, guarded, max_files):
        stage.awaitTermination()


def _feed_schema(extra_columns: str | None) -> StructType:
    return (
        merge_schemas(BRONZE_SCHEMA, StructType.fromDDL(extra_columns))
        if extra_columns
        else BRONZE_SCHEMA
    )

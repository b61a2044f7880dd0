"""Downstream streaming consumers: a live tail of gold, alerts, and bar deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StringType

from barlake.functions.dates import utc_day
from barlake.operators.lookup import LookupTable
from barlake.operators.screens import SCREEN_THRESHOLD, screen, select_symbols
from barlake.reporting import report
from barlake.schemas import struct
from barlake.sources.commits import StreamBatch
from barlake.sources.versioned import VersionedTable
from barlake.streaming.sinks import start_foreach_batch

ALERTS_SCHEMA = struct(name=StringType(), day=DateType())


def start_tail(
    rows: DataFrame,
    checkpoint: str,
    output: VersionedTable | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Print the first rows of each batch without truncation, and append all rows to `output` if provided."""

    def emit_batch(batch_df: DataFrame, batch: StreamBatch) -> None:
        report(f"Batch {batch.batch_id}", batch_df)
        if output:
            output.append(batch_df, batch)

    return start_foreach_batch(rows, emit_batch, checkpoint, interval)


def start_alerts(
    gold: DataFrame,
    symbols: Sequence[str] | DataFrame,
    alerts: VersionedTable,
    checkpoint: str,
    threshold: float = SCREEN_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per selected symbol and day that passes the screen, no matter how late duplicates arrive."""
    screened_df = screen(select_symbols(gold, symbols), threshold).select(
        "name", utc_day("timestamp").alias("day")
    )
    return start_deduplication(screened_df.dropna(), alerts, checkpoint, interval)


def start_deduplication(
    rows: DataFrame, table: VersionedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a table, deduplicating across all batches. Nulls compare equal, as do NaNs.

    Deduplication uses the target table, since streaming state would have to hold a second copy of it. Each batch is
    compared only against stored rows from the months it covers.
    """

    def append_new_rows(batch_df: DataFrame, batch: StreamBatch) -> None:
        new_df = batch_df.distinct()
        if table.has_versions():
            batch_lookup = LookupTable(new_df, new_df.columns)
            new_df = (
                batch_lookup.find_in(table.read(near=batch_lookup.entries))
                .filter("NOT found")
                .drop("found")
            )
        table.append(new_df, batch)

    return start_foreach_batch(rows, append_new_rows, checkpoint, interval)

"""Streams that update a versioned table. Each batch is one version, and a redone batch is not applied twice.

Where the day is part of the key, a batch reads only the stored months that it touches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barlake.operators.corrections import collapse_restatements, cast_corrections
from barlake.operators.lookup import LookupTable
from barlake.operators.merge import MergeMatch, replace
from barlake.operators.summaries import IncrementalSummary
from barlake.operators.versions import MERGE
from barlake.schemas import MOVE_COLUMN, SYMBOL_DAY_KEY
from barlake.sources.commits import StreamBatch
from barlake.sources.versioned import VersionedTable
from barlake.streaming.sinks import BatchHandler, start_foreach_batch
from barlake.workspace import materialize


def start_restating(
    records: DataFrame,
    gold: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
    overwrite: Sequence[str] = (MOVE_COLUMN,),
) -> StreamingQuery:
    """Merge a stream of restatement records into gold by symbol and day, as if one at a time in their order."""

    def merge(batch_rows: DataFrame, batch: StreamBatch) -> None:
        source = materialize(
            collapse_restatements(cast_corrections(batch_rows), overwrite)
        )
        parameters = ", ".join(SYMBOL_DAY_KEY)
        gold.correct(
            MERGE,
            lambda rows: MergeMatch(rows, source, SYMBOL_DAY_KEY, overwrite).upsert(),
            parameters,
            batch,
            source,
        )

    return start_foreach_batch(records, merge, checkpoint, interval)


def start_summary_stream(
    rows: DataFrame,
    summary: IncrementalSummary,
    table: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep a summary of a stream current in a table."""
    # What a batch handler leaves unused is read all the same, so the columns are chosen before it.
    return start_foreach_batch(
        rows.select(*summary.input_columns),
        make_summary_upsert_handler(summary, table),
        checkpoint,
        interval,
    )


def make_summary_upsert_handler(
    summary: IncrementalSummary, table: VersionedTable
) -> BatchHandler:
    """A handler that summarizes a batch and combines it with the stored rows of the same keys.

    The table is the only state. No row is ever too late, and nothing is kept a second time in a state store.
    """

    def update(batch_rows: DataFrame, batch: StreamBatch) -> None:
        piece = summary.summarize(batch_rows)
        keys = summary.keys
        if table.has_versions():
            incoming = LookupTable(piece, keys)
            near = incoming.entries.select(*keys)
            table.correct(
                MERGE,
                lambda rows: replace(rows, incoming, summary.combine),
                ", ".join(keys),
                batch,
                near,
            )
        else:
            table.append(piece, batch)

    return update

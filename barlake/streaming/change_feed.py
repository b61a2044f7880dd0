"""Consumers for a change feed delivered as two separate tables: changes and commits.

A `VersionedTable` publishes a version's changes and its commit atomically, so it does not need this module.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from barlake.operators.lookup import LookupTable
from barlake.operators.merge import build_replacement_changes
from barlake.operators.versions import ADD, MERGE, STREAMING_UPDATE
from barlake.schemas import GOLD_SCHEMA, struct, merge_schemas
from barlake.sources.commits import StreamBatch
from barlake.sources.versioned import VersionedTable
from barlake.streaming.sinks import BatchHandler, start_foreach_batch

APPEND_FEED_SCHEMA = merge_schemas(struct(source_version=LongType()), GOLD_SCHEMA)

# The buffer table has its own version and change type columns, so the feed's are renamed to avoid a collision.
FEED_COLUMN_MAPPING = {"feed_version": "version", "feed_change_type": "change_type"}


def start_committed_changes(
    changes: DataFrame,
    commits: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each change to `handler`, with its version's `operation`, once both the change and its commit have arrived.

    They may arrive in either order. Commits and uncommitted changes are buffered in a table inside the checkpoint
    directory. A stream-stream join would instead hold every change in state, with an entire version under one join key.
    """
    combined_df = changes.unionByName(
        commits.select("version", "operation"), allowMissingColumns=True
    )
    events = combined_df.withColumnsRenamed(
        {name: stored_name for stored_name, name in FEED_COLUMN_MAPPING.items()}
    )
    buffer_table = VersionedTable(
        changes.sparkSession, f"{checkpoint}/waiting", events.schema
    )
    is_committed_change = isnull("operation") & isnotnull("committed_as")

    def emit_committed_changes(batch_df: DataFrame, batch: StreamBatch) -> None:
        all_events = batch_df.unionByName(buffer_table.read())
        commit_lookup = LookupTable(
            all_events.selectExpr("feed_version", "operation AS committed_as").dropna(),
            ["feed_version"],
        )
        committed_df = (
            commit_lookup.join(all_events).filter(is_committed_change).drop("operation")
        )
        handler(
            committed_df.withColumnsRenamed(
                {**FEED_COLUMN_MAPPING, "committed_as": "operation"}
            ),
            batch,
        )

        def build_buffer_changes(buffered_df: DataFrame) -> DataFrame:
            emitted_df = (
                commit_lookup.join(buffered_df)
                .filter(is_committed_change)
                .drop("committed_as")
            )
            pending_df = (
                commit_lookup.join(batch_df, "left")
                .filter(~is_committed_change)
                .drop("committed_as")
            )
            return build_replacement_changes(emitted_df, pending_df)

        # Update the buffer last so that a batch replayed after a restart sees the same buffered rows.
        buffer_table.correct(MERGE, build_buffer_changes, batch=batch)

    return start_foreach_batch(events, emit_committed_changes, checkpoint, interval)


def start_append_feed(
    changes: DataFrame,
    commits: DataFrame,
    after_version: int,
    output: VersionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Copy the rows that the daily stream appended after `after_version` to `output`.

    Each row keeps its version as `source_version`. Deletes and merges are skipped without failing the query.
    """

    def copy_appends(committed_df: DataFrame, batch: StreamBatch) -> None:
        appended_df = committed_df.filter(col("operation") == STREAMING_UPDATE).drop(
            "operation", "change_type"
        )
        output.append(appended_df.withColumnRenamed("version", "source_version"), batch)

    new_inserts = changes.filter(
        (col("version") > after_version) & (col("change_type") == ADD)
    )
    return start_committed_changes(
        new_inserts, commits, copy_appends, checkpoint, interval
    )

"""Commit records for a versioned table's history, one per version."""

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import LongType, MapType, StringType

from barlake.operators.versions import ADD, REMOVE, SETTLED, UPDATED
from barlake.schemas import COMMIT_SCHEMA, struct, merge_schemas

ROW_COUNT_COLUMNS = ("rows_inserted", "rows_updated", "rows_deleted")
HISTORY_SCHEMA = merge_schemas(
    COMMIT_SCHEMA,
    struct(
        stream_id=StringType(),
        **dict.fromkeys(("read_version", *ROW_COUNT_COLUMNS), LongType()),
    ),
)
# A compacted base version also stores the last batch ID of each stream in the versions it replaced.
COMPACTED_BATCHES_SCHEMA = struct(folded_batches=MapType(StringType(), LongType()))


class StreamBatch(NamedTuple):
    """Idempotency key for a stream's micro-batch. A table commits each batch at most once."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class Commit:
    """Commit metadata for one version. `read_version` is the version a correction was computed from."""

    version: int
    committed_at: str
    operation: str
    parameters: str | None = None
    stream_id: str | None = None
    batch_id: int | None = None
    read_version: int | None = None
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0

    def to_json(self) -> str:
        """Serialize the commit to JSON, omitting `version`, which is encoded in the partition path."""
        return json.dumps(
            {name: value for name, value in asdict(self).items() if name != "version"}
        )


def count_changes() -> list[Column]:
    """Return aggregate expressions that compute `ROW_COUNT_COLUMNS` from one version's changes."""
    conditions = (
        f"change_type = '{ADD}' AND (change_action IN ('{UPDATED}', '{SETTLED}')) IS NOT TRUE",
        f"change_type = '{REMOVE}' AND change_action = '{UPDATED}'",
        f"change_type = '{REMOVE}' AND change_action IS DISTINCT FROM '{UPDATED}'",
    )
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in zip(ROW_COUNT_COLUMNS, conditions)
    ]


def build_history_rows(changes_df: DataFrame, commits_df: DataFrame) -> DataFrame:
    """Return the commits with `ROW_COUNT_COLUMNS` computed from their changes."""
    counts_df = changes_df.groupBy("version").agg(*count_changes())
    return (
        commits_df.drop(*ROW_COUNT_COLUMNS)
        .join(counts_df, "version", "left")
        .fillna(0, ROW_COUNT_COLUMNS)
    )

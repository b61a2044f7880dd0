"""Helpers for running vectorized functions over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.llm.arrays import counts_to_offsets, find_runs, slice_by_budget

# Vectorized code uses tens of bytes per byte of text. This chunk size keeps the working set in the CPU cache.
CHUNK_BYTES = 1 << 19
# Fixed overhead per row, so that chunks of empty strings are bounded too.
ROW_BYTES = 256

Batches = Iterator[pa.RecordBatch]


def column(name: str) -> Column:
    """Return the column with this literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only `id` and `text`, to avoid name collisions with an operator's internal columns."""
    return documents.select(
        column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )


def map_partitions(
    rows: DataFrame, function: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain sequences of columns, ordered as in the DDL `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in function(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_pieces(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply `function` to size-bounded chunks of rows. A row is never split across chunks."""
    return map_partitions(rows, lambda batches: map(function, pieces(batches)), schema)


def map_groups(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply `function` to batches of complete groups, keyed by the long column `group` and each sorted by `order`.

    The caller must bound the group size. Unlike `applyInArrow`, this processes thousands of small groups per call.
    """
    grouped = rows.repartition("group").sortWithinPartitions("group", *order)
    return map_partitions(
        grouped, lambda batches: map(function, _rebatch_by_group(batches)), schema
    )


def pieces(batches: Batches, max_bytes: int = CHUNK_BYTES) -> Batches:
    """Split batches into chunks of at most `max_bytes`. An oversized row gets its own chunk."""
    for batch in batches:
        for row_slice in slice_by_budget(_estimate_row_bytes(batch), max_bytes):
            yield batch[row_slice]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    lengths = pc.list_value_length(array).fill_null(0).to_numpy()
    return array.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(lengths)


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), ROW_BYTES)
    for values in batch.columns:
        if values.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(values).fill_null(0).to_numpy()
        elif pa.types.is_list(values.type):
            sizes += 8 * pc.list_value_length(values).fill_null(0).to_numpy()
    return sizes


def _rebatch_by_group(batches: Batches) -> Batches:
    pending: list[pa.RecordBatch] = []
    for chunk in pieces(batches):
        last_group_start = find_runs(chunk["group"].to_numpy())[0][-1]
        if last_group_start or (
            pending and pending[0]["group"][0] != chunk["group"][0]
        ):
            yield pa.concat_batches([*pending, chunk[:last_group_start]])
            pending = []
        pending.append(chunk[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)

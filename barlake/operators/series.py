"""Each symbol's daily moves packed into one row, for work that is best done as matrix products inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    size,
    sort_array,
    struct,
    unix_date,
)

from barlake.operators.daily import aggregate_daily_moves

# The fewest days on which a correlation is trusted.
MIN_SHARED_DAYS = 60

# How many series a task unpacks into one matrix.
BLOCK_SYMBOLS = 1024


def build_move_series(gold: DataFrame, min_days: int = MIN_SHARED_DAYS) -> DataFrame:
    """`name`, `days` (since 1970, ascending) and `moves` of the symbols with enough days and not all moves equal.

    A row holds at most one entry per calendar day.
    """
    entries = sort_array(collect_list(struct(unix_date("day").alias("day"), "move")))
    return (
        aggregate_daily_moves(gold)
        .groupBy("name")
        .agg(entries.alias("entries"))
        .select(
            "name", col("entries.day").alias("days"), col("entries.move").alias("moves")
        )
        .filter((size("days") >= min_days) & (array_max("moves") > array_min("moves")))
    )


def build_trading_calendar(series: DataFrame, min_share: float = 0.0) -> np.ndarray:
    """The days, ascending, that have at least `min_share` as many symbols as the busiest one."""
    counted = (
        series.select(explode("days").alias("day")).groupBy("day").count().toArrow()
    )
    days = counted["day"].to_numpy()
    symbols = counted["count"].to_numpy()
    return np.sort(days[symbols >= min_share * symbols.max(initial=0)])


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's series in pieces that are small enough to unpack."""
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_SYMBOLS):
            yield batch.slice(first, BLOCK_SYMBOLS)


def build_move_matrix(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray
) -> np.ndarray:
    """Unpack series into one row each, with a column per day of the calendar and NaN where there is no move."""
    rows = pc.list_parent_indices(series["days"]).to_numpy()
    days, moves = (
        pc.list_flatten(series[name]).to_numpy() for name in ("days", "moves")
    )
    listed = np.isin(days, calendar)
    matrix = np.full((series.num_rows, len(calendar)), np.nan)
    matrix[rows[listed], np.searchsorted(calendar, days[listed])] = moves[listed]
    return matrix


def center_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row minus the mean of its values, with 0 in place of NaN."""
    present = ~np.isnan(matrix)
    means = np.sum(matrix, axis=1, where=present) / np.maximum(present.sum(axis=1), 1)
    return np.where(present, matrix - means[:, None], 0.0)

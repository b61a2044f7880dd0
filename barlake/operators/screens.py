"""Filters for the gold table: the price-drop screen, big moves, symbol selection and a preview of the latest rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from barlake.functions.values import exceeds
from barlake.operators.lookup import LookupTable
from barlake.schemas import MOVE_COLUMN, SYMBOL_KEY

# Default thresholds, in percent, for screening, deleting big moves, and screening after that delete.
SCREEN_THRESHOLD = 2.0
BIG_MOVE_LIMIT = 2.0
THRESHOLD_AFTER_DELETE = 1.7

PREVIEW_ROWS = 20

# Watchlists up to this size are pushed down to the scan as an IN filter; larger ones use a semi join.
MAX_LISTED_SYMBOLS = 1000


def passes_screen(
    threshold: float = SCREEN_THRESHOLD, move: Column | str = MOVE_COLUMN
) -> Column:
    """Check whether the price fell by strictly more than `threshold` percent. NaN matches; null does not."""
    return exceeds(move, threshold)


def is_big_move(
    limit: float = BIG_MOVE_LIMIT, move: Column | str = MOVE_COLUMN
) -> Column:
    """Check whether the absolute move is strictly greater than `limit` percent. NaN matches; null does not."""
    return exceeds(F.abs(move), limit)


def screen(gold: DataFrame, threshold: float = SCREEN_THRESHOLD) -> DataFrame:
    """Return the rows that pass the screen."""
    return gold.filter(passes_screen(threshold))


def mark_screen(gold: DataFrame, threshold: float = SCREEN_THRESHOLD) -> DataFrame:
    """Add an `on_screen` flag indicating whether each row passes the screen."""
    return gold.withColumn("on_screen", passes_screen(threshold))


def select_symbols(df: DataFrame, symbols: Sequence[str] | DataFrame) -> DataFrame:
    """Return rows whose name exactly matches one of `symbols`, given as a list or a DataFrame with a `name` column."""
    if isinstance(symbols, DataFrame):
        names = symbols.select("name").dropna()
        name_rows = names.take(MAX_LISTED_SYMBOLS + 1)
        if len(name_rows) > MAX_LISTED_SYMBOLS:
            if df.isStreaming:
                return df.join(names, "name", "left_semi").select(df.columns)
            return LookupTable(names.distinct(), SYMBOL_KEY).join(df, "left_semi")
        symbols = [row.name for row in name_rows]
    return df.filter(col("name").isin(list(symbols)))


def get_latest_rows(gold: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the latest `count` rows, breaking timestamp ties on the other columns so the result is deterministic."""
    tiebreakers = [asc_nulls_last(name) for name in gold.columns if name != "timestamp"]
    return gold.orderBy(desc_nulls_last("timestamp"), *tiebreakers).limit(count)

"""Silver-to-gold transforms: per-bar metrics, daily aggregates per symbol, and the daily series used by analytics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, row_number

from barlake.functions.bars import percent_move, price_range
from barlake.functions.dates import utc_midnight, utc_day
from barlake.functions.values import finite, is_finite
from barlake.operators.lookup import HOT_KEY_FILL, get_shuffle_partitions
from barlake.operators.sketches import estimate_frequent_values
from barlake.schemas import MOVE_COLUMN
from barlake.workspace import materialize


def compute_bar_metrics(bars: DataFrame) -> DataFrame:
    """Return each bar's symbol, event time, price range, percent move and absolute percent move."""
    return bars.select(
        "name",
        utc_midnight("date").alias("timestamp"),
        price_range().alias("price_range"),
        percent_move().alias("move"),
        F.abs(percent_move()).alias("move_size"),
    )


def gold_metrics(finite_only: bool = False) -> list[Column]:
    """Return the gold aggregate expressions for silver bars: maximum bar range, total volume and sum of moves.

    Nulls are ignored. NaN propagates to its metric unless `finite_only` is set.
    """
    inputs = (price_range(), col("volume"), percent_move())
    bar_range, volume, move = map(finite, inputs) if finite_only else inputs
    return [
        F.max(bar_range).alias("max_range"),
        F.sum(volume).alias("volume_sum"),
        F.sum(move).alias(MOVE_COLUMN),
    ]


def aggregate_days(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate bars into one gold row per symbol and date, including any `extra_aggs`.

    Bars are not deduplicated, and null keys form their own groups.
    """
    return bars.groupBy("name", utc_midnight("date").alias("timestamp")).agg(
        *gold_metrics(), *extra_aggs
    )


def select_valid_moves(gold: DataFrame) -> DataFrame:
    """Select `name`, `timestamp` and move from gold rows where all three are non-null and the move is finite."""
    return gold.filter(
        isnotnull("name") & isnotnull("timestamp") & is_finite(MOVE_COLUMN)
    ).select("name", "timestamp", MOVE_COLUMN)


def aggregate_daily_moves(gold: DataFrame, by_symbol: bool = False) -> DataFrame:
    """Sum valid moves per symbol and UTC day, returning `name`, `day` and `move`.

    The result has at most one row per symbol and calendar day, regardless of input size. This bound makes downstream
    per-symbol windows and collected lists safe.

    With `by_symbol`, the result is partitioned by name and sorted by day, so those windows need no extra shuffle.
    This requires an initial scan of the names to find hot symbols, which must be pre-aggregated to fit in one task.
    """
    moves = select_valid_moves(gold).select(
        "name", utc_day("timestamp").alias("day"), col(MOVE_COLUMN).alias("move")
    )
    if not by_symbol:
        return _sum_by_day(moves)
    hot_symbols = broadcast(_find_hot_symbols(gold))
    moves = moves.join(hot_symbols, "name", "left_anti").unionByName(
        _sum_by_day(moves.join(hot_symbols, "name", "left_semi"))
    )
    # A window shares its sort with downstream windows; an aggregation would hold two hash tables on top of that sort.
    day_window = Window.partitionBy("name", "day").orderBy("day")
    daily_total = F.sum("move").over(
        day_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        moves.repartition("name")
        .withColumns({"move": daily_total, "place": row_number().over(day_window)})
        .filter(col("place") == 1)
        .drop("place")
    )


def _sum_by_day(moves: DataFrame) -> DataFrame:
    return moves.groupBy("name", "day").agg(F.sum("move").alias("move"))


def _find_hot_symbols(gold: DataFrame) -> DataFrame:
    """Return the names of hot symbols, at most two per shuffle partition.

    The result is approximate, so it is materialized to ensure that every consumer sees the same names.
    """
    min_fraction = HOT_KEY_FILL / get_shuffle_partitions(gold.sparkSession)
    return materialize(
        estimate_frequent_values(gold, [], "name", min_fraction).select("name")
    )

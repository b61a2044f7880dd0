"""Least-squares trends of each symbol's move over time.

A point is a gold row with a name, a timestamp and a finite move; duplicates are included. Lines are fitted with
map-side partial aggregation and joined back to the points through a `LookupTable`, so no task holds a whole symbol.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    lit,
    sqrt,
    when,
)

from barlake.functions.dates import days_since, utc_midnight
from barlake.functions.regression import fit_line
from barlake.functions.values import to_column, is_finite, bit_mask
from barlake.operators.daily import select_valid_moves
from barlake.operators.lookup import LookupTable
from barlake.operators.screens import BIG_MOVE_LIMIT, is_big_move, select_symbols
from barlake.schemas import MOVE_COLUMN, SYMBOL_KEY
from barlake.workspace import materialize_with_metrics

# Slopes are per day, and intercepts are the fitted value at midnight UTC on this date.
TREND_ORIGIN = dt.date(2022, 1, 1)

# Minimum number of distinct timestamps for a trend to be used in outlier detection or prediction.
MIN_TIMESTAMPS = 30

# RMS residuals and errors below these tolerances are floating-point noise.
MIN_SPREAD = 1e-6
MIN_ERROR = 1e-9


def prepare_trend_points(gold: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Select the valid points and add `x`, their time in days since the origin."""
    return select_valid_moves(gold).withColumn("x", days_since(origin, "timestamp"))


def fit_trends(gold: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Fit a trend line per symbol and return its number of `points`, `slope`, `intercept` and `r2`."""
    fit = fit_line(MOVE_COLUMN, "x")
    return (
        prepare_trend_points(gold, origin)
        .groupBy("name")
        .agg(
            count("*").alias("points"),
            *(expr.alias(name) for name, expr in fit._asdict().items())
        )
    )


def add_trend_lines(
    gold: DataFrame, symbols: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Add a `fitted` column with the value of the symbol's trend line, keeping all rows.

    It is null for invalid points, for symbols without a trend and, if `symbols` is given, for unlisted symbols.
    """
    trends = fit_trends(
        gold if symbols is None else select_symbols(gold, symbols)
    ).select("name", "slope", "intercept")
    fitted = when(
        is_finite(MOVE_COLUMN), _fitted_value(days_since(TREND_ORIGIN, "timestamp"))
    )
    return (
        LookupTable(trends, SYMBOL_KEY)
        .join(gold, "left")
        .select(*gold.columns, fitted.alias("fitted"))
    )


def build_trend_chart_data(
    gold: DataFrame, symbols: Sequence[str] | DataFrame
) -> DataFrame:
    """Return the given symbols' actual and fitted moves over time, for charting."""
    return add_trend_lines(
        select_symbols(gold, symbols).select("name", "timestamp", MOVE_COLUMN)
    )


def compute_trend_shifts(gold: DataFrame, limit: float = BIG_MOVE_LIMIT) -> DataFrame:
    """Compute each symbol's point count and slope before and after deleting moves beyond `limit`, in one pass."""
    is_retained = ~is_big_move(limit)
    fit_after = fit_line(
        when(is_retained, col(MOVE_COLUMN)), when(is_retained, col("x"))
    )
    return (
        prepare_trend_points(gold)
        .groupBy("name")
        .agg(
            count("*").alias("points_before"),
            fit_line(MOVE_COLUMN, "x").slope.alias("slope_before"),
            count_if(is_retained).alias("points_after"),
            fit_after.slope.alias("slope_after"),
        )
    )


def find_residual_outliers(gold: DataFrame, score_threshold: float = 3.0) -> DataFrame:
    """Return the points whose absolute `score` (residual / the symbol's RMS residual) exceeds `score_threshold`."""
    points = prepare_trend_points(gold)
    residual = col(MOVE_COLUMN) - _fitted_value("x")
    # Compute the RMS directly from the residuals. Deriving it from r2 would lose precision on a near-perfect fit.
    points_with_trends = LookupTable(
        _fit_eligible_trends(points).select("name", "slope", "intercept"), SYMBOL_KEY
    ).join(points)
    trends = points_with_trends.groupBy("name", "slope", "intercept").agg(
        sqrt(avg(residual * residual)).alias("spread")
    )
    score = residual / col("spread")
    return (
        LookupTable(trends.filter(col("spread") >= MIN_SPREAD), SYMBOL_KEY)
        .join(points)
        .select(
            "name",
            "timestamp",
            MOVE_COLUMN,
            _fitted_value("x").alias("fitted"),
            score.alias("score"),
        )
        .filter(F.abs("score") > score_threshold)
    )


def backtest_trends(gold: DataFrame, first_test_day: dt.date) -> DataFrame:
    """Return each symbol's test-set mean absolute error for a trend and a mean baseline fitted on earlier points."""
    points = prepare_trend_points(gold)
    is_training = col("timestamp") < utc_midnight(lit(first_test_day))
    trends = _fit_eligible_trends(
        points.filter(is_training), avg(MOVE_COLUMN).alias("average")
    )

    def mean_absolute_error(prediction: Column) -> Column:
        error = avg(F.abs(col(MOVE_COLUMN) - prediction))
        return when(error < MIN_ERROR, 0.0).otherwise(error)

    return (
        LookupTable(trends, SYMBOL_KEY)
        .join(points.filter(~is_training))
        .groupBy("name", col("points").alias("train_points"))
        .agg(
            count("*").alias("test_points"),
            mean_absolute_error(_fitted_value("x")).alias("trend_error"),
            mean_absolute_error(col("average")).alias("average_error"),
        )
    )


def aggregate_eligible_symbols(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the `points` count and aggregates for each symbol with at least `MIN_TIMESTAMPS` distinct timestamps.

    An exact distinct count would shuffle every point. Instead, timestamps are hashed into a 64-bit mask whose bit
    count is a lower bound. Only the few symbols for which that bound is inconclusive are counted exactly.
    """
    is_confirmed = bit_count(bit_or(bit_mask(F.hash("timestamp")))) >= MIN_TIMESTAMPS
    symbols = points.groupBy("name").agg(
        count("*").alias("points"), *aggregates, is_confirmed.alias("proven")
    )
    symbols, metrics = materialize_with_metrics(
        symbols.filter(col("points") >= MIN_TIMESTAMPS),
        in_doubt=count_if(~col("proven")),
    )
    if metrics["in_doubt"]:
        unconfirmed = LookupTable(
            symbols.filter(~col("proven")).select("name"), SYMBOL_KEY
        )
        exact_counts = (
            unconfirmed.join(points.select("name", "timestamp"))
            .distinct()
            .groupBy("name")
            .count()
        )
        symbols = symbols.join(
            exact_counts.filter(col("count") < MIN_TIMESTAMPS), "name", "left_anti"
        )
    return symbols.drop("proven")


def _fit_eligible_trends(points: DataFrame, *extra_aggregates: Column) -> DataFrame:
    fit = fit_line(MOVE_COLUMN, "x")
    return aggregate_eligible_symbols(
        points,
        fit.slope.alias("slope"),
        fit.intercept.alias("intercept"),
        *extra_aggregates
    )


def _fitted_value(x: Column | str) -> Column:
    return col("intercept") + col("slope") * to_column(x)

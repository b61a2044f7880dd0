"""Trend fitting and outlier detection for each symbol's daily moves."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import robust, trends
from barlake.operators.rolling import compute_rolling_trends
from barlake.plans import shared_sql as sql
from barlake.sources.catalog import load

FIRST_TEST_DAY = dt.date(2022, 10, 1)

SLOPE = "CASE WHEN min(x) < max(x) THEN if(min(y) = max(y), 0, regr_slope(y, x)) END"


def watchlist_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for watchlist symbols: daily moves and their least-squares trend lines."""
    return trends.build_trend_chart_data(
        load(spark, data_dir, "gold_days"), load(spark, data_dir, "watchlist")
    )


WATCHLIST_TREND_LINES_SQL = f"""
SELECT name, timestamp, delta_total_percents, fitted
FROM {sql.add_fitted_values(sql.GOLD_DAYS)} SEMI JOIN watchlist USING (name)
"""


def symbol_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares trend to each symbol's moves over time."""
    return trends.fit_trends(load(spark, data_dir, "gold_days"))


SYMBOL_TREND_SQL = f"""
SELECT name, count(*) AS points, {SLOPE} AS slope, avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(x) < max(x) THEN if(min(y) = max(y), 1, regr_r2(y, x)) END AS r2
FROM {sql.USABLE_MOVES}
GROUP BY name
"""


def trend_shift_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each symbol's trend slope before and after excluding absolute moves above 2 percent."""
    return trends.compute_trend_shifts(load(spark, data_dir, "gold_days"))


TREND_SHIFT_AFTER_DELETE_SQL = f"""
WITH points AS {sql.USABLE_MOVES}
SELECT name, points_before, slope_before, coalesce(points_after, 0) AS points_after, slope_after
FROM (SELECT name, count(*) AS points_before, {SLOPE} AS slope_before FROM points GROUP BY name)
LEFT JOIN (SELECT name, count(*) AS points_after, {SLOPE} AS slope_after FROM points WHERE abs(y) <= 2 GROUP BY name)
USING (name)
"""


def trend_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows more than three residual standard deviations from their symbol's trend line.

    These outliers are candidates for correction.
    """
    return trends.find_residual_outliers(load(spark, data_dir, "gold_days"))


TREND_RESIDUAL_OUTLIERS_SQL = f"""
WITH lines AS (
    SELECT *, regr_intercept(y, x) OVER symbol + regr_slope(y, x) OVER symbol * x AS fitted
    FROM {sql.USABLE_MOVES}
    WINDOW symbol AS (PARTITION BY name)
    QUALIFY count(DISTINCT timestamp) OVER symbol >= 30
)
SELECT name, timestamp, y AS delta_total_percents, fitted, (y - fitted) / spread AS score
FROM (SELECT *, sqrt(avg((y - fitted) ** 2) OVER (PARTITION BY name)) AS spread FROM lines)
WHERE spread >= 0.000001 AND abs(y - fitted) > 3 * spread
"""


def trend_holdout_backtest(
    spark: SparkSession, data_dir: str, first_test_day: dt.date = FIRST_TEST_DAY
) -> DataFrame:
    """Compare each symbol's trend line with a mean baseline by mean absolute error on the holdout period."""
    return trends.backtest_trends(load(spark, data_dir, "gold_days"), first_test_day)


TREND_HOLDOUT_BACKTEST_SQL = f"""
WITH points AS {sql.USABLE_MOVES},
lines AS (
    SELECT name, count(*) AS train_points, avg(y) AS mean, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points WHERE timestamp < DATE '{FIRST_TEST_DAY}' GROUP BY name HAVING count(DISTINCT timestamp) >= 30
),
errors AS (
    SELECT name, train_points, count(*) AS test_points,
           avg(abs(y - intercept - slope * x)) AS by_trend, avg(abs(y - mean)) AS by_mean
    FROM points JOIN lines USING (name) WHERE timestamp >= DATE '{FIRST_TEST_DAY}' GROUP BY name, train_points
)
SELECT name, train_points, test_points,
       if(by_trend < 1e-9, 0, by_trend) AS trend_error, if(by_mean < 1e-9, 0, by_mean) AS average_error
FROM errors
"""


def rolling_move_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 20-day mean, volatility and slope of each symbol's daily move."""
    return compute_rolling_trends(load(spark, data_dir, "gold_days"))


ROLLING_MOVE_TREND_SQL = f"""
SELECT name, day, move, avg(move) OVER recent AS mean_move,
       if(min(move) OVER recent = max(move) OVER recent, 0, stddev_samp(move) OVER recent) AS volatility,
       if(volatility = 0, 0, regr_slope(move, day - DATE '2022-01-01') OVER recent) AS slope
FROM {sql.DAILY_MOVES}
WINDOW recent AS (PARTITION BY name ORDER BY day ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20
"""


def sigma_clipped_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol outlier limits by iterative sigma clipping at three standard deviations."""
    return robust.compute_sigma_clipped_limits(load(spark, data_dir, "gold_days"))


def robust_symbol_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line per symbol that is robust to outliers, without dropping any rows."""
    return robust.fit_robust_trends(load(spark, data_dir, "gold_days"))

"""Machine learning queries: clustering, forecasting, imputation and factor extraction."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.models.big_moves import forecast_big_moves
from barlake.models.clusters import cluster_symbols
from barlake.models.factors import extract_factors
from barlake.models.volumes import estimate_volumes
from barlake.sources.catalog import load

# Start dates of the holdout periods for gold and bronze, respectively.
FIRST_FORECAST_DAY = dt.date(2022, 10, 1)
FIRST_HELD_OUT_BAR = dt.date(2025, 2, 1)


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by typical move magnitude and volume."""
    return cluster_symbols(load(spark, data_dir, "gold_days"))


def big_move_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Predict the probability of an absolute move above 2 percent on each holdout day, using only earlier days."""
    return forecast_big_moves(load(spark, data_dir, "gold_days"), first_day)


def volume_gap_model(
    spark: SparkSession, data_dir: str, first_test_day: dt.date = FIRST_HELD_OUT_BAR
) -> DataFrame:
    """Impute missing volumes in bronze bars and predict holdout volumes for evaluation."""
    return estimate_volumes(load(spark, data_dir, "bronze_bars"), first_test_day)


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three common factors that explain the most variance in the symbols' daily moves."""
    return extract_factors(load(spark, data_dir, "gold_days"))

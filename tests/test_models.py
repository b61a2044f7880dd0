"""Model tests: accuracy on held-out rows or against brute-force references, and data leakage checks."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from barlake.functions.dates import utc_day
from barlake.models.big_moves import forecast_big_moves
from barlake.models.clusters import FEATURE_COLUMNS, cluster_symbols
from barlake.models.factors import ConvergenceError, extract_factors
from barlake.models.volumes import estimate_volumes
from barlake.plans import models
from barlake.plans.models import FIRST_FORECAST_DAY, FIRST_HELD_OUT_BAR
from barlake.plans.shared_sql import DAILY_MOVES
from barlake.schemas import BRONZE_SCHEMA, MOVE_COLUMN
from barlake.sources.catalog import load
from tests.helpers import (
    NAN,
    assert_same_rows,
    day,
    make_df,
    make_gold_df,
    load_move_matrix,
    collect_rows,
    run_sql,
)

KEYED_BARS = "(FROM bronze_bars WHERE name IS NOT NULL AND date IS NOT NULL)"
HAS_VOLUME = "isfinite(volume) AND volume > 0"


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.sum((points[:, None] - centroids) ** 2, axis=2)


def test_cluster_features_are_exact_medians(spark, any_dir):
    medians_sql = """
        SELECT name, median(abs(delta_total_percents)), median(volume_sum) FROM gold_days
        WHERE name IS NOT NULL AND isfinite(delta_total_percents) AND isfinite(volume_sum) AND volume_sum > 0
        GROUP BY name HAVING count(*) >= 60"""
    assert_same_rows(
        models.symbol_risk_clusters(spark, any_dir).drop("cluster"),
        run_sql(medians_sql, any_dir),
    )


def test_clustering_cost_is_close_to_best_of_random_restarts(spark, data_dir):
    clusters_pdf = models.symbol_risk_clusters(spark, data_dir).toPandas()
    log_features = np.log1p(clusters_pdf[list(FEATURE_COLUMNS)].to_numpy())
    labels = clusters_pdf["cluster"].to_numpy()
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(300):
        distances = np.sum(
            (points[:, None] - rng.choice(points, 4, replace=False)) ** 2, axis=2
        )
        for _ in range(20):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    distances = squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 1.2 * min(costs)
    assert pd.Series(log_features[:, 0]).groupby(labels).mean().is_monotonic_increasing


@pytest.mark.parametrize("sizes", [[1.0], [1.0, 1.0], [1.0, 5.0]])
def test_clustering_with_fewer_distinct_points_than_clusters(spark, sizes):
    clusters_df = cluster_symbols(
        make_gold_df(spark, {str(i): [size] * 60 for i, size in enumerate(sizes)})
    )
    assert_same_rows(
        clusters_df.select("typical_move", "cluster"),
        [(size, sizes.index(size)) for size in sizes],
    )


def test_forecasts_cover_held_out_days_with_enough_history(spark, any_dir):
    forecasts = models.big_move_forecast(spark, any_dir).toArrow()
    expected_sql = f"""
        SELECT name, day, abs(move) > 2 FROM {DAILY_MOVES}
        QUALIFY row_number() OVER (PARTITION BY name ORDER BY day) > 20 AND day >= '{FIRST_FORECAST_DAY}'"""
    assert_same_rows(forecasts.drop("probability"), run_sql(expected_sql, any_dir))
    assert all(
        0 <= probability <= 1 for probability in forecasts["probability"].to_pylist()
    )


def test_forecasts_beat_base_rate_without_lookahead_bias(spark, data_dir):
    gold_df = load(spark, data_dir, "gold_days")
    cutoff_date = dt.date(2022, 11, 1)
    forecasts_df = forecast_big_moves(gold_df, FIRST_FORECAST_DAY)
    base_rate_sql = f"SELECT avg((abs(move) > 2)::INT) FROM {DAILY_MOVES} WHERE day < '{FIRST_FORECAST_DAY}'"
    [(base_rate,)], forecasts_pdf = (
        collect_rows(run_sql(base_rate_sql, data_dir)),
        forecasts_df.toPandas(),
    )
    assert np.mean(
        (forecasts_pdf.big_move - forecasts_pdf.probability) ** 2
    ) <= 0.9 * np.mean((forecasts_pdf.big_move - base_rate) ** 2)

    perturbed_df = gold_df.withColumn(
        MOVE_COLUMN,
        col(MOVE_COLUMN) * when(utc_day("timestamp") >= cutoff_date, 7).otherwise(1),
    )
    compared_dfs = (forecasts_df, forecast_big_moves(perturbed_df, FIRST_FORECAST_DAY))
    assert_same_rows(
        *(df.filter(col("day") <= cutoff_date).drop("big_move") for df in compared_dfs),
        tolerance=1e-6,
    )


@pytest.mark.parametrize(("move", "first_day"), [(0.5, 25), (9.0, 25), (9.0, 0)])
def test_forecasts_with_single_class_or_empty_training_set(spark, move, first_day):
    forecasts_df = forecast_big_moves(
        make_gold_df(spark, {"A": [move] * 30}), day(first_day)
    )
    assert set(collect_rows(forecasts_df.select("probability"))) == {(float(move > 2),)}


def test_missing_and_held_out_volumes_get_positive_finite_estimates(spark, any_dir):
    estimates = models.volume_gap_model(spark, any_dir).toArrow()
    expected_sql = f"""
        SELECT name, date, if({HAS_VOLUME}, 'test', 'gap'), volume FROM {KEYED_BARS}
        WHERE volume IS NULL OR isnan(volume) OR {HAS_VOLUME} AND date >= '{FIRST_HELD_OUT_BAR}'"""
    assert_same_rows(estimates.drop("estimate"), run_sql(expected_sql, any_dir))
    assert all(0 < estimate < np.inf for estimate in estimates["estimate"].to_pylist())


def test_volume_estimates_beat_symbol_mean_without_target_leakage(spark, data_dir):
    bars_df = load(spark, data_dir, "bronze_bars")
    estimates_df = estimate_volumes(bars_df, FIRST_HELD_OUT_BAR)
    baseline_sql = f"""
        WITH bars AS (SELECT name, ln(volume::DOUBLE) AS y, date < '{FIRST_HELD_OUT_BAR}' AS known
                      FROM {KEYED_BARS} WHERE {HAS_VOLUME})
        SELECT avg(abs(y - coalesce(own, overall))) FROM (
            SELECT *, avg(y) FILTER (known) OVER (PARTITION BY name) AS own, avg(y) FILTER (known) OVER () AS overall
            FROM bars
        ) WHERE NOT known"""
    [(baseline_error,)] = collect_rows(run_sql(baseline_sql, data_dir))
    assert (
        estimates_df.filter("role = 'test'")
        .selectExpr("avg(abs(ln(estimate / volume)))")
        .first()[0]
        <= 0.92 * baseline_error
    )

    perturbed_df = bars_df.withColumn(
        "volume",
        col("volume") * when(col("date") >= FIRST_HELD_OUT_BAR, 64).otherwise(1),
    )
    assert_same_rows(
        estimates_df.drop("volume"),
        estimate_volumes(perturbed_df, FIRST_HELD_OUT_BAR).drop("volume"),
    )


def test_unseen_symbol_without_prices_falls_back_to_global_volume_baseline(spark):
    training_bars = [
        (day(0), 1.0, 1.0, 1.0, 1.0, volume, name)
        for name, volume in (("A", 10.0), ("B", 1000.0))
    ]
    unseen_bar = (day(1), None, NAN, 0.0, -1.0, None, "new")
    assert_same_rows(
        estimate_volumes(
            make_df(spark, [*training_bars, unseen_bar], BRONZE_SCHEMA), day(1)
        ).select("estimate"),
        [(100.0,)],
    )


def assert_valid_factors(factors_df, moves: pd.DataFrame) -> None:
    moves = moves.loc[:, (moves.count() >= 60) & (moves.nunique() > 1)].dropna(
        how="all"
    )
    matrix = ((moves - moves.mean()) / moves.std()).fillna(0.0).to_numpy()
    factors_by_day = factors_df.toPandas().pivot(index="day", columns="factor")
    scores = factors_by_day["score"].to_numpy()
    total_sum_squares = np.sum(matrix**2)
    assert list(factors_by_day.index) == list(moves.index)
    assert np.allclose(scores.T @ scores, np.eye(3))
    assert np.allclose(
        factors_by_day["variance_share"],
        np.sum((matrix.T @ scores) ** 2, axis=0) / total_sum_squares,
    )
    assert np.allclose(
        factors_by_day["variance_share"],
        np.linalg.svd(matrix).S[:3] ** 2 / total_sum_squares,
        rtol=1e-3,
    )


def test_factors_match_full_svd(spark, any_dir):
    assert_valid_factors(
        models.market_factors(spark, any_dir), load_move_matrix(any_dir)
    )


def test_factors_with_more_symbols_than_days(spark, large_dir):
    assert_valid_factors(
        models.market_factors(spark, large_dir), load_move_matrix(large_dir)
    )


def test_factor_extraction_raises_when_not_converged(spark, data_dir):
    with pytest.raises(ConvergenceError):
        extract_factors(load(spark, data_dir, "gold_days"), max_passes=1)

"""Compare sigma clipping and Huber regression with brute-force references, in both in-task and distributed modes."""

import statistics

import numpy as np
import pytest

from barlake.operators.iterate import MAX_ROWS_IN_TASK
from barlake.operators.robust import compute_sigma_clipped_limits, fit_robust_trends
from barlake.operators.trends import aggregate_eligible_symbols, prepare_trend_points
from barlake.plans.shared_sql import USABLE_MOVES
from barlake.plans.trends import robust_symbol_trend, sigma_clipped_limits
from barlake.schemas import GOLD_SCHEMA
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    make_df,
    make_gold_df,
    collect_rows,
    run_sql,
)

BOTH_EXECUTION_MODES = pytest.mark.parametrize(
    "max_rows", [MAX_ROWS_IN_TASK, 50], ids=["in tasks", "spread out"]
)


def generate_edge_case_series() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "calm": rng.normal(size=40),
        "heavy tails": rng.standard_cauchy(200),
        "always far off": 300 * rng.normal(size=101),
        "two levels": np.tile([-50.0, 50.0], 30),
        "flat": np.full(60, 0.1),
        "flat but one": np.append(np.full(60, 1.7), -900.0),
        "straight": np.arange(70) * 3.0 - 900,
        "far from zero": 1e6 + rng.normal(size=80),
        "too short": rng.normal(size=29),
    }


def reference_sigma_clip(name: str, values: list[float]) -> tuple:
    retained, iterations = list(values), 0
    while True:
        mean, threshold = statistics.mean(retained), 3 * statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            return (
                name,
                len(values),
                len(retained),
                iterations,
                mean - threshold,
                mean + threshold,
            )
        retained, iterations = inliers, iterations + 1


def huber_loss(residuals: np.ndarray) -> float:
    return np.where(
        np.abs(residuals) <= 2, residuals**2 / 2, 2 * np.abs(residuals) - 2
    ).sum()


def minimize_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Find the minimum loss by nested bisection on slope and intercept. Convexity makes the derivatives monotonic."""

    def find_root(decreasing_fn, low: float, high: float) -> float:
        for _ in range(45):
            mid = (low + high) / 2
            low, high = (mid, high) if decreasing_fn(mid) > 0 else (low, mid)
        return low

    def compute_optimal_residuals(slope: float) -> np.ndarray:
        detrended = y - slope * x_centered
        return detrended - find_root(
            lambda intercept: (detrended - intercept).clip(-2, 2).sum(),
            detrended.min(),
            detrended.max(),
        )

    x_centered = x - x.mean()
    return huber_loss(
        compute_optimal_residuals(
            find_root(
                lambda slope: compute_optimal_residuals(slope).clip(-2, 2) @ x_centered,
                -50,
                50,
            )
        )
    )


def assert_optimal_fits(
    fits_df, points: dict[str, tuple[np.ndarray, np.ndarray]]
) -> None:
    fits = collect_rows(fits_df)
    assert sorted(fit[0] for fit in fits) == sorted(
        name for name, (x, _) in points.items() if len(set(x)) >= 30
    )
    for name, count, slope, intercept, loss in fits:
        x, y = points[name]
        min_loss = pytest.approx(minimize_huber_loss(x, y), rel=1e-8, abs=1e-6)
        assert (count, loss, huber_loss(y - intercept - slope * x)) == (
            len(x),
            min_loss,
            min_loss,
        ), name


@BOTH_EXECUTION_MODES
def test_sigma_clipping_matches_reference_on_edge_case_series(spark, max_rows):
    series = generate_edge_case_series()
    expected = [
        reference_sigma_clip(name, values.tolist())
        for name, values in series.items()
        if len(values) >= 30
    ]
    assert_same_rows(
        compute_sigma_clipped_limits(
            make_gold_df(spark, series), max_rows_in_task=max_rows
        ),
        expected,
    )


def test_sigma_clipping_matches_reference_on_gold_tables(spark, any_dir):
    moves_sql = """
        SELECT name, list(delta_total_percents) FROM gold_days
        WHERE name IS NOT NULL AND isfinite(delta_total_percents) GROUP BY name HAVING count(*) >= 30"""
    expected = [
        reference_sigma_clip(*row) for row in collect_rows(run_sql(moves_sql, any_dir))
    ]
    assert_same_rows(sigma_clipped_limits(spark, any_dir), expected)


@BOTH_EXECUTION_MODES
def test_huber_regression_is_optimal_on_edge_case_series(spark, max_rows):
    series = generate_edge_case_series()
    points = {
        name: (2.0 + np.arange(len(values)), values) for name, values in series.items()
    }
    assert_optimal_fits(
        fit_robust_trends(make_gold_df(spark, series), max_rows_in_task=max_rows),
        points,
    )


def test_huber_regression_is_optimal_on_gold_tables(spark, any_dir):
    symbol_points = collect_rows(
        run_sql(f"SELECT name, list([x, y]) FROM {USABLE_MOVES} GROUP BY name", any_dir)
    )
    assert_optimal_fits(
        robust_symbol_trend(spark, any_dir),
        {name: tuple(np.array(pairs).T) for name, pairs in symbol_points},
    )


def test_eligibility_requires_thirty_distinct_timestamps(spark):
    rows = [
        (f"{num_days} days", make_timestamp(i), 1.0, 1.0, 1.0)
        for num_days in (1, 29, 30, 200)
        for i in range(num_days)
    ] * 40
    eligible_df = aggregate_eligible_symbols(
        prepare_trend_points(make_df(spark, rows, GOLD_SCHEMA))
    )
    assert_same_rows(eligible_df, [("30 days", 1200), ("200 days", 8000)])

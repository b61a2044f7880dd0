"""Check the error bounds of approximate queries against exact results."""

import numpy as np
import pytest

from barlake.operators.market import estimate_move_quantiles
from barlake.operators.quality import (
    estimate_active_symbols,
    estimate_heavy_hitter_symbols,
)
from barlake.plans.bars import active_symbols_approx, heavy_symbols_approx
from barlake.plans.market import move_quantiles_approx
from barlake.plans.shared_sql import GOLD_DAYS
from barlake.schemas import MOVE_COLUMN
from tests.helpers import collect_rows, run_sql


def test_quantile_rank_error_is_within_one_thousandth(spark, any_dir):
    exact_sql = f"""
        SELECT date_trunc('month', timestamp)::DATE AS month, list(delta_total_percents) FROM {GOLD_DAYS}
        WHERE timestamp IS NOT NULL AND isfinite(delta_total_percents) GROUP BY ROLLUP (month)"""
    moves_by_month = {
        month: np.array(moves)
        for month, moves in collect_rows(run_sql(exact_sql, any_dir))
    }
    estimates = collect_rows(move_quantiles_approx(spark, any_dir))
    assert (
        len({row[:2] for row in estimates}) == len(estimates) == 7 * len(moves_by_month)
    )
    for month, percentile, count, estimate in estimates:
        moves, quantile = moves_by_month[month], percentile / 100
        assert count == len(moves) and estimate in moves
        assert np.sum(moves < estimate) <= (quantile + 0.001) * count + 1
        assert np.sum(moves <= estimate) >= (quantile - 0.001) * count - 1


def test_quantiles_of_sorted_input_with_more_partitions_than_buckets(spark):
    num_rows = 1_000_000
    gold_df = spark.range(num_rows, numPartitions=300).selectExpr(
        f"double(id) AS {MOVE_COLUMN}", "now() AS timestamp"
    )
    for _, percentile, move_count, estimate in collect_rows(
        estimate_move_quantiles(gold_df)
    ):
        assert (move_count, estimate) == (
            num_rows,
            pytest.approx(num_rows * percentile / 100, abs=num_rows / 1000),
        )


def test_active_symbol_counts_are_within_five_percent(spark, any_dir):
    periods_sql = """
        SELECT unnest(['day', 'month', 'all']) AS level,
               unnest([date, date_trunc('month', date)::DATE, NULL]) AS start, name
        FROM bronze_bars WHERE date IS NOT NULL AND name IS NOT NULL"""
    exact_counts = run_sql(
        f"SELECT level, start, count(*), count(DISTINCT name) FROM ({periods_sql}) GROUP BY ALL",
        any_dir,
    )
    assert {
        row[:2]: row[2:] for row in collect_rows(active_symbols_approx(spark, any_dir))
    } == {
        (level, start): (bar_count, pytest.approx(symbol_count, rel=0.05))
        for level, start, bar_count, symbol_count in collect_rows(exact_counts)
    }


def test_heavy_hitters_include_all_frequent_symbols_and_no_infrequent_ones(
    spark, any_dir
):
    exact_sql = """
        SELECT delivery, name, count(*), sum(count(*)) OVER (PARTITION BY delivery)::BIGINT
        FROM bronze_bars WHERE name IS NOT NULL GROUP BY delivery, name"""
    exact_counts = {
        row[:2]: row[2:] for row in collect_rows(run_sql(exact_sql, any_dir))
    }
    heavy_hitters = {
        row[:2]: row[2:] for row in collect_rows(heavy_symbols_approx(spark, any_dir))
    }
    assert {
        key
        for key, (bar_count, total) in exact_counts.items()
        if bar_count >= 0.02 * total
    } <= set(heavy_hitters)
    for key, estimate in heavy_hitters.items():
        bar_count, total = exact_counts[key]
        assert bar_count >= 0.015 * total and estimate == (
            pytest.approx(bar_count, abs=0.005 * total),
            total,
        )


def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 1000 < 20 THEN 'heavy' WHEN id % 1000 < 34 THEN 'light' ELSE string(id) END AS name"
    bars_df = spark.range(500_000).selectExpr(
        name_expr, "DATE '2022-01-03' AS date", "1 AS delivery"
    )
    assert collect_rows(estimate_heavy_hitter_symbols(bars_df)) == [
        (1, "heavy", pytest.approx(10_000, abs=500), 500_000)
    ]
    assert (
        collect_rows(estimate_active_symbols(bars_df).select("symbols"))
        == [(pytest.approx(483_002, rel=0.05),)] * 3
    )

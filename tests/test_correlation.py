"""Test correlated pair search and connected components against brute-force results."""

import itertools
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import GroupedData

from barlake.operators.components import group_linked_symbols
from barlake.operators.correlation import (
    find_correlated_pairs,
    approx_correlated_pairs,
    find_overlapping_tiles,
)
from barlake.operators.outlines import Outlines, quantize_moves, find_candidate_pairs
from barlake.operators.series import build_move_series
from barlake.plans.market import correlated_pairs_approx
from tests.helpers import (
    NAN,
    NO_AQE_CONF,
    assert_same_rows,
    make_df,
    make_gold_df,
    load_move_matrix,
    collect_rows,
    settings,
    collect_plan_metrics,
)


def reference_correlated_pairs(moves: pd.DataFrame, threshold: float) -> list[tuple]:
    correlations = moves.corr(min_periods=60).stack()
    not_null = moves.notna()
    return [
        (name_a, name_b, int(overlap.sum()), float(correlation))
        for (name_a, name_b), correlation in correlations[
            correlations >= threshold
        ].items()
        if name_a < name_b
        and moves.loc[overlap := not_null[name_a] & not_null[name_b], [name_a, name_b]]
        .nunique()
        .min()
        > 1
    ]


def generate_correlated_series(
    twins: int, num_days: int = 150
) -> dict[str, np.ndarray]:
    """Generate `twins` correlated pairs sharing a common factor, with scaling, outliers and gaps that hinder detection."""
    rng = np.random.default_rng(0)
    day_index = np.arange(num_days)
    common_factor = rng.normal(size=num_days)
    series = {}
    for pair_id in range(twins):
        base = 0.5 * common_factor + rng.normal(size=num_days)
        moves_a = base + 0.3 * rng.normal(size=num_days)
        moves_b = 5 + 3 * (base + 0.3 * rng.normal(size=num_days))
        if pair_id % 5 == 1:
            moves_b[: num_days - 62], moves_a[0] = NAN, -900.0
        elif pair_id % 5 == 2:
            moves_b[day_index % 2 == 1] = NAN
        elif pair_id % 5 == 3:
            moves_a[rng.random(num_days) < 0.1], moves_b[rng.random(num_days) < 0.1] = (
                NAN,
                NAN,
            )
        series |= {f"{pair_id} one": moves_a, f"{pair_id} other": moves_b}
    return series


def test_exact_search_matches_reference_across_blocks(spark):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=150)
    all_nan = np.full(150, NAN)
    series = generate_correlated_series(twins=15) | {
        "Ａ": noise,
        "\U0001f4c8": np.r_[noise[:60], all_nan[60:]],
        "59 shared days": np.r_[all_nan[:1], noise[1:]],
        "flat where shared": np.r_[np.full(70, 0.1), rng.normal(size=80)],
        "also flat there": np.r_[np.full(70, 0.3), all_nan[70:]],
        "huge elsewhere": np.r_[noise[:149], 1e12],
        "opposite": -noise,
    }
    expected = reference_correlated_pairs(pd.DataFrame(series), 0.85)
    assert_same_rows(
        find_correlated_pairs(make_gold_df(spark, series), 0.85, block_symbols=8),
        expected,
    )


def test_exact_search_does_not_shuffle_series_per_tile(spark):
    series = generate_correlated_series(twins=20)
    with settings(spark, NO_AQE_CONF):
        pairs_df = find_correlated_pairs(
            make_gold_df(spark, series), 0.85, block_symbols=2
        )
        assert collect_plan_metrics(pairs_df)["shuffled"] <= len(series)
    assert_same_rows(pairs_df, reference_correlated_pairs(pd.DataFrame(series), 0.85))


def test_approx_search_has_high_recall_and_no_false_positives(spark):
    series = generate_correlated_series(twins=250)
    expected = {
        row[:2]: row for row in reference_correlated_pairs(pd.DataFrame(series), 0.9)
    }
    actual = collect_rows(
        approx_correlated_pairs(make_gold_df(spark, series), 0.9, bucket_symbols=8)
    )
    assert_same_rows(actual, [expected[pair] for pair in {row[:2] for row in actual}])
    assert len(actual) >= 0.97 * len(expected) > 200


def test_approx_search_does_not_shuffle_full_series_to_every_bucket(spark):
    gold_df = make_gold_df(spark, generate_correlated_series(twins=100))
    with patch.object(
        GroupedData, "applyInArrow", autospec=True, side_effect=GroupedData.applyInArrow
    ) as apply_spy:
        approx_correlated_pairs(gold_df, 0.9, bucket_symbols=1)
    max_shuffle_bytes = max(
        call.args[0]._df.toArrow().nbytes for call in apply_spy.call_args_list
    )
    assert max_shuffle_bytes < 4 * build_move_series(gold_df).toArrow().nbytes


def test_candidate_search_keeps_pairs_at_threshold_and_prunes_unrelated_pairs():
    moves = np.array(list(generate_correlated_series(twins=10).values()))
    moves[0, 1], moves[3, 149] = 1e12, 1e40
    moves[8], moves[9], moves[10] = moves[8] * 1e-40, moves[9] + 1e9, moves[10] > 1
    for outlines in (
        Outlines.of_moves(moves),
        Outlines.of_codes(pa.table(quantize_moves(moves))),
    ):
        for i, j in itertools.combinations(range(len(moves)), 2):
            overlap = moves[[i, j]][:, ~np.isnan(moves[i] + moves[j])]
            correlation = float(np.corrcoef(overlap)[0, 1])
            overlap_days = overlap.shape[1]
            assert (
                len(
                    find_candidate_pairs(
                        outlines.take([i]),
                        outlines.take([j]),
                        correlation,
                        overlap_days,
                    )[0]
                )
                == 1
            )
        assert list(
            zip(*find_candidate_pairs(outlines.take(slice(14, 20)), None, 0.9, 60))
        ) == [(0, 1), (2, 3), (4, 5)]


def test_approx_query_matches_reference(spark, any_dir):
    expected = reference_correlated_pairs(load_move_matrix(any_dir), 0.9)
    assert expected
    assert_same_rows(correlated_pairs_approx(spark, any_dir), expected)


def test_approx_query_has_high_recall_on_large_dataset(spark, large_dir):
    expected = {
        row[:2]: row
        for row in reference_correlated_pairs(load_move_matrix(large_dir), 0.9)
    }
    actual = collect_rows(correlated_pairs_approx(spark, large_dir))
    assert_same_rows(actual, [expected[pair] for pair in {row[:2] for row in actual}])
    assert len(actual) >= 0.97 * len(expected) > 100


def test_prunes_tiles_with_insufficient_date_overlap_without_losing_pairs(spark):
    rng, series = np.random.default_rng(2), {}
    common_factor = rng.normal(size=500)
    for i in range(40):
        moves, start = np.full(500, NAN), 10 * i
        moves[start : start + 100] = common_factor[
            start : start + 100
        ] + 0.2 * rng.normal(size=100)
        series[f"S{i:02}"] = moves
    gold_df = make_gold_df(spark, series)
    tiles_df = (
        find_overlapping_tiles(build_move_series(gold_df), 60, 4)
        .select("block", "partner")
        .distinct()
    )
    assert_same_rows(
        tiles_df,
        [
            (block, partner)
            for block in range(10)
            for partner in range(10)
            if abs(block - partner) <= 1
        ],
    )
    assert_same_rows(
        find_correlated_pairs(gold_df, 0.85, block_symbols=4),
        reference_correlated_pairs(pd.DataFrame(series), 0.85),
    )


def test_connected_components_of_chain_star_and_clique_graphs(spark):
    graphs = {
        "chain": list(itertools.pairwise(range(300))),
        "hub": [(spoke, 400) for spoke in range(400)],
        "clique": list(itertools.combinations(range(6), 2)),
        "pair": [(0, 1)],
    }
    pairs, expected = [], []
    for topology, edges in graphs.items():
        pairs += [
            (f"{topology} {src:03}", f"{topology} {dst:03}") for src, dst in edges
        ]
        degrees = np.bincount(np.ravel(edges)).tolist()
        expected += [
            (f"{topology} {node:03}", degree, f"{topology} 000", len(degrees))
            for node, degree in enumerate(degrees)
        ]
    assert_same_rows(
        group_linked_symbols(make_df(spark, pairs, "name_a string, name_b string")),
        expected,
    )

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import hyperminhash, queries
from barlake.llm.components import find_connected_components
from barlake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_words,
    collect_sorted_rows,
    with_clashing_columns,
    split_words,
)


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        shingle_sets[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            intersection_size = len(left & right)
            if 5 * intersection_size >= 4 * (
                len(left) + len(right) - intersection_size
            ):
                min_label, max_label = sorted(
                    (component_ids[left_id], component_ids[right_id])
                )
                component_ids = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in component_ids.items()
                }
    return sorted(
        (
            (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
            for i in shingle_sets
        ),
        key=repr,
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.near_duplicate_documents(spark, data_dir)
    ) == brute_force_near_duplicates(rows, 2)


def test_skewed_groups_chains_and_near_misses_match_brute_force_with_small_blocks(
    spark, without_broadcasts
):
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    texts = [base_words] * 40 + [
        apply_random_edits(base_words, 1 + seed % 12, seed) for seed in range(150)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        apply_random_edits(generate_words(3, 150), 4 + seed % 3, seed)
        for seed in range(60)
    ]
    texts += [base_words[:60] + generate_words(seed, 60) for seed in range(100, 140)]
    random.Random(0).shuffle(texts)
    rows = [(doc_id - 50, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, rows), 2, block_documents=8)
    ) == brute_force_near_duplicates(rows, 2)


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(4, 120_000)
    rows = [
        (1, "a b c d"),
        (2, "A\tb\nC  d e"),
        (3, "a b c"),
        (4, None),
        (5, ""),
        (6, " \n"),
        (7, "É"),
        (8, "é"),
        (9, " ".join(long_doc_words)),
        (10, " ".join(apply_random_edits(long_doc_words, 20, 0))),
        (11, "x y"),
        (11, "x y"),
        (11, "é"),
        (None, "a b c d"),
    ]
    groups_df = group_near_duplicates(
        with_clashing_columns(documents(spark, rows)), shingle_words=1
    )
    expected = [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
        (6, 6),
        (7, 7),
        (8, 8),
        (9, 9),
        (10, 9),
        *[(11, 8)] * 3,
    ]
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sorted(
        [*expected, (None, None)], key=repr
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(5, 200))
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, None),
        (7, None),
        (None, text),
        (8, "too short"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(2,), (7,), (8,), (None,)]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_long_chain_of_random_ids_forms_one_component(spark):
    ids = random.Random(1).sample(range(1000), 300)
    edges_df = spark.createDataFrame(
        [*zip(ids, ids[1:]), (2000, 2001), (2002, 2002)], "id long, other long"
    )
    expected = {doc_id: min(ids) for doc_id in ids if doc_id != min(ids)} | {2001: 2000}
    assert dict(collect_sorted_rows(find_connected_components(edges_df))) == expected


@pytest.mark.parametrize("union", [10, 100, 2000])
def test_pairs_at_threshold_share_lsh_band_and_have_unbiased_jaccard_estimates(union):
    exclusive_count, texts = union // 10, []
    for pair_id in range(300):
        words = [f"p{pair_id}w{i}" for i in range(union)]
        texts += [" ".join(words[exclusive_count:]), " ".join(words[:-exclusive_count])]
    shingle_sets = hyperminhash.build_shingle_sets(pa.array(texts), 1)
    registers = hyperminhash.sketch(shingle_sets)
    sizes = shingle_sets.sizes
    estimates, occupied = hyperminhash.estimate_jaccard(
        registers[::2], registers[1::2], sizes[::2], sizes[1::2]
    )
    band_keys = hyperminhash.LshBanding(0.8).keys(registers)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert hyperminhash.may_reach_threshold(0.8, estimates, occupied).all()
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()
    assert not (band_keys[:-2] == band_keys[2:]).any()


def test_random_collision_rate_matches_expected():
    texts = [" ".join(f"t{doc_id}w{i}" for i in range(2000)) for doc_id in range(300)]
    registers = hyperminhash.sketch(hyperminhash.build_shingle_sets(pa.array(texts), 1))
    collision_counts = [
        np.count_nonzero((left == right) & (left != 0))
        for left, right in combinations(registers, 2)
    ]
    assert np.mean(collision_counts) == pytest.approx(
        hyperminhash.expected_collisions(2000, 2000), rel=0.1
    )

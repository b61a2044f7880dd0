import hashlib
import random

import numpy as np
import pytest

from barlake.llm import queries
from barlake.llm.arrays import mix64
from barlake.llm.recompression import compute_window_anchors
from barlake.llm.repeats import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    generate_words,
    collect_sorted_rows,
    with_clashing_columns,
    split_words,
)


def brute_force_remove_repeats(rows, window):
    def sliding_windows(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_id_by_passage, result = {}, []
    for doc_id, text in rows:
        for passage in sliding_windows(split_words(text)) if doc_id is not None else ():
            min_doc_id_by_passage[passage] = min(
                doc_id, min_doc_id_by_passage.get(passage, doc_id)
            )
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, passage in enumerate(sliding_windows(words)):
            if doc_id is not None and min_doc_id_by_passage[passage] < doc_id:
                removed_positions.update(range(i, i + window))
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), cleaned_text))
    return sorted(result, key=repr)


def run_remove_repeats(docs_df, window):
    return collect_sorted_rows(
        remove_repeated_passages(docs_df, window),
        "doc_id",
        "n_words",
        "n_removed",
        "text",
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in brute_force_remove_repeats(rows, 50)
    ]
    assert (
        collect_sorted_rows(queries.repeated_passage_removal(spark, data_dir))
        == expected
    )


@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
@pytest.mark.parametrize("window", [1, 2, 7, 50])
def test_anchor_depends_only_on_its_window(alphabet, window):
    rng = np.random.default_rng(alphabet)
    word_hashes = mix64(
        np.repeat(
            rng.integers(1, alphabet + 1, 250), rng.choice([1, 1, 1, 2, 9], 250)
        ).astype(np.uint64)
    )
    expected = [
        compute_window_anchors(word_hashes[i : i + window], window)[0]
        for i in range(len(word_hashes) - window + 1)
    ]
    assert compute_window_anchors(word_hashes, window).tolist() == expected


def test_anchors_are_sparse_for_zipf_distributed_words():
    anchors = compute_window_anchors(
        mix64(np.random.default_rng(0).zipf(1.2, 100_000).astype(np.uint64)), 50
    )
    assert np.count_nonzero(np.diff(anchors)) < len(anchors) / 10


@pytest.mark.parametrize("window", [3, 50])
def test_frequent_passages_and_periodic_texts_match_brute_force(
    spark, without_broadcasts, window
):
    passage = generate_words(0, 80)
    texts = [
        generate_words(seed, seed % 30)
        + passage[seed % 35 :]
        + generate_words(-seed - 500, seed % 7)
        for seed in range(1, 400)
    ]
    texts += [["la"] * length for length in (49, 50, 51, 3000)] + [
        ["tick", "tock"] * length for length in (25, 26, 90)
    ]
    texts += [
        apply_random_edits(generate_words(1000, 300), seed, seed) for seed in range(8)
    ]
    random.Random(0).shuffle(texts)
    rows = [(doc_id - 20, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert run_remove_repeats(
        documents(spark, rows), window
    ) == brute_force_remove_repeats(rows, window)


def test_handles_edge_case_rows(spark):
    long_doc_words = generate_words(1, 150_000, vocabulary=10**9)
    rows = [
        (0, "a b c d"),
        (1, None),
        (2, ""),
        (3, "x a\tb\n\nc y A b c a b c"),
        (4, "p q r p q r"),
        (4, "p q r p q r"),
        (4, "z z z z z z b c d"),
        (5, " ".join(long_doc_words)),
        (6, " ".join(["start", *long_doc_words[60_000:], "end"])),
        (None, "a b c k l m"),
        (7, "k l m"),
    ]
    assert run_remove_repeats(
        with_clashing_columns(documents(spark, rows)), 3
    ) == brute_force_remove_repeats(rows, 3)


def test_removed_ranges_are_merged(spark):
    docs_df = documents(spark, [(1, "a b c d"), (2, "x a b c d y b c")])
    assert collect_sorted_rows(
        remove_repeated_passages(docs_df, 2), "doc_id", "removed"
    )[1] == (2, [(1, 5), (6, 8)])


def test_handles_empty_input(spark):
    assert run_remove_repeats(documents(spark, []), 50) == []


def test_texts_are_shuffled_once(spark, data_dir, without_broadcasts):
    result_df = queries.repeated_passage_removal(spark, data_dir)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1
    assert "ReusedExchange" in final_plan

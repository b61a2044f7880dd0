import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import queries
from barlake.llm.inverted_index import BlockMaxIndex, Bm25, Postings
from barlake.llm.search import build_index, search_top_k
from barlake.llm.words import split_terms
from tests.llm.corpus import (
    documents,
    generate_words,
    collect_sorted_rows,
    with_clashing_columns,
)


def tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_scores(texts, query_texts):
    term_freqs = [Counter(tokenize(text)) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    idf = {
        term: math.log(1 + (len(term_freqs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    norms = [1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length) for tf in term_freqs]

    def compute_bm25(terms, tf, norm):
        return sum(
            idf[term] * tf[term] * 2.2 / (tf[term] + norm) for term in terms & tf.keys()
        )

    return [
        [compute_bm25(terms, *doc_stats) for doc_stats in zip(term_freqs, norms)]
        for terms in (set(tokenize(text)) for text in query_texts)
    ]


def assert_equals_brute_force(result_df, doc_rows, query_rows, k):
    ids, texts = zip(*(row for row in doc_rows if row[0] is not None))
    expected = []
    for (query_id, _), scores in zip(
        query_rows, reference_scores(texts, [text for _, text in query_rows])
    ):
        top_k = sorted(
            (-round(score, 6), doc_id) for doc_id, score in zip(ids, scores) if score
        )[:k]
        expected += [
            (query_id, rank, doc_id, pytest.approx(-score))
            for rank, (score, doc_id) in enumerate(top_k, 1)
        ]
    assert sorted(collect_sorted_rows(result_df)) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_query_matches_brute_force(spark, data_dir):
    doc_rows = collect_sorted_rows(
        queries.load(spark, data_dir, "documents"), "doc_id", "text"
    )
    query_rows = [row for row in doc_rows if row[0] % 100 == 0]
    assert_equals_brute_force(
        queries.similar_documents(spark, data_dir), doc_rows, query_rows, 10
    )


def test_multiple_shards_and_query_blocks_with_tied_duplicates_match_brute_force(
    spark, without_broadcasts
):
    doc_rows = [
        (
            900 - i,
            " ".join(
                generate_words(i if i % 3 else 0, 5 + i % 90 if i % 3 else 40, 300)
            ),
        )
        for i in range(900)
    ]
    query_rows = doc_rows[::41] + [(1000, "w1"), (1001, "w1 w250")]
    index_df = build_index(documents(spark, doc_rows), shard_terms=2500)
    assert index_df.count() > 12
    assert_equals_brute_force(
        search_top_k(index_df, documents(spark, query_rows), k=5, block_entries=300),
        doc_rows,
        query_rows,
        5,
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join([*generate_words(1, 200_000), "needle"])
    doc_rows = [
        (1, "Ünï—code, «NEEDLE»"),
        (2, None),
        (3, ""),
        (4, "code"),
        (4, "code"),
        (None, "needle"),
        (5, long_text),
    ]
    query_rows = [(1, "ünï needle"), (2, None), (3, "unheard of"), (4, "CODE code")]
    input_dfs = (
        with_clashing_columns(documents(spark, rows))
        for rows in (doc_rows, [*query_rows, query_rows[3], (None, "code")])
    )
    assert_equals_brute_force(
        search_top_k(build_index(next(input_dfs)), next(input_dfs)),
        doc_rows,
        query_rows,
        10,
    )


def test_handles_empty_inputs(spark):
    non_empty_df = documents(spark, [(1, "word")])
    empty_df = documents(spark, [])
    assert search_top_k(build_index(empty_df), non_empty_df).count() == 0
    assert search_top_k(build_index(non_empty_df), empty_df).count() == 0
    assert (
        search_top_k(build_index(documents(spark, [(1, "")])), non_empty_df).count()
        == 0
    )


def test_threshold_prunes_postings_without_losing_matches():
    texts = [" ".join(generate_words(seed, 80, 2000)) for seed in range(2000)]
    query_text = " ".join(generate_words(-5000, 30, 2000))
    postings = Postings.of(split_terms(pa.array(texts)))
    bm25, (scores,) = Bm25(len(texts), 80 * len(texts)), np.array(
        reference_scores(texts, [query_text])
    )
    impacts = np.repeat(bm25.idf(postings.counts), postings.counts) * bm25.saturation(
        postings
    )
    index = BlockMaxIndex(postings, impacts)
    threshold = np.sort(scores)[-10] - 1e-9
    _, posting_list_ids = postings.find(
        np.unique(split_terms(pa.array([query_text])).hashes.view(np.int64))
    )
    ((_, matched_docs, _),) = index.search(
        np.zeros_like(posting_list_ids), posting_list_ids, np.array([threshold])
    )
    assert matched_docs.tolist() == np.flatnonzero(scores >= threshold).tolist()
    assert index.postings_read < postings.counts[posting_list_ids].sum() / 3

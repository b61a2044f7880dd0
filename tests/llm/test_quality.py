from itertools import combinations

import numpy as np
import pytest

from barlake.llm import queries
from barlake.llm.factorization import FactorizationMachine, SparseRows
from barlake.llm.quality import fit_quality_model, filter_by_quality
from tests.llm.corpus import (
    documents,
    generate_words,
    collect_sorted_rows,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_predicts_label_of_held_out_documents(spark, data_dir):
    predictions = queries.document_quality(spark, data_dir)
    predictions = predictions.join(
        queries.load(spark, data_dir, "labels"), "doc_id", "left"
    ).toPandas()
    assert len(predictions) == queries.load(spark, data_dir, "documents").count()
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.5)).all()
    )
    for label in (0, 1):
        assert (
            predictions[predictions.held_out & (predictions.quality == label)].predicted
            == label
        ).mean() >= 0.95


def test_filters_documents_with_multiple_quality_defects(spark, data_dir):
    model = fit_quality_model(
        *(queries.load(spark, data_dir, name) for name in ("documents", "labels"))
    )
    # Synthetic texts combining all caps, symbols, menus and repetition, which only occur separately in the labelled data.
    low_quality_texts = [
        "SPAM!! " * 300,
        "### " * 200,
        "A | " * 200,
        "BUY$$$ | NOW!! " * 80,
    ]
    assert (
        filter_by_quality(
            documents(spark, list(enumerate(low_quality_texts))), model
        ).count()
        == 0
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=9), rng.normal(size=(9, 4)) / 2
    )
    entries = [(1, 0.5), (4, -1.0), (5, 0.25), (8, 2.0)]
    logit = 0.3 + sum(model.weights[i] * x for i, x in entries)
    logit += sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(entries, 2)
    )
    rows = SparseRows(*map(np.array, zip(*entries)), np.array([0, 0, 4]))
    assert model.probabilities(rows) == pytest.approx(
        1 / (1 + np.exp(-np.array([0.3, logit])))
    )


def test_learns_interaction_between_word_and_metadata(spark):
    rows = [
        (i, ["alpha", "omega"][i % 2], ["blog", None][i // 2 % 2]) for i in range(80)
    ]
    docs_df = with_clashing_columns(
        documents(spark, rows, "doc_id long, text string, genre string")
    )
    high_quality_ids = [i for i in range(80) if i % 2 == i // 2 % 2]
    labels_df = spark.createDataFrame(
        [(i, int(i in high_quality_ids)) for i in range(40)], LABELS_SCHEMA
    )
    filtered_df = filter_by_quality(
        docs_df, fit_quality_model(docs_df, labels_df, ["genre"])
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == high_quality_ids


def test_learns_sparse_spam_keywords_in_normal_text(spark):
    rows = [
        (
            i,
            " ".join(
                generate_words(i, 60)
                + ["jackpot", "lottery", "winner"][i % 3 :] * (i % 4 == 0)
            ),
        )
        for i in range(1200)
    ]
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(
        [(i, int(i % 4 > 0)) for i in range(1000)], LABELS_SCHEMA
    )
    retained_rows = collect_sorted_rows(
        filter_by_quality(docs_df, fit_quality_model(docs_df, labels_df)).filter(
            "doc_id >= 1000"
        ),
        "doc_id",
    )
    assert (
        len(
            {(i,) for i in range(1000, 1200) if i % 4}.symmetric_difference(
                retained_rows
            )
        )
        <= 4
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (i, " ".join(generate_words(i, 100)) if i % 2 else "BUY!! " * (50 + i))
        for i in range(40)
    ]
    rows += [
        (1, rows[1][1]),
        (50, None),
        (51, ""),
        (None, "x"),
        (52, " ".join(generate_words(0, 100)) + " BUY!!" * 200_000),
    ]
    docs_df = documents(spark, rows)
    edge_case_labels = [(1, 1), (31, None), (33, 7), (None, 0), (99, 0)]
    labels_df = spark.createDataFrame(
        [*((i, i % 2) for i in range(30)), *edge_case_labels], LABELS_SCHEMA
    )
    scores = collect_sorted_rows(
        docs_df.select("doc_id", fit_quality_model(docs_df, labels_df).score(docs_df))
    )
    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [scores_by_id[i] >= 0.5 for i in (*range(30, 40), 52)] == [
        False,
        True,
    ] * 5 + [False]
    assert scores_by_id[50] == scores_by_id[51]


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    docs_df = documents(spark, [(1, "some words")])
    assert collect_sorted_rows(docs_df.select(model.score(docs_df))) == [(0.5,)]
    assert filter_by_quality(documents(spark, []), model).count() == 0

import tracemalloc
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list, concat_ws

from barlake.llm import language, queries
from barlake.llm.language import fit_language_model, identify_languages
from tests.helpers import get_physical_plan
from tests.llm.corpus import documents, collect_sorted_rows, with_clashing_columns

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return queries.load(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus)


def test_predicts_language_of_held_out_documents(spark, data_dir, corpus):
    predictions_pdf = (
        queries.document_languages(spark, data_dir).join(corpus, "doc_id").toPandas()
    )
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (
        len(predictions_pdf) == corpus.count()
        and 0.25 < len(held_out_pdf) / len(predictions_pdf) < 0.4
    )
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.97
    assert predictions_pdf.score.between(0, 1).all()
    assert held_out_pdf.rejected.mean() < 0.08


def test_unknown_languages_are_rejected_and_texts_without_letters_are_undetermined(
    spark, corpus, model
):
    german_text = (
        corpus.filter("lang = 'de' AND n_chars > 2000")
        .agg(concat_ws(" ", collect_list("text")))
        .first()[0]
    )
    # Synthetic sentences in scripts and orthographies absent from the corpus.
    rows = [(4, "Жили были дед да баба у самого синего моря")]
    rows += [(5, "Hyvää päivää, kyllä ymmärrän vähän suomea. Kuinka voit? " * 9)]
    rows += [
        (1, None),
        (2, ""),
        (3, "12 + 34 ²"),
        (6, german_text * 8),
        (6, german_text),
        (None, german_text),
    ]
    result_df = identify_languages(with_clashing_columns(documents(spark, rows)), model)
    expected = [*((i, "und") for i in range(1, 6)), (6, "de"), (6, "de"), (None, "de")]
    assert collect_sorted_rows(result_df, "doc_id", "language") == expected
    assert collect_sorted_rows(
        result_df.filter("nearest = 'und'"), "doc_id", "score"
    ) == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_multi_script_language_gets_one_centroid_per_script(spark):
    samples = [
        ("dobar dan svima", "sr"),
        ("добар дан свима", "sr"),
        ("dobar dan svima vama", "hr"),
    ]
    rows = [(i, f"{text} {i}", lang) for i in range(20) for text, lang in samples] + [
        (0, "zzz", None),
        (0, None, "xx"),
    ]
    fitted_model = fit_language_model(
        with_clashing_columns(documents(spark, rows, LABELLED_DOCS_SCHEMA)),
        centroids_per_language=8,
    )
    assert fitted_model.languages == ["hr", "sr", "sr"]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(samples)]
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, fitted_model), "doc_id", "language"
    ) == [(0, "sr"), (1, "sr"), (2, "hr")]


def test_breaks_ties_by_language_sort_order(spark):
    docs_df = documents(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_DOCS_SCHEMA
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, fit_language_model(docs_df)), "nearest"
    ) == [("a",), ("a",)]


def test_handles_empty_inputs(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = fit_language_model(documents(spark, [], LABELLED_DOCS_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "word")]), empty_model)
    ) == [(1, "und", 0.0, True, "und")]


def test_letter_filter_checks_prefix_before_full_text(spark):
    digits = "0123456789" * 100
    rows = [
        (1, digits + "é", "late"),
        (1, "é" + digits, "early"),
        (2, digits, "none"),
        (3, "", "x"),
        (4, None, "y"),
    ]
    with patch.object(
        language, "_count_idf", wraps=language._count_idf
    ) as count_idf_spy:
        assert fit_language_model(
            documents(spark, rows, LABELLED_DOCS_SCHEMA)
        ).languages == ["early", "late"]
    assert "RLIKE(substring(" in get_physical_plan(count_idf_spy.call_args.args[0])


def reference_ngram_counts(text: str) -> Counter:
    counts = Counter()
    multiplier = int(language.MULTIPLIER)
    for word in "".join(
        char if char.isalpha() else " " for char in text.lower()
    ).split():
        padded = f"\0{word}\0"
        for ngram in [
            *word,
            *zip(padded, padded[1:]),
            *zip(padded, padded[1:], padded[2:]),
        ]:
            ngram_hash = 0
            for char in ngram:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 15) + ord(char) + 1)
                    * multiplier
                    % 2**32
                )
            counts[ngram_hash >> (32 - language.FEATURE_BITS)] += 1
    return counts


@pytest.mark.parametrize("points_at_once", [1, 7, language.POINTS_AT_ONCE])
def test_vectors_match_reference_counts_across_chunk_boundaries(
    monkeypatch, points_at_once
):
    monkeypatch.setattr(language, "POINTS_AT_ONCE", points_at_once)
    # Synthetic inputs: empty, duplicate and non-alphabetic texts, a NUL, and code points beyond 16 bits.
    texts = [
        "",
        "a",
        "a",
        "12 ²",
        "Déjà vu, déjà\0VU!",
        "",
        "дед да баба 日本語 \U00020000x\U0001f600y",
        "banana " * 40,
    ]
    vectors = language._vectorize(
        pa.array(texts), np.ones(language.FEATURES, np.float32)
    )
    assert vectors.letters.tolist() == [sum(map(str.isalpha, text)) for text in texts]
    for text, row_slice in zip(
        texts, map(slice, vectors.offsets[:-1], vectors.offsets[1:]), strict=True
    ):
        counts = reference_ngram_counts(text)
        assert vectors.features[row_slice].tolist() == sorted(counts)
        assert np.allclose(
            vectors.weights[row_slice] ** 2,
            [counts[feature] / counts.total() for feature in sorted(counts)],
        )


def test_vectorize_peak_memory_is_bounded():
    texts = pa.array(["some plain words " * 200] * 150)
    idf = np.ones(language.FEATURES, np.float32)
    tracemalloc.start()
    try:
        language._vectorize(texts, idf)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * texts.nbytes

"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language, so different scripts, genres and noise need not share one. A text is assigned the language of
the centroid with the highest cosine similarity, and is rejected if its distance is far above that language's typical
distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from barlake.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    reduce_lists,
    find_runs,
)
from barlake.llm.batches import (
    Batches,
    column,
    flatten_list_array,
    select_id_and_text,
    to_list_array,
    map_groups,
    map_partitions,
    map_pieces,
)
from barlake.llm.batches import to_numpy_columns, pieces, sanitize_text

UNDETERMINED = "und"
LONGEST_GRAM = 3
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
GRAM_TYPE = np.min_scalar_type(FEATURES)
# Every task holds the model in memory. At this limit, the centroids take 128 MiB.
MAX_CENTROIDS = 1024
CLUSTERING_ROUNDS = 8
# Hashing chunk size in code points, small enough for the intermediate arrays to fit in the CPU cache.
POINTS_AT_ONCE = 1 << 15
# Prefix length for the letter check: about one line of text, which almost always contains a letter.
OPENING_CHARS = 80

# Multiplicative hashing constant: an odd number close to 2 ** 32 divided by the golden ratio.
MULTIPLIER = np.uint32(0x9E3779B1)
# Sampling noise inflates a short text's distance to its centroid. At this letter count, noise is half of the distance.
SETTLED_LETTERS = 2000
# Lower bound on a language's typical distance, which would otherwise be 0 with very few training texts.
MIN_TYPICAL_DISTANCE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, with the language and its typical distance for each column of `centroids`."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical_distances: np.ndarray


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse unit vectors in CSR layout, with the letter count of each source text."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        rows = map(slice, self.offsets[:-1], self.offsets[1:])
        return np.array(
            [
                self.weights[row] @ centroids.take(self.features[row], axis=0)
                for row in rows
            ]
        ).clip(0, 1)

    def directions(self, labels: np.ndarray, clusters: int) -> np.ndarray:
        """Return the L2-normalized mean of each non-empty cluster as a column. Vectors labelled -1 are ignored."""
        flat_indices = (
            labels[parent_indices(np.diff(self.offsets))] + 1
        ) * FEATURES + self.features
        sums = np.bincount(
            flat_indices, self.weights, (clusters + 1) * FEATURES
        ).reshape(-1, FEATURES)[1:]
        sums = sums[sums.any(axis=1)]
        return np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1), np.float32)


def fit_language_model(
    labelled_df: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    centroids_per_language: int = 4,
    max_texts_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on the rows that have a non-null language and a text containing at least one letter.

    The IDF is computed over all of those rows. Each language's centroids are fitted on a hash-based sample of at most
    `max_texts_per_language` distinct, untruncated texts. Empty input produces a model with no languages.
    """
    examples_df = labelled_df.select(
        column(language_column).cast("string"), sanitize_text(text_column)
    ).toDF("language", "text")
    examples_df = examples_df.filter(
        col("language").isNotNull() & _has_letter(col("text"))
    )
    text_counts = examples_df.groupBy("language").agg(
        approx_count_distinct("text").alias("texts")
    )
    text_counts = text_counts.limit(MAX_CENTROIDS + 1).toArrow()
    if len(text_counts) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"the model would have more than {MAX_CENTROIDS} centroids")
    idf = _count_idf(examples_df.select("text"))

    # Pre-sample with some headroom to bound the number of rows per language that the window has to sort.
    candidates_df = (
        examples_df.join(
            broadcast(labelled_df.sparkSession.createDataFrame(text_counts)), "language"
        )
        .filter(
            pmod(xxhash64("text"), col("texts")) < 1.5 * max_texts_per_language + 20
        )
        .select("language", xxhash64("text").alias("lot"), "text")
        .distinct()
    )
    schema = "language string, lot long, letters long, features array<int>, weights array<float>"
    sample_df = (
        map_pieces(candidates_df, partial(_vectorize_examples, idf=idf), schema)
        .withColumn(
            "place", row_number().over(Window.partitionBy("language").orderBy("lot"))
        )
        .filter(col("place") <= max_texts_per_language)
        .withColumn("group", xxhash64("language"))
    )
    fit_centroids = partial(_cluster_languages, clusters=centroids_per_language)
    fitted = map_groups(
        sample_df,
        fit_centroids,
        "language string, distance double, centroid array<float>",
        order=["place"],
    )
    fitted = fitted.toArrow().sort_by("language")
    centroids = (
        flatten_list_array(fitted["centroid"].combine_chunks())[0]
        .reshape(-1, FEATURES)
        .T.copy()
    )
    return LanguageModel(
        idf,
        centroids,
        fitted["language"].to_pylist(),
        *to_numpy_columns(fitted, "distance"),
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    tolerance: float = 6.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `nearest` language, `score` (cosine similarity), `rejected` flag and `language` for each row.

    A text is rejected, and its `language` set to `und`, if its distance is at least `tolerance` times the nearest
    language's typical distance. If the text has no letters or the model has no languages, `nearest` is also `und` and
    the score is 0. Ties go to the language that sorts first. Duplicate rows are kept and texts are never truncated.
    """
    languages = pa.array([UNDETERMINED, *model.languages])

    def classify_batch(batch: pa.RecordBatch) -> tuple:
        vectors = _vectorize(batch["text"], model.idf)
        # Column 0 represents `und`. It is selected only if the text has no letters or the model has no centroids.
        similarities = np.column_stack(
            (-np.sign(vectors.letters), vectors.cosines(model.centroids))
        )
        nearest = similarities.argmax(axis=1)
        score = similarities.max(axis=1).clip(0)
        rejected = (
            _length_adjusted_distance(score, vectors.letters)
            >= tolerance * np.append(0, model.typical_distances)[nearest]
        )
        return (
            batch["id"],
            languages.take(nearest),
            score,
            rejected,
            languages.take(np.where(rejected, 0, nearest)),
        )

    schema = "id long, nearest string, score double, rejected boolean, language string"
    predictions_df = map_pieces(
        select_id_and_text(documents, id_column, text_column), classify_batch, schema
    )
    return predictions_df.withColumnRenamed("id", id_column)


def _has_letter(text: Column) -> Column:
    """Check whether the text contains a letter, testing a prefix first because `rlike` decodes its entire input."""
    return substring(text, 1, OPENING_CHARS).rlike(r"\p{L}") | text.rlike(r"\p{L}")


def _length_adjusted_distance(
    similarity: np.ndarray, letter_counts: np.ndarray
) -> np.ndarray:
    """Return the squared tangent of the angle, corrected for sampling noise proportional to 1 / `letter_counts`."""
    return (
        (1 / np.maximum(similarity, 1e-6) ** 2 - 1)
        * letter_counts
        / (letter_counts + SETTLED_LETTERS)
    )


def _vectorize(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Compute L2-normalized TF-IDF vectors with square-root term frequencies.

    The square root dampens repeated n-grams while keeping the vector's direction independent of text length.
    Any non-letter character is a word boundary, which may start or end an n-gram.
    """
    ngrams, ngram_offsets, letter_counts = _extract_ngrams(texts)
    features, counts, offsets = _count_ngrams(ngrams, ngram_offsets)
    weights = np.sqrt(counts, dtype=np.float32) * idf[features]
    weights /= np.repeat(
        np.sqrt(reduce_lists(np.add, weights**2, offsets)), np.diff(offsets)
    )
    return _SparseVectors(features, weights, offsets, letter_counts)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened `_hash_ngrams` output for all texts, their offsets into it, and their letter counts."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " " * LONGEST_GRAM, ""
    )
    points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32)
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
    # A lookup table indexed by code point is several times faster than testing every occurrence.
    letter_lookup = np.strings.isalpha(
        np.arange(points.max() + 1, dtype=np.uint32).view("<U1")
    )

    is_letter = np.empty(len(points), bool)
    ngrams = np.empty((len(points), LONGEST_GRAM), GRAM_TYPE)
    for start in range(0, len(points), POINTS_AT_ONCE):
        # Chunks overlap, so n-grams truncated at the end of one chunk are filled in by the next.
        chunk = slice(start, start + POINTS_AT_ONCE + LONGEST_GRAM)
        is_letter[chunk] = letter_lookup.take(points[chunk])
        ngrams[chunk] = _hash_ngrams(points[chunk], is_letter[chunk])
    letter_counts = np.array(
        [
            np.count_nonzero(is_letter[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
    )
    return ngrams.ravel(), offsets * LONGEST_GRAM, letter_counts


def _hash_ngrams(points: np.ndarray, is_letter: np.ndarray) -> np.ndarray:
    """Return the 1-based feature index of the n-gram at each start position and width, or 0 if there is none."""

    def to_feature_indices(hashes: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
        return ((hashes >> (32 - FEATURE_BITS)).astype(GRAM_TYPE) + 1) * is_valid

    points = points * is_letter + np.uint32(1)
    hashes, can_extend = points * MULTIPLIER, np.ones(len(points), bool)
    ngrams = np.zeros((len(points), LONGEST_GRAM), GRAM_TYPE)
    ngrams[:, 0] = to_feature_indices(hashes, is_letter)
    for width in range(1, LONGEST_GRAM):
        hashes = ((hashes ^ hashes >> 15)[:-1] + points[width:]) * MULTIPLIER
        is_valid = can_extend[:-1] & (is_letter[width - 1 : -1] | is_letter[width:])
        ngrams[:-width, width] = to_feature_indices(hashes, is_valid)
        can_extend = is_valid & is_letter[width:]
    return ngrams


def _count_ngrams(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct features, their counts, and per-text offsets. Reorders `ngrams` in place."""
    for start, stop in pairwise(offsets.tolist()):
        # For 16-bit integers, NumPy's stable sort is a linear-time radix sort.
        ngrams[start:stop].sort(kind="stable")
    # After sorting, each text starts with its padding zeros, so no feature's run crosses a text boundary.
    run_starts, counts = find_runs(ngrams)
    is_ngram = ngrams[run_starts] > 0
    run_starts = run_starts[is_ngram]
    counts = counts[is_ngram]
    return (
        ngrams[run_starts].astype(np.int32) - 1,
        counts,
        np.searchsorted(run_starts, offsets),
    )


def _count_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Iterator[tuple]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(FEATURES + 1, np.int64)
        unit_idf = np.ones(FEATURES, np.float32)
        for batch in pieces(batches):
            doc_freqs[:FEATURES] += np.bincount(
                _vectorize(batch["text"], unit_idf).features, minlength=FEATURES
            )
            doc_freqs[FEATURES] += len(batch)
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    partial_counts_df = map_partitions(
        texts, count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        *to_numpy_columns(totals, "feature", "holders"), FEATURES + 1
    )
    return (1 + np.log((1 + doc_freqs[FEATURES]) / (1 + doc_freqs[:FEATURES]))).astype(
        np.float32
    )


def _vectorize_examples(batch: pa.RecordBatch, idf: np.ndarray) -> tuple:
    vectors = _vectorize(batch["text"], idf)
    sparse_columns = (
        to_list_array(values, vectors.offsets)
        for values in (vectors.features, vectors.weights)
    )
    return batch["language"], batch["lot"], vectors.letters, *sparse_columns


def _cluster_languages(batch: pa.RecordBatch, clusters: int) -> list:
    centroid_rows = []
    for start, length in zip(*find_runs(batch["group"].to_numpy())):
        group = batch.slice(start, length)
        vectors = _SparseVectors(
            flatten_list_array(group["features"])[0],
            *flatten_list_array(group["weights"]),
            group["letters"].to_numpy(),
        )
        centroids = _spherical_k_means(vectors, clusters)
        distances = _length_adjusted_distance(
            vectors.cosines(centroids).max(axis=1), vectors.letters
        )
        typical_distance = max(np.median(distances), MIN_TYPICAL_DISTANCE)
        centroid_rows += [
            (group["language"][0].as_py(), typical_distance, centroid.copy())
            for centroid in centroids.T
        ]
    return list(zip(*centroid_rows))


def _spherical_k_means(vectors: _SparseVectors, clusters: int) -> np.ndarray:
    """Fit centroids with spherical k-means. Rows are ordered by hash, so the first ones are a random initialization."""
    row_indices = np.arange(len(vectors.letters))
    centroids = vectors.directions(
        np.where(row_indices < clusters, row_indices, -1), clusters
    )
    for _ in range(CLUSTERING_ROUNDS):
        centroids = vectors.directions(
            vectors.cosines(centroids).argmax(axis=1), clusters
        )
    return centroids

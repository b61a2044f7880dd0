"""A document-quality classifier: a factorisation machine over hashed words, text statistics and metadata.

Pairwise interactions capture effects that a linear model cannot, such as uppercase or repetition being harmless in a
very short text but a sign of low quality in a long one. Training uses a bounded sample, and scoring needs no shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asinh,
    broadcast,
    lit,
    pmod,
    rint,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from barlake.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    find_runs,
)
from barlake.llm.batches import (
    column,
    flatten_list_array,
    to_list_array,
    map_pieces,
    pieces,
    sanitize_text,
)
from barlake.llm.factorization import FactorizationMachine, SparseRows
from barlake.llm.words import PADDING, to_padded_bytes, split_words
from barlake.workspace import materialize_with_metrics

WORD_BITS = 18
WORD_FEATURES = 1 << WORD_BITS
METADATA_FEATURES = 1 << 10
# Z-scores are clipped at this magnitude and scaled to [-1, 1]. With larger values, the interaction of two outliers
# that never co-occurred in training could outweigh their individual effects.
MAX_Z_SCORE = 5
# Added to every standard deviation so that standardisation does not amplify near-constant statistics.
MIN_STDDEV = 0.02

# Byte classes whose proportions in a text are used as features.
SENTENCE_PUNCTUATION = b".,;:'\"()-"
BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    SENTENCE_PUNCTUATION,
    string.punctuation.encode().translate(None, SENTENCE_PUNCTUATION),
    b"\n",
    bytes(range(128, 256)),
)
BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)], float
)
# Added to the denominator of the byte class ratios so that a single capitalised word has a low uppercase ratio.
SMOOTHING_BYTES = 16
NUM_STATISTICS = len(BYTE_CLASSES) + 6
NUM_FEATURES = WORD_FEATURES + METADATA_FEATURES + NUM_STATISTICS


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine, its metadata columns, and the mean and standard deviation of each statistic."""

    machine: FactorizationMachine
    metadata: tuple[str, ...]
    means: np.ndarray
    deviations: np.ndarray

    def score(self, documents: DataFrame, text_column: str = "text") -> Column:
        """Return a column with the predicted probability of label 1 for each row of `documents`.

        Texts are never truncated. An empty text has no word features and all-zero statistics. Null metadata is treated
        as a separate category. A model fitted on no rows always predicts 0.5.
        """

        @arrow_udf("double")
        def quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            feature_batches = map(
                _extract_features,
                pieces([pa.record_batch({"text": texts, "metadata": metadata})]),
            )
            rows = (
                _assemble_features(*feature_batch, self.means, self.deviations)
                for feature_batch in feature_batches
            )
            return pa.array(
                np.concatenate([[], *map(self.machine.probabilities, rows)])
            )

        return quality(
            sanitize_text(text_column), _metadata_features(documents, self.metadata)
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = 10_000,
    max_entries: int = 8_000_000,
    rank: int = 8,
) -> QualityModel:
    """Fit a quality model on at most `max_examples` labelled documents, sampled by a hash of their id.

    If the feature vectors exceed `max_entries` in total, whole documents are dropped to bring them to about that size.

    Labels other than 0 and 1, and labels without a document, are ignored. Rows are deduplicated by id, keeping the
    minimum label and text. Numeric `metadata` columns are bucketed by order of magnitude; the rest are categorical.
    """
    id_expr = column(id_column).alias("id")
    valid_labels = labels.select(
        id_expr, column(label_column).try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(documents.select(id_expr).distinct(), "id")
    )
    sample = broadcast(valid_labels.orderBy(xxhash64("id"), "id").limit(max_examples))
    content = struct(
        sanitize_text(text_column).alias("text"),
        _metadata_features(documents, metadata).alias("metadata"),
    )
    examples = documents.select(id_expr, content.alias("content")).join(sample, "id")
    examples = examples.groupBy("id", "label").agg(F.min("content").alias("content"))

    features_df = map_pieces(
        examples.select(xxhash64(lit("lot"), "id").alias("lot"), "label", "content.*"),
        lambda batch: (batch["lot"], batch["label"], *_extract_features(batch)),
        "lot long, label double, features array<int>, values array<float>, statistics array<double>",
    )
    features_df, metrics = materialize_with_metrics(
        features_df, entries=F.sum(size("features"))
    )
    training_df = features_df.filter(
        pmod("lot", lit(metrics["entries"] or 1)) < max_entries
    )
    table = training_df.orderBy("lot", "label").toArrow()
    statistics = (
        flatten_list_array(table["statistics"].combine_chunks())[0]
        if len(table)
        else np.zeros(NUM_STATISTICS)
    )
    statistics = statistics.reshape(-1, NUM_STATISTICS)
    means = statistics.mean(axis=0)
    stddevs = statistics.std(axis=0) + MIN_STDDEV
    chunks = pieces(table.drop_columns(["lot", "label"]).to_batches())
    rows = SparseRows.joined(
        [_assemble_features(*chunk.columns, means, stddevs) for chunk in chunks]
    )
    model = FactorizationMachine.fit(
        rows, table["label"].to_numpy(), NUM_FEATURES, rank
    )
    return QualityModel(model, tuple(metadata), means, stddevs)


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least `min_score`, preserving all columns."""
    return documents.filter(model.score(documents, text_column) >= min_score)


def _metadata_features(documents: DataFrame, column_names: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if isinstance(documents.schema[name].dataType, NumericType):
            return rint(asinh(column(name).cast("double")))
        return column(name).cast("string")

    buckets = (
        pmod(xxhash64(lit(name), to_category(name)), lit(METADATA_FEATURES))
        for name in column_names
    )
    return array(*(WORD_FEATURES + bucket for bucket in buckets)).cast("array<long>")


def _extract_features(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return each row's word and metadata feature indices, their values, and its unscaled statistics."""
    words = split_words(batch["text"])
    text_indices = parent_indices(words.counts)
    packed_keys = np.sort(text_indices << 40 | (words.hashes >> 24).view(np.int64))
    key_bounds = np.arange(len(batch) + 1) << 40
    inv_word_counts = 1 / np.maximum(words.counts, 1)

    run_starts, word_frequencies = find_runs(packed_keys)
    vocab_offsets = np.searchsorted(packed_keys[run_starts], key_bounds)
    run_counts = np.bincount(
        text_indices[find_runs(text_indices, words.hashes)[0]], minlength=len(batch)
    )
    byte_counts = _count_bytes(batch["text"])
    byte_lengths = byte_counts.sum(axis=1, keepdims=True)
    byte_probs = byte_counts / np.maximum(byte_lengths, 1)
    statistics = {
        "length": np.log1p(words.counts),
        "word length": np.log1p(byte_lengths[:, 0] * inv_word_counts),
        "words seen before": (words.counts - np.diff(vocab_offsets)) * inv_word_counts,
        "repeats of the commonest word": reduce_lists(
            np.maximum, word_frequencies - 1, vocab_offsets
        )
        * inv_word_counts,
        "words equal to the one before": (words.counts - run_counts) * inv_word_counts,
        "byte entropy": -(byte_probs * np.log(byte_probs + 1e-12)).sum(axis=1),
        "shares of the kinds of bytes": byte_counts
        @ BYTE_CLASS_MATRIX
        / (byte_lengths + SMOOTHING_BYTES),
    }

    run_starts, counts = find_runs(packed_keys >> (40 - WORD_BITS))
    offsets = np.searchsorted(packed_keys[run_starts], key_bounds)
    values = np.sqrt(counts, dtype=np.float32)
    values /= np.repeat(
        np.sqrt(reduce_lists(np.add, values**2, offsets)), np.diff(offsets)
    )
    hashed_words = SparseRows(
        (packed_keys[run_starts] >> (40 - WORD_BITS)) % WORD_FEATURES, values, offsets
    )
    metadata = flatten_list_array(batch["metadata"])[0].reshape(len(batch), -1)
    rows = _append_features(hashed_words, metadata, np.ones(metadata.shape))
    raw_statistics = to_list_array(
        np.column_stack(list(statistics.values())).ravel(),
        NUM_STATISTICS * np.arange(len(batch) + 1),
    )
    return (
        to_list_array(rows.features, rows.offsets),
        to_list_array(rows.values, rows.offsets),
        raw_statistics,
    )


def _count_bytes(texts: pa.Array) -> np.ndarray:
    data, offsets = to_padded_bytes(texts)
    values = np.frombuffer(data, np.uint8)
    ends = offsets[1:] - len(PADDING)
    return np.array(
        [
            np.bincount(values[start:end], minlength=256)
            for start, end in zip(offsets, ends)
        ]
    )


def _assemble_features(
    features: pa.Array,
    values: pa.Array,
    statistics: pa.Array,
    means: np.ndarray,
    stddevs: np.ndarray,
) -> SparseRows:
    """Build the model input by appending the standardised statistics to the sparse features."""
    scaled = (
        (flatten_list_array(statistics)[0].reshape(-1, NUM_STATISTICS) - means)
        / stddevs
        / MAX_Z_SCORE
    ).clip(-1, 1)
    return _append_features(
        SparseRows(flatten_list_array(features)[0], *flatten_list_array(values)),
        np.arange(NUM_FEATURES - NUM_STATISTICS, NUM_FEATURES),
        scaled,
    )


def _append_features(
    rows: SparseRows, features: np.ndarray, values: np.ndarray
) -> SparseRows:
    """Return `rows` with one feature appended for each column of `values`."""
    counts = np.diff(rows.offsets)
    num_added = values.shape[1]
    offsets = counts_to_offsets(counts + num_added)
    existing_indices = concat_ranges(offsets[:-1], counts)
    new_indices = offsets[1:, None] - num_added + np.arange(num_added)
    extended = SparseRows(
        np.empty(offsets[-1], np.int32), np.empty(offsets[-1], np.float32), offsets
    )
    extended.features[existing_indices], extended.features[new_indices] = (
        rows.features,
        features,
    )
    extended.values[existing_indices], extended.values[new_indices] = (
        rows.values,
        values,
    )
    return extended

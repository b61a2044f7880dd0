"""Passage-level deduplication: use recompression to remove long passages that occur in an earlier document.

1. Recompress each text to give every window of words an anchor: a high-level symbol shared by all identical windows.
   Consecutive windows with the same anchor form a *span*, so far fewer rows than words are shuffled.
2. Select the spans whose anchor occurs in multiple documents as duplicate candidates.
3. Fingerprint and compare only the windows in those spans. A matching anchor and fingerprint, 128 bits in total,
   confirm a duplicate.
4. Remove the confirmed duplicate windows from their texts.

A passage may occur in a third of all documents, so the comparison uses two-stage salted aggregation to handle skew.
A frequent anchor's spans are spread over salt buckets (`heats` is the bucket count) and deduplicated within each
bucket (`lost` flags the duplicates). Only the remaining windows are compared globally.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_set,
    inline,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from barlake.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from barlake.llm.batches import (
    flatten_list_array,
    select_id_and_text,
    to_list_array,
    map_groups,
    map_pieces,
    to_numpy_columns,
)
from barlake.llm.recompression import compute_window_anchors, fingerprint_windows
from barlake.llm.words import split_words
from barlake.workspace import materialize

MAX_UNSALTED_WINDOWS = 1024


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by `window` consecutive words that also occur in a document with a smaller id.

    Returns each row's id, `n_words`, `n_removed`, `removed` (word index ranges [`start`, `end`)) and `text` (the
    remaining words joined by single spaces). Words are not normalised, and windows are matched on the original input.

    Texts shorter than the window and passages repeated only within one document are kept. Rows that share an id are
    each processed using their own text and are never deduplicated against each other. Rows with a null id are returned
    but excluded from matching. Texts are never truncated.
    """
    if not 1 <= window < 1 << 19:
        raise ValueError("the window must have from 1 to 524,287 words")
    texts = select_id_and_text(documents, id_column, text_column)
    candidates = _find_candidate_spans(texts.filter("id IS NOT NULL"), window)
    fingerprinted = map_pieces(
        _join_spans(texts, candidates, "inner"),
        partial(_fingerprint_span_windows, window=window),
        "id long, version long, anchor long, heats int, start int, names array<long>",
    )
    deduplicated = map_pieces(
        _join_spans(texts, _find_repeated_windows(fingerprinted), "left"),
        partial(_remove_spans, window=window),
        "id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )
    return deduplicated.withColumnRenamed("id", id_column)


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans whose anchor occurs in multiple documents: `id`, `anchor`, `heats`, `start` and `windows`."""
    schema = "id long, anchor array<long>, start array<int>, windows array<int>"
    anchored = materialize(
        map_pieces(texts, partial(_find_anchor_spans, window=window), schema)
    )
    spans = anchored.select("id", inline(arrays_zip("anchor", "start", "windows")))
    # Scale the salt count with the square root so that groups in both stages grow sublinearly for a hot passage.
    total_windows = F.sum("windows")
    num_salts = (
        when(total_windows <= MAX_UNSALTED_WINDOWS, 1)
        .otherwise(ceil(sqrt(total_windows) / 4))
        .cast("int")
    )
    anchors = spans.groupBy("anchor").agg(
        num_salts.alias("heats"), (F.min("id") < F.max("id")).alias("is_shared")
    )
    return spans.join(
        materialize(anchors.filter("is_shared").drop("is_shared")), "anchor"
    )


def _join_spans(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each text to its id's spans (`stretches`), adding a `version` hash to distinguish texts that share an id.

    The null-safe join stops Spark from inferring a not-null filter on the texts, so both calls reuse the same shuffle.
    """
    span_struct = struct(*(name for name in spans.columns if name != "id"))
    spans_by_id = spans.groupBy(col("id").alias("owner")).agg(
        collect_set(span_struct).alias("stretches")
    )
    joined = texts.join(spans_by_id, col("id").eqNullSafe(col("owner")), how)
    return joined.select("id", xxhash64("text").alias("version"), "text", "stretches")


def _find_repeated_windows(fingerprinted: DataFrame) -> DataFrame:
    """Return the spans (`id`, `version`, `start`, `windows`) whose windows all occur in documents with smaller ids."""
    salted = fingerprinted.withColumn(
        "group", xxhash64("anchor", pmod(xxhash64("id"), col("heats")))
    )
    schema = "id long, version long, anchor long, name long, lost boolean, start array<int>, windows array<int>"
    # Confirmed duplicates need no global comparison, so also partition them by id to avoid skew from hot passages.
    window_spec = Window.partitionBy("anchor", "name", when(col("lost"), col("id")))
    flagged = map_groups(salted, _deduplicate_within_salts, schema).withColumn(
        "first_id", F.min("id").over(window_spec)
    )
    return flagged.filter("lost OR id > first_id").select(
        "id", "version", inline(arrays_zip("start", "windows"))
    )


def _find_anchor_spans(batch: pa.RecordBatch, window: int) -> tuple:
    words = split_words(batch["text"])
    window_counts = np.maximum(words.counts - window + 1, 0)
    text_indices = parent_indices(window_counts)
    positions = concat_ranges(words.offsets[:-1], window_counts)
    # An anchor depends only on its window, so all texts in a batch can be compressed as one sequence.
    anchors = compute_window_anchors(words.hashes, window)[positions].view(np.int64)
    run_starts, run_lengths = find_runs(text_indices, anchors)
    offsets = np.searchsorted(run_starts, counts_to_offsets(window_counts))
    starts = positions[run_starts] - words.offsets[text_indices[run_starts]]
    return (
        batch["id"],
        to_list_array(anchors[run_starts], offsets),
        to_list_array(starts, offsets),
        to_list_array(run_lengths, offsets),
    )


def _fingerprint_span_windows(batch: pa.RecordBatch, window: int) -> tuple:
    words = split_words(batch["text"])
    spans = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
    text_indices = parent_indices(batch["stretches"].value_lengths().to_numpy())
    starts, window_counts = to_numpy_columns(spans, "start", "windows")
    # A span from another text with the same id may extend past the end of this text.
    window_counts = np.clip(
        words.counts[text_indices] - window + 1 - starts, 0, window_counts
    )
    fingerprints = fingerprint_windows(words.hashes, window)[
        concat_ranges(words.offsets[text_indices] + starts, window_counts)
    ].view(np.int64)
    key_columns = batch.select(["id", "version"]).take(text_indices).columns
    return (
        *key_columns,
        spans["anchor"],
        spans["heats"],
        starts,
        to_list_array(fingerprints, counts_to_offsets(window_counts)),
    )


def _deduplicate_within_salts(batch: pa.RecordBatch) -> tuple:
    """Flag duplicate windows within each salt bucket.

    For each bucket and text, emit one row with the duplicate spans and, if the anchor has multiple buckets, one row per
    remaining window. That row lists every position of the window in the text; a periodic text can have many.
    """
    buckets, ids, versions, anchors, num_salts, starts = to_numpy_columns(
        batch, "group", "id", "version", "anchor", "heats", "start"
    )
    fingerprints, offsets = flatten_list_array(batch["names"])
    rows = parent_indices(np.diff(offsets))
    order = np.lexsort((fingerprints, buckets[rows]))
    match_starts, match_counts = find_runs(buckets[rows[order]], fingerprints[order])
    is_duplicate = np.empty(len(fingerprints), bool)
    is_duplicate[order] = ids[rows[order]] > np.repeat(
        np.minimum.reduceat(ids[rows[order]], match_starts), match_counts
    )

    fingerprints = np.where(is_duplicate, 0, fingerprints)
    run_starts, run_lengths = find_runs(rows, is_duplicate, fingerprints)
    should_emit = is_duplicate[run_starts] | (num_salts[rows[run_starts]] > 1)
    run_starts, run_lengths, rows = (
        run_starts[should_emit],
        run_lengths[should_emit],
        rows[run_starts[should_emit]],
    )
    keys = (
        ids[rows],
        versions[rows],
        anchors[rows],
        fingerprints[run_starts],
        is_duplicate[run_starts],
    )
    order = np.lexsort(keys)
    group_starts, group_sizes = find_runs(*(key[order] for key in keys))
    span_columns = (
        to_list_array(values[order], counts_to_offsets(group_sizes))
        for values in (starts[rows] + run_starts - offsets[rows], run_lengths)
    )
    return *(key[order[group_starts]] for key in keys), *span_columns


def _remove_spans(batch: pa.RecordBatch, window: int) -> tuple:
    results = []
    for row in batch.select(["version", "text", "stretches"]).to_pylist():
        words = row["text"].encode().split()
        matching_spans = (
            span for span in row["stretches"] or () if span["version"] == row["version"]
        )
        removed_spans = _merge_spans(
            (span["start"], span["start"] + span["windows"] + window - 1)
            for span in matching_spans
        )
        remaining_words, position = [], 0
        for start, end in [*removed_spans, (len(words), len(words))]:
            remaining_words += words[position:start]
            position = end
        results.append(
            (
                len(words),
                len(words) - len(remaining_words),
                removed_spans,
                b" ".join(remaining_words),
            )
        )
    return batch["id"], *zip(*results)


def _merge_spans(spans) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged

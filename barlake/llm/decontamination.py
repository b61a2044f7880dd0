"""Detect benchmark contamination in training documents.

Benchmark items are stored in a BM25 inverted index. Each document is split into overlapping passages twice as long as
the longest item, so a copied item always fits within one passage. A passage's potentially copied terms form a query,
and block-max WAND retrieves every item that meets its own threshold, a lower bound on the score of any leak of that
item. Term overlap alone is not a leak, so each candidate is verified by n-gram overlap with the question and answer.

Documents are never shuffled. Instead, the index is shipped to the executors in size-bounded blocks.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    nanvl,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
    xxhash64,
)

from barlake.llm.arrays import (
    combine,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    find_runs,
    slice_by_budget,
)
from barlake.llm.batches import (
    Batches,
    column,
    flatten_list_array,
    select_id_and_text,
    to_list_array,
    map_partitions,
    map_pieces,
    to_numpy_columns,
    pieces,
    sanitize_text,
)
from barlake.llm.id_sets import IdSet
from barlake.llm.inverted_index import BlockMaxIndex, Bm25, Postings
from barlake.llm.recompression import fingerprint_windows
from barlake.llm.words import TokenHashes, split_terms
from barlake.workspace import materialize, materialize_with_metrics

# An item's term counts as matched if it is part of an n-gram of this size that also occurs in the passage.
NGRAM_SIZE = 4
# This many consecutive matched terms count as a leak, even if they are a small fraction of the item.
LEAK_RUN_LENGTH = 13
# Matching this fraction and number of question terms is a leak at any answer length. Fewer may be a common phrase.
LEAK_QUESTION_FRACTION = 0.8
LEAK_QUESTION_TERMS = 8
# Approximate number of item terms per index block, at about 70 bytes each.
BLOCK_TERMS = 1_000_000
TERMS_PER_CHUNK = 1 << 19
# Thresholds are lowered by this fraction so that rounding error cannot drop a passage exactly at the threshold.
ROUNDING_MARGIN = 1e-6

# The answer is the text after an answer label or, failing that, after the last question mark or sentence boundary.
ANSWER_PATTERNS = (
    r"(?is)^(.*)\banswer\s*:(.*)$",
    r"(?s)^(.*\?)(.*)$",
    r"(?s)^(.*[.!]\s)\s*+(\S.*)$",
    r"(?s)^(.*)()$",
)


def split_benchmark_items(
    benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """Parse benchmark items into `item_id`, `question` and `answer`. A single sentence has an empty answer."""
    text = sanitize_text(text_column)

    def extract(group: int) -> Column:
        return coalesce(
            *(
                when(text.rlike(regex), regexp_extract(text, regex, group))
                for regex in ANSWER_PATTERNS
            )
        )

    return benchmark.select(
        column(id_column).alias("item_id"),
        extract(1).alias("question"),
        extract(2).alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_score: float = 0.25,
    min_overlap: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return one row per document and leaked benchmark item. `items` has `item_id`, `question` and `answer` columns.

    An item leaks if a passage matches at least `min_overlap` of its terms, `LEAK_RUN_LENGTH` consecutive terms, or at
    least `LEAK_QUESTION_TERMS` terms covering `LEAK_QUESTION_FRACTION` of its question. Case, punctuation and
    whitespace are ignored. There is no answer-only rule, since an answer alone is often just a well-known fact.

    Each row has both ids and the best passage's `score`, `overlap`, `question_overlap` and `answer_overlap` (null for
    an empty part). `leaked` indicates which parts meet `min_overlap`: `question`, `answer`, `both`, or `excerpt` for
    neither. `score` is the BM25 score as a fraction of the item's score against itself. The retrieval threshold is
    `min_score`, lowered for items whose leaks could score less, so `min_score` affects performance but not results.

    Empty documents and items with fewer than `NGRAM_SIZE` terms never match. Duplicate ids on either side produce a
    single row, and null is treated as a regular id. Texts are never truncated.
    """
    if not (0 < min_score < 1 and 0 < min_overlap <= 1):
        raise ValueError("min_score must lie in (0, 1) and min_overlap in (0, 1]")
    texts = select_id_and_text(documents, id_column, text_column)
    schema = "id long, item_id long, overlap double, score double, question_overlap double, answer_overlap double"
    block_matches = [
        materialize(map_partitions(texts, block.scan, schema))
        for block in _build_index_blocks(items, min_score, min_overlap, block_terms)
    ]
    best_match = F.max(
        struct("overlap", "score", "question_overlap", "answer_overlap")
    ).alias("best")
    question, answer = (
        nanvl(f"best.{part}_overlap", lit(None)) for part in ("question", "answer")
    )
    leak_type = when(
        question >= min_overlap,
        when(answer >= min_overlap, "both").otherwise("question"),
    )
    pairs = (
        reduce(DataFrame.union, block_matches).groupBy("id", "item_id").agg(best_match)
    )
    return pairs.select(
        col("id").alias(id_column),
        "item_id",
        "best.score",
        "best.overlap",
        question.alias("question_overlap"),
        answer.alias("answer_overlap"),
        leak_type.when(answer >= min_overlap, "answer")
        .otherwise("excerpt")
        .alias("leaked"),
    )


def drop_contaminated(
    documents: DataFrame, leaks: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Drop documents whose id appears in `leaks`, the output of `find_leaks`. All columns are preserved."""
    contaminated_ids = IdSet(leaks.select(column(id_column).alias("id")))
    rows = documents.select(
        column(id_column).cast("long").alias("id"), struct("*").alias("row")
    )
    return contaminated_ids.drop(rows).select("row.*")


def _build_index_blocks(
    items: DataFrame, min_score: float, min_overlap: float, block_terms: int
) -> Iterator["_ItemIndex"]:
    """Yield the item index one block at a time. All blocks share benchmark-wide statistics and passage length."""
    question = sanitize_text("question")
    answer = sanitize_text("answer")
    texts = items.select(
        col("item_id").cast("long"),
        question.alias("question"),
        concat_ws(" ", question, answer).alias("text"),
    )
    tokenized = map_pieces(
        texts.distinct(),
        _split_item_terms,
        "item_id long, question_terms long, terms array<long>",
    )
    num_terms = size("terms")
    tokenized, metrics = materialize_with_metrics(
        tokenized.filter(num_terms >= NGRAM_SIZE),
        items=count("*"),
        terms=F.sum(num_terms),
        longest=F.max(num_terms),
    )
    bm25 = Bm25(metrics["items"], metrics["terms"] or 0)
    term_col = explode(array_distinct("terms")).alias("term")
    doc_freqs = materialize(tokenized.select(term_col).groupBy("term").count())
    num_blocks = bm25.terms // block_terms + 1
    for block in range(num_blocks):
        block_items = tokenized.filter(
            pmod(xxhash64("item_id", "terms"), lit(num_blocks)) == block
        )
        counts = (
            doc_freqs.join(block_items.select(term_col).distinct(), "term", "left_semi")
            .toArrow()
            .sort_by("term")
        )
        idf = bm25.idf(*to_numpy_columns(counts, "count"))
        yield _ItemIndex(
            block_items.toArrow(),
            idf,
            bm25,
            metrics["longest"] or NGRAM_SIZE,
            min_score,
            min_overlap,
        )


def _split_item_terms(batch: pa.RecordBatch) -> tuple:
    terms = split_terms(batch["text"])
    return (
        batch["item_id"],
        split_terms(batch["question"]).counts,
        to_list_array(terms.hashes.view(np.int64), terms.offsets),
    )


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


class _ItemIndex:
    """Index over one block of benchmark items, used by tasks to retrieve and verify leak candidates."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        bm25: Bm25,
        stride: int,
        min_score: float,
        min_overlap: float,
    ):
        self._stride = stride
        self._min_overlap = min_overlap
        self._ids = items["item_id"].combine_chunks()
        self._question_terms = items["question_terms"].to_numpy()
        terms, offsets = flatten_list_array(items["terms"].combine_chunks())
        self._items = TokenHashes(terms.view(np.uint64), offsets)
        self._grams = fingerprint_windows(self._items.hashes, NGRAM_SIZE)
        self._known_grams = np.unique(
            self._grams[
                concat_ranges(offsets[:-1], self._items.counts - NGRAM_SIZE + 1)
            ]
        )
        self._postings = postings = Postings.of(self._items)
        impacts = np.repeat(idf, postings.counts) * bm25.saturation(postings)
        impacts /= np.bincount(postings.documents, impacts)[postings.documents]
        # Split each term's impact across its positions in the item. A passage scores at least the sum of those matched.
        self._weights = np.empty(len(terms))
        posting_order = np.argsort(terms, kind="stable")
        self._weights[posting_order] = np.repeat(
            impacts / postings.frequencies, postings.frequencies
        )
        # Normalize by each item's threshold so that the search can compare all scores with 1.
        thresholds = np.minimum(self._least_leak_scores(), min_score) * (
            1 - ROUNDING_MARGIN
        )
        self._index = BlockMaxIndex(postings, impacts / thresholds[postings.documents])

    def scan(self, batches: Batches) -> Iterator[tuple]:
        for chunk in pieces(batches):
            terms = split_terms(chunk["text"])
            passage_counts = np.maximum((terms.counts - 1) // self._stride, 1)
            doc_idx = parent_indices(passage_counts)
            starts = terms.offsets[doc_idx] + self._stride * concat_ranges(
                np.zeros_like(passage_counts), passage_counts
            )
            ends = np.minimum(starts + 2 * self._stride, terms.offsets[doc_idx + 1])
            ngrams = fingerprint_windows(terms.hashes, NGRAM_SIZE)
            for passage_idx, item_idx in self._retrieve(
                terms.hashes.view(np.int64), ngrams, starts, ends
            ):
                is_leak, *overlaps = self._verify(
                    ngrams, starts[passage_idx], ends[passage_idx], item_idx
                )
                if is_leak.any():
                    passage_idx, item_idx, overlap, *qa_overlaps = (
                        values[is_leak] for values in (passage_idx, item_idx, *overlaps)
                    )
                    score = self._score(
                        terms.hashes, starts[passage_idx], ends[passage_idx], item_idx
                    )
                    yield chunk["id"].take(doc_idx[passage_idx]), self._ids.take(
                        item_idx
                    ), overlap, score, *qa_overlaps

    def _least_leak_scores(self) -> np.ndarray:
        """Return a per-item lower bound on the score of a leak's matched terms, across all leak rules."""
        starts = self._items.offsets[:-1]
        lengths = self._items.counts
        num_windows = np.maximum(lengths - LEAK_RUN_LENGTH + 1, 0)
        window_starts = concat_ranges(starts, num_windows)
        window_scores = sum(
            self._weights[window_starts + step] for step in range(LEAK_RUN_LENGTH)
        )
        run_bound = np.where(
            num_windows > 0,
            reduce_lists(np.minimum, window_scores, counts_to_offsets(num_windows)),
            np.inf,
        )
        question_bound = self._lightest(self._question_terms, LEAK_QUESTION_FRACTION)
        question_bound[self._question_terms < LEAK_QUESTION_TERMS] = np.inf
        return np.minimum.reduce(
            [run_bound, question_bound, self._lightest(lengths, self._min_overlap)]
        )

    def _lightest(self, lengths: np.ndarray, fraction: float) -> np.ndarray:
        """Return the minimum total weight of positions covering `fraction` of each item's first `lengths` terms."""
        item_idx = parent_indices(lengths)
        weights = self._weights[concat_ranges(self._items.offsets[:-1], lengths)]
        is_needed = (
            concat_ranges(np.zeros_like(lengths), lengths) / lengths[item_idx]
            < fraction
        )
        return reduce_lists(
            np.add,
            weights[np.lexsort((weights, item_idx))] * is_needed,
            counts_to_offsets(lengths),
        )

    def _retrieve(
        self,
        terms: np.ndarray,
        ngrams: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage and item indices of all candidates, in chunks small enough to verify."""
        # Only terms within an item n-gram can count as matched. Querying the rest would only add false positives.
        in_known_ngram = np.zeros(len(terms), bool)
        in_known_ngram[
            np.flatnonzero(_isin_sorted(ngrams, self._known_grams))[:, None]
            + np.arange(NGRAM_SIZE)
        ] = True
        found, posting_lists = self._postings.find(terms[in_known_ngram])
        positions = np.flatnonzero(in_known_ngram)[found]
        lo, hi = np.searchsorted(positions, (starts, ends))
        query_keys = np.sort(
            parent_indices(hi - lo) << 32 | posting_lists[concat_ranges(lo, hi - lo)]
        )
        query_keys = query_keys[find_runs(query_keys)[0]]
        passages, queries = np.unique(query_keys >> 32, return_inverse=True)
        for query_idx, item_idx, _ in self._index.search(
            queries, query_keys & 0xFFFFFFFF, np.ones(len(passages))
        ):
            for chunk in slice_by_budget(
                np.full(len(item_idx), 3 * self._stride), TERMS_PER_CHUNK
            ):
                yield passages[query_idx[chunk]], item_idx[chunk]

    def _score(
        self,
        terms: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Return each candidate's full-passage BM25 score, as a fraction of the item's score against itself."""
        lengths = self._items.counts[item_idx]
        positions = concat_ranges(self._items.offsets[item_idx], lengths)
        passage_keys = np.sort(
            combine(
                terms[concat_ranges(starts, ends - starts)],
                parent_indices(ends - starts),
            )
        )
        is_shared = _isin_sorted(
            combine(self._items.hashes[positions], parent_indices(lengths)),
            passage_keys,
        )
        return reduce_lists(
            np.add, self._weights[positions] * is_shared, counts_to_offsets(lengths)
        )

    def _verify(
        self,
        ngrams: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        item_idx: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each candidate's leak flag and its item, question and answer overlap (NaN for an empty part)."""
        lengths = self._items.counts[item_idx]
        question_lengths = self._question_terms[item_idx]
        num_passage_ngrams = np.maximum(ends - starts - NGRAM_SIZE + 1, 0)
        num_item_ngrams = lengths - NGRAM_SIZE + 1
        passage_keys = np.sort(
            combine(
                ngrams[concat_ranges(starts, num_passage_ngrams)],
                parent_indices(num_passage_ngrams),
            )
        )
        item_keys = combine(
            self._grams[concat_ranges(self._items.offsets[item_idx], num_item_ngrams)],
            parent_indices(num_item_ngrams),
        )
        is_shared = _isin_sorted(item_keys, passage_keys)

        offsets = counts_to_offsets(lengths)
        is_matched = np.zeros(offsets[-1], bool)
        is_matched[
            concat_ranges(offsets[:-1], num_item_ngrams)[is_shared, None]
            + np.arange(NGRAM_SIZE)
        ] = True
        total_matches = reduce_lists(np.add, is_matched, offsets)
        question_matches = reduce_lists(
            np.add,
            is_matched[concat_ranges(offsets[:-1], question_lengths)],
            counts_to_offsets(question_lengths),
        )
        run_starts, run_lengths = find_runs(parent_indices(num_item_ngrams), is_shared)
        match_lengths = (run_lengths + NGRAM_SIZE - 1) * is_shared[run_starts]
        longest_match = reduce_lists(
            np.maximum,
            match_lengths,
            np.searchsorted(run_starts, counts_to_offsets(num_item_ngrams)),
        )
        with np.errstate(invalid="ignore"):
            overlap = total_matches / lengths
            question_overlap = question_matches / question_lengths
            answer_overlap = (total_matches - question_matches) / (
                lengths - question_lengths
            )
        is_question_leak = (question_matches >= LEAK_QUESTION_TERMS) & (
            question_overlap >= LEAK_QUESTION_FRACTION
        )
        is_leak = (
            (overlap >= self._min_overlap)
            | (longest_match >= LEAK_RUN_LENGTH)
            | is_question_leak
        )
        return [is_leak, overlap, question_overlap, answer_overlap]

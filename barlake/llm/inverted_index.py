"""One shard of an inverted index, searched by block-max WAND (Ding and Suel, "Faster top-k document retrieval using
block-max indexes", 2011).

WAND advances cursors from one *pivot* to the next: a document whose score upper bound reaches the threshold. This
implementation is vectorized and finds all pivots in a shard for a batch of queries at once:

1. A query's longest posting lists form its *tail*, as long as the sum of their maximum impacts stays well below the
   threshold. A document that appears only in tail lists cannot be a pivot, so they are never traversed.
2. The rest are *lead* lists. A document is a pivot if its lead score plus the tail's maxima reaches the threshold.
3. Shallow move: recheck each pivot using the tail's block maxima instead of its list maxima.
4. Deep move: look up the tail postings only for the remaining pivots.

Pruning uses only upper bounds, so it never drops a document that reaches the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from barlake.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    find_runs,
    slice_by_budget,
)
from barlake.llm.words import TokenHashes

BLOCK_DOCUMENTS = 16
# Number of longest posting lists per shard that get block maxima and random access. Skipping shorter ones saves nothing.
SKIPPABLE_LISTS = 128
# Maximum tail score as a fraction of the threshold. Any value below 1 is safe, but near 1 every document is a pivot.
TAIL_SHARE = 0.5
POSTINGS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer. `documents` and `terms` are corpus totals, and a score is the sum of `idf` times `saturation`."""

    documents: int
    terms: int
    k1: float = 1.2
    b: float = 0.75

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def saturation(self, postings: "Postings") -> np.ndarray:
        norms = self.k1 * (
            1 - self.b + self.b * self.documents / max(self.terms, 1) * postings.lengths
        )
        return (
            postings.frequencies
            * (self.k1 + 1)
            / (postings.frequencies + norms[postings.documents])
        )


@dataclass(frozen=True)
class Postings:
    """Concatenated posting lists: each of the sorted `terms` has `counts` (document index, term frequency) pairs."""

    terms: np.ndarray
    counts: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: TokenHashes) -> "Postings":
        terms, term_ids = np.unique(tokens.hashes.view(np.int64), return_inverse=True)
        entries = np.sort(term_ids << 32 | parent_indices(tokens.counts))
        run_starts, frequencies = find_runs(entries)
        entries = entries[run_starts]
        return cls(
            terms,
            np.bincount(entries >> 32),
            entries & 0xFFFFFFFF,
            frequencies,
            tokens.counts,
        )

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `terms` that have a posting list, and the indices of those lists."""
        list_ids = np.searchsorted(self.terms, terms)
        found = np.flatnonzero(list_ids < len(self.terms))
        found = found[self.terms[list_ids[found]] == terms[found]]
        return found, list_ids[found]


class BlockMaxIndex:
    """Index of postings with non-negative impacts. A document's score is the sum of its impacts for the query terms."""

    def __init__(self, postings: Postings, impacts: np.ndarray):
        self._counts = postings.counts
        self._documents = postings.documents
        self._impacts = impacts
        self._offsets = counts_to_offsets(postings.counts)
        num_blocks = len(postings.lengths) // BLOCK_DOCUMENTS + 1
        self._width = num_blocks * BLOCK_DOCUMENTS

        long_lists = np.flatnonzero(postings.counts >= num_blocks)
        long_lists = long_lists[
            np.argsort(-postings.counts[long_lists], kind="stable")[:SKIPPABLE_LISTS]
        ]
        self._slots = np.full(len(postings.terms), -1)
        self._slots[long_lists] = np.arange(len(long_lists))
        entries = concat_ranges(self._offsets[long_lists], postings.counts[long_lists])
        self._direct = np.zeros((self._width, len(long_lists)))
        self._direct[
            postings.documents[entries], parent_indices(postings.counts[long_lists])
        ] = impacts[entries]
        self._block_maxima = self._direct.reshape(
            num_blocks, BLOCK_DOCUMENTS, len(long_lists)
        ).max(axis=1)
        self._list_maxima = reduce_lists(np.maximum, impacts, self._offsets)[long_lists]
        self.postings_read = 0

    def search(
        self, query_ids: np.ndarray, list_ids: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, document indices and scores for all matches that reach their query's threshold.

        `query_ids` and `list_ids` have one entry per distinct query term, sorted by query. Thresholds must be positive.
        """
        query_offsets = np.searchsorted(query_ids, np.arange(len(thresholds) + 1))
        costs = (
            reduce_lists(np.add, self._counts[list_ids], query_offsets)
            + self._width
            + SKIPPABLE_LISTS
        )
        for chunk in slice_by_budget(costs, POSTINGS_PER_CHUNK):
            terms = slice(query_offsets[chunk.start], query_offsets[chunk.stop])
            query, *match = self._matches(
                query_ids[terms] - chunk.start, list_ids[terms], thresholds[chunk]
            )
            yield query + chunk.start, *match

    def _matches(
        self, query_ids: np.ndarray, list_ids: np.ndarray, thresholds: np.ndarray
    ) -> tuple:
        tail, is_lead = self._split_off_tails(query_ids, list_ids, thresholds)
        lead_scores = self._traverse(
            query_ids[is_lead], list_ids[is_lead], len(thresholds)
        )

        pivots = np.flatnonzero(
            lead_scores >= (thresholds - tail @ self._list_maxima)[:, None]
        )
        (query, document), score = (
            np.divmod(pivots, self._width),
            lead_scores.ravel()[pivots],
        )

        tail_bound = (tail @ self._block_maxima.T)[query, document // BLOCK_DOCUMENTS]
        candidates = np.flatnonzero(
            (tail_bound > 0) & (score + tail_bound >= thresholds[query])
        )
        for rows in np.array_split(
            candidates, len(candidates) * SKIPPABLE_LISTS // POSTINGS_PER_CHUNK + 1
        ):
            score[rows] += np.einsum(
                "ij,ij->i", tail[query[rows]], self._direct[document[rows]]
            )
        is_match = score >= thresholds[query]
        return query[is_match], document[is_match], score[is_match]

    def _split_off_tails(
        self, query_ids: np.ndarray, list_ids: np.ndarray, thresholds: np.ndarray
    ) -> tuple:
        """Return an indicator matrix of the skippable lists in each query's tail, and a mask of the lead terms."""
        skippable = np.flatnonzero(self._slots[list_ids] >= 0)
        indices = query_ids[skippable], self._slots[list_ids[skippable]]
        tail = np.zeros((len(thresholds), len(self._list_maxima)))
        tail[indices] = 1
        tail[
            np.cumsum(tail * self._list_maxima, axis=1)
            > TAIL_SHARE * thresholds[:, None]
        ] = 0
        is_lead = np.ones(len(list_ids), bool)
        is_lead[skippable] = tail[indices] == 0
        return tail, is_lead

    def _traverse(
        self, query_ids: np.ndarray, list_ids: np.ndarray, num_queries: int
    ) -> np.ndarray:
        lengths = self._counts[list_ids]
        entries = concat_ranges(self._offsets[list_ids], lengths)
        self.postings_read += len(entries)
        flat_indices = np.repeat(query_ids * self._width, lengths)
        flat_indices += self._documents.take(entries)
        scores = np.zeros((num_queries, self._width))
        np.add.at(scores.ravel(), flat_indices, self._impacts.take(entries))
        return scores

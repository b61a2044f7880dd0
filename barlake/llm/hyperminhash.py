"""HyperMinHash sketches of word shingle sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2020).

The high bits of a shingle's hash select a bucket. The sketch stores each bucket's minimum hash in a 16-bit register:
its leading-zero count and the ten bits after the leading one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlake.llm.arrays import (
    combine,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from barlake.llm.words import split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0

# Maximum probability that a pair exactly at the threshold shares no band. It drops sharply above the threshold.
FALSE_NEGATIVE_RATE = 1e-5
# A pair is verified unless its estimate is this many standard errors below the threshold.
MARGIN = 5
WORDS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class ShingleSets:
    """Distinct 64-bit shingle hashes for a batch of texts, sorted in ascending order within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.offsets[text] : self.offsets[text + 1]]


class SharedShingles:
    """Per-row bitsets for exact intersection sizes within groups. Each shingle shared within a group gets one bit."""

    def __init__(self, sets: ShingleSets, groups: np.ndarray):
        rows = parent_indices(sets.sizes)
        group_shingle_keys = (
            groups[rows] << 32 | np.unique(sets.hashes, return_inverse=True)[1]
        )
        shingles, inverse, doc_freqs = np.unique(
            group_shingle_keys, return_inverse=True, return_counts=True
        )
        shared_offsets = counts_to_offsets(doc_freqs > 1)
        group_starts, group_sizes = find_runs(shingles >> 32)
        bit_positions = shared_offsets[:-1] - np.repeat(
            shared_offsets[group_starts], group_sizes
        )
        is_shared = doc_freqs[inverse] > 1
        rows = rows[is_shared]
        bits = bit_positions[inverse[is_shared]]
        self._words = np.zeros((len(groups), bits.max(initial=0) // 64 + 1), np.uint64)
        np.add.at(
            self._words.ravel(),
            rows * self._words.shape[1] + bits // 64,
            1 << (bits % 64).astype(np.uint64),
        )

    def count(self, pairs: np.ndarray) -> np.ndarray:
        """Count the shingles shared by each pair of rows. Both rows must belong to the same group."""
        chunks = np.array_split(
            pairs, len(pairs) * self._words.shape[1] // WORDS_PER_CHUNK + 1
        )
        intersections = (
            self._words[chunk[:, 0]] & self._words[chunk[:, 1]] for chunk in chunks
        )
        return np.concatenate(
            [
                np.bitwise_count(words).sum(axis=1, dtype=np.int64)
                for words in intersections
            ]
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's distinct `width`-word shingles, after lowercasing ASCII letters.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    widths = np.repeat(np.minimum(words.counts, width), counts)
    hashes = words.hashes[starts]
    for step in range(1, width):
        hashes = np.where(
            step < widths,
            combine(hashes, words.hashes.take(starts + step, mode="clip")),
            hashes,
        )
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1], offsets[1:]):
        hashes[start:end].sort()
    distinct_idx, _ = find_runs(parent_indices(counts), hashes)
    return ShingleSets(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))


def sketch(sets: ShingleSets) -> np.ndarray:
    """Compute the sketch of each set, as one row of `BUCKETS` registers."""
    set_idx = parent_indices(sets.sizes)
    buckets = sets.hashes >> (64 - BUCKET_BITS)
    min_idx, _ = find_runs(set_idx, buckets)
    # The next 53 bits fit exactly in a double, whose exponent and mantissa give the two parts of the register.
    fraction, exponent = np.frexp(
        ((sets.hashes[min_idx] << BUCKET_BITS >> 11) | 1).astype(np.float64)
    )
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.full((len(sets.sizes), BUCKETS), EMPTY_REGISTER, np.uint16)
    registers[set_idx[min_idx], buckets[min_idx]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def expected_collisions(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash x is exponentially distributed, and a register cannot distinguish values within about
    x / (2 ln 2 * 2 ** MANTISSA_BITS). The result is that width integrated against both densities.
    """
    load = (size + other_size) / BUCKETS
    balance = size / (size + other_size) * other_size / (size + other_size)
    return (
        BUCKETS
        * balance
        * (1 - np.exp(-load) * (1 + load))
        / (2 * np.log(2) * (1 << MANTISSA_BITS))
    )


def estimate_jaccard(
    registers: np.ndarray,
    other_registers: np.ndarray,
    size: np.ndarray,
    other_size: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the occupied bucket count for pairs of non-empty sets."""
    matches = np.count_nonzero(
        (registers == other_registers) & (registers != EMPTY_REGISTER), axis=1
    )
    occupied = np.count_nonzero(registers | other_registers, axis=1)
    collisions = expected_collisions(size, other_size)
    return (matches - collisions) / (occupied - collisions), occupied


def may_reach_threshold(
    threshold: float, estimate: np.ndarray, occupied: np.ndarray
) -> np.ndarray:
    """Return whether the true similarity could reach `threshold`, given the estimate's margin of error."""
    return (
        estimate
        >= threshold
        - MARGIN * np.sqrt(threshold * (1 - threshold) / occupied)
        - 1 / occupied
    )


class LshBanding:
    """Splits sketches into the widest LSH bands that stay within `FALSE_NEGATIVE_RATE` for pairs at the threshold.

    Empty registers would make all short texts collide, so each empty bucket copies the first non-empty one in its own
    random probe order (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017).
    """

    def __init__(self, threshold: float):
        valid_widths = (
            width
            for width in range(1, 33)
            if (1 - threshold**width) ** (BUCKETS // width) <= FALSE_NEGATIVE_RATE
        )
        self.width = max(valid_widths, default=1)
        self.bands = BUCKETS // self.width
        sort_keys = np.random.default_rng(0).random((BUCKETS, BUCKETS)) - np.eye(
            BUCKETS
        )
        probe_ranks = sort_keys.argsort(axis=0).argsort(axis=0)
        # Rows are source buckets and columns are targets. The low bits of a column's minimum hold its source's index.
        self._offers = (
            probe_ranks << BUCKET_BITS | np.arange(BUCKETS)[:, None]
        ).astype(np.uint16)

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash per sketch and band."""
        densified = registers.copy()
        for row in densified:
            row[:] = row[
                self._offers[row != EMPTY_REGISTER].min(axis=0, initial=0xFFFF)
                % BUCKETS
            ]
        keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64), (len(densified), 1)
        )
        for step in range(self.width):
            keys = combine(
                keys, densified[:, step * self.bands : (step + 1) * self.bands]
            )
        return keys.view(np.int64)

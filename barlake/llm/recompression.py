"""Recompression of word sequences (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).

Each round first replaces every run of a repeated symbol with a new symbol (block compression). It then partitions the
alphabet into left and right symbols and replaces every adjacent left-right pair (pair compression). A new symbol is
identified by a hash of what it replaces, and its side is derived from that hash and the round number. All tasks
therefore produce the same symbols and partitions without sharing a dictionary.

Identical passages compress identically except near their boundaries. To track this precisely, each symbol stores its
*context*: the range of words it depends on. Symbols whose context lies inside a window depend only on that window's
words, and the one with the greatest height is the window's *anchor*. Identical windows always have the same anchor.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from barlake.llm.arrays import GOLDEN_GAMMA, combine, mix64, find_runs

WINDOWS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Symbols:
    """Parallel arrays of symbol hashes (`names`), word ranges [`start`, `end`) and context ranges [`low`, `high`)."""

    names: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "Symbols":
        indices = np.flatnonzero(mask)
        return Symbols(*(values[indices] for values in vars(self).values()))


def compute_window_anchors(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor hash of each sliding window of `window` words."""
    starts = range(0, len(word_hashes) - window + 1, WINDOWS_PER_CHUNK)
    chunks = (
        word_hashes[start : start + WINDOWS_PER_CHUNK + window - 1] for start in starts
    )
    anchors = [
        _select_anchors(_recompress(chunk, window), len(chunk), window)
        for chunk in chunks
    ]
    return np.concatenate([word_hashes[:0], *anchors])


def fingerprint_windows(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return a fingerprint of each sliding window of `window` words, computed by prefix doubling."""
    fingerprints, width = word_hashes, 1
    while width < window:
        step = min(width, window - width)
        fingerprints = combine(fingerprints[:-step], fingerprints[step:])
        width = width + step
    return fingerprints


def _recompress(word_hashes: np.ndarray, window: int) -> Symbols:
    """Compress until no context fits in a window, and return the input words plus the symbols from every round."""
    positions = np.arange(len(word_hashes) + 1, dtype=np.int32)
    symbols = Symbols(
        word_hashes, positions[:-1], positions[1:], positions[:-1], positions[1:]
    )
    levels = [symbols]
    for round_number in count(1):
        symbols, is_run = _compress_runs(symbols, word_hashes)
        levels.append(symbols.where(is_run))
        symbols, is_pair = _compress_pairs(symbols, round_number)
        levels.append(symbols.where(is_pair))
        if (symbols.high - symbols.low).min() > window:
            return Symbols(
                *map(np.concatenate, zip(*(vars(level).values() for level in levels)))
            )


def _compress_runs(
    symbols: Symbols, word_hashes: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    first, lengths = find_runs(symbols.names)
    last, is_run = first + lengths - 1, lengths > 1
    hashes = symbols.names[first]
    start = symbols.start[first]
    end = symbols.end[last]
    hashes[is_run] = combine(hashes[is_run], lengths[is_run])
    # One adjacent word usually proves that the neighbouring symbol differs. If not, include that symbol's full context.
    may_extend_left = word_hashes.take(start - 1, mode="clip") == word_hashes.take(
        end - 1
    )
    may_extend_right = word_hashes.take(end, mode="clip") == word_hashes.take(start)
    low = np.minimum(symbols.low.take(first - may_extend_left, mode="clip"), start - 1)
    high = np.maximum(symbols.high.take(last + may_extend_right, mode="clip"), end + 1)
    return Symbols(hashes, start, end, low, high), is_run


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    hash_multiplier = mix64(np.array([round_number], np.uint64) * GOLDEN_GAMMA) | 1
    is_left = (symbols.names * hash_multiplier).view(np.int64) < 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    first = np.flatnonzero(~np.roll(is_pair_start, 1))
    is_pair = is_pair_start[first]
    last = first + is_pair
    pair_indices = np.flatnonzero(is_pair)
    hashes = symbols.names[first]
    hashes[pair_indices] = combine(
        hashes[pair_indices], symbols.names[last[pair_indices]]
    )
    # An unpaired right symbol depends on its predecessor, and an unpaired left symbol on its successor.
    low = symbols.low.take(first - ~is_left[first], mode="clip")
    high = symbols.high.take(last + is_left[last], mode="clip")
    return Symbols(hashes, symbols.start[first], symbols.end[last], low, high), is_pair


def _select_anchors(symbols: Symbols, num_words: int, window: int) -> np.ndarray:
    """Return the hash of the highest symbol whose context fits each window, breaking ties by hash, round and position.

    Height is the floor of the logarithm of the length. This coarse measure lets more windows share an anchor.
    """
    num_windows = num_words - window + 1
    first_window = np.maximum(symbols.high - window, 0)
    last_window = np.minimum(symbols.low, num_windows - 1)
    candidates = np.flatnonzero(first_window <= last_window)
    first_window = first_window[candidates]
    last_window = last_window[candidates]
    heights = np.frexp((symbols.end - symbols.start)[candidates])[1].astype(np.int64)
    rank = (
        heights << 44
        | (symbols.names[candidates] >> 48).view(np.int64) << 28
        | candidates
    )
    # Reverse sparse table: cover each range with two overlapping ranges of size 2 ** level, then propagate maxima down.
    level = np.frexp(last_window - first_window + 1)[1] - 1
    max_ranks = np.zeros((window.bit_length(), num_windows), np.int64)
    np.maximum.at(max_ranks.ravel(), level * num_windows + first_window, rank)
    np.maximum.at(
        max_ranks.ravel(), level * num_windows + last_window + 1 - (1 << level), rank
    )
    for lower in reversed(range(len(max_ranks) - 1)):
        half = 1 << lower
        np.maximum(max_ranks[lower], max_ranks[lower + 1], out=max_ranks[lower])
        np.maximum(
            max_ranks[lower, half:],
            max_ranks[lower + 1, :-half],
            out=max_ranks[lower, half:],
        )
    return symbols.names[max_ranks[0] & ((1 << 28) - 1)]

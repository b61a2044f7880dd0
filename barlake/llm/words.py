"""Vectorized tokenization and hashing of text batches, without allocating a Python object per token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlake.llm.arrays import (
    GOLDEN_GAMMA,
    combine,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))
# A search term is a maximal run of letters, digits and combining marks.
IS_TERM_BYTE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"

# Tokens are read eight bytes at a time. This padding separates texts and keeps the last read inside the buffer.
PADDING = " " * 8
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenHashes:
    """Ordered 64-bit token hashes for a batch of texts, with the offset of each text's first token."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array) -> TokenHashes:
    """Split each text on ASCII whitespace and hash the words without normalizing them."""
    return _tokenize(texts, IS_WORD_BYTE)


def split_terms(texts: pa.Array) -> TokenHashes:
    """Split each text into lowercase search terms and hash them."""
    return _tokenize(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        IS_TERM_BYTE,
    )


def to_padded_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, each followed by `PADDING`, and their start offsets."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", PADDING)
    offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def _tokenize(texts: pa.Array, is_token_byte: bytes) -> TokenHashes:
    data, offsets = to_padded_bytes(texts)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(is_token_byte), bool), prepend=False)
    )
    starts, ends = boundaries[0::2], boundaries[1::2]
    return TokenHashes(
        _hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    u64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
    hashes = mix64(
        (u64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_idx = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_idx] - 1) // 8
    token_idx = np.repeat(long_idx, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    chunks = (
        u64_view[starts[token_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - offsets, 8)]
    )
    hashes[long_idx] = combine(
        hashes[long_idx],
        np.add.reduceat(
            combine(mix64(chunks), offsets), counts_to_offsets(n_extra)[:-1]
        ),
    )
    return hashes

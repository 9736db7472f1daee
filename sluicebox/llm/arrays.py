"""Vectorised tokenisation and hashing of text batches stored as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**20

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# UTF-8 prefixes of Latin-1, general and CJK punctuation, as
# (first byte, min second byte, max second byte, sequence length).
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat array: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


class TokenizedTexts(NamedTuple):
    """Token hashes for each text, with each token's start and end offsets in `texts.values`."""

    texts: RaggedArray
    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    def byte_offset(self, rows: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Return each token's byte offset in its text, or the text length if past the last token."""
        token_starts = np.append(self.starts, len(self.texts.values))[
            self.hashes.offsets[rows] + token_indices
        ]
        return (
            np.minimum(token_starts, self.texts.offsets[rows + 1])
            - self.texts.offsets[rows]
        )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes in `column`."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        chunk_starts = run_starts((np.cumsum(lengths) - lengths) // chunk_bytes)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def encode_utf8(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, offsets - offsets[0])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, k)` with `k < counts[i]`, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(counts)[group_ids]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor. The first is always True."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(changes(values))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mix with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by combining windows that double in size."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def hash_ngrams(tokens: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of bytes or word hashes."""
    return sliding_reduce(
        tokens.astype(np.uint64) + _GOLDEN_GAMMA, ngram_size, _combine_hashes
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MIX_MULTIPLIER_1
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, without normalisation."""
    encoded = encode_utf8(texts)
    return _tokenize_by_mask(
        encoded, (encoded.values != 0x20) & ~_between(encoded.values, 0x09, 0x0D)
    )


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, dropping punctuation."""
    encoded = encode_utf8(pc.utf8_lower(texts))
    data = encoded.values
    token_mask = (data >= 0x80) | _between(data, *b"az") | _between(data, *b"09")
    for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
        punct_starts = np.flatnonzero(data[: 1 - length] == lead_byte)
        punct_starts = punct_starts[_between(data[punct_starts + 1], low, high)]
        token_mask[punct_starts[:, None] + np.arange(length)] = False
    return _tokenize_by_mask(encoded, token_mask)


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _tokenize_by_mask(texts: RaggedArray, token_mask: np.ndarray) -> TokenizedTexts:
    is_continuation = np.zeros(len(token_mask) + 1, bool)
    is_continuation[1:-1] = token_mask[1:] & token_mask[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(token_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(token_mask & ~is_continuation[1:]) + 1
    hashes = _hash_slices(texts.values, starts, ends)
    return TokenizedTexts(
        texts, RaggedArray(hashes, np.searchsorted(starts, texts.offsets)), starts, ends
    )


def _hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices in 8-byte chunks, mixing in each chunk's distance from the end of its slice."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    slice_ids, chunk_indices = expand_counts(chunk_counts)
    chunk_starts = starts[slice_ids] + (chunk_indices << 3)
    remaining = (ends[slice_ids] - chunk_starts).view(np.uint64)
    chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining, 8))
    prefix_sums = np.cumsum(mix64(mix64(chunks) + remaining * _GOLDEN_GAMMA))[
        np.cumsum(chunk_counts) - 1
    ]
    return np.diff(prefix_sums, prepend=np.uint64(0))

"""Winnowing: split sequences into pieces so that equal windows fall in pieces with equal anchors.

A window's anchor is its minimum-hash n-gram, leftmost on ties (Schleimer, Wilkerson and Aiken,
2003). It depends only on the window's content, and adjacent windows usually share it. A piece is
a run of consecutive windows with the same anchor; every window belongs to exactly one piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import xxhash

from sluicebox.llm.arrays import RaggedArray, changes, hash_ngrams, sliding_reduce

_WINDOWS_PER_STEP = 2**20
_POSITION_MASK = np.uint64(2**32 - 1)


class Pieces(NamedTuple):
    """Each piece's sequence index, range in that sequence, anchor offset in the piece, and hashes."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor_offsets: np.ndarray
    anchors: np.ndarray
    digests: np.ndarray


def winnow(sequences: RaggedArray, window: int, anchor_length: int) -> Iterator[Pieces]:
    """Yield the pieces of all sequences, processing a bounded number of windows at a time."""
    for base in range(0, len(sequences.values) - window + 1, _WINDOWS_PER_STEP):
        chunk = sequences.values[base : base + _WINDOWS_PER_STEP + window - 1]
        ngram_hashes = hash_ngrams(chunk, anchor_length)
        packed_hashes = (ngram_hashes << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        window_minima = sliding_reduce(
            packed_hashes, window - anchor_length + 1, np.minimum
        )

        # A piece also ends where windows start or stop crossing a sequence boundary.
        is_start = changes(window_minima)
        boundaries = (
            np.concatenate([sequences.offsets, sequences.offsets - window + 1]) - base
        )
        is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(is_start)) + window - 1
        rows = sequences.row_of(base + starts)
        in_bounds = base + ends <= sequences.offsets[rows + 1]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        ends = ends[in_bounds]

        anchor_starts = (window_minima[starts] & _POSITION_MASK).view(np.int64)
        view, shift = memoryview(chunk), base - sequences.offsets[rows]
        ranges = zip(starts.tolist(), ends.tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in ranges], np.uint64
        )
        yield Pieces(
            rows,
            starts + shift,
            ends + shift,
            anchor_starts - starts,
            ngram_hashes[anchor_starts].view(np.int64),
            digests.view(np.int64),
        )

"""A BM25 inverted index that uses block-max WAND to find all entries meeting a score threshold.

The search follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes"
(2011). It is vectorised across queries, so each step takes only a few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from sluicebox.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    run_starts,
    sorted_distinct,
    expand_counts,
)

MAX_QUERIES = 2**15

_BM25_K1 = 1.2
_BM25_B = 0.75
_ROUNDING_TOLERANCE = 1e-9

# A cursor packs its query, entry and posting into one integer, in fields of this many bits.
_FIELD_BITS = 24
_FIELD_MASK = 2**_FIELD_BITS - 1
_EXHAUSTED = _FIELD_MASK


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class Bm25Index:
    """Postings sorted by term and entry, split into blocks that store their maximum impact.

    Impacts are normalised by each entry's score against itself. Scores therefore range from 0
    to 1, and a single threshold works for both long and short entries.
    """

    def __init__(self, entries: RaggedArray, block_size: int = 8):
        if len(entries.values) >= _FIELD_MASK // 2:
            raise ValueError(f"An index holds fewer than {_FIELD_MASK // 2:,} words")
        vocabulary, terms = np.unique(entries.values, return_inverse=True)
        lengths = entries.lengths
        keys, term_freqs = np.unique(
            terms << _FIELD_BITS | expand_counts(lengths)[0], return_counts=True
        )
        terms = keys >> _FIELD_BITS
        entry_ids = keys & _FIELD_MASK

        doc_freqs = np.bincount(terms)
        idf = np.log1p((len(lengths) - doc_freqs + 0.5) / (doc_freqs + 0.5))
        relative_lengths = lengths[entry_ids] * len(lengths) / max(lengths.sum(), 1)
        length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_lengths)
        impacts = idf[terms] * term_freqs * (_BM25_K1 + 1) / (term_freqs + length_norm)
        impacts /= np.bincount(entry_ids, impacts)[entry_ids]

        # End each posting list with a sentinel, in its own block, that no cursor can pass.
        list_ends = np.cumsum(doc_freqs)
        self.keys = np.insert(
            keys, list_ends, np.arange(len(doc_freqs)) << _FIELD_BITS | _EXHAUSTED
        )
        self.entries = self.keys & _FIELD_MASK
        self.impacts = np.insert(impacts, list_ends, 0)
        self.vocabulary = pd.Index(vocabulary)

        # Store list and block upper bounds per posting, so cursors can look them up directly.
        self.lists = lengths_to_offsets(doc_freqs + 1)[:-1]
        list_ids, positions = expand_counts(doc_freqs + 1)
        is_block_start = (positions % block_size == 0) | (self.entries == _EXHAUSTED)
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.cumsum(is_block_start) - 1
        self.term_maxima = np.maximum.reduceat(self.impacts, self.lists)[list_ids]
        self.block_maxima = np.maximum.reduceat(self.impacts, block_starts)[block_ids]
        self.block_ends = np.maximum.reduceat(self.entries, block_starts)[block_ids]

    def term_numbers(self, token_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each token hash, or -1 if it is out of vocabulary."""
        return self.vocabulary.get_indexer(token_hashes)

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: float) -> Hits:
        """Return all entries scoring at least `threshold`, for queries given as (query, term) pairs.

        Query IDs must be below `MAX_QUERIES`. Duplicate terms in a query are counted once.
        """
        postings = self.lists[terms]
        cursors = sorted_distinct(
            (queries << _FIELD_BITS | self.entries[postings]) << _FIELD_BITS | postings
        )
        results = [Hits(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        while len(cursors):
            cursors, hits = self._step(cursors, threshold - _ROUNDING_TOLERANCE)
            results.append(hits)
        return Hits(*map(np.concatenate, zip(*results)))

    def _step(self, cursors: np.ndarray, threshold: float) -> tuple[np.ndarray, Hits]:
        """Evaluate each query's pivot entry and advance the cursors at or before it."""
        # The pivot is the first entry at which the cumulative term upper bounds reach the threshold.
        starts = run_starts(cursors >> 2 * _FIELD_BITS)
        ends = np.append(starts[1:], len(cursors))
        upper_bounds = np.cumsum(self.term_maxima[cursors & _FIELD_MASK])
        pivots = np.searchsorted(
            upper_bounds, np.where(starts, upper_bounds[starts - 1], 0) + threshold
        )
        has_pivot = pivots < ends
        is_active = np.repeat(has_pivot, ends - starts)
        starts = starts[has_pivot]
        ends = ends[has_pivot]
        pivot_cursors = cursors[pivots[has_pivot]]
        queries = pivot_cursors >> 2 * _FIELD_BITS
        entries = pivot_cursors >> _FIELD_BITS & _FIELD_MASK
        pivot_ends = np.searchsorted(cursors, pivot_cursors | _FIELD_MASK, "right")
        counts = pivot_ends - starts
        offsets = lengths_to_offsets(counts)[:-1]
        leading = np.arange(counts.sum()) + np.repeat(starts - offsets, counts)
        target_entries = np.repeat(entries, counts)
        postings = self._seek(cursors[leading] & _FIELD_MASK, target_entries)

        # Score the pivot only if its block-max upper bound reaches the threshold.
        is_candidate = (
            np.add.reduceat(self.block_maxima[postings], offsets) >= threshold
        )
        matches = np.flatnonzero(
            np.repeat(is_candidate, counts) & (self.entries[postings] == target_entries)
        )
        group_ids = np.searchsorted(offsets, matches, "right") - 1
        scores = np.bincount(group_ids, self.impacts[postings[matches]], len(entries))
        is_hit = scores >= threshold

        # Otherwise skip ahead: no hit is possible until a block ends or the next cursor is reached.
        block_limits = np.minimum.reduceat(self.block_ends[postings], offsets) + 1
        next_term_entries = (
            cursors[np.minimum(pivot_ends, ends - 1)] >> _FIELD_BITS & _FIELD_MASK
        )
        skip_targets = np.minimum(
            block_limits, np.where(pivot_ends < ends, next_term_entries, _EXHAUSTED)
        )
        postings = self._seek(
            postings,
            np.repeat(np.where(is_candidate, entries + 1, skip_targets), counts),
        )
        new_entries = self.entries[postings]
        cursors[leading] = (
            np.repeat(queries << 2 * _FIELD_BITS, counts)
            | new_entries << _FIELD_BITS
            | postings
        )
        is_active[leading] = new_entries != _EXHAUSTED
        return np.sort(cursors[is_active]), Hits(
            queries[is_hit], entries[is_hit], scores[is_hit]
        )

    def _seek(self, postings: np.ndarray, target_entries: np.ndarray) -> np.ndarray:
        """Advance within each posting list to the first posting at or after the target entry."""
        # Most posting lists are short, so try a single step before binary search.
        postings = postings + (self.entries[postings] < target_entries)
        pending = np.flatnonzero(self.entries[postings] < target_entries)
        postings[pending] = np.searchsorted(
            self.keys,
            self.keys[postings[pending]] & ~_FIELD_MASK | target_entries[pending],
        )
        return postings

"""Build per-shard Burrows-Wheeler transforms (BWTs) of string collections and merge them.

A BWT lists the symbol preceding each suffix, in sorted suffix order. Each string has its own
terminator. Terminators sort before all bytes, in the order of their strings.
Symbols are 16-bit: 0 for any terminator, otherwise the byte value plus 1.
"""

from __future__ import annotations

import numpy as np

from sluicebox.llm.arrays import RaggedArray, changes

TERMINATOR = 0
EMPTY = np.zeros(0, np.uint16)


def transform(strings: RaggedArray) -> np.ndarray:
    """Compute the BWT of one shard. This is the only place where suffixes are sorted."""
    symbols = np.insert(
        strings.values.astype(np.uint16) + 1, strings.offsets[1:], TERMINATOR
    )
    size = len(symbols)
    ranks = _symbol_ranks(symbols)
    prefix_length = 1
    while True:
        # Pack the ranks of consecutive prefixes into one sort key to rank a longer prefix.
        rank_bits = max(int(ranks.max(initial=0)).bit_length(), 1)
        keys = np.zeros(size, np.int64)
        ranks_per_key = 63 // rank_bits
        for offset in range(0, ranks_per_key * prefix_length, prefix_length):
            keys <<= rank_bits
            keys[: max(size - offset, 0)] |= ranks[offset:]
        order = np.argsort(keys)
        is_distinct = changes(keys[order])
        if is_distinct.all():
            return symbols[order - 1]
        ranks[order] = np.cumsum(is_distinct)
        prefix_length *= ranks_per_key


def merge(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two BWTs and return the result with its longest common prefix (LCP) array.

    Both inputs are already in suffix order, so only the interleave is needed: which input each
    merged row comes from (Holt and McMillan, 2014). Rows sharing their first `h` symbols form a
    block. Each pass refines the interleave within blocks using the block `h` symbols ahead,
    which doubles `h`. A pass merges two sorted lists, so no re-sorting is needed.
    """
    left_size = len(left)
    symbols = np.concatenate([left, right])
    (left_first, left_next), (right_first, right_next) = _invert(left), _invert(right)
    next_rows = np.concatenate([left_next, right_next + left_size])
    keys = _symbol_ranks(np.concatenate([left_first, right_first]))
    passes = []
    while True:
        positions = _interleave(keys[:left_size], keys[left_size:])
        is_block_start = changes(_permute(keys, positions))
        if is_block_start.all():
            break
        block_ids = np.cumsum(is_block_start, dtype=np.int32)[positions]
        passes.append((block_ids, next_rows))
        keys = (block_ids.astype(np.int64) << 32) | block_ids[next_rows]
        next_rows = next_rows[next_rows]
    rows = _permute(np.arange(len(symbols)), positions)
    return symbols[rows], _compute_lcp(rows, passes)


def locate(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the string index and suffix length for each row of a BWT."""
    first_column, next_rows = _invert(symbols)
    lengths = (first_column != TERMINATOR).astype(np.int32)
    num_strings = len(symbols) - int(lengths.sum())
    while next_rows.max(initial=-1) >= num_strings:
        lengths = lengths + lengths[next_rows]
        next_rows = next_rows[next_rows]
    return next_rows, lengths


def _symbol_ranks(symbols: np.ndarray) -> np.ndarray:
    terminator_indices = np.flatnonzero(symbols == TERMINATOR)
    ranks = symbols.astype(np.int64) + len(terminator_indices)
    ranks[terminator_indices] = np.arange(len(terminator_indices))
    return ranks


def _invert(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first column and inverse LF mapping. Terminator rows map to themselves."""
    next_rows = np.argsort(symbols, kind="stable")
    first_column = symbols[next_rows]
    num_strings = np.searchsorted(first_column, TERMINATOR, "right")
    next_rows[:num_strings] = np.arange(num_strings)
    return first_column, next_rows


def _interleave(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the positions of the sorted `left` keys, then `right` keys, in their stable merge."""
    right_positions = np.searchsorted(left, right, "right") + np.arange(len(right))
    from_left = np.ones(len(left) + len(right), bool)
    from_left[right_positions] = False
    return np.concatenate([np.flatnonzero(from_left), right_positions])


def _permute(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    permuted = np.empty_like(values)
    permuted[positions] = values
    return permuted


def _compute_lcp(
    rows: np.ndarray, passes: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the LCP length of adjacent suffixes by binary lifting over the merge passes."""
    prev_rows = rows[:-1].copy()
    curr_rows = rows[1:].copy()
    lcp = np.zeros(len(rows), np.int32)
    for level, (block_ids, next_rows) in reversed(list(enumerate(passes))):
        matches = np.flatnonzero(block_ids[prev_rows] == block_ids[curr_rows])
        prev_rows[matches], curr_rows[matches] = (
            next_rows[prev_rows[matches]],
            next_rows[curr_rows[matches]],
        )
        lcp[matches + 1] += 1 << level
    return lcp

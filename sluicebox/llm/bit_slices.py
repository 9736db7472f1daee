"""Bit-sliced Hamming distance search that compares 64 fingerprints per machine word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from sluicebox.llm.arrays import run_starts, expand_counts

LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_PER_CHECK = 8
_COMPARISONS_PER_STEP = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit `lane` of `planes[bit, block]` is bit `bit` of fingerprint `64 * block + lane`.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    packed = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all `(i, j)` with `starts[i] <= j < i` and Hamming distance <= `radius`."""
    planes = to_bit_planes(fingerprints)
    rows = np.arange(len(fingerprints))
    block_counts = np.where(starts < rows, (rows - 1) // LANES - starts // LANES + 1, 0)
    batch_starts = run_starts(np.cumsum(block_counts) // _COMPARISONS_PER_STEP)
    for low, high in pairwise([*batch_starts, len(rows)]):
        queries, blocks = expand_counts(block_counts[low:high])
        queries += low
        blocks += starts[queries] // LANES
        lane_masks = _lane_mask_from(
            starts[queries] - LANES * blocks
        ) & ~_lane_mask_from(queries - LANES * blocks)
        queries, blocks, matches = _filter_lanes_by_distance(
            planes, fingerprints, queries, blocks, lane_masks, radius
        )
        hits, lanes = np.nonzero(_unpack_bits(matches))
        yield queries[hits], LANES * blocks[hits] + lanes


def _filter_lanes_by_distance(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter each block's lane mask to the lanes within Hamming distance `radius` of its query.

    Distances use bit-sliced counters, one word per counter bit, initialised to overflow as soon
    as the distance exceeds `radius`. A block is pruned once all its lanes have overflowed.
    """
    num_bits = max(radius.bit_length(), 1)
    bias = 2**num_bits - 1 - radius
    counters = np.array(
        [
            np.full(len(lane_masks), _ALL_LANES * (bias >> n & 1))
            for n in range(num_bits)
        ]
    )
    for first_plane in range(0, len(planes), _PLANES_PER_CHECK):
        values = fingerprints[queries]
        for bit in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            a, b = (
                planes[n][blocks] ^ (_ALL_LANES * (values >> n & 1))
                for n in (bit, bit + 1)
            )
            # A carry-save adder adds two planes at once and propagates only one carry.
            partial_sum = a ^ b
            carry = (a & b) | (partial_sum & counters[0])
            counters[0] ^= partial_sum
            for counter_plane in counters[1:]:
                counter_plane ^= carry
                carry &= ~counter_plane
            lane_masks &= ~carry
        is_active = lane_masks != 0
        queries, blocks, lane_masks = (
            queries[is_active],
            blocks[is_active],
            lane_masks[is_active],
        )
        counters = counters[:, is_active]
    return queries, blocks, lane_masks


def _lane_mask_from(start_lanes: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(start_lanes, 0, LANES - 1).astype(np.uint64)
    return np.where(start_lanes < LANES, shifted, np.uint64(0))


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    byte_view = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(byte_view, axis=1, bitorder="little")

"""64-bit SimHash aggregation and pigeonhole block masks for near-duplicate search."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64


def simhash(features: DataFrame, keys: Sequence[str], lane_bits: int = 32) -> DataFrame:
    """Group by `keys` and compute `fingerprint`, the strict bitwise majority of the `hash` values.

    Null hashes are ignored, and an all-null group gets zero. Each sum packs several bit counters
    into the lanes of a long, so a group must have fewer than `2 ** (lane_bits - 2)` hashes.
    """
    lane_mask = sum(1 << n for n in range(0, FINGERPRINT_BITS, lane_bits))
    majority_bit = lane_bits - 2
    # Bias each lane so that `majority_bit` is set exactly when its count exceeds half the hashes.
    bias = f"({2**majority_bit - 1}L - count(hash) DIV 2) * {lane_mask}L"
    counters = (f"{bias} + sum((hash >> {n}) & {lane_mask}L)" for n in range(lane_bits))
    majorities = (
        f"(((({counter}) >> {majority_bit}) & {lane_mask}L) << {n})"
        for n, counter in enumerate(counters)
    )
    fingerprint = F.expr(f"coalesce({' | '.join(majorities)}, 0) AS fingerprint")
    return features.groupBy(*keys).agg(fingerprint)


def block_masks(radius: int, num_fingerprints: int, bucket_size: int) -> list[Column]:
    """Return masks such that fingerprints within Hamming distance `radius` match on at least one.

    The differing bits affect at most `radius` blocks, so each mask is a combination of all but
    `radius` blocks (Manku, Jain and Das Sarma, 2007). More blocks give more and wider masks; the
    block count grows until at most `bucket_size` fingerprints are expected to collide by chance.
    """
    if not 0 <= radius < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"The bit distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}"
        )
    num_blocks = radius + 1
    while num_fingerprints > bucket_size * 2 ** (
        FINGERPRINT_BITS * (num_blocks - radius) // num_blocks
    ):
        num_blocks += 1
    block_bounds = pairwise(
        FINGERPRINT_BITS * n // num_blocks for n in range(num_blocks + 1)
    )
    blocks = [2**high - 2**low for low, high in block_bounds]
    masks = map(sum, combinations(blocks, num_blocks - radius))
    return [
        F.lit(
            mask - 2**FINGERPRINT_BITS if mask >> (FINGERPRINT_BITS - 1) else mask
        ).cast("long")
        for mask in masks
    ]

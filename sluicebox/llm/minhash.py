"""MinHash fingerprints of a line's character n-grams, robust to edits throughout the line.

The probability that two lines share a MinHash value approximates their n-gram Jaccard similarity.
Each of the LSH `bands` combines three values, and lines that match in any band are candidates. The
`sketch` stores two bits of each value to distinguish chance band collisions from similar lines.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.text import let

BANDS = 32

# Spark skips codegen for aggregates with more than `maxFields` fields. ANSI mode is off because no
# product here can overflow, and the overflow checks would take a quarter of the runtime.
WIDE_AGGREGATE_SETTINGS = {
    "spark.sql.codegen.maxFields": "200",
    "spark.sql.ansi.enabled": "false",
}

_HASHES_PER_BAND = 3
_HASHES_PER_LONG = 32
_MULTIPLIERS = random.Random(0).sample(
    range(2**30 + 1, 2**31, 2), BANDS * _HASHES_PER_BAND
)
_SKETCH_LONGS = len(_MULTIPLIERS) // _HASHES_PER_LONG

# Unrelated lines match in 25% of the sketch. This threshold corresponds to 20% shared n-grams.
_MIN_AGREEMENT = 0.4

# Updating the aggregate costs several times more than computing a product, so n-grams are hashed
# and sampled in blocks, and the sampled hashes are aggregated in batches, one batch per row.
_BLOCK_GRAMS, _BATCH_GRAMS = 64, 8

# Each scale is (min length, exclusive max length, n-gram size, inverse sampling rate). Long lines
# share most short n-grams by chance, while one edit changes all long n-grams of a short line.
_SCALES = (
    (0, 12, 2, 1),
    (12, 40, 3, 1),
    (40, 128, 6, 1),
    (128, 512, 8, 2),
    (512, 2**31 - 1, 9, 8),
)


def minhash(lines: DataFrame, keys: Sequence[str], min_similarity: float) -> DataFrame:
    """Compute the `length`, `bands` and `sketch` of each non-empty `line`, identified by `keys`.

    Two lines are compared at the scale of the shorter one, so a line gets a row for every scale
    that covers a length between `min_similarity` times its length and its full length. `n`
    distinguishes these rows, and `is_own_scale` marks the one for the line's own length.
    """
    scales = (
        f"named_struct('low', {low}, 'high', {high}, 'n', {n}, 'one_in', {sampling_factor})"
        for low, high, n, sampling_factor in _SCALES
    )
    # Slicing bytes takes constant time, whereas slicing a string scans it from the start.
    padded = "encode(concat(space(n - 1), line, space(n - 1)), 'UTF-16BE') AS units"
    scaled_lines = (
        lines.selectExpr(*keys, "line", "explode(array(length(line))) AS length")
        .selectExpr("*", f"inline(array({', '.join(scales)}))")
        .filter(f"length >= greatest(low, 1) AND length * {min_similarity}D < high")
        .selectExpr(*keys, "length", "n", "one_in", padded)
        # With over two spaces of padding, all lines that start or end alike would share n-grams.
        .selectExpr("*", "greatest(n - 3, 0) AS margin")
    )

    def build_batch_min_expr(multiplier: int) -> str:
        products = (
            f"(hash_{i} * {multiplier}L) & {2**31 - 1}L" for i in range(_BATCH_GRAMS)
        )
        return f"int(least({', '.join(products)}))"

    min_exprs = (
        f"min({build_batch_min_expr(multiplier)})" for multiplier in _MULTIPLIERS
    )
    by_scale = _batch_ngram_hashes(scaled_lines).groupBy(*keys, "length", "n")
    signatures = by_scale.agg(F.expr(f"array({', '.join(min_exprs)}) AS minima"))
    min_hashes = [f"get(minima, {i})" for i in range(len(_MULTIPLIERS))]
    bands = F.array(
        *(F.expr(f"hash(n, {', '.join(min_hashes[i::BANDS])})") for i in range(BANDS))
    )
    # The high bits of a MinHash value are zero, and the low bits barely depend on the multiplier.
    bits = [
        f"((({min_hash} >> 10) & 3L) << {2 * (i // _SKETCH_LONGS)})"
        for i, min_hash in enumerate(min_hashes)
    ]
    sketch = F.struct(
        *(F.expr(" | ".join(bits[i::_SKETCH_LONGS])) for i in range(_SKETCH_LONGS))
    )
    own_scale_conditions = (f"n = {n} AND length < {high}" for _, high, n, _ in _SCALES)
    # `let` keeps this step from being fused with the aggregate into a method too large to compile.
    return signatures.select(
        *keys,
        "n",
        F.expr(" OR ".join(own_scale_conditions)).alias("is_own_scale"),
        let(F.col("length"), lambda x: x).alias("length"),
        bands.alias("bands"),
        sketch.alias("sketch"),
    )


def _batch_ngram_hashes(scaled_lines: DataFrame) -> DataFrame:
    """Sample each line's n-gram hashes at its scale and batch them as `hash_0`, `hash_1`, etc.

    The first n-gram is always included. It pads the last row of each block, which is never full.
    """

    def build_hash_expr(position: str) -> str:
        return f"hash(substring(units, {position}, width))"

    def build_sample_expr(position: str) -> str:
        # Zero marks an unsampled n-gram. Using `if` would hash the sampled ones twice.
        return f"{build_hash_expr(position)} * int(({build_hash_expr(position)} & mask) = 0)"

    hashes = ", ".join(build_sample_expr(f"at + {2 * i}") for i in range(_BLOCK_GRAMS))
    block_expr = f"slice(array({hashes}), 1, least(shiftright(last_at - at, 1) + 1, {_BLOCK_GRAMS}))"
    batch_exprs = (
        f"bigint(coalesce(get(block, skip + {i}), filler)) AS hash_{i}"
        for i in range(_BATCH_GRAMS)
    )
    return (
        scaled_lines.selectExpr(
            "*", "2 * n AS width", "coalesce((one_in - 1) << 16, 0) AS mask"
        )
        .selectExpr("*", "2 * margin + 1 AS first_at")
        .selectExpr("*", "length(units) - width - 2 * margin + 1 AS last_at")
        .selectExpr("*", f"{build_hash_expr('first_at')} AS filler")
        .selectExpr(
            "*", f"explode(sequence(first_at, last_at, {2 * _BLOCK_GRAMS})) AS at"
        )
        .selectExpr("*", f"array_remove({block_expr}, 0) AS block")
        .selectExpr("*", f"explode(sequence(0, size(block), {_BATCH_GRAMS})) AS skip")
        .selectExpr("*", *batch_exprs)
    )


def are_sketches_similar(left_col: str, right_col: str) -> Column:
    """Check whether two sketches match in clearly more MinHash values than expected by chance."""
    fields = (f"col{i + 1}" for i in range(_SKETCH_LONGS))
    xor_exprs = (f"({left_col}.{field} ^ {right_col}.{field})" for field in fields)
    mismatch_counts = (
        f"bit_count(({bits} | ({bits} >> 1)) & {2**64 // 3}L)" for bits in xor_exprs
    )
    return F.expr(" + ".join(mismatch_counts)) <= (1 - _MIN_AGREEMENT) * len(
        _MULTIPLIERS
    )

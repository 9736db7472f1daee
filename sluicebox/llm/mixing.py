"""Mix sources to target weights with a low-discrepancy schedule, using DataFrame functions only.

The mix is a sequence of slots, each holding one block of words. Slot `i` is assigned to the source
whose share of the unit interval contains the fractional part of `i` times the golden ratio, so any
contiguous range of slots approximates the target proportions. Each source's documents are shuffled,
concatenated and split into equal blocks, and its `k`-th slot receives its `k`-th block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.llm.staging import group_with_texts
from sluicebox.llm.text import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    let,
    coalesce_empty,
    words,
)
from sluicebox.operators.frames import skew_safe_join
from sluicebox.operators.timeline import add_global_row_number
from sluicebox.session import materialise

_GOLDEN_RATIO_SEQUENCE_EXPR = "CAST(slot AS decimal(18,0)) * 0.618033988749894848 % 1"
_INTERVAL = 2**52
_SHUFFLE_BUCKET_BITS = 12
_BUCKET_ROWS = 256
_MAX_BUCKETS = 2**16


class MixPlan(NamedTuple):
    """The document allocation and slot layout of a mix.

    `documents` has `doc_id, source, size, source_size, target, taken`. `pieces` has `slot,
    slot_offset, source, epoch, doc_id, first_word, n_words` and maps word ranges to slots. All
    positions are zero-based.
    """

    documents: DataFrame
    pieces: DataFrame


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source, weight`, assigning `cycle` round-robin in code point order, nulls last."""
    ranked = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.array(*map(F.lit, cycle)), weight_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    min_slots: int = 2**16,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_share` times the words in `docs`, using `weights` (`source, weight`).

    Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others
    by weight. Each source ends within a few blocks of its target, so the block size is reduced from
    `block_words` if there would be fewer than `min_slots` slots. The result is deterministic.

    Null or empty texts have size 0 and are not sampled. Null is treated as a regular source, and
    sources without a positive weight contribute nothing. Rows are deduplicated by `doc_id`, and
    those with a null `doc_id` are dropped. Long texts span multiple blocks. Other columns are
    ignored, and empty input returns an empty mix.
    """
    row_sizes = docs.filter("doc_id IS NOT NULL").select(
        "doc_id",
        F.struct(F.size(words("text")).cast("long").alias("size"), "source").alias(
            "row"
        ),
    )
    doc_sizes = materialise(
        row_sizes.groupBy("doc_id")
        .agg(F.max("row").alias("row"))
        .select("doc_id", "row.*")
    )
    targets = _allocate_source_targets(doc_sizes, weights, budget_share, max_epochs)
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    block_size = max(min(block_words, budget // min_slots), 1)

    documents = skew_safe_join(doc_sizes, targets, ["source"])
    blocks = _build_shuffled_blocks(documents, block_size, max_epochs, seed)
    slots = _schedule_slots(targets, budget, -(-budget // block_size))
    pieces = skew_safe_join(blocks, slots, ["source", "block"]).select(
        "slot", "slot_offset", "source", "epoch", "doc_id", "first_word", "n_words"
    )
    sampled_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return MixPlan(
        documents.join(sampled_counts, "doc_id", "left").fillna({"taken": 0}), pieces
    )


def attach_mix_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add the `text` of each piece of a mix, preserving the whitespace after each word."""
    texts = docs.select("doc_id", "text")
    if not texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        longest_text = F.max(F.struct(F.size(words("text")), "text"))["text"]
        texts = texts.groupBy("doc_id").agg(longest_text.alias("text"))

    def extract_pieces(tokens: Column) -> Column:
        def with_text(piece: Column) -> Column:
            start = piece["first_word"].cast("int")
            indices = F.sequence(start, start + piece["n_words"].cast("int") - 1)
            text = F.array_join(F.transform(indices, lambda i: F.get(tokens, i)), "")
            return piece.withField("text", text)

        return F.transform("rows", with_text)

    spaced_tokens = F.regexp_extract_all(
        coalesce_empty("text"), F.lit(WORD_PATTERN + WHITESPACE_PATTERN), 0
    )
    return group_with_texts(pieces, texts).select(
        F.inline(let(spaced_tokens, extract_pieces))
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return `source, source_size, target`, redistributing budget as sources hit the epoch cap."""
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = skew_safe_join(source_sizes, source_weights, ["source"], "left")
    sources = materialise(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    capacity = max_epochs * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity < words_per_weight * F.col("weight")
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_exhausted, capacity).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(
                remaining_budget, F.sum(F.when(~is_exhausted, F.col("weight")))
            )
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            target = F.least(
                capacity.cast("double"), words_per_weight * F.col("weight")
            )
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight


def _schedule_slots(targets: DataFrame, budget: int, num_slots: int) -> DataFrame:
    """Assign each `slot` a `source` and a zero-based `block` index within that source."""
    width = F.floor(F.col("target") / max(budget, 1) * _INTERVAL)
    intervals = targets.select("source", width.alias("width")).filter("width > 0")
    intervals = _with_cumulative_offset(
        intervals, [], _shuffle_bucket(F.xxhash64("source")), ["source"], "width", "low"
    )
    total_width = intervals.agg(F.sum("width")).first()[0] or 1

    # Bin points and intervals into equal-width cells to turn the range lookup into an equi-join.
    num_buckets = min(num_slots // _BUCKET_ROWS + 1, _MAX_BUCKETS)
    cell_width = total_width // num_buckets + 1
    cells_expr = f"explode(sequence(low DIV {cell_width}, (low + width - 1) DIV {cell_width})) AS cell"
    points = targets.sparkSession.range(num_slots).toDF("slot")
    points = points.withColumn(
        "point",
        F.floor(F.expr(_GOLDEN_RATIO_SEQUENCE_EXPR).cast("double") * total_width),
    )
    assignments = (
        points.withColumn("cell", F.expr(f"point DIV {cell_width}"))
        .join(intervals.selectExpr("*", cells_expr), "cell")
        .filter("point >= low AND point < low + width")
        .selectExpr("slot", "source", "1 AS turn")
    )
    slot_bucket = F.expr(f"slot DIV {num_slots // num_buckets + 1}")
    return _with_cumulative_offset(
        assignments, ["source"], slot_bucket, ["slot"], "turn", "block"
    ).drop("turn")


def _build_shuffled_blocks(
    documents: DataFrame, block_size: int, max_epochs: int, seed: int
) -> DataFrame:
    """Shuffle each source per epoch and split it into blocks, one row per document and block."""
    epochs_expr = f"explode(sequence(0, least({max_epochs - 1}, floor(target / source_size)))) AS epoch"
    doc_epochs = documents.filter("size > 0 AND target > 0").selectExpr(
        "*", epochs_expr
    )
    with_sort_key = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id")
    )
    with_offsets = _with_cumulative_offset(
        with_sort_key,
        ["source", "epoch"],
        _shuffle_bucket(F.col("draw")),
        ["draw", "doc_id"],
        "size",
        "start",
    )
    return (
        with_offsets.withColumn("start", F.expr("epoch * source_size + start"))
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})) AS block",
        )
        .withColumn("begin", F.expr(f"greatest(start, block * {block_size})"))
        .selectExpr(
            "source",
            "block",
            "epoch",
            "doc_id",
            f"begin % {block_size} AS slot_offset",
            "begin - start AS first_word",
            f"least(start + size, (block + 1) * {block_size}) - begin AS n_words",
        )
    )


def _shuffle_bucket(hash_value: Column) -> Column:
    return F.shiftright(hash_value, 64 - _SHUFFLE_BUCKET_BITS)


def _with_cumulative_offset(
    df: DataFrame,
    keys: list[str],
    bucket: Column,
    order_by: list[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the exclusive running sum of `value_col` per key, ordered by `bucket`, then `order_by`.

    To avoid skew, a task scans one bucket or one key's bucket totals, never all rows of a key.
    """
    bucketed = df.withColumn("bucket", bucket)
    bucket_keys = [*keys, "bucket"]
    across_buckets = Window.partitionBy(*keys).orderBy("bucket")
    within_bucket = Window.partitionBy(*bucket_keys).orderBy(*order_by)
    totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value_col).alias("total"))
    bucket_offsets = totals.select(
        *bucket_keys,
        (F.sum("total").over(across_buckets) - F.col("total")).alias("base"),
    )
    local_offsets = bucketed.withColumn(
        output_col, F.sum(value_col).over(within_bucket) - F.col(value_col)
    )
    joined = skew_safe_join(local_offsets, bucket_offsets, bucket_keys)
    return joined.withColumn(output_col, F.col(output_col) + F.col("base")).drop(
        "bucket", "base"
    )

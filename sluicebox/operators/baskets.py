"""Exact co-occurrence counts for item pairs that appear in multiple baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.frames import skew_safe_join, union_all
from sluicebox.session import checkpoint, get_shuffle_partitions

# Baskets up to this size are exploded into pairs in one task. Larger ones are counted separately.
SMALL_BASKET_ITEMS = 256

_PAIR_COLUMNS = ("item_a", "item_b")


def find_frequent_pairs(
    basket_items: DataFrame, small_basket_items: int = SMALL_BASKET_ITEMS
) -> DataFrame:
    """Return each pair `item_a < item_b` in at least two baskets, with that count as `pair_count`.

    `basket_items` holds distinct `basket, item` rows. Items found in only one basket cannot be in
    such a pair and are pruned first. A large basket is never exploded into all its pairs, since
    nearly all of them occur nowhere else. It is only checked for pairs another basket could share.
    """
    frequent_items = basket_items.groupBy("item").count().filter("count >= 2")
    basket_items = skew_safe_join(basket_items, frequent_items, ["item"], "left_semi")
    sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size >= 2")
    )
    basket_items = checkpoint(skew_safe_join(basket_items, sizes, ["basket"]))

    pairs = _count_small_basket_pairs(
        basket_items.filter(F.col("size") <= small_basket_items)
    )
    large_baskets = basket_items.filter(F.col("size") > small_basket_items).drop("size")
    if not large_baskets.isEmpty():
        pairs = _add_large_baskets(checkpoint(pairs), large_baskets, small_basket_items)
    return pairs.filter("pair_count >= 2")


def _count_small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    # Pairing multiplies the row count, so partitions must not be coalesced based on input size.
    return (
        basket_items.repartition(
            get_shuffle_partitions(basket_items.sparkSession), "basket"
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (place, item_a)")
        .selectExpr("item_a", "explode(slice(items, place + 2, size(items))) AS item_b")
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("pair_count"))
    )


def _add_large_baskets(
    small_pairs: DataFrame, large_baskets: DataFrame, tile_size: int
) -> DataFrame:
    """Increment a pair's count for each large basket that contains it.

    If either item is in only one large basket, the pair can recur only through a small basket,
    so it is already in `small_pairs` and a lookup is enough. Only the items in multiple large
    baskets need to be paired with each other.
    """
    item_flags = large_baskets.groupBy("item").agg(
        (F.count("*") > 1).alias("in_several")
    )
    large_baskets = checkpoint(skew_safe_join(large_baskets, item_flags, ["item"]))
    single_basket_items = large_baskets.filter("NOT in_several")
    multi_basket_items = large_baskets.filter("in_several")

    def match_pairs(
        single_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        candidates = small_pairs.join(
            single_basket_items.selectExpr(f"item AS {single_col}", "basket"),
            single_col,
        )
        lookup = other_items.selectExpr(f"item AS {other_col}", "basket")
        return candidates.join(lookup, [other_col, "basket"], "left_semi").select(
            *_PAIR_COLUMNS
        )

    occurrences = union_all(
        [
            match_pairs("item_a", "item_b", large_baskets),
            match_pairs("item_b", "item_a", multi_basket_items),
            _pairs_by_tile(multi_basket_items, tile_size),
        ]
    )
    return (
        small_pairs.unionByName(occurrences.withColumn("pair_count", F.lit(1)))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("pair_count").alias("pair_count"))
    )


def _pairs_by_tile(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Self-join each basket in tiles of about `tile_size` squared pairs, spread across tasks."""
    bucket_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("bands")
    )
    with_buckets = skew_safe_join(basket_items, bucket_counts, ["basket"])
    hash_salt = "pmod(xxhash64(item), bands)"
    all_salts = "explode(sequence(0, bands - 1))"
    left = with_buckets.selectExpr(
        "basket", "item AS item_a", f"{hash_salt} AS x", f"{all_salts} AS y"
    )
    right = with_buckets.selectExpr(
        "basket", "item AS item_b", f"{all_salts} AS x", f"{hash_salt} AS y"
    )
    pairs = left.join(right.hint("shuffle_merge"), ["basket", "x", "y"])
    return pairs.filter("item_a < item_b").select(*_PAIR_COLUMNS)

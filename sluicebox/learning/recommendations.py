"""Product recommendations based on each customer's category affinity.

The score approximates the probability that a product is the customer's next purchase: their
smoothed share of purchases in its category, times the product's share of that category's buyers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.feeds import GUEST_CUSTOMER_ID
from sluicebox.functions.times import utc_date
from sluicebox.operators.frames import skew_safe_join, union_all
from sluicebox.operators.timeline import Timeline, add_global_row_number
from sluicebox.session import checkpoint, run_concurrently

# Weight of the global popularity prior, as a pseudo-count of purchases per customer.
_PRIOR_PURCHASES = 4
# Fraction of all purchases added to each category's count, so tiny categories cannot inflate scores.
_CATEGORY_PADDING = 0.05

# Maximum number of ranks that a single row is exploded into.
_PAGE = 10_000


def purchases_before(orders: DataFrame, items: DataFrame, day: date) -> DataFrame:
    """Return distinct `customer_id, product_id` from active, non-guest orders before `day`."""
    non_guest_df = orders.filter(F.col("customer_id") != GUEST_CUSTOMER_ID)
    prior_orders_df = non_guest_df.filter(utc_date("order_date") < day).select(
        "order_id", "customer_id"
    )
    return (
        skew_safe_join(items, prior_orders_df, ["order_id"])
        .select("customer_id", "product_id")
        .distinct()
    )


def recommend_products(
    purchases: DataFrame, products: DataFrame, count: int = 10
) -> DataFrame:
    """Return each customer's top `count` products among those purchased only by other customers.

    The top-k is exact without cross joining customers with the catalog. Scores follow popularity
    within a category, and also across all categories that the customer has not purchased from.
    Candidates can therefore be limited to the top of a few popularity rankings, down to rank
    `count` plus the number of products the customer has already purchased from that ranking.
    """
    categories_df = products.selectExpr(
        "product_id", "lower(trim(category)) AS category"
    )
    purchased_df = checkpoint(
        skew_safe_join(purchases, categories_df, ["product_id"], "left")
    )
    popularity_df = checkpoint(
        purchased_df.groupBy("product_id", "category").agg(
            (-F.count("*")).alias("minus_buyers")
        )
    )
    category_counts_df = purchased_df.groupBy("customer_id", "category").agg(
        F.count("*").alias("owned_here")
    )
    customer_totals_df = purchased_df.groupBy("customer_id").agg(
        F.count("*").alias("owned_overall")
    )

    order_cols = ["minus_buyers", "product_id"]
    category_ranks_df, global_ranks_df, total_purchases = run_concurrently(
        purchases.sparkSession,
        lambda: Timeline.of(popularity_df, ["category"], order_cols).position(
            popularity_df, "place"
        ),
        lambda: add_global_row_number(popularity_df, order_cols, "place"),
        purchased_df.count,
    )

    def get_candidates(
        ranks_df: DataFrame,
        join_keys: list[str],
        customers_df: DataFrame,
        count_col: str,
    ) -> DataFrame:
        # Customers with many purchases need many ranks, so explode in pages to limit skew.
        max_rank = f"{count_col} + {count}"
        pages_df = customers_df.withColumn(
            "place", F.expr(f"explode(sequence(1, {max_rank}, {_PAGE}))")
        )
        page_ranks = F.expr(
            f"explode(sequence(place, least(place + {_PAGE - 1}, {max_rank})))"
        )
        exploded_df = pages_df.hint("rebalance").withColumn("place", page_ranks)
        return skew_safe_join(exploded_df, ranks_df, [*join_keys, "place"]).selectExpr(
            "customer_id", "product_id", "-minus_buyers * taste AS weight"
        )

    prior = F.lit(_PRIOR_PURCHASES / max(total_purchases, 1))
    customer_affinity = F.col("owned_here") / (
        F.col("count") + _CATEGORY_PADDING * total_purchases
    )
    affinity_df = skew_safe_join(
        category_counts_df, purchased_df.groupBy("category").count(), ["category"]
    )
    affinity_df = affinity_df.withColumn("taste", customer_affinity + prior)
    candidates_df = union_all(
        [
            get_candidates(category_ranks_df, ["category"], affinity_df, "owned_here"),
            get_candidates(
                global_ranks_df,
                [],
                customer_totals_df.withColumn("taste", prior),
                "owned_overall",
            ),
            purchased_df.select("customer_id", "product_id"),
        ]
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("weight"), "product_id"
    )
    # A product in both rankings keeps its category weight. A null weight marks a past purchase.
    return (
        candidates_df.groupBy("customer_id", "product_id")
        .agg(
            F.max("weight").alias("weight"),
            F.expr("bool_or(weight IS NULL) AS is_owned"),
        )
        .filter("NOT is_owned")
        .withColumn("position", F.row_number().over(rank_window))
        # Spark applies this limit per customer before the shuffle as well as after it.
        .filter(F.col("position") <= count)
        .join(customer_totals_df, "customer_id")
        .selectExpr(
            "customer_id",
            "position",
            "product_id",
            f"weight / (owned_overall + {_PRIOR_PURCHASES}) AS score",
        )
    )

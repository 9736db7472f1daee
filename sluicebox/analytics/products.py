"""Product reports: catalog changes, sales, market basket analysis, stock cover and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.analytics.records import VALID_RATING, latest_records
from sluicebox.feeds import FEEDS
from sluicebox.functions.casts import (
    MONEY_TOTAL_TYPE,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from sluicebox.functions.times import utc_date
from sluicebox.operators.baskets import find_frequent_pairs
from sluicebox.operators.frames import skew_safe_join
from sluicebox.operators.timeline import Timeline
from sluicebox.plans.star import snapshot_precedence
from sluicebox.session import checkpoint


def catalog_changes(products: DataFrame) -> DataFrame:
    """Return the products added, removed or changed between consecutive silver catalog snapshots.

    Each row is emitted as `new` for its own snapshot and as `old` for the next, so a single
    aggregation both selects each snapshot's latest row and pairs it with the previous version.
    """
    feed = FEEDS["product_catalog"]
    snapshot_dates = products.select(F.sort_array(F.collect_set("load_date"))).scalar()
    next_date_sql = "get(snapshots, int(array_position(snapshots, load_date)))"
    changed_cols_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in feed.field_names[1:]
    )
    return (
        products.withColumns(
            {"snapshots": snapshot_dates, "row": F.struct(*snapshot_precedence(feed))}
        )
        .selectExpr(
            "product_id",
            f"""stack(2, nullif(load_date, get(snapshots, 0)), NULL, row, {next_date_sql}, row, NULL)
                AS (load_date, old, new)""",
        )
        .filter("load_date IS NOT NULL")
        .groupBy("load_date", "product_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .selectExpr(
            "load_date",
            "product_id",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change_type",
            f"if(change_type = 'changed', concat_ws(',', {changed_cols_sql}), '') AS changed_columns",
            "old.selling_price AS old_selling_price",
            "new.selling_price AS new_selling_price",
        )
        .filter("change_type <> 'changed' OR changed_columns <> ''")
    )


def sales_rollup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up sales of non-deleted items by category and vendor, by category, and overall.

    Each row includes its share of its parent's revenue and its revenue rank among its siblings.
    """
    catalog = products.select("product_id", "category", "vendor_id")
    rollup = checkpoint(
        skew_safe_join(items, catalog, ["product_id"], "left")
        .rollup("category", "vendor_id")
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'vendor', 1, 'category', 'total') AS level"
            ),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            sum_money(F.expr("gross_amount - discount_amount")).alias("net_revenue"),
        )
        .selectExpr(
            "*",
            "if(level = 'vendor', 'category', 'total') AS parent_level",
            "if(level = 'vendor', category, NULL) AS parent_category",
        )
    )
    parent_totals = rollup.filter("level <> 'vendor'").selectExpr(
        "level AS parent_level",
        "category AS parent_category",
        "net_revenue AS parent_revenue",
    )
    revenue_ordering = Timeline.of(
        rollup, ["level", "parent_category"], ["net_revenue"]
    ).reversed()
    ranked = revenue_ordering.rank(rollup, "revenue_rank")
    return skew_safe_join(
        ranked, parent_totals, ["parent_level", "parent_category"]
    ).select(
        "level",
        "category",
        "vendor_id",
        "order_count",
        "units",
        "net_revenue",
        safe_divide("net_revenue", "parent_revenue").alias("revenue_share"),
        "revenue_rank",
    )


def bought_together(items: DataFrame) -> DataFrame:
    """Return product pairs found in at least two orders, with the confidence and lift of a => b."""
    basket_items = checkpoint(
        items.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    basket_count = basket_items.select(F.count_distinct("basket")).scalar()
    item_counts = basket_items.groupBy("item").count()

    pairs = find_frequent_pairs(basket_items).toDF(
        "product_a", "product_b", "pair_count"
    )
    for side in "ab":
        side_counts = item_counts.toDF(f"product_{side}", f"count_{side}")
        pairs = skew_safe_join(pairs, side_counts, [f"product_{side}"])
    confidence = safe_divide("pair_count", "count_a")
    lift = confidence * basket_count / F.col("count_b")
    return pairs.withColumns({"confidence": confidence, "lift": lift})


def days_of_cover(
    stock: DataFrame, items: DataFrame, lookback_days: int = 28
) -> DataFrame:
    """Estimate each product's days of stock from its sales rate over the last `lookback_days`.

    `stock` is the inventory alert summary. The period ends on the latest sale date of any product.
    """
    by_product_day = items.groupBy("product_id", utc_date("created_at").alias("day"))
    daily_sales = checkpoint(by_product_day.agg(F.sum("quantity").alias("units")))
    last_day = daily_sales.select(F.max("day")).scalar()
    recent_sales = (
        daily_sales.filter(F.datediff(last_day, "day") < lookback_days)
        .groupBy("product_id")
        .agg(F.sum("units").alias("recent_units"))
    )
    return (
        stock.groupBy("product_id")
        .agg(
            F.sum("stock_quantity").alias("total_stock"),
            F.expr("count_if(alert_status <> 'OK') AS alert_warehouses"),
        )
        .join(recent_sales, "product_id", "left")
        .withColumn("recent_units", coalesce_zero("recent_units"))
        .withColumn(
            "days_of_cover",
            safe_divide(F.col("total_stock") * lookback_days, "recent_units"),
        )
    )


def returns_and_ratings(
    items: DataFrame, returns: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Summarize orders, approved returns, refunds and review ratings for each product sold."""
    order_counts = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count")
    )
    return_stats = (
        latest_records(returns, "return_id")
        .filter("return_status = 'APPROVED'")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("returns"),
            F.sum(F.col("refund_amount").try_cast(MONEY_TOTAL_TYPE)).alias("refunds"),
        )
    )
    review_stats = (
        latest_records(reviews, "review_id")
        .filter(VALID_RATING)
        .groupBy("product_id")
        .agg(F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating"))
    )
    return (
        order_counts.join(return_stats, "product_id", "left")
        .join(review_stats, "product_id", "left")
        .select(
            "product_id",
            "order_count",
            coalesce_zero("returns").alias("return_count"),
            coalesce_zero("refunds", MONEY_TOTAL_TYPE).alias("refunded_amount"),
            safe_divide(coalesce_zero("returns"), "order_count").alias("return_rate"),
            coalesce_zero("reviews").alias("review_count"),
            "avg_rating",
        )
    )

"""Reports on parsed clickstream events."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.times import time_bucket, utc_date
from sluicebox.operators.frames import skew_safe_join

ORDER_WINDOW = timedelta(minutes=10)

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Tracking this many items bounds the error of each estimated count to 0.04% of all rows.
_MAX_ITEMS_TRACKED = 10_000


def _earliest_at_or_after(timestamps_col: str, start: Column) -> Column:
    """Return the earliest timestamp in an array column that is at or after `start`."""
    return F.array_min(F.filter(timestamps_col, lambda ts: ts >= start))


def _session_funnel_steps(clicks: DataFrame) -> DataFrame:
    """Find each session's first view, cart and checkout, each at or after the previous step.

    Each day of a session is first reduced to a few candidate timestamps, covering any funnel step
    the session may have reached when the day begins. So even a heavily skewed session id never
    collects more than one day's distinct seconds.
    """

    def event_time_if(event_name: str) -> Column:
        return F.expr(f"if(event_name = '{event_name}', event_time, NULL)")

    candidate_carts = F.array(
        F.array_min("carts"), _earliest_at_or_after("carts", F.col("view"))
    )
    checkouts_after_carts = F.transform(
        candidate_carts, lambda cart_ts: _earliest_at_or_after("checkouts", cart_ts)
    )
    candidate_checkouts = F.array_append(
        checkouts_after_carts, F.array_min("checkouts")
    )
    return (
        clicks.filter("event_time IS NOT NULL AND session_id <> ''")
        .groupBy("session_id", utc_date("event_time").alias("day"))
        .agg(
            F.min("user_id").alias("user_id"),
            F.min(event_time_if("PAGE_VIEW")).alias("view"),
            F.collect_set(event_time_if("ADD_TO_CART")).alias("carts"),
            F.collect_set(event_time_if("CHECKOUT_STARTED")).alias("checkouts"),
        )
        .withColumns({"carts": candidate_carts, "checkouts": candidate_checkouts})
        .groupBy("session_id")
        .agg(
            F.min("day").alias("session_date"),
            F.min("user_id").alias("customer_id"),
            F.min("view").alias("view"),
            F.flatten(F.collect_list("carts")).alias("carts"),
            F.flatten(F.collect_list("checkouts")).alias("checkouts"),
        )
        .withColumn("cart", _earliest_at_or_after("carts", F.col("view")))
        .withColumn("checkout", _earliest_at_or_after("checkouts", F.col("cart")))
    )


def build_conversion_funnel(
    clicks: DataFrame, app_events: DataFrame, order_window: timedelta = ORDER_WINDOW
) -> DataFrame:
    """Count the sessions started each day and how many reach view, cart, checkout and order.

    A session converts if its customer created an order within `order_window` after the checkout.
    """
    # With buckets one window wide, a matching order is in the checkout's bucket or the next. Only
    # the last order of the former and the first of the latter need checking, so a session joins at
    # most one row, even for the guest account.
    window_seconds = int(order_window.total_seconds())
    order_buckets = (
        app_events.filter("event_name = 'ORDER_CREATED' AND customer_id IS NOT NULL")
        .select(
            "customer_id",
            "event_time",
            time_bucket("event_time", window_seconds).alias("own"),
        )
        .selectExpr(
            "customer_id",
            "stack(2, own, event_time, NULL, own - 1, NULL, event_time) AS (slot, inside, after)",
        )
        .groupBy("customer_id", "slot")
        .agg(F.max("inside").alias("last_inside"), F.min("after").alias("first_after"))
    )
    # Sessions without a checkout cannot match, so salt their join key to avoid skew.
    bucket = F.coalesce(
        time_bucket("checkout", window_seconds), F.xxhash64("session_id")
    )
    sessions = _session_funnel_steps(clicks).withColumn("slot", bucket)
    order_delay_sql = "unix_seconds(first_after) - unix_seconds(checkout)"
    return (
        skew_safe_join(sessions, order_buckets, ["customer_id", "slot"], "left")
        .groupBy("session_date")
        .agg(
            F.count("*").alias("session_count"),
            F.count("view").alias("viewed"),
            F.count("cart").alias("carted"),
            F.count("checkout").alias("checked_out"),
            F.expr(
                f"count_if(last_inside >= checkout OR {order_delay_sql} <= {window_seconds}) AS ordered"
            ),
        )
    )


def estimate_active_users(clicks: DataFrame) -> DataFrame:
    """Count events and estimate distinct users over the trailing 1, 7 and 28 days, per active day.

    Events are scanned once into daily counts and HLL sketches; longer periods merge the sketches.
    """

    def estimate_trailing_users(days: int) -> Column:
        sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        # The estimate of an unmerged sketch depends on insertion order. Merging the sketch with
        # itself makes the estimate depend only on the set of users.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        clicks.filter("event_time IS NOT NULL AND user_id IS NOT NULL")
        .groupBy(utc_date("event_time").alias("day"))
        .agg(
            F.count("*").alias("lines"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("users"),
        )
        .withColumn("age", F.expr("explode(sequence(0, 27))"))
        .groupBy(F.expr("date_add(day, age) AS activity_date"))
        .agg(
            F.expr("max(if(age = 0, lines, NULL)) AS line_count"),
            estimate_trailing_users(1).alias("daily_users"),
            estimate_trailing_users(7).alias("weekly_users"),
            estimate_trailing_users(28).alias("monthly_users"),
        )
        .filter("line_count IS NOT NULL")
    )


def estimate_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least `min_share` of a column, with estimated counts.

    Uses one pass with a frequent-items sketch per column, so there is no shuffle by value. The
    threshold is 90% of `min_share`, which allows for the sketch's error at shares of 0.4% or more.
    """
    threshold = 0.9 * min_share
    top_k_sql = (
        f"approx_top_k(key_value, {math.ceil(1 / threshold)}, {_MAX_ITEMS_TRACKED})"
    )
    return (
        df.unpivot([], list(columns), "key_type", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("key_type")
        .agg(F.expr(f"{top_k_sql} AS frequent"), F.count("*").alias("total_count"))
        .selectExpr(
            "key_type",
            "inline(frequent) AS (key_value, estimated_count)",
            "total_count",
        )
        .filter(F.col("estimated_count") >= threshold * F.col("total_count"))
    )

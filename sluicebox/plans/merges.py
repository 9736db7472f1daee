"""Incrementally merge batches into gold tables, between or instead of full rebuilds.

Every merge is idempotent and safe to retry after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_ORDER, FEEDS, Feed
from sluicebox.functions.casts import MONEY_TOTAL_TYPE, coalesce_zero
from sluicebox.functions.times import utc_date
from sluicebox.operators.current import latest_per_key
from sluicebox.operators.frames import (
    broadcast_if_small,
    skew_safe_join,
    union_all,
    union_with_labels,
)
from sluicebox.plans import star
from sluicebox.plans.conform import conform
from sluicebox.plans.upserts import (
    KEY_RANGE,
    overwrite_by_ranges,
    replace_keys,
    read_ranges_for_keys,
    upsert_latest,
)
from sluicebox.quality.quarantine import store_rejected_batch
from sluicebox.quality.rules import RuleBook
from sluicebox.quality.screening import split_by_rules
from sluicebox.session import checkpoint, persisted, run_concurrently
from sluicebox.sources.topics import (
    classify_messages,
    extract_envelopes,
    quarantine_malformed_messages,
    build_topic_routes,
)
from sluicebox.sources.warehouse import Warehouse

PRODUCT_DIMENSION = "gold.dim_product"
CUSTOMER_DIMENSION = "gold.dim_customer"
CURRENT_ORDERS = "gold.orders_current"
DAILY_SALES = "gold.daily_sales_summary"
MERGED_CUSTOMER_CHANGES = "silver.customers_from_topic"
MERGE_STAGE = "topic_merge"

_MESSAGE_ORDER = ("topic_partition", "message_offset")


def merge_product_snapshot(warehouse: Warehouse, products_df: DataFrame) -> None:
    """Upsert valid catalog rows into the product dimension, ignoring stale updates."""
    feed = FEEDS["product_catalog"]
    updates_df = products_df.select(*feed.columns)
    upsert_latest(
        warehouse,
        PRODUCT_DIMENSION,
        updates_df,
        feed.key,
        star.snapshot_precedence(feed),
    )


def _validate_messages(
    warehouse: Warehouse,
    messages_df: DataFrame,
    feed: Feed,
    rules: RuleBook,
    batch_name: str,
    required_columns: tuple[str, ...],
) -> DataFrame:
    """Return a feed's valid CDC events from a batch, quarantining invalid or malformed messages.

    An event with a null in any of `required_columns` cannot be ordered in the change history, so
    it is rejected even if it is a delete.
    """
    feed_messages_df = messages_df.filter(F.col("topic") == feed.topic)
    with persisted(
        classify_messages(feed_messages_df, build_topic_routes([feed]))
    ) as classified_df:
        changes_df = checkpoint(conform(extract_envelopes(classified_df, feed), feed))
        valid_df, rejected_df = split_by_rules(
            changes_df.dropna(subset=required_columns), rules.complete(feed.name)
        )
        null_checks = (
            F.when(F.isnull(name), f"{name}:not_null") for name in required_columns
        )
        null_checked_df = changes_df.withColumn(
            "failed_rules", F.concat_ws(",", *null_checks)
        )
        rejected_df = rejected_df.unionByName(
            null_checked_df.filter("failed_rules <> ''")
        )
        run_concurrently(
            warehouse.spark,
            lambda: store_rejected_batch(
                warehouse, rejected_df, feed, MERGE_STAGE, batch_name
            ),
            lambda: quarantine_malformed_messages(
                warehouse, classified_df, f"{feed.name}-{batch_name}"
            ),
        )
    return valid_df


def write_current_orders(warehouse: Warehouse, silver_orders_df: DataFrame) -> None:
    """Write each order's latest change, including deletes, as the target for later merges."""
    current_df = star.FACTS["orders"].current(silver_orders_df)
    overwrite_by_ranges(warehouse, CURRENT_ORDERS, current_df, "order_id")


def merge_order_messages(
    warehouse: Warehouse, messages_df: DataFrame, rules: RuleBook, batch_name: str
) -> DataFrame:
    """Merge a batch of broker messages into the current orders table.

    A change replaces the stored row only if its LSN is strictly greater. Returns the merged
    table with each order's `merge_action`: unchanged, deleted, inserted or updated.
    """
    fact = star.FACTS["orders"]
    valid_df = _validate_messages(
        warehouse, messages_df, fact.feed, rules, batch_name, ("cdc_lsn",)
    )
    changes_df = fact.changes(valid_df, *_MESSAGE_ORDER)
    latest_df = latest_per_key(changes_df, ["order_id"], ("cdc_lsn", *_MESSAGE_ORDER))

    pre_merge_df = warehouse.read(CURRENT_ORDERS)
    upsert_latest(
        warehouse,
        CURRENT_ORDERS,
        latest_df.drop(*_MESSAGE_ORDER),
        "order_id",
        ["cdc_lsn"],
    )

    prior_state_df = pre_merge_df.selectExpr(
        "order_id", "cdc_lsn AS stored_lsn", "NOT is_deleted AS was_live"
    )
    action_sql = """CASE WHEN cdc_lsn <=> stored_lsn THEN 'unchanged' WHEN is_deleted THEN 'deleted'
                     WHEN was_live THEN 'updated' ELSE 'inserted' END"""
    return (
        warehouse.read(CURRENT_ORDERS)
        .join(prior_state_df, "order_id", "left")
        .withColumn("merge_action", F.expr(action_sql))
        .drop("stored_lsn", "was_live", KEY_RANGE)
    )


def merge_customer_messages(
    warehouse: Warehouse,
    silver_customers_df: DataFrame,
    messages_df: DataFrame,
    rules: RuleBook,
    batch_name: str,
) -> DataFrame:
    """Merge broker messages, including late-arriving ones, into the SCD Type 2 customer dimension.

    The dimension omits no-op updates, but a late-arriving change can turn one into a new version.
    Only the batch's customers are rebuilt, each from their full history: silver, plus the changes
    from this and earlier merges, which are stored in a separate table.
    Returns the merged dimension with each version's `merge_action`: inserted, updated or unchanged.
    """
    key = "customer_id"
    required_columns = ("cdc_event_timestamp", "cdc_lsn")
    valid_df = _validate_messages(
        warehouse, messages_df, FEEDS["customers"], rules, batch_name, required_columns
    )
    history_df = union_all(
        [
            silver_customers_df.withColumn("in_silver", F.lit(True)),
            _store_customer_changes(warehouse, valid_df),
        ]
    )
    affected_keys_df = valid_df.select(key)
    rebuilt_df = star.dim_customer(
        skew_safe_join(history_df, affected_keys_df, [key], "left_semi"),
        precedence=("in_silver", *_MESSAGE_ORDER, *CDC_ORDER[1:]),
    )

    pre_merge_df = warehouse.read(CUSTOMER_DIMENSION)
    rebuilt_df = checkpoint(rebuilt_df)
    existing_df = skew_safe_join(
        read_ranges_for_keys(warehouse, CUSTOMER_DIMENSION, affected_keys_df, key),
        affected_keys_df,
        [key],
        "semi",
    )
    # An unchanged version appears in both the existing and rebuilt rows, so its count is 2.
    version_counts_df = (
        existing_df.unionByName(rebuilt_df).groupBy(*rebuilt_df.columns).count()
    )
    changed_keys_df = checkpoint(version_counts_df.filter("count = 1").select(key))
    replacements_df = skew_safe_join(rebuilt_df, changed_keys_df, [key], "left_semi")
    replace_keys(warehouse, CUSTOMER_DIMENSION, changed_keys_df, replacements_df, key)

    prior_state_df = pre_merge_df.selectExpr(
        "customer_sk", "valid_to AS stored_end", "true AS was_stored"
    )
    action_sql = """CASE WHEN was_stored IS NULL THEN 'inserted'
                     WHEN valid_to <=> stored_end THEN 'unchanged' ELSE 'updated' END"""
    return (
        warehouse.read(CUSTOMER_DIMENSION)
        .join(prior_state_df, "customer_sk", "left")
        .withColumn("merge_action", F.expr(action_sql))
        .drop("stored_end", "was_stored", KEY_RANGE)
    )


def _store_customer_changes(warehouse: Warehouse, changes_df: DataFrame) -> DataFrame:
    """Upsert customer changes, and return all merged changes in the affected key ranges."""
    table = MERGED_CUSTOMER_CHANGES
    key = "customer_id"
    upsert_latest(
        warehouse, table, changes_df, key, _MESSAGE_ORDER, subkeys=["cdc_lsn"]
    )
    return read_ranges_for_keys(warehouse, table, changes_df, key)


def restate_daily_sales(
    warehouse: Warehouse, orders_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Recompute the daily sales summary for only the dates that `batch_df` may affect.

    `batch_df` is the newly loaded subset of the silver `orders_df`. An order's date can change, so
    every date in the history of a batch order is affected. Returns the dates whose order count or
    revenue changed, with old and new values and a `change_type` of added, removed or restated.
    """
    date_key, order_key = ["sales_date"], ["order_id"]
    dated_orders_df = orders_df.withColumn(
        "sales_date", utc_date(F.timestamp_micros("order_date_raw"))
    )
    order_history_df = skew_safe_join(
        dated_orders_df, batch_df.select(order_key).distinct(), order_key, "left_semi"
    )
    affected_dates_df = broadcast_if_small(order_history_df.select(date_key).distinct())

    # Only orders with an affected date in their history can contribute to those dates' totals.
    candidate_keys_df = (
        skew_safe_join(dated_orders_df, affected_dates_df, date_key, "left_semi")
        .select(order_key)
        .distinct()
    )
    live_orders_df = star.FACTS["orders"].live(
        skew_safe_join(orders_df, candidate_keys_df, order_key, "left_semi")
    )
    restated_df = skew_safe_join(
        star.daily_sales_summary(live_orders_df),
        affected_dates_df,
        date_key,
        "left_semi",
    )

    old_df = warehouse.read(DAILY_SALES)
    warehouse.overwrite(
        DAILY_SALES,
        skew_safe_join(old_df, affected_dates_df, date_key, "left_anti").unionByName(
            restated_df
        ),
    )
    return _diff_daily_sales(old_df, warehouse.read(DAILY_SALES))


def _diff_daily_sales(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    change_type_sql = """CASE WHEN old_order_count IS NULL THEN 'added'
                          WHEN new_order_count IS NULL THEN 'removed' ELSE 'restated' END"""
    return (
        union_with_labels({"old": old_df, "new": new_df}, "side")
        .groupBy("sales_date")
        .pivot("side", ["old", "new"])
        .agg(
            F.max("order_count").alias("order_count"), F.max("revenue").alias("revenue")
        )
        .filter(
            "NOT (old_order_count <=> new_order_count AND old_revenue <=> new_revenue)"
        )
        .select(
            "sales_date",
            *(
                coalesce_zero(name).alias(name)
                for name in ("old_order_count", "new_order_count")
            ),
            *(
                coalesce_zero(name, MONEY_TOTAL_TYPE).alias(name)
                for name in ("old_revenue", "new_revenue")
            ),
            F.expr(change_type_sql).alias("change_type"),
        )
    )

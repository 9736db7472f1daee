"""Build the gold star schema from silver: three dimensions, three facts and five summaries.

Fact tables retain every valid change, so their row counts can be reconciled with silver. A row is
*live* if it is the current row for its key and not a delete. Summaries read live rows, so each
order is counted once regardless of how many times it changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.analytics.records import latest_records
from sluicebox.feeds import CDC_ORDER, FEEDS, SNAPSHOT_ORDER, Feed
from sluicebox.functions.casts import MONEY_TOTAL_TYPE, sum_money, safe_divide
from sluicebox.functions.times import utc_date
from sluicebox.operators.current import latest_per_key, mark_current
from sluicebox.operators.frames import union_all
from sluicebox.operators.versions import build_scd2_versions

CUSTOMER_PROFILE_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "state",
    "country",
)


def snapshot_precedence(feed: Feed) -> tuple[str, ...]:
    """Return the sort columns that pick a key's latest row. Values break ties within a file."""
    return (*SNAPSHOT_ORDER, *feed.field_names[1:])


def _type1_dimension(silver_df: DataFrame, feed: Feed) -> DataFrame:
    return latest_per_key(
        silver_df.select(*feed.columns), [feed.key], snapshot_precedence(feed)
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Return each product's latest valid row, even if the product is absent from later snapshots."""
    return _type1_dimension(products, FEEDS["product_catalog"])


def dim_vendor(vendors: DataFrame) -> DataFrame:
    """Return each vendor's latest valid row."""
    return _type1_dimension(vendors, FEEDS["vendor_master"])


def dim_customer(
    changes: DataFrame, precedence: Sequence[str] = CDC_ORDER[1:]
) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking name, contact and address changes.

    The surrogate key is a hash of the customer id and the version's starting LSN, so rebuilds and
    merges produce the same key without a shared sequence.
    """
    versions_df = build_scd2_versions(
        changes, "customer_id", CUSTOMER_PROFILE_COLUMNS, precedence
    )
    surrogate_key_sql = (
        "sha2(concat_ws(':', customer_id, version_lsn), 256) AS customer_sk"
    )
    return versions_df.selectExpr(surrogate_key_sql, "*")


@dataclass(frozen=True)
class Fact:
    """A fact table definition: its silver feed and its business columns as SQL expressions."""

    feed: Feed
    measures: tuple[str, ...]

    def changes(self, silver_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Project every change onto the fact's columns, without the `is_current` flag."""
        cdc_columns = ("cdc_lsn", "cdc_event_timestamp", "is_deleted", *CDC_ORDER[1:])
        return silver_df.selectExpr(*self.measures, *cdc_columns, *extra_columns)

    def build(self, silver_df: DataFrame) -> DataFrame:
        """Build the full fact table: every change, with `is_current` set on the latest per key."""
        return self.marked(self.changes(silver_df))

    def marked(self, changes: DataFrame) -> DataFrame:
        """Add `is_current` to `changes`, which must contain the full history of each of its keys."""
        flagged_df = mark_current(changes, [self.feed.key], CDC_ORDER)
        lineage_columns = CDC_ORDER[1:]
        return flagged_df.select(
            *(name for name in flagged_df.columns if name not in lineage_columns),
            *lineage_columns,
        )

    def current(self, silver_df: DataFrame) -> DataFrame:
        """Return the latest change per key, including deletes. Cheaper than filtering `build`."""
        return latest_per_key(self.changes(silver_df), [self.feed.key], CDC_ORDER)

    def live(self, silver_df: DataFrame) -> DataFrame:
        """Return the current rows that are not deleted."""
        return self.current(silver_df).filter("NOT is_deleted")


FACTS = {
    "orders": Fact(
        FEEDS["orders"],
        (
            "order_id",
            "customer_id",
            "order_status",
            "timestamp_micros(order_date_raw) AS order_date",
            "total_amount",
            "city",
            "state",
            "timestamp_micros(updated_at_raw) AS updated_at",
        ),
    ),
    "order_items": Fact(
        FEEDS["order_items"],
        (
            "order_item_id",
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "discount_amount",
            "item_total",
            f"CAST(quantity * unit_price AS {MONEY_TOTAL_TYPE}) AS gross_amount",
            "created_at",
        ),
    ),
    "payments": Fact(
        FEEDS["payments"],
        (
            "payment_id",
            "order_id",
            "amount",
            "payment_status",
            "payment_method",
            "transaction_id",
            "timestamp_micros(payment_date_raw) AS payment_date",
            "timestamp_micros(updated_at_raw) AS updated_at",
            "payment_status <=> 'FAILED' AS is_failed",
        ),
    ),
}


def filter_live_rows(fact_df: DataFrame) -> DataFrame:
    """Filter a built fact table to its current, non-deleted rows."""
    return fact_df.filter("is_current AND NOT is_deleted")


def daily_sales_summary(orders: DataFrame) -> DataFrame:
    """Aggregate live orders, customers and revenue by UTC date. Undated orders group under null."""
    return orders.groupBy(utc_date("order_date").alias("sales_date")).agg(
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_money("total_amount").alias("revenue"),
        safe_divide(F.sum("total_amount"), F.count("*")).alias("avg_order_value"),
    )


def payment_failure_summary(payments: DataFrame) -> DataFrame:
    """Aggregate live payment counts, failures and failed amounts by UTC date and payment method."""
    return payments.groupBy(
        utc_date("payment_date").alias("payment_day"), "payment_method"
    ).agg(
        F.count("*").alias("payment_count"),
        F.count_if("is_failed").alias("failed_count"),
        sum_money(F.expr("if(is_failed, amount, NULL)")).alias("failed_amount"),
        safe_divide(F.count_if("is_failed"), F.count("*")).alias("failure_rate"),
    )


def product_performance_summary(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate live items into sales metrics by product, including products not in the catalog."""
    sales_df = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        sum_money("gross_amount").alias("gross_revenue"),
        sum_money("discount_amount").alias("total_discount"),
    )
    return sales_df.join(products, "product_id", "left").selectExpr(
        "product_id",
        "product_name",
        "category",
        "brand",
        *sales_df.columns[1:],
        f"CAST(gross_revenue - total_discount AS {MONEY_TOTAL_TYPE}) AS net_revenue",
    )


def customer_360_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate live orders and spend by customer, and join the current profile if there is one."""
    spend_df = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        sum_money("total_amount").alias("total_spend"),
        safe_divide(F.sum("total_amount"), F.count("*")).alias("avg_order_value"),
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
    )
    profiles_df = customers.filter("is_current").select(
        "customer_id", *CUSTOMER_PROFILE_COLUMNS
    )
    return spend_df.join(profiles_df, "customer_id", "left")


def inventory_alert_summary(inventory: DataFrame) -> DataFrame:
    """Return the latest stock per product and warehouse, with low-stock and out-of-stock alerts."""
    key_columns = ("product_id", "warehouse_location")
    stock_columns = ("stock_quantity", "reorder_level")
    return latest_per_key(
        inventory, key_columns, (*SNAPSHOT_ORDER, *stock_columns)
    ).selectExpr(
        *key_columns,
        *stock_columns,
        """CASE WHEN stock_quantity <= 0 THEN 'OUT_OF_STOCK'
                WHEN stock_quantity <= reorder_level THEN 'LOW_STOCK'
                ELSE 'OK' END AS alert_status""",
        "if(reorder_level > stock_quantity, reorder_level - stock_quantity, 0) AS shortfall",
    )


def order_fulfilment(
    orders: DataFrame, payments: DataFrame, shipments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return each live order with its payment, shipment, delivery and return dates, and `stage`.

    The stage is the furthest milestone reached in that sequence, even if the dates are out of order.
    """
    paid_df = payments.filter("payment_status IN ('SUCCESS', 'REFUNDED')")
    latest_shipments_df = latest_records(shipments, "shipment_id")
    approved_returns_df = latest_records(returns, "return_id").filter(
        "return_status = 'APPROVED'"
    )
    delivered_date_sql = (
        "if(shipment_status = 'DELIVERED', delivered_date, NULL) AS delivered_date"
    )
    events_df = union_all(
        [
            paid_df.select("order_id", "payment_date"),
            latest_shipments_df.selectExpr(
                "order_id", "shipped_date", delivered_date_sql
            ),
            approved_returns_df.select("order_id", "return_date"),
        ]
    )
    milestones_df = events_df.groupBy("order_id").agg(
        F.min("payment_date").alias("paid_at"),
        F.min("shipped_date").alias("shipped_date"),
        F.max("delivered_date").alias("delivered_date"),
        F.min("return_date").alias("return_date"),
    )
    stage_sql = """CASE WHEN return_date IS NOT NULL THEN 'returned'
                    WHEN delivered_date IS NOT NULL THEN 'delivered'
                    WHEN shipped_date IS NOT NULL THEN 'shipped'
                    WHEN paid_at IS NOT NULL THEN 'paid' ELSE 'placed' END"""
    return (
        orders.select("order_id", "customer_id", "order_status", "order_date")
        .join(milestones_df, "order_id", "left")
        .withColumn("stage", F.expr(stage_sql))
    )

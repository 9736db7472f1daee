"""Queries that build the gold tables and merge batches into them."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.feeds import QUALITY_CHECKED_FEEDS
from sluicebox.functions.times import utc_date
from sluicebox.operators.frames import skew_safe_join, union_with_labels
from sluicebox.plans import merges
from sluicebox.plans.gold import (
    GOLD_TABLES,
    ORDER_FULFILMENT,
    build_order_fulfilment,
    write_gold_table,
)
from sluicebox.plans.gold_refresh import refresh_gold
from sluicebox.plans.silver import build_silver
from sluicebox.plans.star import FACTS
from sluicebox.plans.upserts import KEY_RANGE
from sluicebox.quality.rules import RuleBook, store_rules
from sluicebox.queries.export import Export, create_scratch_warehouse
from sluicebox.session import map_concurrently

RESTATED_LOAD_DAYS = 7

# Ingestion cutoffs for the initial gold build and first refresh. A final refresh loads the rest.
REFRESH_TIMES = (datetime(2026, 4, 21, tzinfo=UTC), datetime(2026, 4, 25, tzinfo=UTC))

# The tables in the refresh report with their key columns, followed by the report's output columns.
_REFRESHED_TABLES = {
    "fact_orders": ["source_file_name"],
    "fact_order_items": ["source_file_name"],
    "fact_payments": ["source_file_name"],
    "daily_sales_summary": ["sales_date"],
    "payment_failure_summary": ["payment_day", "payment_method"],
    "product_performance_summary": ["product_id"],
    "customer_360_summary": ["customer_id"],
    "inventory_alert_summary": ["product_id", "warehouse_location"],
}
_REFRESH_COLUMNS = """
    table_name source_file_name sales_date payment_day payment_method product_id customer_id
    warehouse_location order_id order_item_id payment_id is_deleted is_current order_count
    customer_count revenue payment_count failed_count failed_amount category units net_revenue
    total_spend first_order_at last_order_at email stock_quantity alert_status refresh_action
""".split()

_BATCH_NAME = "export"


def _build_and_read_gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    write_gold_table(warehouse, name, *Export(spark, data_dir).gold_inputs(name))
    return warehouse.read(f"gold.{name}").drop(KEY_RANGE, "record_position")


def gold_dim_product_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 1 product dimension from earlier loads, then upsert the latest load."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    ingestion_micros = F.unix_micros("ingestion_timestamp")
    latest_micros = (
        export.table("product_catalog").agg(F.max(ingestion_micros)).first()[0]
    )
    products = export.silver("product_catalog")
    write_gold_table(
        warehouse, "dim_product", products.filter(ingestion_micros < latest_micros)
    )
    merges.merge_product_snapshot(
        warehouse, products.filter(ingestion_micros == latest_micros)
    )
    return warehouse.read(merges.PRODUCT_DIMENSION).drop(KEY_RANGE)


def gold_dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking name, contact and address changes."""
    return _build_and_read_gold(spark, data_dir, "dim_customer")


def gold_dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension from each vendor's latest valid row."""
    return _build_and_read_gold(spark, data_dir, "dim_vendor")


def gold_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact: all valid changes with decoded timestamps and a current-row flag."""
    return _build_and_read_gold(spark, data_dir, "fact_orders")


def gold_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order item fact: all valid changes with gross amounts and a current-row flag."""
    return _build_and_read_gold(spark, data_dir, "fact_order_items")


def gold_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment fact: all valid changes with failure and current-row flags."""
    return _build_and_read_gold(spark, data_dir, "fact_payments")


def gold_daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily orders, customers and revenue, counting each valid, undeleted order once."""
    return _build_and_read_gold(spark, data_dir, "daily_sales_summary")


def gold_payment_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise payment attempts, failures and failed amounts per day and payment method."""
    return _build_and_read_gold(spark, data_dir, "payment_failure_summary")


def gold_product_performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise orders, units, discounts and revenue per product, with name, category and brand."""
    return _build_and_read_gold(spark, data_dir, "product_performance_summary")


def gold_customer_360_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each buyer's order count, spend, first and last order, and current profile."""
    return _build_and_read_gold(spark, data_dir, "customer_360_summary")


def gold_inventory_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock per product and warehouse, with out-of-stock and reorder alerts."""
    return _build_and_read_gold(spark, data_dir, "inventory_alert_summary")


def gold_order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each live order through placement, payment, shipment, delivery and return."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    store_rules(warehouse, export.proposed_rules())
    bronze_dfs = {
        name: export.bronze(name) for name in ("shipments_api", "return_requests")
    }
    for name, result in build_silver(warehouse, bronze_dfs).items():
        if result.error:
            warehouse.create(f"silver.{name}", export.typed(name).schema.toDDL())

    def write_fact(fact_name: str) -> None:
        write_gold_table(warehouse, fact_name, *export.gold_inputs(fact_name))

    map_concurrently(spark, write_fact, ("fact_orders", "fact_payments"))
    build_order_fulfilment(warehouse)
    return warehouse.read(ORDER_FULFILMENT)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts and summaries after two incremental refreshes, with a `refresh_action` per row."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    feeds = [name for name in QUALITY_CHECKED_FEEDS if name != "vendor_master"]
    load_index_col = sum(
        (F.col("ingestion_timestamp") >= cutoff).cast("int") for cutoff in REFRESH_TIMES
    )

    def load_and_refresh(load_index: int) -> dict[str, DataFrame]:
        def write_silver(name: str) -> None:
            batch_df = export.silver(name).filter(load_index_col == load_index)
            warehouse.replace_slice(f"silver.{name}", batch_df, load_id=str(load_index))

        map_concurrently(spark, write_silver, feeds)
        refresh_gold(warehouse, [name for name in GOLD_TABLES if name != "dim_vendor"])
        return {
            name: warehouse.read(f"gold.{name}").drop(KEY_RANGE)
            for name in _REFRESHED_TABLES
        }

    initial, *_, final = map(load_and_refresh, range(len(REFRESH_TIMES) + 1))
    diffs = {
        name: _with_refresh_action(initial[name], final[name], key)
        for name, key in _REFRESHED_TABLES.items()
    }
    return union_with_labels(diffs, "table_name").select(*_REFRESH_COLUMNS)


def _with_refresh_action(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Add `refresh_action` to `new`, ignoring doubles so rounding errors don't count as updates."""
    compared_values = F.struct(
        *(name for name, data_type in new.dtypes if data_type != "double")
    )
    before = F.col("before")
    action = (
        F.when(before.isNull(), "inserted")
        .when(before == compared_values, "unchanged")
        .otherwise("updated")
    )
    joined_df = skew_safe_join(
        new, old.select(*key, compared_values.alias("before")), key, "left"
    )
    return joined_df.withColumn("refresh_action", action).drop("before")


def orders_current_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order topic into the current orders and return each row with its merge action."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    merges.write_current_orders(warehouse, export.silver("orders"))
    messages = export.table("topic_messages")
    merged_df = merges.merge_order_messages(
        warehouse, messages, RuleBook.shipped(), _BATCH_NAME
    )
    return merged_df.drop(
        "updated_at", "cdc_event_timestamp", "source_file_name", "record_position"
    )


def dim_customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the customer topic into the dimension and return each version with its merge action."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    history = export.silver("customers")
    messages = export.table("topic_messages")
    write_gold_table(warehouse, "dim_customer", history)
    return merges.merge_customer_messages(
        warehouse, history, messages, RuleBook.shipped(), _BATCH_NAME
    ).drop("customer_sk")


def daily_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales rows added, removed or restated by the last week of loads."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    last_load_date = (
        export.table("cdc_orders")
        .agg(utc_date(F.max("ingestion_timestamp")))
        .first()[0]
    )
    is_recent = F.datediff(F.lit(last_load_date), "load_date") < RESTATED_LOAD_DAYS
    orders = export.silver("orders")
    baseline_orders = FACTS["orders"].live(orders.filter(~is_recent))
    write_gold_table(warehouse, "daily_sales_summary", baseline_orders)
    return merges.restate_daily_sales(warehouse, orders, orders.filter(is_recent))

"""Queries that run the daily pipeline, and audit and monitor its runs."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_FEEDS, FEEDS, LOG_FEEDS, SNAPSHOT_FEEDS
from sluicebox.functions.casts import collection_literal
from sluicebox.governance import audit, deliveries, feed_health, sla, validation
from sluicebox.governance.catalog import Catalog
from sluicebox.governance.integrity import find_orphans
from sluicebox.operators.frames import skew_safe_join
from sluicebox.plans import erasure
from sluicebox.plans.bronze import import_history
from sluicebox.plans.daily_run import DailyRun, layer_row_counts
from sluicebox.plans.gold import build_gold
from sluicebox.plans.silver import rebuild_silver
from sluicebox.quality.quarantine import QUARANTINE_TABLE
from sluicebox.queries.export import (
    BRONZE_EXPORTS,
    Export,
    ExportBackedWarehouse,
    create_scratch_warehouse,
)
from sluicebox.queries.layers import open_layers
from sluicebox.session import checkpoint, map_concurrently
from sluicebox.sources.filesystem import FileSystem
from sluicebox.sources.topics import identify_changes
from sluicebox.timing import utc_now

# Maps each table to its display name in the erasure report.
_ERASED_TABLES = {
    "bronze.customers": "cdc_customers",
    "bronze.clickstream_logs": "clickstream_logs",
    "silver.customers": "silver_customers",
    "silver.clickstream_logs": "silver_clickstream_logs",
    "gold.dim_customer": "gold_dim_customer_scd2",
    QUARANTINE_TABLE: "quarantine",
}


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on top of the exported bronze tables and count each layer's rows."""
    export = Export(spark, data_dir)
    warehouse = ExportBackedWarehouse(export)
    raw_root = export.unpack_raw_zone()
    DailyRun(warehouse, raw_root, use_file_times=True).run()
    return layer_row_counts(warehouse)


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers from every layer, and count each customer's rows before and after."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    feeds = ("customers", "clickstream_logs")
    map_concurrently(
        spark, lambda name: import_history(warehouse, name, export.bronze(name)), feeds
    )
    rebuild_silver(warehouse, feeds)
    build_gold(warehouse, ["dim_customer"])

    join_keys = ["table_name", "customer_id"]
    counts_before = checkpoint(
        erasure.count_customer_rows(warehouse).selectExpr(
            *join_keys, "row_count AS rows_before"
        )
    )
    erasure.erase_deleted_customers(warehouse)
    erased_customers = erasure.get_deleted_customer_ids(warehouse).withColumn(
        "is_erased", F.lit(True)
    )
    return (
        skew_safe_join(
            counts_before, erasure.count_customer_rows(warehouse), join_keys, "left"
        )
        .join(erased_customers, "customer_id", "left")
        .withColumn(
            "table_name",
            collection_literal(_ERASED_TABLES, "map<string, string>")[
                F.col("table_name")
            ],
        )
        .selectExpr(
            *join_keys,
            "is_erased",
            "rows_before",
            "row_count AS rows_after",
            "contact_rows",
        )
        .fillna({"is_erased": False, "rows_after": 0, "contact_rows": 0})
    )


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the layers in Spark's catalog, then register and describe exported bronze tables."""
    export = Export(spark, FileSystem(spark, str(data_dir)).root)
    catalog = Catalog(
        create_scratch_warehouse(spark), prefix=f"shop_{uuid.uuid4().hex[:12]}_"
    )
    catalog.set_up()

    def register_table(name: str) -> None:
        catalog.register(f"bronze.{name}", export.location(name))

    map_concurrently(spark, register_table, BRONZE_EXPORTS)
    return catalog.describe("bronze")


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_layers(spark, data_dir).audit_log()


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise past runs and their rows read, written and rejected, per layer and status."""
    return audit.summarise_audit(_read_audit_log(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count past silver and fact runs that pass reconciliation, fail it or cannot be checked."""
    return validation.summarise_validations(
        validation.reconcile_past_runs(_read_audit_log(spark, data_dir))
    )


def sla_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the duration of each successful past run against its layer's SLA."""
    sla_results = sla.refresh_sla(
        create_scratch_warehouse(spark), _read_audit_log(spark, data_dir)
    )
    return sla_results.drop("sla_id", "checked_at")


def sla_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count past runs that met or breached their SLA per layer, with mean and maximum duration."""
    return sla.summarise_sla(sla.evaluate_sla(_read_audit_log(spark, data_dir)))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs, flagging input row counts unusually high or low for their job."""
    return audit.flag_volume_anomalies(_read_audit_log(spark, data_dir))


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all direct and transitive table dependencies for impact analysis."""
    return audit.trace_lineage(_read_audit_log(spark, data_dir))


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for the silver order items."""
    return validation.compute_item_control_totals(
        open_layers(spark, data_dir).silver("order_items")
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live gold rows that reference a customer, order, product or vendor missing from gold."""
    layers = open_layers(spark, data_dir)
    return find_orphans(
        {
            "orders": layers.live("orders"),
            "items": layers.live("order_items"),
            "payments": layers.live("payments"),
            "customers": layers.gold("dim_customer").filter("is_current"),
            "products": layers.gold("dim_product"),
            "vendors": layers.gold("dim_vendor"),
        }
    )


def _read_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = open_layers(spark, data_dir)
    return feed_health.change_events({name: layers.bronze(name) for name in CDC_FEEDS})


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replayed, out-of-order, missing-key and late CDC events per table and load date."""
    return feed_health.count_anomalous_events(_read_change_events(spark, data_dir))


def approx_change_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the lag between a database change and its ingestion into bronze."""
    return feed_health.estimate_lag_percentiles(_read_change_events(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of broker offsets that were never received, which suggest lost CDC events."""
    return feed_health.find_offset_gaps(Export(spark, data_dir).table("topic_messages"))


def changes_missing_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC events that are present in the topics but missing from bronze."""
    topic_events = identify_changes(Export(spark, data_dir).table("topic_messages"))
    return feed_health.find_unloaded_changes(
        topic_events, _read_change_events(spark, data_dir)
    )


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Report each feed's last load and whether the gap since then exceeds all previous gaps.

    `as_of` defaults to today for a warehouse, and to the last load date for an export.
    """
    layers = open_layers(spark, data_dir)
    default_as_of = None if isinstance(layers, Export) else utc_now().date()
    return deliveries.compute_freshness(
        {name: layers.bronze(name) for name in FEEDS}, as_of or default_as_of
    )


def snapshot_file_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new rows in each snapshot file to detect duplicate deliveries."""
    layers = open_layers(spark, data_dir)
    return deliveries.count_new_rows_per_file(
        {name: layers.bronze(name) for name in SNAPSHOT_FEEDS}
    )


def log_parse_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, missing-timestamp, missing-event, late and error lines per log and load date."""
    layers = open_layers(spark, data_dir)
    return deliveries.count_anomalous_log_lines(
        {name: layers.silver(name) for name in LOG_FEEDS}
    )

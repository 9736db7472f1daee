"""Queries that promote bronze data to silver and quarantine invalid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.feeds import (
    CDC_FEEDS,
    FEEDS,
    INGESTION_METADATA_COLUMNS,
    RECORD_FEEDS,
    QUALITY_CHECKED_FEEDS,
    SILVER_FEEDS,
    SNAPSHOT_FEEDS,
)
from sluicebox.operators.frames import union_with_labels
from sluicebox.plans.bronze import HISTORY_LOAD, discover_and_load
from sluicebox.plans.incremental import refresh_silver
from sluicebox.plans.silver import build_silver, replay_quarantine
from sluicebox.quality.quarantine import (
    QUARANTINE_TABLE,
    SILVER_STAGE,
    count_quarantined,
    inspect_quarantine,
    parse_record_data,
    filter_quarantine,
    store_rejected,
)
from sluicebox.quality.rules import RuleBook, seed_default_rules, store_rules
from sluicebox.quality.screening import split_by_rules
from sluicebox.queries.export import (
    Export,
    ExportBackedWarehouse,
    create_scratch_warehouse,
)
from sluicebox.session import map_concurrently
from sluicebox.sources.warehouse import Warehouse


def _promote_feeds(export: Export, names: Sequence[str]) -> Warehouse:
    """Return a scratch warehouse with the feeds promoted to silver using the default rules."""
    warehouse = create_scratch_warehouse(export.spark)
    if set(names) & set(QUALITY_CHECKED_FEEDS):
        seed_default_rules(warehouse)
    build_silver(warehouse, {name: export.bronze(name) for name in names})
    return warehouse


def _build_and_read_silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = _promote_feeds(Export(spark, data_dir), [name])
    return warehouse.read(f"silver.{name}").select(*FEEDS[name].columns)


def silver_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed catalog rows with an ID, a name and a positive price at or below list price."""
    return _build_and_read_silver(spark, data_dir, "product_catalog")


def silver_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed inventory rows with a product and a non-negative stock level."""
    return _build_and_read_silver(spark, data_dir, "inventory_snapshot")


def silver_vendor_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed vendor rows with an ID, a name and a well-formed email."""
    return _build_and_read_silver(spark, data_dir, "vendor_master")


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened customer CDC events with an ID, first and last names and a valid email."""
    return _build_and_read_silver(spark, data_dir, "customers")


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened order CDC events with an ID, a customer and a positive total."""
    return _build_and_read_silver(spark, data_dir, "orders")


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened order item CDC events that pass validation.

    Valid events have all three IDs, a positive quantity and price, and a non-negative total.
    """
    return _build_and_read_silver(spark, data_dir, "order_items")


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened payment CDC events with an ID, order, positive amount and known status."""
    return _build_and_read_silver(spark, data_dir, "payments")


def silver_clickstream_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every clickstream line into user, session, event, product, page and device fields."""
    return _build_and_read_silver(spark, data_dir, "clickstream_logs")


def silver_app_events_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every application log line into sparse order, payment, stock and shipment fields."""
    return _build_and_read_silver(spark, data_dir, "app_events_logs")


def silver_payment_gateway_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every gateway log line into request, outcome, failure and refund fields."""
    return _build_and_read_silver(spark, data_dir, "payment_gateway_logs")


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver from the export, then incrementally process new rows from the raw files.

    Return the total, incrementally added and quarantined row counts for each silver table.
    """
    export = Export(spark, data_dir)
    warehouse = ExportBackedWarehouse(export)
    raw_root = export.unpack_raw_zone()
    refresh_silver(warehouse, SILVER_FEEDS)
    discover_and_load(warehouse, raw_root)
    refresh_silver(warehouse, SILVER_FEEDS)

    count_exprs = (
        "count(*) AS row_count",
        f"count_if(load_id <> '{HISTORY_LOAD}') AS added_count",
    )
    count_dfs = {
        name: warehouse.read(f"silver.{name}").selectExpr(*count_exprs)
        for name in SILVER_FEEDS
    }
    rejected_counts_df = count_quarantined(
        warehouse.read(QUARANTINE_TABLE), SILVER_STAGE
    )
    return (
        union_with_labels(count_dfs, "table_name")
        .join(rejected_counts_df, "table_name", "left")
        .fillna(0)
    )


def _validate_with_stored_rules(
    export: Export, names: Sequence[str], id_type: str
) -> DataFrame:
    """Promote feeds using the export's rule table and return each row's validation result.

    If a table fails promotion, its rows reach neither silver nor quarantine, so their `is_valid`
    and `failed_rules` are null.
    """
    warehouse = create_scratch_warehouse(export.spark)
    store_rules(warehouse, export.rules())
    promotions = build_silver(warehouse, {name: export.bronze(name) for name in names})

    def format_results(
        df: DataFrame, key_col: str, is_valid_expr: str, failed_rules_expr: str
    ) -> DataFrame:
        return df.selectExpr(
            f"CAST({key_col} AS {id_type}) AS record_id",
            "source_file_name",
            f"boolean({is_valid_expr}) AS is_valid",
            f"string({failed_rules_expr}) AS failed_rules",
        )

    def get_validation_results(name: str) -> DataFrame:
        if promotions[name].error:
            return format_results(export.typed(name), FEEDS[name].key, "NULL", "NULL")
        rejected_df = warehouse.read(QUARANTINE_TABLE).filter(
            F.col("table_name") == name
        )
        valid_df = format_results(
            warehouse.read(f"silver.{name}"), FEEDS[name].key, "true", "''"
        )
        return valid_df.unionByName(
            format_results(rejected_df, "record_id", "false", "failed_rules")
        )

    return union_with_labels(
        {name: get_validation_results(name) for name in names}, "table_name"
    )


def silver_flat_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the three CSV tables using the stored rules and return per-row validation results."""
    return _validate_with_stored_rules(
        Export(spark, data_dir), SNAPSHOT_FEEDS, "string"
    )


def silver_changes_by_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the four CDC tables using the stored rules and return per-row validation results."""
    results_df = _validate_with_stored_rules(
        Export(spark, data_dir), CDC_FEEDS, "bigint"
    )
    return results_df.select(
        "table_name", "source_file_name", "record_id", "is_valid", "failed_rules"
    )


def silver_record_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the six JSON and API feeds using the rule file.

    Return each typed record with its validation result. If a feed fails promotion, its records
    reach neither silver nor quarantine, so their `is_valid` and `failed_rules` are null.
    """
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    store_rules(warehouse, export.proposed_rules())
    promotions = build_silver(
        warehouse, {name: export.bronze(name) for name in RECORD_FEEDS}
    )

    def get_validation_results(name: str) -> DataFrame:
        if promotions[name].error:
            return export.typed(name).withColumn(
                "failed_rules", F.lit(None).cast("string")
            )
        valid_df = warehouse.read(f"silver.{name}").select(
            *FEEDS[name].columns, F.lit("")
        )
        rejected_df = filter_quarantine(warehouse.read(QUARANTINE_TABLE), FEEDS[name])
        parsed_fields = F.inline(F.array(parse_record_data(FEEDS[name])))
        return rejected_df.select(parsed_fields, "failed_rules").union(valid_df)

    feeds = [FEEDS[name] for name in RECORD_FEEDS]
    id_cols = [*(feed.key for feed in feeds), "customer_id", "order_id", "product_id"]
    columns = dict.fromkeys(
        [*id_cols, *(name for feed in feeds for name in feed.field_names)]
    )
    return union_with_labels(
        {name: get_validation_results(name) for name in RECORD_FEEDS}, "table_name"
    ).selectExpr(
        "table_name",
        "source_file_name",
        *columns,
        "failed_rules = '' AS is_valid",
        "failed_rules",
    )


def _build_quarantine(export: Export, names: Sequence[str]) -> DataFrame:
    """Validate the feeds against the default rules and return the resulting quarantine table."""
    warehouse = create_scratch_warehouse(export.spark)

    def quarantine_invalid_rows(name: str) -> None:
        validation_result = split_by_rules(
            export.typed(name), RuleBook.shipped().complete(name)
        )
        store_rejected(warehouse, validation_result.rejected, FEEDS[name])

    map_concurrently(export.spark, quarantine_invalid_rows, names)
    return warehouse.read(QUARANTINE_TABLE)


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected rows of all seven quality-checked tables as JSON, with their failed rules."""
    return _build_quarantine(Export(spark, data_dir), QUALITY_CHECKED_FEEDS).select(
        "source_name",
        "table_name",
        "record_id",
        "record_data",
        "error_reason",
        "failed_rules",
        "source_file_name",
        "stage",
    )


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per table."""
    return count_quarantined(
        _build_quarantine(Export(spark, data_dir), QUALITY_CHECKED_FEEDS), SILVER_STAGE
    )


def quarantine_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined order items, newest first, with their fields parsed from JSON."""
    feed = FEEDS["order_items"]
    quarantined_df = inspect_quarantine(
        _build_quarantine(Export(spark, data_dir), [feed.name]), feed
    )
    validated_cols = (name for name in feed.field_names if name != "created_at")
    return quarantined_df.select(
        "position", *validated_cols, *INGESTION_METADATA_COLUMNS
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the default rules with the stored rules and release CDC events that now pass."""
    export = Export(spark, data_dir)
    warehouse = _promote_feeds(export, CDC_FEEDS)
    store_rules(warehouse, export.rules())
    return replay_quarantine(warehouse)

"""Streaming jobs that replay exported history in batches, restarting between batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS
from sluicebox.plans.conform import conform
from sluicebox.plans.gold import write_gold_table
from sluicebox.plans.upserts import SOURCE_RANGE
from sluicebox.quality.rules import RuleBook
from sluicebox.queries.export import Export, create_scratch_warehouse
from sluicebox.session import map_concurrently
from sluicebox.streaming import alerts, changes, messages, payment_requests, sessions
from sluicebox.streaming.replay import replay


def _replay_logs(export: Export, *names: str) -> Iterator[list[DataFrame]]:
    """Yield one stream of parsed lines per named log after each replayed batch."""
    source_col = F.col("source_system")
    lines_df = export.table("log_lines").filter(source_col.isin(*names))
    for open_stream in replay(lines_df, "ingestion_timestamp"):
        yield [
            conform(open_stream().filter(source_col == name), FEEDS[name])
            for name in names
        ]


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate CDC events from the topics, returning one row per database change."""
    warehouse = create_scratch_warehouse(spark)
    for open_stream in replay(
        Export(spark, data_dir).table("topic_messages"), "message_time"
    ):
        messages.deduplicate_changes(warehouse, open_stream())
    return warehouse.read(messages.DISTINCT_CHANGES_TABLE).select(
        "source_name", "record_id", "lsn", "op"
    )


def stream_payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert validated CDC events and return the current state of each payment."""
    warehouse = create_scratch_warehouse(spark)
    for open_stream in replay(
        Export(spark, data_dir).bronze("payments"), "ingestion_timestamp"
    ):
        changes.upsert_payments(warehouse, open_stream(), RuleBook.shipped())
    return changes.get_current_payments(warehouse).select(
        "payment_id",
        "order_id",
        "amount",
        "payment_status",
        "payment_method",
        "transaction_id",
        "payment_date",
        "cdc_lsn",
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts and revenue by day and status across inserts, updates and deletes."""
    warehouse = create_scratch_warehouse(spark)
    for open_stream in replay(
        Export(spark, data_dir).bronze("orders"), "ingestion_timestamp"
    ):
        changes.update_daily_sales(warehouse, open_stream(), RuleBook.shipped())
    return warehouse.read(changes.SALES_BY_STATUS_TABLE)


def stream_gateway_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's failure rate over one-hour sliding windows and flag outages."""
    warehouse = create_scratch_warehouse(spark)
    for streams in _replay_logs(Export(spark, data_dir), "payment_gateway_logs"):
        alerts.watch_gateways(warehouse, *streams)
    return warehouse.read(alerts.GATEWAY_WINDOWS_TABLE).drop("week")


def stream_click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's clicks, splitting on inactivity gaps longer than 30 minutes."""
    warehouse = create_scratch_warehouse(spark)
    for streams in _replay_logs(Export(spark, data_dir), "clickstream_logs"):
        sessions.track_sessions(warehouse, *streams)
    return warehouse.read(sessions.CLICK_SESSIONS_TABLE).drop("weeks")


def stream_payment_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment request from the application with its gateway response, if any."""
    warehouse = create_scratch_warehouse(spark)
    for streams in _replay_logs(
        Export(spark, data_dir), "app_events_logs", "payment_gateway_logs"
    ):
        payment_requests.update_request_outcomes(warehouse, *streams)
    return warehouse.read(payment_requests.REQUEST_OUTCOMES_TABLE).drop(SOURCE_RANGE)


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one low-stock alert per product and day, addressed to the product's vendor."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)

    def build_dimension(name: str) -> DataFrame:
        write_gold_table(warehouse, name, *export.gold_inputs(name))
        return warehouse.read(f"gold.{name}")

    products_df, vendors_df = map_concurrently(
        spark, build_dimension, ("dim_product", "dim_vendor")
    ).values()
    for streams in _replay_logs(export, "app_events_logs"):
        alerts.alert_low_stock(warehouse, *streams, products_df, vendors_df)
    return warehouse.read(alerts.STOCK_ALERTS_TABLE).drop("week")

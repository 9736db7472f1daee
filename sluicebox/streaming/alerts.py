"""Generate alerts from streams of parsed log lines.

Late data is never dropped, so a state store would have to retain every window indefinitely.
Instead, each micro-batch is aggregated separately and merged into the affected weekly partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.times import utc_date, week_label
from sluicebox.plans.upserts import merge_batch_totals
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.runner import get_checkpoint_path, drain

GATEWAY_WINDOWS_TABLE = "gold.gateway_failure_windows"
STOCK_ALERTS_TABLE = "gold.low_stock_alerts"

# A window is flagged as an outage when its outcome count and failure rate both reach these thresholds.
ALERT_MIN_OUTCOMES = 5
ALERT_FAILURE_RATE = 0.5


def watch_gateways(warehouse: Warehouse, log_lines: DataFrame) -> None:
    """Update gateway failure rates over one-hour windows sliding every 15 minutes, and flag outages."""
    is_alert = f"outcome_count >= {ALERT_MIN_OUTCOMES} AND failure_rate >= {ALERT_FAILURE_RATE}"
    outcomes = (
        log_lines.filter(
            "event_name IN ('PAYMENT_SUCCESS', 'PAYMENT_FAILED') AND gateway <> ''"
        )
        .withColumn("window", F.window("event_time", "60 minutes", "15 minutes"))
        .selectExpr(
            "gateway",
            "window.start AS window_start",
            "window.end AS window_end",
            "1 AS outcome_count",
            "int(event_name = 'PAYMENT_FAILED') AS failed_count",
        )
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("gateway", "window_start", "window_end")
            .agg(
                *(F.sum(name).alias(name) for name in ("outcome_count", "failed_count"))
            )
            .withColumn("failure_rate", F.expr("failed_count / outcome_count"))
            .withColumns(
                {"is_alert": F.expr(is_alert), "week": week_label("window_start")}
            )
        )

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        merge_batch_totals(
            warehouse,
            GATEWAY_WINDOWS_TABLE,
            aggregate_windows(batch),
            "week",
            aggregate_windows,
            load_id,
        )

    drain(outcomes, get_checkpoint_path(warehouse, "watch_gateways"), merge_batch)


def alert_low_stock(
    warehouse: Warehouse, log_lines: DataFrame, products: DataFrame, vendors: DataFrame
) -> None:
    """Maintain one low-stock alert per product and UTC day, enriched with vendor contact details."""
    events = log_lines.filter(
        "event_name = 'LOW_STOCK' AND product_id IS NOT NULL AND event_time IS NOT NULL"
    ).selectExpr(
        "product_id", "event_time AS first_seen", "stock_quantity AS lowest_stock"
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("product_id", utc_date("first_seen").alias("alert_date"))
            .agg(*(F.min(name).alias(name) for name in ("first_seen", "lowest_stock")))
            .withColumn("week", week_label("first_seen"))
        )

    def build_vendor_alerts(df: DataFrame) -> DataFrame:
        return (
            aggregate_daily(df)
            .join(products, "product_id", "left")
            .join(vendors, "vendor_id", "left")
            .select(*df.columns, "product_name", "vendor_id", "vendor_contact_email")
        )

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        merge_batch_totals(
            warehouse,
            STOCK_ALERTS_TABLE,
            aggregate_daily(batch),
            "week",
            build_vendor_alerts,
            load_id,
        )

    drain(events, get_checkpoint_path(warehouse, "alert_low_stock"), merge_batch)

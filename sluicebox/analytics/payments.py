"""Reconciliation of orders, order items, payments and payment gateway logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.casts import MONEY_TOTAL_TYPE, coalesce_zero
from sluicebox.operators.current import latest_per_key

# Maps gateway events to payment statuses. Order matters: later entries win timestamp ties.
GATEWAY_STATUSES = {
    "PAYMENT_REQUEST": "PENDING",
    "PAYMENT_FAILED": "FAILED",
    "PAYMENT_SUCCESS": "SUCCESS",
    "REFUND_INITIATED": "REFUNDED",
}


def reconcile_order_totals(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile each non-deleted order's total with its non-deleted items and the amount paid.

    Items and payments are aggregated per order before the join to avoid fan-out.
    """
    item_totals = items.groupBy("order_id").agg(
        F.sum("item_total").alias("items_amount")
    )
    payment_totals = payments.groupBy("order_id").agg(
        F.expr("sum(amount) FILTER (WHERE payment_status = 'SUCCESS') AS paid_amount"),
        F.expr(
            "sum(amount) FILTER (WHERE payment_status = 'REFUNDED') AS refunded_amount"
        ),
    )
    amount_cols = ("items_amount", "paid_amount", "refunded_amount")
    return (
        orders.select("order_id", "order_status", "total_amount")
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .withColumns(
            {name: coalesce_zero(name, MONEY_TOTAL_TYPE) for name in amount_cols}
        )
        .selectExpr(
            "*",
            "items_amount = total_amount AS items_match",
            """CASE WHEN paid_amount = 0 THEN 'UNPAID'
                    WHEN paid_amount < total_amount THEN 'UNDERPAID'
                    WHEN paid_amount = total_amount THEN 'PAID'
                    ELSE 'OVERPAID' END AS payment_state""",
        )
    )


def reconcile_gateway(payments: DataFrame, gateway_logs: DataFrame) -> DataFrame:
    """Reconcile each non-deleted payment with its latest gateway event. Either may be missing."""
    stage = F.array_position(F.lit(list(GATEWAY_STATUSES)), F.col("event_name")).cast(
        "int"
    )
    status = F.element_at(F.lit(list(GATEWAY_STATUSES.values())), F.col("stage"))
    events = gateway_logs.select(
        "payment_id", "event_time", stage.alias("stage"), "amount"
    ).filter("stage > 0 AND payment_id IS NOT NULL AND event_time IS NOT NULL")
    gateway_payments = latest_per_key(
        events, ["payment_id"], ["event_time", "stage", "amount"]
    ).select(
        "payment_id",
        status.alias("gateway_status"),
        F.col("amount").alias("gateway_amount"),
    )
    db_payments = payments.selectExpr(
        "payment_id",
        "payment_status AS db_status",
        "amount AS db_amount",
        "true AS in_database",
    )
    verdict_sql = """CASE WHEN gateway_status IS NULL THEN 'DB_ONLY'
                      WHEN in_database IS NULL THEN 'GATEWAY_ONLY'
                      WHEN NOT db_status <=> gateway_status THEN 'STATUS_DIFFERS'
                      WHEN db_amount = gateway_amount THEN 'MATCH'
                      ELSE 'AMOUNT_DIFFERS' END"""
    joined = db_payments.join(gateway_payments, "payment_id", "full")
    return joined.withColumn("verdict", F.expr(verdict_sql)).drop("in_database")

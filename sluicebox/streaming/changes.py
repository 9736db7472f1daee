"""Incrementally update tables from a stream of bronze CDC events.

Late events are never dropped, so the latest change per key is stored in a table rather than a state
store. Each micro-batch rewrites only the affected key ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_ORDER
from sluicebox.functions.casts import sum_money
from sluicebox.functions.times import utc_date
from sluicebox.plans.conform import conform
from sluicebox.plans.star import FACTS, Fact
from sluicebox.plans.upserts import (
    KEY_RANGE,
    SOURCE_RANGE,
    derive_by_ranges,
    upsert_latest,
)
from sluicebox.quality.quarantine import store_rejected_batch
from sluicebox.quality.rules import RuleBook
from sluicebox.quality.screening import split_by_rules
from sluicebox.session import persisted, run_concurrently
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.runner import get_checkpoint_path, drain

PAYMENT_STATES_TABLE = "gold.payment_states"
ORDER_STATES_TABLE = "gold.order_states"
SALES_BY_RANGE_TABLE = "gold.daily_sales_by_range"
SALES_BY_STATUS_TABLE = "gold.daily_sales_by_status"

STREAM_STAGE = "stream"


def upsert_payments(warehouse: Warehouse, events: DataFrame, rules: RuleBook) -> None:
    """Upsert the latest valid change per payment and quarantine each invalid event exactly once."""

    def apply_changes(changes: DataFrame) -> None:
        upsert_latest(warehouse, PAYMENT_STATES_TABLE, changes, "payment_id", CDC_ORDER)

    _process_change_stream(warehouse, events, FACTS["payments"], rules, apply_changes)


def get_current_payments(warehouse: Warehouse) -> DataFrame:
    """Return the latest processed state of each payment, excluding deleted payments."""
    return warehouse.read(PAYMENT_STATES_TABLE).filter("NOT is_deleted").drop(KEY_RANGE)


def update_daily_sales(
    warehouse: Warehouse, events: DataFrame, rules: RuleBook
) -> None:
    """Update order counts and revenue per UTC day and status from order CDC events.

    Subtotals are recomputed for the changed key ranges, then summed across all ranges. Totals are
    never incremented, so replaying a batch is idempotent and each change replaces the order's
    previous contribution.
    """
    group_columns = ("sales_date", "order_status")

    def compute_subtotals(states: DataFrame) -> DataFrame:
        grouped_orders = states.filter("NOT is_deleted").groupBy(
            SOURCE_RANGE, *group_columns
        )
        return grouped_orders.agg(
            F.count("*").alias("order_count"),
            sum_money("total_amount").alias("revenue"),
        )

    def apply_changes(changes: DataFrame) -> None:
        states = changes.withColumn("sales_date", utc_date("order_date")).select(
            "order_id", *group_columns, "total_amount", "is_deleted", *CDC_ORDER
        )
        upsert_latest(warehouse, ORDER_STATES_TABLE, states, "order_id", CDC_ORDER)
        derive_by_ranges(
            warehouse, ORDER_STATES_TABLE, SALES_BY_RANGE_TABLE, compute_subtotals
        )
        totals = (
            warehouse.read(SALES_BY_RANGE_TABLE)
            .groupBy(*group_columns)
            .agg(
                F.sum("order_count").alias("order_count"),
                F.sum("revenue").alias("revenue"),
            )
        )
        warehouse.overwrite(SALES_BY_STATUS_TABLE, totals)

    _process_change_stream(warehouse, events, FACTS["orders"], rules, apply_changes)


def _process_change_stream(
    warehouse: Warehouse,
    events: DataFrame,
    fact: Fact,
    rules: RuleBook,
    apply_changes: Callable[[DataFrame], None],
) -> None:
    feed = fact.feed
    feed_rules = rules.complete(fact.feed.name)

    def process_batch(batch: DataFrame, load_id: str) -> None:
        with persisted(batch):
            valid, rejected = split_by_rules(batch, feed_rules)
            run_concurrently(
                warehouse.spark,
                lambda: apply_changes(fact.changes(valid)),
                lambda: store_rejected_batch(
                    warehouse, rejected, feed, STREAM_STAGE, load_id
                ),
            )

    drain(
        conform(events, feed),
        get_checkpoint_path(warehouse, f"follow_{feed.name}"),
        process_batch,
    )

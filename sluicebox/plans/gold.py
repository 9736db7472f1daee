"""Build and write the gold tables in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from sluicebox.plans import star
from sluicebox.plans.upserts import overwrite_by_ranges
from sluicebox.session import map_concurrently, run_concurrently
from sluicebox.sources.warehouse import Warehouse
from sluicebox.timing import Span, time_job


class RowCountError(RuntimeError):
    """Raised when a fact table's row count differs from that of its silver input."""


class GoldTable(NamedTuple):
    """A gold table definition. The first input is the main source; fact inputs use live rows only."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    merge_key: str | None = None


GOLD_TABLES = {
    "dim_product": GoldTable(
        star.dim_product, ("silver.product_catalog",), "product_id"
    ),
    "dim_customer": GoldTable(star.dim_customer, ("silver.customers",), "customer_id"),
    "dim_vendor": GoldTable(star.dim_vendor, ("silver.vendor_master",)),
    "fact_orders": GoldTable(star.FACTS["orders"].build, ("silver.orders",)),
    "fact_order_items": GoldTable(
        star.FACTS["order_items"].build, ("silver.order_items",)
    ),
    "fact_payments": GoldTable(star.FACTS["payments"].build, ("silver.payments",)),
    "inventory_alert_summary": GoldTable(
        star.inventory_alert_summary, ("silver.inventory_snapshot",)
    ),
    "daily_sales_summary": GoldTable(star.daily_sales_summary, ("gold.fact_orders",)),
    "payment_failure_summary": GoldTable(
        star.payment_failure_summary, ("gold.fact_payments",)
    ),
    "product_performance_summary": GoldTable(
        star.product_performance_summary, ("gold.fact_order_items", "gold.dim_product")
    ),
    "customer_360_summary": GoldTable(
        star.customer_360_summary, ("gold.fact_orders", "gold.dim_customer")
    ),
}

FACT_PREFIX = "gold.fact_"
ORDER_FULFILMENT = "gold.order_fulfilment"


def write_gold_table(warehouse: Warehouse, name: str, *input_dfs: DataFrame) -> None:
    """Build one gold table from its inputs and overwrite it.

    A fact table is overwritten only if the new row count matches its silver input.
    """
    definition = GOLD_TABLES[name]
    table = f"gold.{name}"
    gold_df = definition.build(*input_dfs)
    if definition.merge_key:
        overwrite_by_ranges(warehouse, table, gold_df, definition.merge_key)
    else:
        is_fact = table.startswith(FACT_PREFIX)
        verify = partial(require_same_count, table, input_dfs[0]) if is_fact else None
        warehouse.overwrite(table, gold_df, replace_schema=True, verify=verify)


def require_same_count(table: str, silver: DataFrame, fact: DataFrame) -> None:
    """Raise `RowCountError` if a fact table and its silver input have different row counts."""
    expected, actual = run_concurrently(silver.sparkSession, silver.count, fact.count)
    if actual != expected:
        raise RowCountError(f"{table} has {actual:,} rows, but silver has {expected:,}")


def build_gold(
    warehouse: Warehouse, names: Collection[str] = GOLD_TABLES
) -> dict[str, Span]:
    """Rebuild gold tables from the stored silver tables and return per-table timings."""

    def build_table(name: str) -> None:
        write_gold_table(
            warehouse, name, *_read_inputs(warehouse, *GOLD_TABLES[name].inputs)
        )

    return run_in_dependency_order(warehouse.spark, build_table, names)


def build_order_fulfilment(warehouse: Warehouse) -> None:
    """Rebuild order fulfilment from the order and payment facts and silver shipments and returns."""
    fact_tables = f"{FACT_PREFIX}orders", f"{FACT_PREFIX}payments"
    input_dfs = _read_inputs(
        warehouse, *fact_tables, "silver.shipments_api", "silver.return_requests"
    )
    warehouse.overwrite(
        ORDER_FULFILMENT, star.order_fulfilment(*input_dfs), replace_schema=True
    )


def run_in_dependency_order(
    spark: SparkSession, job: Callable[[str], None], names: Collection[str]
) -> dict[str, Span]:
    """Run and time a job per gold table: first those built from silver, then those from gold."""
    spans = {}
    for layer in ("silver.", "gold."):
        ready_tables = [
            name for name in names if GOLD_TABLES[name].inputs[0].startswith(layer)
        ]
        spans |= map_concurrently(
            spark, lambda name: time_job(partial(job, name)), ready_tables
        )
    return {f"gold.{name}": span for name, span in spans.items()}


def _read_inputs(warehouse: Warehouse, *tables: str) -> list[DataFrame]:
    named_dfs = zip(tables, map(warehouse.read, tables))
    return [
        star.filter_live_rows(df) if name.startswith(FACT_PREFIX) else df
        for name, df in named_dfs
    ]

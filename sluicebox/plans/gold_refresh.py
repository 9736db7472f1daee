"""Incrementally refresh gold from new silver loads, with the same result as a full rebuild.

Each step recomputes all rows for the affected IDs or groups from stored data, and the applied loads
are recorded last. An interrupted refresh is therefore safe to rerun.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_ORDER
from sluicebox.functions.times import utc_date
from sluicebox.operators.frames import (
    broadcast_if_small,
    create_small_df,
    skew_safe_join,
    union_all,
)
from sluicebox.plans import star
from sluicebox.plans.gold import (
    FACT_PREFIX,
    GOLD_TABLES,
    run_in_dependency_order,
    require_same_count,
)
from sluicebox.plans.upserts import (
    KEY_RANGE,
    overwrite_by_ranges,
    replace_keys,
    read_ranges_for_keys,
)
from sluicebox.session import checkpoint
from sluicebox.sources.warehouse import Warehouse
from sluicebox.timing import Span

APPLIED_LOADS_TABLE = "governance.applied_loads"

_APPLIED_LOADS_SCHEMA = "gold_table string, silver_folder string"


class _RefreshKey(NamedTuple):
    """The key used to replace a table's rows: an integer ID, a timestamp's UTC date or a string."""

    column: str
    day_of: str | None = None
    by_ranges: bool = True

    def value(self) -> Column:
        return utc_date(self.day_of) if self.day_of else F.col(self.column)


_REFRESH_KEYS = {
    "dim_product": _RefreshKey("product_id"),
    "dim_customer": _RefreshKey("customer_id"),
    "dim_vendor": _RefreshKey("vendor_id", by_ranges=False),
    "fact_orders": _RefreshKey("order_id"),
    "fact_order_items": _RefreshKey("order_item_id"),
    "fact_payments": _RefreshKey("payment_id"),
    "inventory_alert_summary": _RefreshKey("product_id"),
    "daily_sales_summary": _RefreshKey("sales_date", "order_date", by_ranges=False),
    "payment_failure_summary": _RefreshKey(
        "payment_day", "payment_date", by_ranges=False
    ),
    "product_performance_summary": _RefreshKey("product_id"),
    "customer_360_summary": _RefreshKey("customer_id"),
}


def refresh_gold(
    warehouse: Warehouse, names: Collection[str] = GOLD_TABLES
) -> dict[str, Span]:
    """Apply new silver loads to the tables in `names`, which must include their gold dependencies.

    A table is fully rebuilt if it is not yet set up for incremental refresh, or if a previously
    applied silver load has been replaced. Returns per-table timings.
    """
    applied_loads = _read_applied_loads(warehouse)
    current_loads = {
        name: {
            folder
            for table in _get_silver_dependencies(name)
            for folder in warehouse.live_folders(table)
        }
        for name in names
    }

    def refresh_table(name: str) -> None:
        step = _TableRefresh(
            warehouse, name, current_loads[name] - applied_loads.get(name, set())
        )
        if not (
            name in applied_loads
            and applied_loads[name] <= current_loads[name]
            and step.is_possible()
        ):
            step.rebuild()
        elif step.new_folders:
            step.update()

    spans = run_in_dependency_order(warehouse.spark, refresh_table, names)
    if applied_loads | current_loads != applied_loads:
        _record(warehouse, applied_loads | current_loads)
    return spans


@dataclass(frozen=True)
class _TableRefresh:
    """Rebuilds or incrementally updates one gold table."""

    warehouse: Warehouse
    name: str
    new_folders: set[str]

    @property
    def table(self) -> str:
        return f"gold.{self.name}"

    @property
    def grain(self) -> _RefreshKey:
        return _REFRESH_KEYS[self.name]

    @property
    def inputs(self) -> tuple[str, ...]:
        return GOLD_TABLES[self.name].inputs

    def is_possible(self) -> bool:
        """Return whether the table and its silver inputs are partitioned for incremental updates."""
        expected_partitioning = [KEY_RANGE] if self.grain.by_ranges else []
        is_silver_partitioned = all(
            map(self.warehouse.partition_columns, _get_silver_dependencies(self.name))
        )
        return (
            is_silver_partitioned
            and self.warehouse.partition_columns(self.table) == expected_partitioning
        )

    def rebuild(self) -> None:
        gold_df = GOLD_TABLES[self.name].build(*map(self._current, self.inputs))
        if self.grain.by_ranges:
            overwrite_by_ranges(self.warehouse, self.table, gold_df, self.grain.column)
        else:
            self.warehouse.overwrite(self.table, gold_df, replace_schema=True)
        self._check()

    def update(self) -> None:
        if self.table.startswith(FACT_PREFIX):
            self._add_changes()
        else:
            self._replace_groups()
        self._check()

    def _add_changes(self) -> None:
        """Upsert new CDC rows into a fact table and recompute `is_current` for their IDs."""
        fact = star.FACTS[self.table.removeprefix(FACT_PREFIX)]
        changes_df = fact.changes(self._new(self.inputs[0]))
        key = self.grain.column
        existing_df = self._touched(self.table).drop("is_current")
        history_df = skew_safe_join(
            existing_df, changes_df, CDC_ORDER[1:], "left_anti"
        ).unionByName(changes_df)
        replace_keys(
            self.warehouse,
            self.table,
            changes_df,
            fact.marked(checkpoint(history_df)),
            key,
        )

    def _replace_groups(self) -> None:
        """Recompute each group affected by new rows in any input, using all of its input rows."""
        warehouse = self.warehouse
        key = self.grain.column
        key_expr = self.grain.value()
        affected_keys_df = union_all(
            self._touched(table).select(key_expr.alias(key)) for table in self.inputs
        )
        group_keys_df = broadcast_if_small(affected_keys_df.distinct())

        def read_affected_groups(table: str) -> DataFrame:
            return skew_safe_join(
                self._current(table).withColumn(key, key_expr),
                group_keys_df,
                [key],
                "semi",
            )

        recomputed_df = GOLD_TABLES[self.name].build(
            *map(read_affected_groups, self.inputs)
        )
        if self.grain.by_ranges:
            replace_keys(warehouse, self.table, group_keys_df, recomputed_df, key)
        else:
            unchanged_df = skew_safe_join(
                warehouse.read(self.table), group_keys_df, [key], "left_anti"
            )
            warehouse.overwrite(self.table, unchanged_df.unionByName(recomputed_df))

    def _check(self) -> None:
        if self.table.startswith(FACT_PREFIX):
            require_same_count(
                self.table, *map(self.warehouse.read, (self.inputs[0], self.table))
            )

    def _current(self, table: str) -> DataFrame:
        df = self.warehouse.read(table).drop(KEY_RANGE)
        return star.filter_live_rows(df) if table.startswith(FACT_PREFIX) else df

    def _new(self, silver_table: str) -> DataFrame:
        partitions = self.warehouse.partitions(silver_table)
        pending_partitions = [
            partitions[folder] for folder in partitions.keys() & self.new_folders
        ]
        return self.warehouse.read(
            silver_table, lambda partition: partition in pending_partitions
        )

    def _touched(self, table: str) -> DataFrame:
        """Return a table's new silver rows or, for a fact table, the full history of their IDs."""
        if table.startswith("silver."):
            return self._new(table)
        name = table.removeprefix("gold.")
        new_df = self._new(GOLD_TABLES[name].inputs[0])
        if not table.startswith(FACT_PREFIX):
            return new_df
        key = _REFRESH_KEYS[name].column
        ids_df = broadcast_if_small(new_df.select(key).distinct())
        return skew_safe_join(
            read_ranges_for_keys(self.warehouse, table, new_df, key),
            ids_df,
            [key],
            "semi",
        )


def _get_silver_dependencies(name: str) -> set[str]:
    dependencies = (
        (
            {table}
            if table.startswith("silver.")
            else _get_silver_dependencies(table.removeprefix("gold."))
        )
        for table in GOLD_TABLES[name].inputs
    )
    return set().union(*dependencies)


def _read_applied_loads(warehouse: Warehouse) -> dict[str, set[str]]:
    applied_loads: dict[str, set[str]] = {}
    if warehouse.exists(APPLIED_LOADS_TABLE):
        for name, folder in warehouse.read(APPLIED_LOADS_TABLE).collect():
            applied_loads.setdefault(name, set()).update([folder] if folder else [])
    return applied_loads


def _record(warehouse: Warehouse, applied_loads: Mapping[str, set[str]]) -> None:
    rows = [
        (name, folder)
        for name, folders in applied_loads.items()
        for folder in folders or [None]
    ]
    warehouse.overwrite(
        APPLIED_LOADS_TABLE,
        create_small_df(warehouse.spark, rows, _APPLIED_LOADS_SCHEMA),
    )

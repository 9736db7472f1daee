"""A common interface for reading layers stored in a warehouse or derived from an export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sluicebox.feeds import FEEDS
from sluicebox.governance.audit import AUDIT_TABLE
from sluicebox.plans.bronze import read_bronze
from sluicebox.plans.conform import conform
from sluicebox.plans.gold import FACT_PREFIX
from sluicebox.plans.star import filter_live_rows
from sluicebox.quality.rules import RULE_TABLE
from sluicebox.queries.export import Export
from sluicebox.sources.registry import REGISTRY_TABLE
from sluicebox.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StoredLayers:
    """Reads the tables written by daily runs through the same interface as `Export`."""

    warehouse: Warehouse

    def bronze(self, name: str) -> DataFrame:
        return read_bronze(self.warehouse, name)

    def typed(self, name: str) -> DataFrame:
        return conform(self.bronze(name), FEEDS[name])

    def silver(self, name: str) -> DataFrame:
        return self.warehouse.read(f"silver.{name}")

    def live(self, name: str) -> DataFrame:
        return filter_live_rows(self.warehouse.read(f"{FACT_PREFIX}{name}"))

    def gold(self, name: str) -> DataFrame:
        return self.warehouse.read(f"gold.{name}")

    def rules(self) -> DataFrame:
        return self.warehouse.read(RULE_TABLE)

    def audit_log(self) -> DataFrame:
        return self.warehouse.read(AUDIT_TABLE)


def open_layers(spark: SparkSession, data_dir: str) -> Export | StoredLayers:
    """Open `data_dir` as a warehouse if a daily run wrote its source registry, else as an export."""
    warehouse = Warehouse(spark, str(data_dir))
    return (
        StoredLayers(warehouse)
        if warehouse.exists(REGISTRY_TABLE)
        else Export(spark, data_dir)
    )

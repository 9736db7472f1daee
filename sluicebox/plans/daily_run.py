"""Entry point for the daily pipeline, from raw files to gold tables and audit records."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import SILVER_FEEDS
from sluicebox.governance import audit, sla, validation
from sluicebox.operators.frames import count_table_rows
from sluicebox.plans.bronze import load_bronze, read_bronze
from sluicebox.plans.gold import GOLD_TABLES, build_gold
from sluicebox.plans.gold_refresh import refresh_gold
from sluicebox.plans.incremental import refresh_silver
from sluicebox.plans.silver import rebuild_silver
from sluicebox.quality.quarantine import (
    QUARANTINE_TABLE,
    SILVER_STAGE,
    count_quarantined,
)
from sluicebox.sources.landing import MANIFEST_TABLE, validate_landing_zone
from sluicebox.sources.registry import refresh_registry
from sluicebox.sources.warehouse import Warehouse
from sluicebox.timing import Span, utc_now

log = logging.getLogger(__name__)

STAGES = ("landing", "bronze", "silver", "gold", "audit", "validation", "sla")


@dataclass(frozen=True)
class DailyRun:
    """The daily pipeline. Stages share state only through stored tables and are safe to rerun.

    After an interruption, rerun all stages or only the remaining ones; no file is loaded twice
    either way. Scheduling and retries are left to the orchestrator. An `incremental` run validates
    only new bronze loads and applies them to gold, instead of rebuilding silver and gold.
    """

    warehouse: Warehouse
    raw_root: str
    use_file_times: bool = False
    incremental: bool = False

    def run(self, stages: Collection[str] = STAGES) -> None:
        """Run the given stages in pipeline order. A failure is audited and aborts the run."""
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        for stage in STAGES:
            if stage in stages:
                self._run_stage(stage)

    def landing(self) -> None:
        validate_landing_zone(self.warehouse, self.raw_root)

    def bronze(self) -> None:
        refresh_registry(self.warehouse, self.warehouse.read(MANIFEST_TABLE))
        spans = load_bronze(
            self.warehouse, self.raw_root, use_file_times=self.use_file_times
        )
        self._record("bronze", spans)

    def silver(self) -> None:
        update_silver = refresh_silver if self.incremental else rebuild_silver
        self._record("silver", update_silver(self.warehouse, SILVER_FEEDS))

    def gold(self) -> None:
        update_gold = refresh_gold if self.incremental else build_gold
        self._record("gold", update_gold(self.warehouse))

    def audit(self) -> None:
        spans = audit.read_job_times(self.warehouse)
        bronze_jobs = [
            audit.bronze_job(table)
            for table in sorted(spans)
            if table.startswith("bronze.")
        ]
        audit.audit_jobs(self.warehouse, [*bronze_jobs, *audit.DAILY_JOBS], spans)

    def validation(self) -> None:
        validation.validate_counts(self.warehouse, validation.DAILY_CHECKS)

    def sla(self) -> None:
        sla.refresh_sla(self.warehouse, self.warehouse.read(audit.AUDIT_TABLE))

    def _run_stage(self, stage: str) -> None:
        log.info("Stage %s", stage)
        start = utc_now()
        try:
            getattr(self, stage)()
        except Exception as error:
            audit.audit_failure(self.warehouse, stage, Span(start, utc_now()), error)
            raise

    def _record(self, layer: str, spans: Mapping[str, Span]) -> None:
        audit.store_job_times(self.warehouse, layer, spans)


def layer_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the bronze, silver and gold tables, plus rejected counts for silver."""
    tables = {f"bronze.{name}": read_bronze(warehouse, name) for name in SILVER_FEEDS}
    for layer, names in (("silver", SILVER_FEEDS), ("gold", GOLD_TABLES)):
        tables |= {
            f"{layer}.{name}": warehouse.read(f"{layer}.{name}") for name in names
        }
    counts_df = count_table_rows(tables).selectExpr(
        "split_part(table_name, '.', 1) AS layer",
        "split_part(table_name, '.', 2) AS table_name",
        "row_count",
    )
    rejected_counts_df = count_quarantined(
        warehouse.read(QUARANTINE_TABLE), SILVER_STAGE
    )
    return (
        counts_df.join(
            rejected_counts_df.withColumn("layer", F.lit("silver")),
            ["layer", "table_name"],
            "left",
        )
        .withColumnRenamed("quarantine_count", "rejected_count")
        .fillna({"rejected_count": 0})
    )

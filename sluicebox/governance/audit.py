"""Audit logging of rows read, written and rejected per job, with reports on run history."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import SILVER_FEEDS
from sluicebox.governance.counts import TableCounts, describe_error
from sluicebox.operators.frames import (
    collect_control_rows,
    create_small_df,
    skew_safe_join,
)
from sluicebox.operators.graphs import shortest_paths
from sluicebox.operators.quantiles import exact_median
from sluicebox.plans.gold import GOLD_TABLES
from sluicebox.session import checkpoint
from sluicebox.sources.warehouse import Warehouse
from sluicebox.timing import Span, utc_now

AUDIT_TABLE = "governance.audit_log"
AUDIT_SCHEMA = """
    audit_id string, job_name string, job_layer string, source_table string, target_table string,
    start_time timestamp, end_time timestamp, status string, records_read bigint,
    records_written bigint, records_failed bigint, error_message string, created_at timestamp
"""
JOB_TIMES_TABLE = "governance.job_times"


class Job(NamedTuple):
    """A job to audit, identified by its source and target tables."""

    source_table: str
    target_table: str

    @property
    def layer(self) -> str:
        return self.target_table.partition(".")[0]

    @property
    def name(self) -> str:
        return f"{self.target_table.replace('.', '_')}_from_{self.source_table.partition('.')[2]}"

    @property
    def stored_tables(self) -> list[str]:
        """The source and target tables, excluding raw folders, which cannot be counted."""
        return [table for table in self if not table.startswith("raw.")]


DAILY_JOBS = (
    *(Job(f"bronze.{name}", f"silver.{name}") for name in SILVER_FEEDS),
    *(Job(table.inputs[0], f"gold.{name}") for name, table in GOLD_TABLES.items()),
)


def bronze_job(table: str) -> Job:
    """Return the job that loads a bronze table from its raw folder."""
    return Job(f"raw.{table.partition('.')[2]}", table)


def store_job_times(
    warehouse: Warehouse, layer: str, spans: Mapping[str, Span]
) -> None:
    """Persist a layer's job start and end times, as the audit may run in a later process."""
    rows = [(table, *span) for table, span in spans.items()]
    schema = "target_table string, start_time timestamp, end_time timestamp"
    job_times_df = create_small_df(warehouse.spark, rows, schema)
    warehouse.replace_slice(JOB_TIMES_TABLE, job_times_df, layer=layer)


def read_job_times(warehouse: Warehouse) -> dict[str, Span]:
    """Return the start and end times of each table's latest build."""
    if not warehouse.exists(JOB_TIMES_TABLE):
        return {}
    return {
        row.target_table: Span(
            row.start_time.astimezone(UTC), row.end_time.astimezone(UTC)
        )
        for row in collect_control_rows(warehouse.read(JOB_TIMES_TABLE), "jobs")
    }


def audit_jobs(
    warehouse: Warehouse, jobs: Sequence[Job], spans: Mapping[str, Span] | None = None
) -> DataFrame:
    """Append one entry with row counts per job to the audit log, and return the new entries.

    `spans` maps target tables to actual run times; jobs without one use the times of this audit.
    A job whose tables cannot be counted is recorded as FAILED without affecting the others. Bronze
    loads are append-only, so their counts exclude rows already recorded by earlier entries.
    """
    start = utc_now()
    table_counts = TableCounts.take(
        warehouse, (table for job in jobs for table in job.stored_tables)
    )
    audited_counts = (
        _get_audited_row_counts(warehouse)
        if any(job.layer == "bronze" for job in jobs)
        else {}
    )
    audit_span = Span(start, utc_now())

    def build_entry(job: Job) -> tuple:
        if error := table_counts.error(*job.stored_tables):
            outcome = ("FAILED", None, None, None, error)
        else:
            rows_read = table_counts.rows.get(job.source_table)
            rows_written = table_counts.rows[job.target_table]
            if job.layer == "bronze":
                rows_read = rows_written = max(
                    rows_written - audited_counts.get(job.target_table, 0), 0
                )
            outcome = (
                "SUCCESS",
                rows_read,
                rows_written,
                table_counts.rejected.get(job.target_table, 0),
                None,
            )
        span = (spans or {}).get(job.target_table, audit_span)
        return (
            str(uuid.uuid4()),
            job.name,
            job.layer,
            *job,
            *span,
            *outcome,
            audit_span.end,
        )

    entries_df = create_small_df(warehouse.spark, map(build_entry, jobs), AUDIT_SCHEMA)
    warehouse.append(AUDIT_TABLE, entries_df)
    return entries_df


def _get_audited_row_counts(warehouse: Warehouse) -> dict[str, int]:
    """Return the total rows written to each bronze table according to the audit log."""
    if not warehouse.exists(AUDIT_TABLE):
        return {}
    loads_df = warehouse.read(AUDIT_TABLE).filter(
        "job_layer = 'bronze' AND records_written > 0"
    )
    return dict(
        collect_control_rows(
            loads_df.groupBy("target_table").sum("records_written"), "tables"
        )
    )


def audit_failure(
    warehouse: Warehouse, stage: str, span: Span, error: Exception
) -> None:
    """Append a FAILED audit entry for a stage that raised an error."""
    job_fields = (f"{stage}_stage", stage, None, None)
    outcome = ("FAILED", None, None, None, describe_error(error))
    entry = (str(uuid.uuid4()), *job_fields, *span, *outcome, span.end)
    warehouse.append(
        AUDIT_TABLE, create_small_df(warehouse.spark, [entry], AUDIT_SCHEMA)
    )


def summarise_audit(audit_df: DataFrame) -> DataFrame:
    """Aggregate run counts and row totals by layer and status. All-null counts sum to null."""
    count_columns = ("records_read", "records_written", "records_failed")
    totals = (F.sum(name).alias(f"total_{name}") for name in count_columns)
    return (
        audit_df.groupBy("job_layer", "status")
        .agg(F.count("*").alias("run_count"), *totals)
        .orderBy("job_layer", "status")
    )


def flag_volume_anomalies(
    audit_df: DataFrame, min_runs: int = 5, tolerance: float = 5
) -> DataFrame:
    """Flag successful runs whose `records_read` is an outlier for their job.

    An outlier is more than `tolerance` median absolute deviations (MAD) from the job's median, in
    a job with at least `min_runs` runs. Unlike the mean and standard deviation, the median and MAD
    are robust to the outliers being detected.
    """
    job_keys = ["job_name"]
    successful_df = audit_df.filter("status = 'SUCCESS' AND records_read IS NOT NULL")
    deviation = F.expr("abs(records_read - median_read)")

    volumes_df = checkpoint(
        successful_df.groupBy(*job_keys, "records_read").agg(F.count("*").alias("runs"))
    )
    medians_df = exact_median(
        volumes_df, job_keys, "records_read", "runs", "median_read"
    )
    volumes_df = checkpoint(
        skew_safe_join(volumes_df, medians_df, job_keys).withColumn(
            "deviation", deviation
        )
    )
    baseline_df = (
        volumes_df.groupBy(*job_keys)
        .agg(F.max("median_read").alias("median_read"), F.sum("runs").alias("runs"))
        .join(
            exact_median(volumes_df, job_keys, "deviation", "runs", "median_deviation"),
            job_keys,
        )
    )
    is_anomaly = (F.col("runs") >= min_runs) & (
        deviation > tolerance * F.col("median_deviation")
    )
    return skew_safe_join(successful_df, baseline_df, job_keys).select(
        "audit_id",
        "job_name",
        "records_read",
        "median_read",
        "median_deviation",
        is_anomaly.alias("is_anomaly"),
    )


def trace_lineage(audit_df: DataFrame) -> DataFrame:
    """Return all direct and transitive table dependencies from successful runs.

    `distance` is the number of jobs on the shortest path; `in_cycle` means a reverse path exists.
    """
    paths_df = shortest_paths(
        audit_df.filter("status = 'SUCCESS'").select("source_table", "target_table")
    )
    join_keys = ["upstream_table", "downstream_table"]
    reverse_paths_df = paths_df.selectExpr("destination", "origin", "true").toDF(
        *join_keys, "in_cycle"
    )
    return (
        paths_df.toDF(*join_keys, "distance")
        .join(reverse_paths_df, join_keys, "left")
        .fillna({"in_cycle": False})
    )

"""Row-count reconciliation to detect data loss between source and target tables.

A completed check is PASS or FAIL. FAILED means that the check could not be evaluated.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import QUALITY_CHECKED_FEEDS
from sluicebox.functions.casts import MONEY_TOTAL_TYPE
from sluicebox.governance.counts import TableCounts
from sluicebox.operators.frames import create_small_df
from sluicebox.plans.star import FACTS
from sluicebox.sources.warehouse import Warehouse
from sluicebox.timing import utc_now

log = logging.getLogger(__name__)

VALIDATION_TABLE = "governance.record_count_validation"

_COUNTS_SCHEMA = """
    validation_id string, validation_name string, source_table string, target_table string,
    validation_type string, source_count bigint, target_count bigint, failed_count bigint,
    validation_message string, validation_timestamp timestamp
"""
VALIDATION_SCHEMA = (
    f"{_COUNTS_SCHEMA}, difference_count bigint, validation_status string"
)

EQUAL = "source_equals_target"
EQUAL_WITH_REJECTS = "source_equals_target_plus_failed"


class RowCountCheck(NamedTuple):
    """A validation rule that compares the row counts of a source and a target table."""

    name: str
    source_table: str
    target_table: str
    validation_type: str


def silver_check(feed: str) -> RowCountCheck:
    """Build a check that a feed's bronze row count equals its silver plus quarantined rows."""
    return RowCountCheck(
        f"bronze_to_silver_{feed}",
        f"bronze.{feed}",
        f"silver.{feed}",
        EQUAL_WITH_REJECTS,
    )


def fact_check(feed: str) -> RowCountCheck:
    """Build a check that a fact table has the same row count as its silver table."""
    return RowCountCheck(
        f"silver_to_gold_fact_{feed}", f"silver.{feed}", f"gold.fact_{feed}", EQUAL
    )


DAILY_CHECKS = (*map(silver_check, QUALITY_CHECKED_FEEDS), *map(fact_check, FACTS))


def reconcile_counts(counts_df: DataFrame) -> DataFrame:
    """Add `difference_count` and `validation_status` from the source, target and failed counts.

    An unknown validation type or a null required count gives a null difference and status FAILED.
    """
    difference_expr = f"""CASE validation_type
        WHEN '{EQUAL}' THEN source_count - target_count
        WHEN '{EQUAL_WITH_REJECTS}' THEN source_count - target_count - failed_count END"""
    status_expr = """CASE WHEN difference_count = 0 THEN 'PASS'
                     WHEN difference_count <> 0 THEN 'FAIL' ELSE 'FAILED' END"""
    differences_df = counts_df.withColumn("difference_count", F.expr(difference_expr))
    return differences_df.withColumn("validation_status", F.expr(status_expr))


def validate_counts(warehouse: Warehouse, checks: Sequence[RowCountCheck]) -> DataFrame:
    """Run the checks on warehouse tables, then append and return the results.

    Checks that do not pass are logged; they neither raise nor stop the other checks.
    """
    tables = (
        table for check in checks for table in (check.source_table, check.target_table)
    )
    table_counts = TableCounts.take(warehouse, tables)
    now = utc_now()

    def build_row(check: RowCountCheck) -> tuple:
        source = check.source_table
        target = check.target_table
        if error := table_counts.error(source, target):
            counts = (None, None, None)
        else:
            counts = (
                table_counts.rows[source],
                table_counts.rows[target],
                table_counts.rejected.get(target, 0),
            )
        return str(uuid.uuid4()), *check, *counts, error, now

    message_expr = """coalesce(validation_message, CASE validation_status
        WHEN 'PASS' THEN 'Every source row is accounted for'
        WHEN 'FAIL' THEN concat('The counts differ by ', difference_count)
        ELSE concat('Unknown validation type ', validation_type) END)"""
    results_df = reconcile_counts(
        create_small_df(warehouse.spark, map(build_row, checks), _COUNTS_SCHEMA)
    )
    results_df = results_df.withColumn("validation_message", F.expr(message_expr))
    warehouse.append(VALIDATION_TABLE, results_df)
    for result in results_df.filter("validation_status <> 'PASS'").collect():
        log.warning("%s: %s", result.validation_name, result.validation_message)
    return results_df


def reconcile_past_runs(runs_df: DataFrame) -> DataFrame:
    """Reconcile the row counts recorded in the audit log for silver and fact table runs."""
    validation_type_expr = f"""CASE
        WHEN job_layer = 'silver' THEN '{EQUAL_WITH_REJECTS}'
        WHEN job_layer = 'gold' AND contains(target_table, '.fact_') THEN '{EQUAL}' END"""
    counts_df = runs_df.selectExpr(
        "audit_id",
        f"{validation_type_expr} AS validation_type",
        "if(status = 'SUCCESS', records_read, NULL) AS source_count",
        "records_written AS target_count",
        "records_failed AS failed_count",
    )
    return reconcile_counts(counts_df.filter("validation_type IS NOT NULL"))


def summarise_validations(results_df: DataFrame) -> DataFrame:
    """Return the check count and total absolute difference per validation type and status."""
    return results_df.groupBy("validation_type", "validation_status").agg(
        F.count("*").alias("validation_count"),
        F.sum(F.abs("difference_count")).alias("total_abs_difference"),
    )


def compute_item_control_totals(items_df: DataFrame) -> DataFrame:
    """Return one row of silver order item control totals, to compare with the source database."""
    return items_df.selectExpr(
        "count(*) AS total_order_items",
        "count(DISTINCT order_item_id) AS distinct_order_items",
        "sum(quantity) AS total_quantity",
        f"CAST(sum(quantity * unit_price) AS {MONEY_TOTAL_TYPE}) AS total_item_amount",
    )

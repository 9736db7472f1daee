"""Tests for job audits, row-count validation and SLA monitoring."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sluicebox.governance import audit, sla, validation
from sluicebox.governance.audit import Job
from sluicebox.governance.validation import EQUAL, EQUAL_WITH_REJECTS, RowCountCheck
from sluicebox.operators.frames import create_small_df
from sluicebox.plans.bronze import import_history
from sluicebox.plans.silver import rebuild_silver
from sluicebox.timing import Span
from tests.builders import (
    LOADED_AT,
    collect_multiset,
    make_bronze_changes,
    make_cdc_envelope,
)


@pytest.fixture
def filled(spark, warehouse):
    """Return a warehouse with three bronze orders (one invalid), an empty table and a corrupt table."""
    events = [
        make_cdc_envelope("orders", 1),
        make_cdc_envelope("orders", 2),
        make_cdc_envelope("orders", 3, total_amount=0),
    ]
    import_history(warehouse, "orders", make_bronze_changes(spark, "orders", events))
    rebuild_silver(warehouse, ["orders"])
    warehouse.create("gold.empty", "id bigint")
    warehouse.overwrite("gold.corrupt", spark.range(1))
    for uri in warehouse.read("gold.corrupt").inputFiles():
        # Deliberately corrupt the data file to make the table unreadable.
        Path(urlparse(uri).path).write_bytes(b"not a Parquet file")
    return warehouse


def runs(spark, *layers_and_durations):
    rows = [
        (str(i), "job", layer, "SUCCESS", LOADED_AT, LOADED_AT + duration)
        for i, (layer, duration) in enumerate(layers_and_durations)
    ]
    schema = """audit_id string, job_name string, job_layer string, status string,
                start_time timestamp, end_time timestamp"""
    return create_small_df(spark, rows, schema)


def test_audit_appends_one_row_per_job_and_handles_unreadable_tables(filled):
    jobs = [Job("bronze.orders", "silver.orders")]
    jobs += [
        Job("silver.orders", f"gold.{name}") for name in ("absent", "corrupt", "empty")
    ]
    span = Span(LOADED_AT, LOADED_AT + timedelta(minutes=3))
    audit.audit_jobs(filled, jobs)
    audit_df = audit.audit_jobs(filled, jobs, {"silver.orders": span})

    metric_exprs = (
        "records_read",
        "records_written",
        "records_failed",
        "error_message IS NULL",
    )
    assert set(collect_multiset(audit_df, "target_table", "status", *metric_exprs)) == {
        ("silver.orders", "SUCCESS", 3, 2, 1, True),
        ("gold.absent", "FAILED", None, None, None, False),
        ("gold.corrupt", "FAILED", None, None, None, False),
        ("gold.empty", "SUCCESS", 2, 0, 0, True),
    }
    assert set(
        collect_multiset(
            audit_df.filter("job_layer = 'silver'"), "start_time", "end_time"
        )
    ) == {span}
    assert len(collect_multiset(filled.read(audit.AUDIT_TABLE), "audit_id")) == 8


def test_row_count_checks_record_passes_mismatches_and_errors(filled):
    checks = [
        RowCountCheck(
            "with rejects", "bronze.orders", "silver.orders", EQUAL_WITH_REJECTS
        ),
        RowCountCheck("too many", "gold.empty", "bronze.orders", EQUAL),
        RowCountCheck("unknown", "bronze.orders", "gold.empty", "roughly_equal"),
        RowCountCheck("unreadable", "bronze.orders", "gold.corrupt", EQUAL),
    ]
    validation.validate_counts(filled, checks)
    results_df = filled.read(validation.VALIDATION_TABLE)
    count_columns = ("source_count", "target_count", "failed_count", "difference_count")
    assert set(
        collect_multiset(
            results_df, "validation_name", "validation_status", *count_columns
        )
    ) == {
        ("with rejects", "PASS", 3, 2, 1, 0),
        ("too many", "FAIL", 0, 3, 0, -3),
        ("unknown", "FAILED", 3, 0, 0, None),
        ("unreadable", "FAILED", None, None, None, None),
    }
    assert None not in collect_multiset(results_df, "validation_message")
    assert (EQUAL, "FAIL", 1, 3) in collect_multiset(
        validation.summarise_validations(results_df)
    )


def test_sla_is_breached_only_when_duration_exceeds_budget(spark, warehouse):
    minute = timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    runs_df = runs(
        spark,
        ("bronze", 15 * minute),
        ("bronze", 15 * minute + microsecond),
        (None, 30 * minute),
    )
    sla_df = sla.refresh_sla(warehouse, runs_df)
    assert set(collect_multiset(sla_df.filter("sla_status = 'MET'"), "audit_id")) == {
        "0",
        "2",
    }

    sla_df = sla.refresh_sla(warehouse, runs_df, {"bronze": 15.5}, default_budget=1)
    assert collect_multiset(sla_df, "audit_id", "sla_status") == {
        ("0", "MET"): 1,
        ("1", "MET"): 1,
        ("2", "BREACHED"): 1,
    }


def test_mean_duration_rounds_half_away_from_zero(spark):
    midpoint_duration = timedelta(seconds=60.3)
    summary_df = sla.summarise_sla(
        sla.evaluate_sla(
            runs(spark, ("up", midpoint_duration), ("down", -midpoint_duration))
        )
    )
    means = collect_multiset(summary_df, "job_layer", "avg_actual_duration_minutes")
    assert set(means) == {("up", 1.01), ("down", -1.01)}

"""SLA monitoring: check the duration of each successful run against its layer's time budget."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.times import MICROS_PER_MINUTE, micros_between
from sluicebox.sources.warehouse import Warehouse

SLA_TABLE = "governance.sla_monitoring"
SLA_SCHEMA = """
    sla_id string, audit_id string, job_name string, job_layer string,
    expected_duration_minutes double, actual_duration_minutes double, sla_status string,
    start_time timestamp, end_time timestamp, checked_at timestamp
"""

# Maximum job duration in minutes, by layer.
BUDGET_MINUTES = {"bronze": 15, "silver": 20, "gold": 30}
DEFAULT_BUDGET_MINUTES = 30


def evaluate_sla(
    runs_df: DataFrame,
    budgets: Mapping[str, float] = BUDGET_MINUTES,
    default_budget: float = DEFAULT_BUDGET_MINUTES,
) -> DataFrame:
    """Mark successful runs with start and end times as MET (duration <= budget) or BREACHED."""
    layer_budgets = (
        F.when(F.col("job_layer") == layer, minutes)
        for layer, minutes in budgets.items()
    )
    budget = F.coalesce(*layer_budgets, F.lit(default_budget)).cast("double")
    duration_minutes = micros_between("start_time", "end_time") / MICROS_PER_MINUTE
    completed_df = runs_df.filter(
        "status = 'SUCCESS' AND start_time IS NOT NULL AND end_time IS NOT NULL"
    )
    return completed_df.select(
        "audit_id",
        "job_name",
        "job_layer",
        budget.alias("expected_duration_minutes"),
        duration_minutes.alias("actual_duration_minutes"),
        F.when(duration_minutes <= budget, "MET")
        .otherwise("BREACHED")
        .alias("sla_status"),
        "start_time",
        "end_time",
    )


def refresh_sla(
    warehouse: Warehouse,
    runs_df: DataFrame,
    budgets: Mapping[str, float] = BUDGET_MINUTES,
    default_budget: float = DEFAULT_BUDGET_MINUTES,
) -> DataFrame:
    """Overwrite the SLA table with results for the full audit log, and return the table."""
    sla_df = evaluate_sla(runs_df, budgets, default_budget)
    output_df = sla_df.selectExpr(
        "uuid() AS sla_id", "*", "current_timestamp() AS checked_at"
    )
    warehouse.overwrite(SLA_TABLE, output_df)
    return warehouse.read(SLA_TABLE)


def summarise_sla(sla_df: DataFrame) -> DataFrame:
    """Return run count, mean minutes (to two decimals) and max minutes per layer and SLA status."""
    micros = micros_between("start_time", "end_time").cast("decimal(20,0)")
    # Use integer arithmetic, because floating-point error can round a tie the wrong way.
    divisor_expr = f"(run_count * {MICROS_PER_MINUTE // 100})"
    mean_expr = f"sign(micros) * ((2 * abs(micros) + {divisor_expr}) div (2 * {divisor_expr})) / 100"
    return (
        sla_df.groupBy("job_layer", "sla_status")
        .agg(
            F.count("*").alias("run_count"),
            F.sum(micros).alias("micros"),
            F.max("actual_duration_minutes").alias("max_actual_duration_minutes"),
        )
        .selectExpr(
            "job_layer",
            "sla_status",
            "run_count",
            f"{mean_expr} AS avg_actual_duration_minutes",
            "max_actual_duration_minutes",
        )
        .orderBy("job_layer", "sla_status")
    )

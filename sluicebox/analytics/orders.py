"""Order reports: point-in-time customer lookup, status backlog and status transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_ORDER
from sluicebox.functions.casts import sum_money
from sluicebox.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from sluicebox.operators.frames import union_all
from sluicebox.operators.intervals import point_in_time_join
from sluicebox.operators.quantiles import exact_median
from sluicebox.operators.timeline import Timeline
from sluicebox.session import checkpoint


def attach_customer_versions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each non-deleted order to the customer version that was valid when it was placed.

    If versions overlap because the source clock moved backwards, the later change takes precedence.
    Orders with no valid version are kept, with nulls in the version columns.
    """
    customer_versions = customers.selectExpr(
        "customer_id",
        "valid_from",
        "valid_to",
        "version_lsn",
        "city AS customer_city",
        "state AS customer_state",
        "is_current AS version_is_current",
    )
    order_facts = orders.select("order_id", "customer_id", "order_date", "total_amount")
    return point_in_time_join(
        order_facts,
        customer_versions,
        key="customer_id",
        point_id="order_id",
        at="order_date",
        priority="version_lsn",
    ).drop("valid_from", "valid_to")


def status_backlog(changes: DataFrame) -> DataFrame:
    """Compute the end-of-day order count and amount per status, for each day with changes.

    To avoid expanding orders to one row per day, each state change emits a positive delta for the
    new status and a negative one for the old. The backlog is the running total of those deltas.
    Every window partition has at most one row per calendar day.
    """
    order_window = Window.partitionBy("order_id").orderBy("day")
    state = F.struct(*CDC_ORDER, "is_deleted", "order_status", "total_amount")
    daily_states = (
        changes.groupBy("order_id", utc_date("cdc_event_timestamp").alias("day"))
        .agg(F.max(state).alias("state"))
        .filter("day IS NOT NULL")
        # A change with a later date but an earlier log position must not overwrite the state.
        .withColumn("state", F.max("state").over(order_window))
        .withColumn("before", F.lag("state").over(order_window))
    )
    deltas = checkpoint(
        daily_states.selectExpr("day", "stack(2, state, 1, before, -1) AS (side, step)")
        .withColumn("step", F.expr("if(NOT side.is_deleted, step, 0)"))
        .groupBy("day", F.col("side.order_status").alias("order_status"))
        .agg(
            F.sum("step").alias("orders"),
            sum_money(F.expr("step * side.total_amount")).alias("amount"),
        )
    )

    status_window = Window.partitionBy("order_status").orderBy("day")
    last_day = deltas.select(F.max("day")).scalar()
    report_days = deltas.selectExpr("day AS as_of_date").distinct()
    return (
        deltas.select(
            "order_status",
            "day",
            F.date_sub(F.lead("day").over(status_window), 1).alias("until"),
            F.sum("orders").over(status_window).alias("order_count"),
            F.sum("amount").over(status_window).alias("total_amount"),
        )
        .filter("order_count > 0")
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn("as_of_date", F.explode(F.sequence("day", "until")))
        .join(report_days, "as_of_date", "left_semi")
        .select("as_of_date", "order_status", "order_count", "total_amount")
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Compute the count and duration in hours of each order status transition.

    Consecutive changes with the same status collapse into one run, timed from its first change.
    """
    transition_keys = ["from_status", "to_status"]
    status_events = changes.filter(
        "NOT is_deleted AND order_status IS NOT NULL"
    ).selectExpr(
        "order_id", *CDC_ORDER, "order_status AS status", "cdc_event_timestamp AS since"
    )

    def collapse_status_runs(df: DataFrame, timeline: Timeline) -> DataFrame:
        run_starts = timeline.previous(df, "before", F.col("status")).filter(
            "NOT status <=> before"
        )
        return timeline.following(run_starts, "next", F.struct("status", "since"))

    parts = Timeline.of(status_events, ["order_id"], CDC_ORDER).parts(status_events)
    durations = checkpoint(
        union_all(collapse_status_runs(*part) for part in parts)
        .filter("next IS NOT NULL")
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next.status").alias("to_status"),
            (micros_between("since", "next.since") / MICROS_PER_HOUR).alias("hours"),
        )
        .agg(F.count("*").alias("moves"))
    )
    transition_stats = durations.groupBy(*transition_keys).agg(
        F.sum("moves").alias("transition_count"),
        F.expr("sum(hours * moves) / sum(moves) AS avg_hours"),
        F.max("hours").alias("max_hours"),
    )
    medians = exact_median(durations, transition_keys, "hours", "moves", "median_hours")
    return transition_stats.join(medians, transition_keys).select(
        *transition_keys, "transition_count", "avg_hours", "median_hours", "max_hours"
    )

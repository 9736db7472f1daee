"""Sessionize a parsed clickstream, including arbitrarily late events.

Spark's streaming session windows emit a session only after the watermark closes it, and drop
late events. Instead, sessions are stored in a table partitioned by start and end week, and each
micro-batch is merged into the partitions it can affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.times import time_bucket, week_label
from sluicebox.operators.frames import skew_safe_join
from sluicebox.plans.upserts import get_partition_values, rewrite_partitions
from sluicebox.session import persisted
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.runner import get_checkpoint_path, drain

CLICK_SESSIONS_TABLE = "gold.click_sessions"
SESSION_GAP = timedelta(minutes=30)

_COUNT_COLUMNS = ("event_count", "cart_count", "checkout_count")


def track_sessions(
    warehouse: Warehouse, clicks_df: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Maintain a table of user sessions. Inactivity longer than `gap` starts a new session."""
    gap_seconds = int(gap.total_seconds())
    single_event_sessions_df = clicks_df.filter(
        "event_time IS NOT NULL AND user_id IS NOT NULL"
    ).selectExpr(
        "user_id",
        "event_time AS session_start",
        "event_time AS session_end",
        "1 AS event_count",
        "int(event_name = 'ADD_TO_CART') AS cart_count",
        "int(event_name = 'CHECKOUT_STARTED') AS checkout_count",
    )
    window_seconds = (
        F.unix_seconds("session_end") - F.unix_seconds("session_start") + gap_seconds
    )
    session_window = F.session_window(
        "session_start", F.make_interval(secs=window_seconds)
    )

    def merge_batch(batch: DataFrame, load_id: str) -> None:
        # Counts are additive, so merging an already committed batch would double-count.
        if warehouse.last_batch(CLICK_SESSIONS_TABLE) == load_id:
            return
        # A user's clicks in the same gap-sized time bucket always share a session. Pre-aggregating
        # before the shuffle reduces even a hot key like the guest account to one row per bucket.
        with persisted(
            _merge_partial_sessions(batch, time_bucket("session_start", gap_seconds))
        ) as partials_df:
            affected_partitions = _find_overlapping_partitions(
                warehouse, partials_df, gap
            )
            sessions_df = _merge_partial_sessions(partials_df, session_window)
            if affected_partitions:
                existing_df = warehouse.read(
                    CLICK_SESSIONS_TABLE,
                    lambda partition: partition["weeks"] in affected_partitions,
                )
                matched_df, unmatched_df = (
                    skew_safe_join(
                        existing_df.drop("weeks"),
                        partials_df.select("user_id"),
                        ["user_id"],
                        how,
                    )
                    for how in ("left_semi", "left_anti")
                )
                sessions_df = _merge_partial_sessions(
                    partials_df.unionByName(matched_df), session_window
                ).unionByName(unmatched_df)
            labelled_df = sessions_df.withColumn(
                "weeks", _week_range_label("session_start", "session_end")
            )
            rewrite_partitions(
                warehouse,
                CLICK_SESSIONS_TABLE,
                labelled_df,
                "weeks",
                affected_partitions,
                load_id,
            )

    drain(
        single_event_sessions_df,
        get_checkpoint_path(warehouse, "track_sessions"),
        merge_batch,
    )


def _week_range_label(start: Column | str, end: Column | str) -> Column:
    return F.concat_ws("_", week_label(start), week_label(end))


def _find_overlapping_partitions(
    warehouse: Warehouse, partials_df: DataFrame, gap: timedelta
) -> set[str]:
    """Return the existing partitions whose week range is within `gap` of any partial session."""
    existing_partitions = {
        partition["weeks"]
        for partition in warehouse.partitions(CLICK_SESSIONS_TABLE).values()
    }
    if not existing_partitions:
        return existing_partitions
    padded_range = _week_range_label(
        F.col("session_start") - gap, F.col("session_end") + gap
    )
    batch_ranges = [
        label.split("_")
        for label in get_partition_values(
            partials_df.withColumn("weeks", padded_range), "weeks"
        )
    ]

    def overlaps_batch(first_week: str, last_week: str) -> bool:
        return any(
            first_week <= end and start <= last_week for start, end in batch_ranges
        )

    return {weeks for weeks in existing_partitions if overlaps_batch(*weeks.split("_"))}


def _merge_partial_sessions(partials_df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate partial sessions by user and `group_key`."""
    return (
        partials_df.groupBy("user_id", group_key)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
        .select(*partials_df.columns)
    )

"""Match application payment requests to gateway responses across two log streams.

A stream-stream outer join emits an unmatched request only after the watermark passes it, and cannot
update that result. Instead, both sides are stored by payment ID range, and each micro-batch
recomputes the ranges it changes, so a late response replaces an earlier NO_ANSWER.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.timeline import MIN, Timeline
from sluicebox.plans.upserts import derive_by_ranges, upsert_latest
from sluicebox.session import persisted
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.runner import get_checkpoint_path, drain

PAYMENT_EVENTS_TABLE = "silver.payment_log_events"
REQUEST_OUTCOMES_TABLE = "gold.payment_request_outcomes"
RESPONSE_TIMEOUT = timedelta(minutes=15)

_EVENT_KEY_COLUMNS = ("payment_id", "event_time", "event_name")
_IS_REQUEST = "event_name = 'PAYMENT_INITIATED'"
_IS_RESPONSE = "event_name IN ('PAYMENT_FAILED', 'PAYMENT_SUCCESS')"


def match_requests(
    events: DataFrame, deadline: timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Match each request to its payment's earliest response within `deadline`, or mark it NO_ANSWER.

    On a timestamp tie, the failure takes precedence. A reverse-chronological scan backfills the
    next response, so requests are not joined to responses. Extra request columns are preserved.
    """
    passthrough_columns = [
        name for name in events.columns if name not in _EVENT_KEY_COLUMNS
    ]
    flagged_df = events.withColumn("is_answer", F.expr(_IS_RESPONSE))
    reversed_timeline = Timeline.of(
        flagged_df, ["payment_id"], ["event_time", "is_answer"]
    ).reversed()
    response = F.when(F.col("is_answer"), F.struct("event_time", "event_name"))
    latency = F.expr("unix_seconds(answer.event_time) - unix_seconds(event_time)")
    return (
        reversed_timeline.running(flagged_df, "answer", response, MIN)
        .filter(_IS_REQUEST)
        .withColumn(
            "answer", F.when(latency <= deadline.total_seconds(), F.col("answer"))
        )
        .select(
            "payment_id",
            F.col("event_time").alias("requested_at"),
            F.expr("coalesce(answer.event_name, 'NO_ANSWER') AS outcome"),
            F.col("answer.event_time").alias("answered_at"),
            latency.alias("latency_seconds"),
            *passthrough_columns,
        )
    )


def update_request_outcomes(
    warehouse: Warehouse, app_logs_df: DataFrame, gateway_logs_df: DataFrame
) -> None:
    """Incrementally update the table of payment requests and their current outcomes."""
    requests_df = app_logs_df.filter(_IS_REQUEST).select(*_EVENT_KEY_COLUMNS)
    responses_df = gateway_logs_df.filter(_IS_RESPONSE).select(*_EVENT_KEY_COLUMNS)
    events = requests_df.unionByName(responses_df).dropna()

    def upsert_and_rematch(batch: DataFrame, _load_id: str) -> None:
        key, *subkeys = _EVENT_KEY_COLUMNS
        with persisted(batch):
            upsert_latest(
                warehouse, PAYMENT_EVENTS_TABLE, batch, key, subkeys, subkeys=subkeys
            )
        derive_by_ranges(
            warehouse, PAYMENT_EVENTS_TABLE, REQUEST_OUTCOMES_TABLE, match_requests
        )

    drain(
        events,
        get_checkpoint_path(warehouse, "track_payment_requests"),
        upsert_and_rematch,
    )

"""Tests for late-arriving data and restarts. Log lines and malformed messages are synthetic."""

from __future__ import annotations

import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from sluicebox.feeds import FEEDS
from sluicebox.operators.frames import create_small_df
from sluicebox.plans import bronze
from sluicebox.plans.bronze import stream_feed
from sluicebox.plans.conform import conform
from sluicebox.quality.quarantine import QUARANTINE_TABLE
from sluicebox.quality.rules import RuleBook
from sluicebox.queries.index import QUERIES
from sluicebox.sources.filesystem import FileSystem
from sluicebox.sources.json_files import MALFORMED_TABLE
from sluicebox.streaming import (
    alerts,
    changes,
    messages,
    payment_requests,
    runner,
    sessions,
)
from sluicebox.streaming.replay import replay
from tests.builders import (
    parse_utc,
    collect_multiset,
    make_cdc_envelope,
    message,
    make_messages_df,
    to_epoch_micros,
    get_physical_plan,
)
from tests.comparison import EXPECTED_SQL, assert_same_rows, run_sql


@pytest.fixture
def crashes(monkeypatch) -> set:
    """Crash every micro-batch once before each table commit and once more at the end of the batch.

    The query restarts after each crash. Returns the set of crash points, updated as they are hit.
    """
    crash_points, current_batch = set(), {}
    original_write_text = FileSystem.write_text

    def crash_once(*crash_point):
        if crash_point not in crash_points:
            crash_points.add(crash_point)
            raise InterruptedError("stopped by the test")

    def write_text_with_crash(fs, path, text):
        if current_batch:
            crash_once(current_batch["load_id"], path.partition("/_published")[0])
        original_write_text(fs, path, text)

    def process_with_restarts(stream, checkpoint, handle):
        def handle_batch_with_crash(batch_df, load_id):
            current_batch["load_id"] = load_id
            handle(batch_df, load_id)
            crash_once(load_id, "end of batch")

        while True:
            try:
                return runner.drain(stream, checkpoint, handle_batch_with_crash)
            except StreamingQueryException as error:
                if "stopped by the test" not in str(error):
                    raise

    monkeypatch.setattr(FileSystem, "write_text", write_text_with_crash)
    for module in (alerts, bronze, changes, messages, payment_requests, sessions):
        monkeypatch.setattr(module, "drain", process_with_restarts)
    return crash_points


@pytest.fixture
def parsed(spark, raw):
    """Return a helper that writes time-prefixed log lines and opens the feed as a parsed stream."""

    def write_and_stream_logs(feed_name, *lines, day="2026-03-01"):
        file_index = len(list(raw.folder.glob("*/*")))
        raw.put(
            f"{feed_name}/{file_index}.log",
            "".join(f"{day} {line}\n" for line in lines),
        )
        return conform(stream_feed(spark, raw.root, FEEDS[feed_name]), FEEDS[feed_name])

    return write_and_stream_logs


@pytest.mark.parametrize(
    "name",
    [
        "land_change_topics",
        "bronze_csv_load",
        *(n for n in QUERIES if n.startswith("stream_")),
    ],
)
def test_results_are_unchanged_by_crash_at_every_write(spark, awkward, crashes, name):
    assert_same_rows(
        QUERIES[name](spark, awkward).toArrow(), run_sql(EXPECTED_SQL[name], awkward)
    )
    assert len(crashes) >= 2


def test_messages_are_routed_by_topic_and_landed_exactly_once(
    spark, warehouse, raw, crashes
):
    valid_message = message("orders", 1, make_cdc_envelope("orders", 7))
    skipped_messages = [
        message("orders", 2, b"\xff"),
        message("orders", 3, None),
        message("payments", 1, {}),
    ]
    routes = {FEEDS["orders"].topic: "orders"}
    for open_stream in replay(
        make_messages_df(spark, [valid_message, valid_message, *skipped_messages]),
        "message_time",
    ):
        messages.land_topics(warehouse, open_stream(), raw.root, routes)

    (landed_file,) = raw.folder.glob("*/*")
    (envelope,) = json.loads(landed_file.read_text())
    assert (landed_file.parent.name, envelope["payload"]) == (
        "orders",
        make_cdc_envelope("orders", 7)["payload"],
    )
    outcomes = collect_multiset(warehouse.read(messages.LEDGER_TABLE), "outcome")
    assert outcomes == {"landed": 1, "malformed": 1, "tombstone": 1, "unmapped": 1}
    assert collect_multiset(warehouse.read(MALFORMED_TABLE), "content") == {b"\xff": 1}


def test_payment_upsert_ignores_stale_events_and_quarantines_invalid_events_once(
    spark, warehouse, raw, crashes
):
    batches = [
        [
            make_cdc_envelope("payments", 5, "d"),
            make_cdc_envelope("payments", 5, payment_id=2, payment_amount=50),
        ],
        [
            make_cdc_envelope("payments", 4),
            make_cdc_envelope("payments", 4, payment_id=2),
        ],
        [make_cdc_envelope("payments", 6, payment_id=2, payment_status="LOST")],
    ]
    for file_index, events in enumerate(batches):
        raw.put(f"payments/{file_index}.json", events)
        stream = stream_feed(spark, raw.root, FEEDS["payments"])
        changes.upsert_payments(warehouse, stream, RuleBook.shipped())
        assert collect_multiset(
            changes.get_current_payments(warehouse), "payment_id", "amount"
        ) == {(2, 50): 1}
    assert collect_multiset(warehouse.read(QUARANTINE_TABLE), "record_id", "stage") == {
        ("2", "stream"): 1
    }


def test_order_change_retracts_previous_contribution_to_daily_sales(
    spark, warehouse, raw
):
    update_event = make_cdc_envelope(
        "orders", 2, order_date=to_epoch_micros("2026-03-05"), total_amount=7
    )
    steps = [
        (make_cdc_envelope("orders", 1), {("2026-03-01", 1, 10)}),
        (update_event, {("2026-03-05", 1, 7)}),
        (make_cdc_envelope("orders", 3, "d"), set()),
    ]
    for file_index, (event, expected) in enumerate(steps):
        raw.put(f"orders/{file_index}.json", event)
        stream = stream_feed(spark, raw.root, FEEDS["orders"])
        changes.update_daily_sales(warehouse, stream, RuleBook.shipped())
        summary_df = warehouse.read(changes.SALES_BY_STATUS_TABLE)
        assert (
            set(
                collect_multiset(
                    summary_df, "string(sales_date)", "order_count", "revenue"
                )
            )
            == expected
        )


def test_late_click_merges_sessions_across_week_boundary(warehouse, parsed):
    def process_click(day, time):
        stream = parsed(
            "clickstream_logs", f"{time} INFO user_id=1 event=ADD_TO_CART", day=day
        )
        sessions.track_sessions(warehouse, stream)
        sessions_df = warehouse.read(sessions.CLICK_SESSIONS_TABLE)
        return collect_multiset(
            sessions_df, "session_start", "session_end", "cart_count"
        )

    process_click("2026-03-01", "23:40:00")
    assert len(process_click("2026-03-02", "00:40:00")) == 2
    merged_session = (
        parse_utc("2026-03-01 23:40:00"),
        parse_utc("2026-03-02 00:40:00"),
        3,
    )
    assert process_click("2026-03-02", "00:10:00") == {merged_session: 1}
    assert len(process_click("2026-03-02", "01:10:01")) == 2
    assert len(process_click("2026-03-02", "no time at all")) == 2
    existing_files = set(warehouse.read(sessions.CLICK_SESSIONS_TABLE).inputFiles())
    assert len(process_click("0026-03-02", "01:10:01")) == 3
    assert existing_files < set(
        warehouse.read(sessions.CLICK_SESSIONS_TABLE).inputFiles()
    )


def test_late_response_updates_unanswered_request(warehouse, parsed):
    def process_logs(requests, *responses):
        app_stream = parsed("app_events_logs", *requests)
        gateway_lines = (
            f"{time} INFO payment_id=1 event=PAYMENT_{event}"
            for time, event in responses
        )
        payment_requests.update_request_outcomes(
            warehouse, app_stream, parsed("payment_gateway_logs", *gateway_lines)
        )
        return collect_multiset(
            warehouse.read(payment_requests.REQUEST_OUTCOMES_TABLE),
            "outcome",
            "latency_seconds",
        )

    request = "10:07:00 INFO payment_id=1 event=PAYMENT_INITIATED"
    out_of_window_responses = [("10:06:59", "FAILED"), ("10:22:01", "FAILED")]
    assert process_logs([request, request], *out_of_window_responses) == {
        ("NO_ANSWER", None): 1
    }
    assert process_logs([], ("10:22:00", "SUCCESS")) == {("PAYMENT_SUCCESS", 900): 1}
    assert process_logs([request], ("10:22:00", "FAILED")) == {
        ("PAYMENT_FAILED", 900): 1
    }


def test_request_matching_on_hot_key_avoids_sort_merge_join_and_explode(
    spark, key_sizes
):
    events_df = spark.range(9000).selectExpr(
        "1 AS payment_id",
        "timestamp_seconds(id) AS event_time",
        "if(id % 3 = 2, 'PAYMENT_SUCCESS', 'PAYMENT_INITIATED') AS event_name",
    )
    outcomes_df = payment_requests.match_requests(events_df)
    assert collect_multiset(outcomes_df, "latency_seconds") == {1: 3000, 2: 3000}
    assert not any(
        operator in get_physical_plan(outcomes_df)
        for operator in ("SortMergeJoin", "Generate")
    )


def test_gateway_windows_include_arbitrarily_late_events(warehouse, parsed):
    failures = ["12:00:00 ERROR gateway=g event=PAYMENT_FAILED"] * 5
    for day in ("2026-03-20", "2026-03-01", "0026-03-07"):
        alerts.watch_gateways(
            warehouse, parsed("payment_gateway_logs", *failures, day=day)
        )
    window_starts = collect_multiset(
        warehouse.read(alerts.GATEWAY_WINDOWS_TABLE).filter("is_alert"), "window_start"
    )
    assert {start.day for start in window_starts} == {
        1,
        7,
        20,
    } and window_starts.total() == 12


def test_low_stock_alerts_are_corrected_without_a_state_store(spark, warehouse, parsed):
    products_df = create_small_df(
        spark,
        [(1, "Kite", "V")],
        "product_id int, product_name string, vendor_id string",
    )
    vendors_df = create_small_df(
        spark, [], "vendor_id string, vendor_contact_email string"
    )
    for time, stock in (("12:00:00", 2), ("09:00:00", 5)):
        stream = parsed(
            "app_events_logs",
            f"{time} WARN event=LOW_STOCK product_id=1 stock_quantity={stock}",
        )
        alerts.alert_low_stock(warehouse, stream, products_df, vendors_df)
    stored_alerts = collect_multiset(
        warehouse.read(alerts.STOCK_ALERTS_TABLE),
        "first_seen",
        "lowest_stock",
        "product_name",
    )
    assert stored_alerts == {(parse_utc("2026-03-01 09:00:00"), 2, "Kite"): 1}
    assert not list(Path(urlparse(warehouse.root).path).glob("_checkpoints/*/state"))

"""Tests for bronze-to-silver promotion, quarantining and quarantine replay."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from sluicebox.feeds import FEEDS
from sluicebox.plans import silver
from sluicebox.plans.conform import conform
from sluicebox.quality import quarantine
from sluicebox.quality.quarantine import QUARANTINE_TABLE
from sluicebox.quality.rules import Rule, rules_to_df, seed_default_rules, store_rules
from tests.builders import (
    parse_utc,
    collect_multiset,
    make_bronze_changes,
    make_cdc_envelope,
    to_epoch_micros,
)


@pytest.fixture
def promote(spark, warehouse):
    seed_default_rules(warehouse)

    def promote_to_silver(**events_by_feed):
        bronze_dfs = {
            feed: make_bronze_changes(spark, feed, events)
            for feed, events in events_by_feed.items()
        }
        return silver.build_silver(warehouse, bronze_dfs)

    return promote_to_silver


def test_parses_row_timestamps_as_micros_and_cdc_timestamps_as_millis(spark):
    created_at = "2026-05-10 03:59:50.270792"
    event = make_cdc_envelope(
        "customers",
        1,
        None,
        ts_ms=to_epoch_micros(created_at) // 1000,
        created_at=to_epoch_micros(created_at),
    )
    typed_df = conform(
        make_bronze_changes(spark, "customers", [event]), FEEDS["customers"]
    )
    assert set(
        collect_multiset(typed_df, "created_at", "cdc_event_timestamp", "is_deleted")
    ) == {(parse_utc(created_at), parse_utc("2026-05-10 03:59:50.270"), False)}


def test_amounts_are_rounded_half_up_from_decimal_representation(spark):
    amounts = {1.005: Decimal("1.01"), -2.675: Decimal("-2.68"), 99_999_999.995: None}
    events = [
        make_cdc_envelope("orders", lsn, total_amount=amount)
        for lsn, amount in enumerate(amounts)
    ]
    typed_df = conform(make_bronze_changes(spark, "orders", events), FEEDS["orders"])
    assert set(collect_multiset(typed_df, "cdc_lsn", "total_amount")) == set(
        enumerate(amounts.values())
    )


def test_rerun_overwrites_only_its_own_quarantine_partition(warehouse, promote):
    valid_event = make_cdc_envelope("orders", 1)
    invalid_event = make_cdc_envelope("orders", 2, total_amount=0)
    for _ in range(2):
        report = promote(
            orders=[valid_event, invalid_event, invalid_event],
            payments=[make_cdc_envelope("payments", 1, order_id=None)],
        )
    assert {name: result[1:] for name, result in report.items()} == {
        "orders": (1, 2, None),
        "payments": (0, 1, None),
    }
    assert collect_multiset(warehouse.read(QUARANTINE_TABLE), "table_name") == {
        "orders": 2,
        "payments": 1,
    }

    promote(orders=[valid_event])
    assert collect_multiset(warehouse.read(QUARANTINE_TABLE), "table_name") == {
        "payments": 1
    }
    assert collect_multiset(
        warehouse.read("silver.orders"), "processed_timestamp IS NULL"
    ) == {False: 1}
    assert quarantine.count_quarantined(
        warehouse.read(QUARANTINE_TABLE), "stream"
    ).isEmpty()


def test_table_with_invalid_rule_is_unchanged_while_other_tables_load(
    spark, warehouse, promote
):
    promote(orders=[make_cdc_envelope("orders", 1)])
    store_rules(warehouse, rules_to_df(spark, [Rule("orders", "town", "not_null")]))
    report = promote(
        orders=[make_cdc_envelope("orders", 2)],
        payments=[make_cdc_envelope("payments", 1, order_id=None)],
    )
    assert "town:not_null" in report["orders"].error
    assert collect_multiset(warehouse.read("silver.orders"), "cdc_lsn") == {1: 1}
    assert report["payments"].valid_count == 1


def test_quarantined_rows_preserve_nulls_and_round_trip_exactly(
    spark, warehouse, promote
):
    feed = FEEDS["order_items"]
    edge_case_fields = {"order_item_id": 2**62 + 1, "quantity": None, "created_at": -1}
    events = [
        make_cdc_envelope(feed.name, 1, unit_price=99999999.99, **edge_case_fields),
        {"payload": {"op": '"é\\'}},
    ]
    promote(order_items=events)
    quarantine_df = warehouse.read(QUARANTINE_TABLE)
    assert [
        list(json.loads(record_json))
        for record_json in collect_multiset(quarantine_df, "record_data")
    ] == [[*feed.columns]] * 2
    typed_df = conform(make_bronze_changes(spark, feed.name, events), feed)
    assert collect_multiset(
        quarantine.restore_rows(quarantine_df, feed), *feed.columns
    ) == collect_multiset(typed_df, *feed.columns)


def test_quarantine_preview_returns_latest_rows_first(warehouse, promote):
    promote(
        orders=[make_cdc_envelope("orders", lsn, total_amount=-1) for lsn in range(5)]
    )
    quarantine_df = warehouse.read(QUARANTINE_TABLE)
    feed = FEEDS["orders"]
    preview_df, empty_df = (
        quarantine.inspect_quarantine(quarantine_df, feed, first=limit)
        for limit in (2, 0)
    )
    assert [(row.position, row.cdc_lsn) for row in preview_df.collect()] == [
        (1, 4),
        (2, 3),
    ]
    assert empty_df.isEmpty() and empty_df.dtypes == preview_df.dtypes


def test_interrupted_replay_releases_each_row_exactly_once(
    spark, warehouse, promote, monkeypatch
):
    totals = {1: 10, 2: 0, 3: -5}
    promote(
        orders=[
            make_cdc_envelope("orders", lsn, total_amount=total)
            for lsn, total in totals.items()
        ]
    )
    relaxed_rule = Rule("orders", "total_amount", "greater_than_equal", "0")
    store_rules(warehouse, rules_to_df(spark, [relaxed_rule]))

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(silver, "store_rejected", simulate_crash)
        silver.replay_quarantine(warehouse, ["orders"])

    for expected_outcomes in ({"released": 1, "held": 1}, {"held": 1}):
        assert (
            collect_multiset(silver.replay_quarantine(warehouse, ["orders"]), "outcome")
            == expected_outcomes
        )
    assert collect_multiset(warehouse.read("silver.orders"), "cdc_lsn") == {1: 1, 2: 1}
    assert collect_multiset(warehouse.read(QUARANTINE_TABLE), "failed_rules") == {
        relaxed_rule.label: 1
    }

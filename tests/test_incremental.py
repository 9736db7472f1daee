"""Tests for incremental refreshes of the silver and gold layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS
from sluicebox.operators.frames import fingerprint
from sluicebox.plans import upserts
from sluicebox.plans.bronze import discover_and_load, import_history
from sluicebox.plans.conform import conform
from sluicebox.plans.gold import build_gold
from sluicebox.plans.gold_refresh import refresh_gold
from sluicebox.plans.incremental import refresh_silver
from sluicebox.plans.silver import rebuild_silver, replay_quarantine
from sluicebox.plans.upserts import KEY_RANGE
from sluicebox.quality.quarantine import QUARANTINE_TABLE
from sluicebox.quality.rules import Rule, rules_to_df, store_rules
from sluicebox.sources.filesystem import FileSystem
from tests.builders import (
    collect_multiset,
    make_bronze_changes,
    make_cdc_envelope,
    to_epoch_micros,
)

ORDERS = ["orders"]


@pytest.fixture
def deliver(warehouse, raw):
    """Return a function that ingests orders with the given totals into bronze as a single load."""

    def load_orders(*totals):
        raw.put(
            f"orders/{totals[0]}.json",
            [make_cdc_envelope("orders", 1, total_amount=t) for t in totals],
        )
        discover_and_load(warehouse, raw.root)

    return load_orders


@pytest.fixture
def demand_more_than(spark, warehouse):
    def store_threshold_rule(threshold: int):
        rule = Rule("orders", "total_amount", "greater_than", str(threshold))
        store_rules(warehouse, rules_to_df(spark, [rule]))

    return store_threshold_rule


def read_order_totals(warehouse) -> list[list[int]]:
    """Return the sorted order totals from the silver and quarantine tables, in that order."""
    valid_totals = collect_multiset(warehouse.read("silver.orders"), "total_amount")
    total_expr = "double(get_json_object(record_data, '$.total_amount'))"
    rejected_totals = collect_multiset(warehouse.read(QUARANTINE_TABLE), total_expr)
    return [sorted(totals.elements()) for totals in (valid_totals, rejected_totals)]


def test_refresh_does_not_rewrite_processed_loads(warehouse, deliver):
    def list_data_files() -> set[str]:
        dfs = map(warehouse.read, ("silver.orders", QUARANTINE_TABLE))
        return {uri for df in dfs for uri in df.inputFiles()}

    refresh_silver(warehouse, ORDERS)
    deliver(1, -1)
    refresh_silver(warehouse, ORDERS)
    initial_files = list_data_files()
    deliver(2, -2)
    deliver(-3)
    for _ in range(2):
        refresh_silver(warehouse, ORDERS)
        assert initial_files < list_data_files() and read_order_totals(warehouse) == [
            [1, 2],
            [-3, -2, -1],
        ]


def test_replaced_load_is_revalidated(spark, warehouse):
    for imported_totals in ([1], [2, 3, -4]):
        events = [
            make_cdc_envelope("orders", 1, total_amount=total)
            for total in imported_totals
        ]
        import_history(
            warehouse, "orders", make_bronze_changes(spark, "orders", events)
        )
        refresh_silver(warehouse, ORDERS)
    assert read_order_totals(warehouse) == [[2, 3], [-4]]


def test_replay_refresh_and_rebuild_stay_consistent_across_rule_changes(
    warehouse, deliver, demand_more_than
):
    deliver(1, -1)
    deliver(5, -5)
    refresh_silver(warehouse, ORDERS)
    demand_more_than(-2)
    for job in (replay_quarantine, refresh_silver, rebuild_silver, refresh_silver):
        job(warehouse, ORDERS)
        assert read_order_totals(warehouse) == [[-1, 1, 5], [-5]]
    demand_more_than(2)
    refresh_silver(warehouse, ORDERS)
    assert read_order_totals(warehouse) == [[5], [-5, -1, 1]]


@pytest.mark.parametrize("stopped_job", [refresh_silver, rebuild_silver])
@pytest.mark.parametrize("stop_at", ["silver/orders", "quarantine_records"])
def test_reverting_interrupted_rule_change_restores_original_rows(
    warehouse, deliver, demand_more_than, monkeypatch, stop_at, stopped_job
):
    original_write_text = FileSystem.write_text

    def failing_write_text(fs, path, text):
        if stop_at in path:
            raise InterruptedError
        original_write_text(fs, path, text)

    deliver(1, 5, -1)
    demand_more_than(0)
    refresh_silver(warehouse, ORDERS)
    demand_more_than(2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "write_text", failing_write_text)
        stopped_job(warehouse, ORDERS)
    demand_more_than(0)
    refresh_silver(warehouse, ORDERS)
    assert read_order_totals(warehouse) == [[1, 5], [-1]]


def test_gold_refresh_matches_full_rebuild_after_interruption(
    spark, warehouse, monkeypatch
):
    table_names = (
        "dim_customer",
        "fact_orders",
        "daily_sales_summary",
        "customer_360_summary",
    )
    original_write_text = FileSystem.write_text

    def write_silver_load(feed, load_id, *events):
        conformed_df = conform(
            make_bronze_changes(spark, feed, list(events)), FEEDS[feed]
        )
        load_df = conformed_df.withColumn(
            "source_file_name", F.concat(F.lit(load_id), "source_file_name")
        )
        warehouse.replace_slice(f"silver.{feed}", load_df, load_id=load_id)

    def make_order_event(order_id, lsn, day, op="u", **fields):
        return make_cdc_envelope(
            "orders",
            lsn,
            op,
            order_id=order_id,
            order_date=to_epoch_micros(f"2026-03-0{day}"),
            **fields,
        )

    def fail_on_summary_write(fs, path, text):
        if "daily_sales_summary" in path:
            raise InterruptedError
        original_write_text(fs, path, text)

    def collect_gold_rows():
        return [
            collect_multiset(warehouse.read(f"gold.{name}").drop(KEY_RANGE))
            for name in table_names
        ]

    write_silver_load(
        "customers",
        "a",
        make_cdc_envelope("customers", 1),
        make_cdc_envelope("customers", 1, customer_id=3),
    )
    write_silver_load(
        "orders",
        "a",
        make_order_event(1, 5, 1),
        make_order_event(2, 5, 2, customer_id=2),
        make_order_event(3, 5, 3, customer_id=3),
    )
    refresh_gold(warehouse, table_names)
    write_silver_load(
        "customers", "b", make_cdc_envelope("customers", 2, customer_id=3, city="Moved")
    )
    write_silver_load(
        "orders",
        "b",
        make_order_event(1, 6, 4),
        make_order_event(1, 4, 5),
        make_order_event(2, 6, 2, "d"),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "write_text", fail_on_summary_write)
        refresh_gold(warehouse, table_names)
    refresh_gold(warehouse, table_names)

    assert collect_multiset(
        warehouse.read("gold.daily_sales_summary"), "day(sales_date)"
    ) == {3: 1, 4: 1}
    profiles = collect_multiset(
        warehouse.read("gold.customer_360_summary"), "customer_id", "city"
    )
    assert set(profiles) == {(1, None), (3, "Moved")}
    folders_before = list(map(warehouse.live_folders, warehouse.tables()))
    refreshed_rows = collect_gold_rows()
    refresh_gold(warehouse, table_names)
    assert list(map(warehouse.live_folders, warehouse.tables())) == folders_before
    build_gold(warehouse, table_names)
    assert collect_gold_rows() == refreshed_rows


def test_upsert_into_large_files_shuffles_only_changed_rows(
    spark, warehouse, monkeypatch
):
    def make_df(value_expr: str):
        return spark.range(20_000).selectExpr("id", f"{value_expr} AS value")

    table = "gold.things"
    df_class = type(make_df("0"))
    upserts.overwrite_by_ranges(warehouse, table, make_df("0"), "id")
    shuffled_row_counts = []
    original_hint = df_class.hint

    def spy_hint(df, name, *columns):
        if name == "rebalance":
            shuffled_row_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(df_class, "hint", spy_hint)
    monkeypatch.setattr(upserts, "SETTLED_FILE_BYTES", 1)
    updates_df = make_df("1").filter("id % 1000 = 0")
    upserts.replace_keys(warehouse, table, updates_df, updates_df, "id")
    assert shuffled_row_counts == [20]
    stored_df = warehouse.read(table).drop(KEY_RANGE)
    assert fingerprint(stored_df) == fingerprint(make_df("int(id % 1000 = 0)"))

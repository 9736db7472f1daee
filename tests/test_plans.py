"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS
from sluicebox.operators.frames import skew_safe_join
from sluicebox.operators.timeline import MAX_GROUP_ROWS, Timeline
from sluicebox.plans.bronze import import_history
from sluicebox.plans.conform import conform
from sluicebox.queries.export import Export
from sluicebox.sources.landing import list_files
from tests.builders import collect_multiset, get_physical_plan


@pytest.fixture
def export(spark, samples, configure) -> Export:
    configure({"spark.sql.maxMetadataStringLength": 2000})
    return Export(spark, str(samples / "sf0.001"))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize("feed", ["orders", "product_catalog", "app_events_logs"])
def test_silver_plan_has_no_shuffles_or_python_udfs(export, feed):
    plan = get_physical_plan(export.silver(feed))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_source_system_filter_is_pushed_down_to_scan(export):
    plan = get_physical_plan(export.silver("app_events_logs"))
    assert "EqualTo(source_system,app_events_logs)" in plan


def test_summary_prunes_unused_nested_fields(export):
    scanned_columns = get_scanned_columns(
        get_physical_plan(export.gold("daily_sales_summary"))
    )
    assert {"total_amount", "order_date"} <= scanned_columns and not {
        "city",
        "order_status",
    } & scanned_columns


def test_silver_prunes_unused_cdc_envelope_fields(export, warehouse):
    import_history(warehouse, "orders", export.bronze("orders"))
    scanned_columns = get_scanned_columns(
        get_physical_plan(conform(warehouse.read("bronze.orders"), FEEDS["orders"]))
    )
    assert (
        "lsn" in scanned_columns
        and not {"connector", "transaction", "ts_ns"} & scanned_columns
    )


def test_live_rows_are_partially_deduplicated_before_single_shuffle(export):
    plan = get_physical_plan(export.live("orders"))
    assert count_shuffles(plan) == 1 and "row_number(), 1, Partial" in plan


def test_marking_current_rows_avoids_window_operator(export):
    assert "Window" not in get_physical_plan(export.gold("fact_orders"))


def test_skew_safe_join_splits_hot_key_when_joining_to_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 9 = 0, id, 0) AS key", "hash(id) AS x"
    )
    joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_timeline_distributes_hot_key_across_partitions(spark, configure):
    configure({MAX_GROUP_ROWS: 1000})
    skewed_df = spark.range(40_000).selectExpr("'hot' AS key", "id")
    lagged_df = Timeline.of(skewed_df, ["key"], ["id"]).previous(
        skewed_df, "before", F.col("id")
    )
    row_counts = collect_multiset(lagged_df, "spark_partition_id()", "id - before")
    assert {delta for _, delta in row_counts} == {None, 1} and max(
        row_counts.values()
    ) < 40_000 / 4


def test_join_is_not_pushed_down_into_file_listing_splits(spark, raw):
    for name in "ab":
        raw.put(f"orders/{name}.json", {})
    target_paths_df = F.broadcast(
        spark.range(1).selectExpr("'orders/' || char(97 + id) || '.json' AS path")
    )
    matched_files_df = list_files(spark, raw.root).join(
        target_paths_df, F.expr("file_path = path"), "left_semi"
    )
    assert (
        "Coalesce"
        not in get_physical_plan(matched_files_df).partition("BroadcastHashJoin")[0]
    )
    assert collect_multiset(matched_files_df, "file_path") == {"orders/a.json": 1}

"""Tests for gold table writes and incremental merges."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS
from sluicebox.operators.frames import create_small_df
from sluicebox.plans import gold, merges, star, upserts
from sluicebox.plans.conform import conform
from sluicebox.plans.maintenance import compact
from sluicebox.plans.upserts import KEY_RANGE, upsert_latest
from sluicebox.quality.quarantine import QUARANTINE_TABLE
from sluicebox.quality.rules import RuleBook
from sluicebox.queries.export import Export
from sluicebox.sources.json_files import MALFORMED_TABLE
from tests.builders import (
    collect_multiset,
    make_bronze_changes,
    make_cdc_envelope,
    message,
    make_messages_df,
    to_epoch_micros,
)


def make_silver_changes(spark, feed_name, *envelopes):
    return conform(
        make_bronze_changes(spark, feed_name, list(envelopes)), FEEDS[feed_name]
    )


def make_feed_messages(spark, feed_name, *values):
    return make_messages_df(
        spark,
        [message(feed_name, offset, value) for offset, value in enumerate(values)],
    )


def test_fact_table_is_not_published_on_row_count_mismatch(
    spark, warehouse, monkeypatch
):
    lossy_table = gold.GoldTable(star.FACTS["orders"].current, ("silver.orders",))
    monkeypatch.setitem(gold.GOLD_TABLES, "fact_orders", lossy_table)
    orders_df = make_silver_changes(
        spark, "orders", make_cdc_envelope("orders", 1), make_cdc_envelope("orders", 2)
    )
    with pytest.raises(gold.RowCountError):
        gold.write_gold_table(warehouse, "fact_orders", orders_df)
    assert not warehouse.exists("gold.fact_orders")


def test_product_snapshot_merge_is_order_independent_and_idempotent(
    spark, samples, warehouse
):
    products_df = Export(spark, str(samples / "sf0.001")).silver("product_catalog")
    file_names = sorted(collect_multiset(products_df, "source_file_name"))
    random.Random(3).shuffle(file_names)
    for file_name in [*file_names, file_names[0], "no such file"]:
        merges.merge_product_snapshot(
            warehouse, products_df.filter(F.col("source_file_name") == file_name)
        )
    merged_df = warehouse.read(merges.PRODUCT_DIMENSION).drop(KEY_RANGE)
    assert collect_multiset(merged_df) == collect_multiset(
        star.dim_product(products_df)
    )


def test_upsert_keeps_latest_version_for_null_key(spark, warehouse):
    for version in (2, 1):
        batch_df = create_small_df(spark, [(None, version)], "id bigint, version int")
        upsert_latest(warehouse, "gold.things", batch_df, "id", ["version"])
    assert collect_multiset(warehouse.read("gold.things"), "version") == {2: 1}


def test_order_merge_applies_only_newer_changes_and_is_idempotent(spark, warehouse):
    def make_order_event(order_id, lsn, op="u", **fields):
        return make_cdc_envelope("orders", lsn, op, order_id=order_id, **fields)

    initial_events = [
        make_order_event(1, 10),
        make_order_event(2, 10),
        make_order_event(3, 10),
        make_order_event(4, 10, "d"),
        make_order_event(5, 10, "d"),
    ]
    merges.write_current_orders(
        warehouse, make_silver_changes(spark, "orders", *initial_events)
    )
    batch_df = make_feed_messages(
        spark,
        "orders",
        make_order_event(1, 10, city="same position"),
        make_order_event(2, 11, city="first"),
        make_order_event(2, 11, city="sent later"),
        make_order_event(2, 12, total_amount=-1),
        make_order_event(3, 11, "d"),
        make_order_event(4, 9, city="older than the delete"),
        make_order_event(5, 11, "c"),
        make_order_event(6, 1, "c"),
        make_order_event(7, None, "d"),
        b'{"cut off',
    )

    merged_df = merges.merge_order_messages(
        warehouse, batch_df, RuleBook.shipped(), "b1"
    )
    assert set(
        collect_multiset(merged_df, "order_id", "merge_action", "is_deleted", "city")
    ) == {
        (1, "unchanged", False, None),
        (2, "updated", False, "sent later"),
        (3, "deleted", True, None),
        (4, "unchanged", True, None),
        (5, "inserted", False, None),
        (6, "inserted", False, None),
    }
    replayed_df = merges.merge_order_messages(
        warehouse, batch_df, RuleBook.shipped(), "b1"
    )
    assert collect_multiset(replayed_df.drop("merge_action")) == collect_multiset(
        merged_df.drop("merge_action")
    )
    assert collect_multiset(replayed_df, "merge_action") == {"unchanged": 6}
    assert collect_multiset(warehouse.read(QUARANTINE_TABLE), "failed_rules") == {
        "total_amount:greater_than": 1,
        "cdc_lsn:not_null": 1,
    }
    assert warehouse.read(MALFORMED_TABLE).count() == 1


def test_upsert_write_volume_scales_with_batch_size_not_table_size(spark, warehouse):
    def upsert_and_count_written(
        table: str, start_id: int, end_id: int, version: int
    ) -> int:
        files_before = (
            warehouse.read(table).inputFiles() if warehouse.exists(table) else []
        )
        batch_df = spark.range(start_id, end_id).withColumn("version", F.lit(version))
        upsert_latest(warehouse, table, batch_df, "id", ["version"])
        new_files = set(warehouse.read(table).inputFiles()).difference(files_before)
        return spark.read.parquet(*new_files).count() if new_files else 0

    for row_count in (40_000, 400_000):
        table = f"gold.things_{row_count}"
        assert upsert_and_count_written(table, 0, row_count, version=2) == row_count
        compact(warehouse, table)
        assert (
            upsert_and_count_written(table, row_count - 300, row_count + 100, version=3)
            < 4_300
        )
        assert upsert_and_count_written(table, 0, row_count, version=2) == 0
        version_counts_df = warehouse.read(table).groupBy("version").count()
        assert set(collect_multiset(version_counts_df)) == {
            (2, row_count - 300),
            (3, 400),
        }


def test_repeated_key_range_splits_do_not_drop_or_duplicate_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(upserts, "SMALLEST_RANGE_ROWS", 3)
    rng, expected = random.Random(4), {}
    ids = [None, -(2**63), 2**63 - 1, *range(-40, 40)]
    for version, batch_size in enumerate((40, 3, 10, 2, 30)):
        batch = dict.fromkeys(rng.sample(ids, batch_size), version)
        batch_df = create_small_df(spark, batch.items(), "id bigint, version int")
        upsert_latest(warehouse, "gold.things", batch_df, "id", ["version"])
        expected |= batch
    assert collect_multiset(
        warehouse.read("gold.things"), "id", "version"
    ) == dict.fromkeys(expected.items(), 1)
    assert len(warehouse.partitions("gold.things")) > 3


def test_late_arriving_customer_changes_split_and_remove_scd2_versions(
    spark, warehouse
):
    def make_city_change(lsn, city):
        return make_cdc_envelope("customers", lsn, city=city)

    def merge_batch(batch_name, *events):
        batch_df = make_feed_messages(spark, "customers", *events)
        return merges.merge_customer_messages(
            warehouse, history_df, batch_df, RuleBook.shipped(), batch_name
        )

    def collect_versions(merged_df):
        return set(
            collect_multiset(
                merged_df,
                "version_lsn",
                "city",
                "unix_seconds(valid_to)",
                "merge_action",
            )
        )

    history_df = make_silver_changes(
        spark,
        "customers",
        make_city_change(10, "A"),
        make_city_change(30, "A"),
        make_city_change(50, "C"),
    )
    gold.write_gold_table(warehouse, "dim_customer", history_df)
    surrogate_keys = set(
        collect_multiset(warehouse.read(merges.CUSTOMER_DIMENSION), "customer_sk")
    )

    first_merge_df = merge_batch(
        "b1", make_city_change(20, "B"), make_city_change(10, "loses to silver")
    )
    assert surrogate_keys < set(collect_multiset(first_merge_df, "customer_sk"))
    assert collect_versions(first_merge_df) == {
        (10, "A", 20, "updated"),
        (20, "B", 30, "inserted"),
        (30, "A", 50, "inserted"),
        (50, "C", None, "unchanged"),
    }
    assert collect_versions(merge_batch("b2", make_city_change(40, "C"))) == {
        (10, "A", 20, "unchanged"),
        (20, "B", 30, "unchanged"),
        (30, "A", 40, "updated"),
        (40, "C", None, "inserted"),
    }
    folders_before = warehouse.live_folders(merges.CUSTOMER_DIMENSION)
    assert collect_multiset(
        merge_batch("b2", make_city_change(40, "C")), "merge_action"
    ) == {"unchanged": 4}
    assert warehouse.live_folders(merges.CUSTOMER_DIMENSION) == folders_before


def test_restated_daily_sales_match_full_rebuild(spark, warehouse):
    def make_order_event(order_id, lsn, day, op="u"):
        order_date_micros = day and to_epoch_micros(f"2026-03-0{day} 23:30:00")
        return make_cdc_envelope(
            "orders", lsn, op, order_id=order_id, order_date=order_date_micros
        )

    initial_events = [
        make_order_event(1, 5, 1),
        make_order_event(2, 5, 2),
        make_order_event(3, 5, 2),
        make_order_event(4, 5, 3),
        make_order_event(5, 5, 4),
    ]
    late_events = [
        make_order_event(1, 6, None),
        make_order_event(2, 6, 2, "d"),
        make_order_event(4, 4, 9),
    ]
    orders_df = make_silver_changes(spark, "orders", *initial_events, *late_events)
    get_active_orders = star.FACTS["orders"].live
    gold.write_gold_table(
        warehouse,
        "daily_sales_summary",
        get_active_orders(orders_df.filter("cdc_lsn = 5")),
    )

    restated_df = merges.restate_daily_sales(
        warehouse, orders_df, orders_df.filter("cdc_lsn <> 5")
    )
    assert set(collect_multiset(restated_df)) == {
        (date(2026, 3, 1), 1, 0, 10, 0, "removed"),
        (date(2026, 3, 2), 2, 1, 20, 10, "restated"),
        (None, 0, 1, 0, 10, "added"),
    }
    assert merges.restate_daily_sales(
        warehouse, orders_df, orders_df.filter("cdc_lsn <> 5")
    ).isEmpty()
    assert collect_multiset(warehouse.read(merges.DAILY_SALES)) == collect_multiset(
        star.daily_sales_summary(get_active_orders(orders_df))
    )

"""Compare reports on small synthetic datasets with hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from sluicebox.analytics import customers, payments, products
from sluicebox.feeds import FEEDS
from sluicebox.governance import audit, deliveries, feed_health, integrity
from sluicebox.operators.frames import create_small_df
from sluicebox.plans import star
from sluicebox.plans.conform import conform
from sluicebox.quality import profiling
from sluicebox.quality.rules import Rule
from sluicebox.quality.screening import filter_valid_rows
from tests.builders import collect_multiset

NOON_SQL = "timestamp_seconds(1772280000 + 86400 * day)"
LOAD_COLUMNS_SQL = f"""{NOON_SQL} AS ingestion_timestamp, make_date(2026, 3, day) AS load_date,
    string(day) AS source_file_name"""
ARRIVAL_COLUMNS_SQL = f"{LOAD_COLUMNS_SQL}, 0 AS record_position"


@pytest.fixture
def table(spark):
    """Return a helper that builds a DataFrame from a SQL VALUES list.

    A `day` column holds a day of March 2026; `NOON_SQL` converts it to noon UTC on that day.
    """

    def make_df(columns: str, values: str, *derived_exprs: str):
        return spark.sql(
            f"SELECT {', '.join(['*', *derived_exprs])} FROM VALUES {values} AS t({columns})"
        )

    return make_df


def test_catalog_changes(table):
    constant_columns_sql = """'x' AS product_name, 'x' AS category, 'x' AS brand, 'x' AS vendor_id, 9 AS mrp,
        true AS is_active"""
    snapshots_df = table(
        "day, product_id, selling_price",
        "(1,1,5), (1,2,5), (1,3,5), (4,1,5), (4,2,6), (4,4,7)",
        LOAD_COLUMNS_SQL,
        constant_columns_sql,
    )
    assert set(
        collect_multiset(products.catalog_changes(snapshots_df).drop("load_date"))
    ) == {
        (2, "changed", "selling_price", 5, 6),
        (3, "removed", "", 5, None),
        (4, "added", "", None, 7),
    }


def test_sales_by_product_vendor_and_category(table):
    items_df = table(
        "order_id, product_id, quantity, gross_amount, discount_amount",
        "(1,1,2,70,10), (1,2,1,20,0), (2,9,1,20,0)",
    )
    catalog_df = table(
        "product_id, vendor_id",
        "(1,'v'), (2,'w')",
        "'toys' AS category, 'x' AS product_name, 'x' AS brand",
    )
    assert set(collect_multiset(products.sales_rollup(items_df, catalog_df))) == {
        ("vendor", "toys", "v", 1, 2, 60, 0.75, 1),
        ("vendor", "toys", "w", 1, 1, 20, 0.25, 2),
        ("vendor", None, None, 1, 1, 20, 1, 1),
        ("category", "toys", None, 1, 3, 80, 0.8, 1),
        ("category", None, None, 1, 1, 20, 0.2, 2),
        ("total", None, None, 2, 4, 100, 1, 1),
    }
    performance_df = star.product_performance_summary(items_df, catalog_df).drop(
        "product_name", "brand"
    )
    assert set(collect_multiset(performance_df)) == {
        (1, "toys", 1, 2, 70, 10, 60),
        (2, "toys", 1, 1, 20, 0, 20),
        (9, None, 1, 1, 20, 0, 20),
    }


def test_sales_by_day_customer_and_cohort(table):
    orders_df = table(
        "customer_id, day, total_amount",
        "(1,2,10), (1,2,30), (2,8,5), (1,16,20)",
        f"{NOON_SQL} AS order_date",
    )
    monday = date(2026, 3, 2)
    assert set(collect_multiset(customers.cohort_retention(orders_df))) == {
        (monday, 0, 2, 2, 1, 45),
        (monday, 2, 2, 1, 0.5, 20),
    }
    assert (monday, 2, 1, 40, 20) in collect_multiset(
        star.daily_sales_summary(orders_df)
    )

    profile_exprs = (f"town AS {name}" for name in star.CUSTOMER_PROFILE_COLUMNS)
    customer_versions_df = table(
        "customer_id, town, is_current",
        "(1,'Old',false), (1,'New',true), (2,'Gone',false)",
        *profile_exprs,
    )
    summary_df = star.customer_360_summary(orders_df, customer_versions_df)
    assert set(
        collect_multiset(
            summary_df, "order_count", "total_spend", "avg_order_value", "city"
        )
    ) == {(3, 60, 20, "New"), (1, 5, 5, None)}


def test_customer_service(table):
    tickets_df = table(
        "ticket_id, day, customer_id, status",
        "('a',1,1,'OPEN'), ('a',2,1,'RESOLVED'), ('b',1,1,NULL)",
        ARRIVAL_COLUMNS_SQL,
    )
    feedback_df = table(
        "feedback_id, day, customer_id, rating",
        "('f',1,2,4), ('g',1,2,9)",
        ARRIVAL_COLUMNS_SQL,
    )
    summary_df = customers.service_summary(
        tickets_df, feedback_df, table("customer_id, total_amount", "(1,7), (3,8)")
    )
    assert set(collect_multiset(summary_df)) == {
        (1, 2, 1, 0, None, 7),
        (2, 0, 0, 2, 4, 0),
    }


def test_returns_and_ratings(table):
    items_df = table("order_id, product_id", "(1,1), (1,1), (2,1), (2,2)")
    returns_df = table(
        "return_id, day, return_status",
        "('a',1,'APPROVED'), ('a',2,'REJECTED'), ('b',1,'APPROVED')",
        ARRIVAL_COLUMNS_SQL,
        "1 AS product_id, 3 AS refund_amount",
    )
    reviews_df = table(
        "review_id, day, product_id, rating",
        "('r',1,2,5), ('s',1,2,2), ('t',1,2,0)",
        ARRIVAL_COLUMNS_SQL,
    )
    assert set(
        collect_multiset(products.returns_and_ratings(items_df, returns_df, reviews_df))
    ) == {(1, 2, 1, 3, 0.5, 0, None), (2, 1, 0, 0, 0, 2, 3.5)}


def test_payment_failures_and_gateway_reconciliation(table):
    payments_df = table(
        "payment_id, payment_status, amount, day",
        "(1,'SUCCESS',5,1), (2,'SUCCESS',5,1), (3,'FAILED',7,1), (4,'PENDING',5,1)",
        f"{NOON_SQL} AS payment_date, 'CARD' AS payment_method, payment_status = 'FAILED' AS is_failed",
    )
    assert set(collect_multiset(star.payment_failure_summary(payments_df))) == {
        (date(2026, 3, 1), "CARD", 4, 1, 7, 0.25)
    }
    gateway_values = "(1,'REQUEST',5), (1,'SUCCESS',5), (2,'SUCCESS',6), (3,'SUCCESS',7), (5,'FAILED',1)"
    gateway_logs_df = table(
        "payment_id, event, amount",
        gateway_values,
        "'PAYMENT_' || event AS event_name, 0 AS event_time",
    )
    verdicts = sorted(
        collect_multiset(
            payments.reconcile_gateway(payments_df, gateway_logs_df),
            "payment_id",
            "verdict",
        )
    )
    assert [verdict for _, verdict in verdicts] == [
        "MATCH",
        "AMOUNT_DIFFERS",
        "STATUS_DIFFERS",
        "DB_ONLY",
        "GATEWAY_ONLY",
    ]


def test_order_fulfilment(table):
    orders_df = table(
        "order_id",
        "(1), (2), (3), (4)",
        "1 AS customer_id, 'x' AS order_status, 0 AS order_date",
    )
    payments_df = table(
        "order_id, payment_status, payment_date",
        "(1,'FAILED',1), (2,'REFUNDED',3), (2,'SUCCESS',4)",
    )
    shipment_values = "('a',1,3,'IN_TRANSIT',5,NULL), ('a',2,3,'DELIVERED',5,7), ('b',1,3,'IN_TRANSIT',4,9)"
    shipments_df = table(
        "shipment_id, day, order_id, shipment_status, shipped_date, delivered_date",
        shipment_values,
        ARRIVAL_COLUMNS_SQL,
    )
    returns_df = table(
        "return_id, day, order_id, return_status, return_date",
        "('r',1,4,'APPROVED',8), ('s',1,3,'REQUESTED',8)",
        ARRIVAL_COLUMNS_SQL,
    )
    fulfilment_df = star.order_fulfilment(
        orders_df, payments_df, shipments_df, returns_df
    )
    assert set(
        collect_multiset(
            fulfilment_df.drop("customer_id", "order_status", "order_date")
        )
    ) == {
        (1, None, None, None, None, "placed"),
        (2, 3, None, None, None, "paid"),
        (3, None, 4, 7, None, "delivered"),
        (4, None, None, None, 8, "returned"),
    }


def test_orphan_records(table):
    tables = {
        "orders": table("order_id, customer_id", "(1,1), (2,7), (3,NULL)"),
        "customers": table("customer_id", "(1)"),
    }
    relations = {"link": integrity.RELATIONS["order_customer"]}
    assert set(collect_multiset(integrity.find_orphans(tables, relations))) == {
        ("link", 2, "7")
    }


def test_change_feed_health(table):
    events_df = table(
        "day, record_id, lsn, op, made",
        "(1,1,5,'u',1), (9,1,5,'u',1), (9,1,4,'d',9), (9,NULL,6,'u',9)",
        ARRIVAL_COLUMNS_SQL,
        "'orders' AS table_name, (1772280000 + 86400 * made) * 1000L AS ts_ms",
    )
    counts_df = feed_health.count_anomalous_events(events_df).drop(
        "table_name", "load_date"
    )
    assert set(collect_multiset(counts_df)) == {(1, 0, 0, 0, 0, 0), (3, 1, 1, 1, 1, 1)}


def test_volume_anomalies(table):
    runs_df = table(
        "records_read",
        "(98), (100), (101), (111), (112), (102), (900)",
        "'j' AS job_name, 'SUCCESS' AS status, 'x' AS audit_id",
    )
    anomalies_df = audit.flag_volume_anomalies(runs_df).filter("is_anomaly")
    assert set(
        collect_multiset(
            anomalies_df, "records_read", "median_read", "median_deviation"
        )
    ) == {(900, 102, 4)}


def test_json_fields_and_csv_headers(spark):
    file_rows = [
        ("s/a.json", 1, '[{"a": 1, "b": {"c": null}}, {"a": 2.5}]'),
        ("s/b.JSON", 2, '{"a": 1, "a": [{"x": 1}]}'),
        ("s/c.json", 3, '{"cut": '),
        ("vendor_master/a.csv", 4, "vendor_name, vendor_id,note"),
    ]
    files_df = create_small_df(
        spark, file_rows, "file_path string, modified_at int, file_content string"
    )
    assert set(
        collect_multiset(profiling.json_field_history(files_df).drop("source_name"))
    ) == {
        ("a", "number", 2, 1, 1),
        ("a", "array", 1, 2, 2),
        ("b", "object", 1, 1, 1),
        ("b.c", "null", 1, 1, 1),
    }
    headers = collect_multiset(
        profiling.csv_header_history(files_df),
        "missing_columns",
        "unexpected_columns",
        "is_reordered",
    )
    assert set(headers) == {
        ("vendor_city,vendor_state,vendor_contact_email,is_active", "note", True)
    }


def test_column_profile(table):
    profile_df = profiling.profile_columns(
        {"t": table("c", "('b'), ('b'), ('a'), ('a'), (' ab'), (NULL)")}
    )
    assert set(collect_multiset(profile_df)) == {("t", "c", 6, 1, 3, 1, 3, "a", 2)}


def test_overdue_or_never_loaded_feeds_are_stale(table):
    loads = {
        "daily": table("day", "(6), (7), (8)", LOAD_COLUMNS_SQL),
        "weekly": table("day", "(1), (8)", LOAD_COLUMNS_SQL),
    }
    loads["silent"] = loads["daily"].limit(0)
    freshness_df = deliveries.compute_freshness(loads, as_of=date(2026, 3, 11)).drop(
        "last_load_date"
    )
    assert set(collect_multiset(freshness_df)) == {
        ("daily", 3, 1, 3, True),
        ("weekly", 2, 7, 3, False),
        ("silent", 0, None, None, True),
    }


def test_new_row_share_per_file(table):
    field_exprs = (f"v AS {name}" for name in FEEDS["vendor_master"].field_names)
    vendors_df = table(
        "day, v",
        "(1,'a'), (1,'b'), (2,'a'), (2,'c'), (3,'c')",
        LOAD_COLUMNS_SQL,
        *field_exprs,
    )
    counts_df = deliveries.count_new_rows_per_file({"vendor_master": vendors_df})
    assert set(collect_multiset(counts_df, "source_file_name", "new_share")) == {
        ("1", 1),
        ("2", 0.5),
        ("3", 0),
    }


def test_log_health(table):
    logs_df = table(
        "day, raw_line",
        "(9,' '), (9,'2026-03-01 00:00:00 error event=X'), (9,'2026-03-09 00:00:00 INFO')",
        LOAD_COLUMNS_SQL,
    )
    counts_df = deliveries.count_anomalous_log_lines(
        {"log": conform(logs_df, FEEDS["clickstream_logs"])}
    )
    assert set(collect_multiset(counts_df.drop("table_name", "load_date"))) == {
        (3, 1, 1, 2, 1, 1)
    }


def test_sub_cent_threshold_applies_to_double_column(table):
    rates_df = table("rate", "(0.004D), (0.006D)")
    assert collect_multiset(
        filter_valid_rows(rates_df, [Rule("gold.rates", "rate", "less_than", "0.005")]),
        "rate",
    ) == {0.004: 1}

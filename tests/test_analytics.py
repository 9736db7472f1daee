"""Tests for analytics reports against small hand-computed examples, mostly boundary cases."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sluicebox.analytics import (
    customers,
    marketing,
    orders,
    products,
    shipping,
    traffic,
)
from sluicebox.feeds import FEEDS
from sluicebox.operators.frames import create_small_df
from sluicebox.plans import star
from sluicebox.plans.conform import conform
from tests.builders import (
    LOADED_AT,
    parse_utc,
    collect_multiset,
    make_bronze_changes,
    make_cdc_envelope,
    to_epoch_micros,
)

MIDNIGHT = parse_utc("2026-03-02")
FUNNEL_STEPS = {
    "view": "PAGE_VIEW",
    "cart": "ADD_TO_CART",
    "checkout": "CHECKOUT_STARTED",
}


@pytest.fixture
def silver(spark):
    def build(feed, *envelopes):
        return conform(make_bronze_changes(spark, feed, list(envelopes)), FEEDS[feed])

    return build


@pytest.fixture
def records(spark):
    """Return a factory that builds a bronze DataFrame as if ingested from one JSON file."""

    def build(rows, schema):
        bronze_rows = [
            (*row, "a.json", LOADED_AT, position) for position, row in enumerate(rows)
        ]
        metadata_schema = "source_file_name string, ingestion_timestamp timestamp, record_position int"
        return create_small_df(spark, bronze_rows, f"{schema}, {metadata_schema}")

    return build


def noon_epoch_millis(day: int) -> int:
    """Return noon on the given day of March 2026 as epoch milliseconds."""
    return to_epoch_micros(f"2026-03-{day:02d} 12:00:00") // 1000


@pytest.mark.parametrize(
    "clicks, order_second, reached",
    [
        ([("view", 0), ("cart", 0), ("checkout", 0)], 0, 4),
        ([("view", -9), ("cart", -1), ("checkout", 1)], 601, 4),
        ([("view", -9), ("cart", -1), ("checkout", 1)], 602, 3),
        ([("view", 1), ("cart", 2), ("checkout", 3), ("checkout", 900)], 900, 3),
        (
            [
                ("cart", -9),
                ("view", -5),
                ("checkout", -1),
                ("cart", 5),
                ("checkout", 4),
            ],
            5,
            2,
        ),
        ([("cart", 1), ("checkout", 2), ("view", 3)], 2, 1),
    ],
)
def test_funnel_enforces_step_order_across_midnight(
    spark, clicks, order_second, reached
):
    def make_events_df(events):
        rows = [(name, MIDNIGHT + timedelta(seconds=second)) for name, second in events]
        events_df = create_small_df(
            spark, rows, "event_name string, event_time timestamp"
        )
        return events_df.selectExpr(
            "*", "'S1' AS session_id", "7L AS user_id", "7L AS customer_id"
        )

    clicks_df = make_events_df((FUNNEL_STEPS[step], second) for step, second in clicks)
    (daily_row,) = traffic.build_conversion_funnel(
        clicks_df, make_events_df([("ORDER_CREATED", order_second)])
    ).collect()
    assert daily_row[2:] == tuple(int(step < reached) for step in range(4))


def test_backlog_forward_fills_status_in_log_order_not_timestamp_order(silver):
    changes_df = silver(
        "orders",
        make_cdc_envelope("orders", 1, ts_ms=noon_epoch_millis(1)),
        make_cdc_envelope(
            "orders", 5, ts_ms=noon_epoch_millis(2), order_status="SHIPPED"
        ),
        make_cdc_envelope(
            "orders", 3, ts_ms=noon_epoch_millis(5), order_status="CONFIRMED"
        ),
        make_cdc_envelope("orders", 6, "d", ts_ms=noon_epoch_millis(9)),
    )
    assert set(
        collect_multiset(
            orders.status_backlog(changes_df), "day(as_of_date)", "order_status"
        )
    ) == {
        (1, "PLACED"),
        (2, "SHIPPED"),
        (5, "SHIPPED"),
    }


def test_status_duration_is_measured_from_first_change_event(silver):
    statuses = [(1, "PLACED"), (2, "PLACED"), (3, None), (4, "SHIPPED")]
    events = (
        make_cdc_envelope(
            "orders", day, ts_ms=noon_epoch_millis(day), order_status=status
        )
        for day, status in statuses
    )
    transitions_df = orders.status_transitions(silver("orders", *events))
    assert set(collect_multiset(transitions_df)) == {
        ("PLACED", "SHIPPED", 1, 72, 72, 72)
    }


def test_point_in_time_join_returns_address_at_order_time_or_null(silver):
    history_df = silver(
        "customers",
        make_cdc_envelope("customers", 1, ts_ms=noon_epoch_millis(2), city="first"),
        make_cdc_envelope("customers", 2, ts_ms=noon_epoch_millis(4), city="second"),
        make_cdc_envelope("customers", 3, "d", ts_ms=noon_epoch_millis(6)),
    )
    order_events = (
        make_cdc_envelope(
            "orders", 1, order_id=n, order_date=noon_epoch_millis(n) * 1000
        )
        for n in (1, 3, 4, 6)
    )
    orders_df = star.FACTS["orders"].live(silver("orders", *order_events))
    joined_df = orders.attach_customer_versions(
        orders_df, star.dim_customer(history_df)
    )
    cities = collect_multiset(joined_df, "order_id", "customer_city")
    assert cities == dict.fromkeys(
        [(1, None), (3, "first"), (4, "second"), (6, None)], 1
    )


def test_identity_clusters_link_historical_contacts_and_ignore_empty_phones(silver):
    contacts = [
        (1, "Ada@x.example", None),
        (2, "ada@X.example", None),
        (2, "b@x.example", "+1 23"),
        (3, "c@x.example", "(123)"),
        (4, "d@x.example", "none"),
        (5, "e@x.example", "n/a"),
    ]
    events = (
        make_cdc_envelope("customers", 1, customer_id=n, email=e, phone=p)
        for n, e, p in contacts
    )
    clusters_df = customers.identity_clusters(silver("customers", *events))
    assert set(collect_multiset(clusters_df)) == {
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 1),
        (5, 5, 1),
    }


def test_counts_each_product_once_per_basket(spark):
    baskets = {1: [7, 7, 8], 2: [7, 8, 9], 3: [7], 4: [9]}
    items = [
        (order, product) for order, basket in baskets.items() for product in basket
    ]
    pairs_df = products.bought_together(
        create_small_df(spark, items, "order_id int, product_id int")
    )
    assert pairs_df.collect() == [pytest.approx((7, 8, 2, 3, 2, 2 / 3, 4 / 3))]


def test_days_of_cover_uses_trailing_28_day_sales_window(spark):
    sales = [(1, 100, 28), (1, 14, 27), (9, 1, 0)]
    items = [
        (product, units, MIDNIGHT - timedelta(days_ago))
        for product, units, days_ago in sales
    ]
    stock = [(1, 4, "OK"), (1, 1, "LOW_STOCK"), (2, 3, "OK")]
    cover_df = products.days_of_cover(
        create_small_df(
            spark, stock, "product_id int, stock_quantity int, alert_status string"
        ),
        create_small_df(
            spark, items, "product_id int, quantity int, created_at timestamp"
        ),
    )
    assert set(collect_multiset(cover_df)) == {(1, 5, 1, 14, 10), (2, 3, 0, 0, None)}


def test_campaign_join_ignores_city_case_and_includes_boundary_dates(spark, records):
    campaigns_df = records(
        [
            ("A", "2026-03-01", "2026-03-01", 1, "replaced by the next record"),
            ("A", "2026-03-02", "2026-03-03", 40, " SÃO VERITH"),
            ("B", "2026-03-01", "2026-03-32", 0, "São Verith"),
            ("C", "2026-03-01", "2026-03-09", 10, None),
        ],
        "campaign_id string, start_date string, end_date string, budget int, city string",
    ).withColumn("target_segment", F.struct("city"))
    cities = ("são verith ", None)
    order_rows = [
        (MIDNIGHT + timedelta(n), city, 10) for n in (-1, 0, 1, 2) for city in cities
    ]
    orders_df = create_small_df(
        spark, order_rows, "order_date timestamp, city string, total_amount int"
    )
    sales_df = marketing.sales_during_campaigns(campaigns_df, orders_df)
    assert set(
        collect_multiset(sales_df, "campaign_id", "order_count", "revenue_per_budget")
    ) == {
        ("A", 2, 0.5),
        ("B", 0, None),
        ("C", 0, 0),
    }


def test_p90_delivery_time_uses_nearest_rank(records):
    delivery_dates = [f"2026-03-{day:02d}" for day in range(2, 12)] + [
        "2026-02-28",
        "soon",
    ]
    shipments_df = records(
        [
            (delivered_on, "Haul", "DELIVERED", "2026-03-01", delivered_on)
            for delivered_on in delivery_dates
        ],
        """shipment_id string, carrier string, shipment_status string, shipped_date string,
           delivered_date string""",
    )
    performance_df = shipping.delivery_performance(shipments_df)
    assert set(collect_multiset(performance_df)) == {
        ("Haul", date(2026, 3, 1), 12, 12, 5.5, 9)
    }

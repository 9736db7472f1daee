"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from sluicebox.analytics.traffic import estimate_active_users, estimate_hot_keys
from sluicebox.queries.analytics import approx_active_users, approx_hot_keys
from sluicebox.queries.governance import approx_change_lag_quantiles
from tests.builders import collect_multiset
from tests.comparison import EXPECTED_SQL, run_sql


@pytest.fixture(params=["sample", "odd rows"])
def data_dir(request, samples, awkward) -> str:
    return str(samples / "sf0.01") if request.param == "sample" else awkward


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    clicks = run_sql(EXPECTED_SQL["silver_clickstream_logs"], data_dir)
    user_events = clicks.select(["event_time", "user_id"]).drop_null().to_pylist()
    visits = {(row["event_time"].date(), row["user_id"]) for row in user_events}
    for day, _, *estimates in approx_active_users(spark, data_dir).collect():
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            exact_count = len(
                {
                    user_id
                    for visit_date, user_id in visits
                    if 0 <= (day - visit_date).days < window_days
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_high_cardinality_user_estimates_ignore_row_order_and_duplicates(spark):
    clicks_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "id AS user_id", "timestamp_seconds(id % 2 * 86400 * 10) AS event_time"
    )
    estimates = collect_multiset(estimate_active_users(clicks_df).drop("line_count"))
    for day, *user_counts in estimates:
        assert user_counts == pytest.approx(
            [1e5, 1e5, 1e5 if day.day == 1 else 2e5], rel=0.05
        )
    shuffled_df = clicks_df.union(clicks_df.filter("user_id % 3 = 0")).repartition(150)
    assert (
        collect_multiset(estimate_active_users(shuffled_df).drop("line_count"))
        == estimates
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    events = run_sql(EXPECTED_SQL["change_events"], data_dir).select(
        ["table_name", "lag_ms"]
    )
    for table, percentile, _, lag in approx_change_lag_quantiles(
        spark, data_dir
    ).collect():
        lags = sorted(
            row["lag_ms"] for row in events.to_pylist() if row["table_name"] == table
        )
        assert lag in lags
        assert bisect_left(lags, lag) / len(lags) <= percentile / 100 + 0.002
        assert bisect_right(lags, lag) / len(lags) >= percentile / 100 - 0.002


def test_detects_all_hot_keys_with_counts_within_tolerance(spark, data_dir):
    clicks = run_sql(EXPECTED_SQL["silver_clickstream_logs"], data_dir)
    report_rows = approx_hot_keys(spark, data_dir).collect()
    for column in ("user_id", "product_id"):
        exact_counts = Counter(clicks[column].drop_null().to_pylist())
        total, rows = exact_counts.total(), [
            row for row in report_rows if row.key_type == column
        ]
        hot_keys = {
            value for value, count in exact_counts.items() if count >= 0.01 * total
        }
        assert hot_keys and hot_keys <= {row.key_value for row in rows}
        for row in rows:
            assert (
                row.total_count == total
                and exact_counts[row.key_value] >= 0.008 * total
            )
            assert (
                abs(row.estimated_count - exact_counts[row.key_value]) <= 0.002 * total
            )


def test_detects_hot_key_at_one_percent_threshold_among_rare_keys(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 7 THEN -2 ELSE id END AS key"
    (hot_key,) = estimate_hot_keys(
        spark.range(500_000).selectExpr(key_expr), ["key"]
    ).collect()
    assert hot_key.key_value == -1 and hot_key.estimated_count == pytest.approx(
        5000, abs=1000
    )

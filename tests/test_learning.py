"""Tests for model accuracy on held-out data, data leakage and robustness to outliers."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from sluicebox.learning import recommendations
from sluicebox.learning.demand import forecast_demand
from sluicebox.learning.payment_failure import score_later_payments
from sluicebox.learning.segments import segment_customers
from sluicebox.operators.frames import create_small_df
from sluicebox.queries import learning
from tests.builders import LOADED_AT, parse_utc, collect_multiset
from tests.comparison import EXPECTED_SQL, run_sql

APRIL = date(2026, 4, 1)


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.1")


def test_payment_failure_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored_pdf = learning.payment_failure_model(spark, data_dir).toArrow().to_pandas()
    is_failed = scored_pdf.is_failed
    ranks = scored_pdf.failure_probability.rank()
    roc_auc = (ranks[is_failed].mean() - (is_failed.sum() + 1) / 2) / (~is_failed).sum()
    assert roc_auc >= 0.70
    assert scored_pdf.failure_probability.mean() == pytest.approx(
        is_failed.mean(), abs=0.04
    )


@pytest.mark.parametrize(
    "outcomes", [[], [False] * 9, [True] * 3, [True, False, False] * 9]
)
def test_scores_all_payment_methods_without_label_leakage(spark, outcomes):
    def predict_probabilities(holdout_label: bool) -> dict:
        training_rows = [
            ("CARD" if is_failed else "COD", LOADED_AT, is_failed)
            for is_failed in outcomes
        ]
        holdout_rows = [
            (method, parse_utc("2026-04-01"), holdout_label)
            for method in ("CARD", "BARTER", None)
        ]
        schema = "payment_method string, payment_date timestamp, is_failed boolean"
        payments_df = create_small_df(
            spark, training_rows + holdout_rows, schema
        ).selectExpr(
            "*",
            "payment_method AS payment_id",
            "10 AS amount",
            "'SETTLED' AS payment_status",
        )
        scored_df = score_later_payments(payments_df, APRIL)
        return dict(
            collect_multiset(scored_df, "payment_id", "failure_probability").keys()
        )

    scores = predict_probabilities(True)
    assert len(scores) == 3 and all(0 < score < 1 for score in scores.values())
    assert scores == pytest.approx(predict_probabilities(False))


def test_model_learns_high_cardinality_payment_methods(spark):
    payments_df = spark.range(6000).selectExpr(
        "id AS payment_id",
        "string(id % 600) AS payment_method",
        "id % 2 = 0 AS is_failed",
        "timestamp(if(id < 4800, '2026-03-15', '2026-04-15')) AS payment_date",
        "10 AS amount",
        "'SETTLED' AS payment_status",
    )
    scored_df = score_later_payments(payments_df, APRIL)
    assert collect_multiset(scored_df, "is_failed = (failure_probability > 0.5)") == {
        True: 1200
    }


def test_segmentation_converges_to_five_compact_clusters(spark, data_dir):
    customers_pdf = learning.customer_segments(spark, data_dir).toArrow().to_pandas()
    log_rfm = np.log1p(
        customers_pdf[["recency_days", "order_count", "total_spend"]].to_numpy(float)
    )
    features = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    segments = customers_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("customers", [[1000], [1], [1, 2, 3]])
def test_customers_with_identical_features_share_a_segment(spark, customers):
    rows = [(customer, LOADED_AT, 10) for customer in customers]
    orders_df = create_small_df(
        spark, rows, "customer_id int, order_date timestamp, total_amount int"
    )
    assignments = collect_multiset(
        segment_customers(orders_df), "customer_id", "recency_days", "segment"
    )
    assert set(assignments) == {
        (customer, 0, 0) for customer in customers if customer != 1000
    }


def test_forecast_outperforms_category_mean_baseline(spark, data_dir):
    forecast_pdf = (
        learning.category_demand_forecast(spark, data_dir).toArrow().to_pandas()
    )
    daily_pdf = run_sql(EXPECTED_SQL["daily_category_units"], data_dir).to_pandas()
    training_pdf = daily_pdf[daily_pdf.item_day <= learning.LAST_DEMAND_TRAINING_DAY]
    num_training_days = (
        learning.LAST_DEMAND_TRAINING_DAY - training_pdf.item_day.min()
    ).days + 1
    baseline = forecast_pdf.category.map(
        training_pdf.groupby("category").units.sum() / num_training_days
    )
    forecast_error = (
        (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    )
    assert forecast_error < (baseline - forecast_pdf.actual_units).abs().sum()


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    def get_typical_units(day: date) -> int:
        return 30 if day.weekday() == 5 else 10

    training_dates = [APRIL - timedelta(days_ago) for days_ago in range(56)]
    rows = [
        ("toys", day, 900 if day == training_dates[9] else get_typical_units(day))
        for day in training_dates
    ]
    rows += [("toys", APRIL + timedelta(1), 5000), ("new", APRIL + timedelta(1), 1)]
    daily_df = create_small_df(spark, rows, "category string, day date, units bigint")
    forecast_rows = forecast_demand(daily_df, APRIL).collect()
    assert (
        len(forecast_rows) == 14
        and sum(row.actual_units for row in forecast_rows) == 5000
    )
    assert all(
        row.forecast_units == pytest.approx(get_typical_units(row.forecast_date))
        for row in forecast_rows
    )


def test_forecast_adapts_to_sustained_level_shift(spark):
    rows = [
        ("toys", APRIL - timedelta(days_ago), 3000 if days_ago < 35 else 1000)
        for days_ago in range(102)
    ]
    daily_df = create_small_df(spark, rows, "category string, day date, units bigint")
    assert collect_multiset(forecast_demand(daily_df, APRIL), "forecast_units") == {
        3000: 14
    }


def test_one_day_of_history_gives_a_flat_forecast(spark):
    daily_df = create_small_df(
        spark, [("toys", APRIL, 4)], "category string, day date, units bigint"
    )
    assert collect_multiset(forecast_demand(daily_df, APRIL), "forecast_units") == {
        4.0: 14
    }


def test_recommendation_hit_rate_meets_popularity_baseline(spark, data_dir):
    purchases_by_split = {True: defaultdict(set), False: defaultdict(set)}
    for row in run_sql(EXPECTED_SQL["customer_purchases"], data_dir).to_pylist():
        purchases_by_split[row["is_training"]][row["customer_id"]].add(
            row["product_id"]
        )
    training = purchases_by_split[True]
    holdout = purchases_by_split[False]
    recommended = defaultdict(set)
    for row in learning.product_recommendations(spark, data_dir).collect():
        recommended[row.customer_id].add(row.product_id)
    assert all(
        len(recommended[customer] - training[customer]) == 10 for customer in training
    )

    buyer_counts = Counter(
        product for products in training.values() for product in products
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def recommend_best_sellers(customer) -> set:
        return set(
            islice(
                (
                    product
                    for product in popularity_ranking
                    if product not in training[customer]
                ),
                10,
            )
        )

    hits = sum(bool(holdout[customer] & recommended[customer]) for customer in training)
    assert hits >= sum(
        bool(holdout[customer] & recommend_best_sellers(customer))
        for customer in training
    )


def test_top_k_recommendations_are_a_prefix_of_full_ranking(
    spark, key_sizes, monkeypatch
):
    monkeypatch.setattr(recommendations, "_PAGE", 4)
    rng = random.Random(5)
    catalog_rows = [
        (product, rng.choice(["a", "b", "c", None])) for product in range(35)
    ]
    purchased_pairs = {
        (rng.randrange(25), int(40 * rng.random() ** 2)) for _ in range(160)
    }
    purchased_pairs |= {(99, product) for product in range(38)}
    purchases_df = create_small_df(
        spark, purchased_pairs, "customer_id int, product_id int"
    )
    products_df = create_small_df(
        spark, catalog_rows, "product_id int, category string"
    )

    full_ranking_df = recommendations.recommend_products(
        purchases_df, products_df, count=40
    )
    customers, sold_products = map(set, zip(*purchased_pairs))
    candidate_pairs = {
        (customer, product) for customer in customers for product in sold_products
    } - purchased_pairs
    assert (
        set(collect_multiset(full_ranking_df, "customer_id", "product_id"))
        == candidate_pairs
    )
    top_k_df = recommendations.recommend_products(purchases_df, products_df, count=3)
    assert collect_multiset(top_k_df) == collect_multiset(
        full_ranking_df.where("position <= 3")
    )

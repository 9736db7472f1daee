"""ML queries. Models train on earlier months and hold out the last month for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sluicebox.learning.demand import aggregate_daily_units, forecast_demand
from sluicebox.learning.payment_failure import score_later_payments
from sluicebox.learning.recommendations import purchases_before, recommend_products
from sluicebox.learning.segments import segment_customers
from sluicebox.queries.layers import open_layers

HOLDOUT_START_DAY = date(2026, 4, 1)
LAST_DEMAND_TRAINING_DAY = date(2026, 4, 12)


def payment_failure_model(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DAY
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each holdout payment."""
    return score_later_payments(
        open_layers(spark, data_dir).live("payments"), held_out_from
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(open_layers(spark, data_dir).live("orders"))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, trained_through: date = LAST_DEMAND_TRAINING_DAY
) -> DataFrame:
    """Return a two-week forecast of daily units per category, alongside actual sales."""
    layers = open_layers(spark, data_dir)
    daily_units_df = aggregate_daily_units(
        layers.live("order_items"), layers.gold("dim_product")
    )
    return forecast_demand(daily_units_df, trained_through)


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out_from: date = HOLDOUT_START_DAY
) -> DataFrame:
    """Recommend ten products per customer, excluding those they have already purchased."""
    layers = open_layers(spark, data_dir)
    purchases_df = purchases_before(
        layers.live("orders"), layers.live("order_items"), held_out_from
    )
    return recommend_products(purchases_df, layers.gold("dim_product"))

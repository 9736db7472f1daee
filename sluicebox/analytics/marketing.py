"""Sales during marketing campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.analytics.records import latest_records
from sluicebox.functions.casts import sum_money, coalesce_zero, parse_date, safe_divide
from sluicebox.functions.times import utc_date
from sluicebox.operators.frames import skew_safe_join


def _normalize_city(city_col: str) -> Column:
    """Trim and case-fold a city name. Uppercasing first also maps the German sharp s to ss."""
    return F.lower(F.upper(F.trim(city_col))).alias("city_key")


def sales_during_campaigns(campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate non-deleted orders in each campaign's target city and inclusive date range.

    An order is fully attributed to every matching campaign. Orders are pre-aggregated by city and
    day, so a campaign joins at most one row per calendar day, regardless of city size.
    """
    daily_sales = (
        orders.filter("city IS NOT NULL")
        .groupBy(_normalize_city("city"), utc_date("order_date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("total_amount").alias("amount"))
    )
    campaign_targets = latest_records(campaigns, "campaign_id").select(
        "campaign_id",
        F.col("target_segment.city").alias("target_city"),
        "budget",
        _normalize_city("target_segment.city"),
        parse_date("start_date").alias("first_day"),
        parse_date("end_date").alias("last_day"),
    )
    return (
        skew_safe_join(
            campaign_targets,
            daily_sales,
            ["city_key"],
            "left",
            "day >= first_day AND day <= last_day",
        )
        .groupBy("campaign_id", "target_city", "budget")
        .agg(
            coalesce_zero(F.sum("orders")).alias("order_count"),
            sum_money("amount").alias("revenue"),
        )
        .withColumn(
            "revenue_per_budget",
            F.when(F.col("budget") > 0, safe_divide("revenue", "budget")),
        )
    )

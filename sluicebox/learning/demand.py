"""Daily demand forecasting: each category's recent level times store-wide weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.functions.casts import coalesce_zero
from sluicebox.functions.times import utc_date
from sluicebox.operators.frames import skew_safe_join
from sluicebox.session import checkpoint

# Half-life of the exponentially decaying recency weight.
_HALF_LIFE_WEEKS = 2


def aggregate_daily_units(items_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Sum the units of active order items per non-null category and UTC day."""
    categorised_df = skew_safe_join(
        items_df, products_df.select("product_id", "category"), ["product_id"]
    )
    return (
        categorised_df.filter("category IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("category", utc_date("created_at").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )


def forecast_demand(
    daily_df: DataFrame, last_training_day: date, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual units per category for each day of the forecast horizon.

    The model takes medians across all training weeks, so it is robust to short promotions.
    Recent weeks are weighted more heavily, so the level still tracks sustained growth.
    """
    daily_df = checkpoint(daily_df)
    history_df = daily_df.filter(F.col("day") <= last_training_day)
    first_day = history_df.select(F.min("day")).scalar()
    series_df = checkpoint(
        _explode_date_range(
            history_df.select("category").distinct(), first_day, last_training_day
        )
        .join(history_df, ["category", "day"], "left")
        .withColumn("units", coalesce_zero("units"))
        .withColumn("week", F.floor(F.datediff(F.lit(last_training_day), "day") / 7))
    )

    # The store-wide series has one row per day, so this window stays small.
    weekly_mean = F.avg("total").over(Window.partitionBy("week"))
    seasonality_df = checkpoint(
        series_df.groupBy("week", "weekday")
        .agg(F.sum("units").alias("total"))
        .withColumn("share", F.try_divide("total", weekly_mean))
        .groupBy("weekday")
        .agg(F.median("share").alias("rhythm"))
    )
    recency_weight = F.ceil(F.pow(2, 20 - F.col("week") / _HALF_LIFE_WEEKS))
    levels_df = (
        series_df.join(F.broadcast(seasonality_df), "weekday")
        .groupBy("category", "week")
        .agg(F.try_divide(F.sum("units"), F.sum("rhythm")).alias("level"))
        .groupBy("category")
        .agg(F.percentile("level", 0.5, recency_weight).alias("level"))
    )

    start_date, end_date = (
        last_training_day + timedelta(days) for days in (1, horizon_days)
    )
    # With less than a week of training data, some weekdays have no seasonal factor.
    forecast = F.col("level") * F.coalesce("rhythm", F.lit(1.0))
    return (
        _explode_date_range(levels_df, F.lit(start_date), end_date)
        .join(F.broadcast(seasonality_df), "weekday", "left")
        .join(daily_df, ["category", "day"], "left")
        .select(
            "category",
            F.col("day").alias("forecast_date"),
            coalesce_zero("units").alias("actual_units"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
        )
    )


def _explode_date_range(df: DataFrame, start_date: Column, end_date: date) -> DataFrame:
    return (
        df.withColumn("day", start_date)
        .withColumn("day", F.explode(F.sequence("day", F.lit(end_date))))
        .withColumn("weekday", F.weekday("day"))
    )

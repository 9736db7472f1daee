"""Carrier delivery performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.analytics.records import latest_records
from sluicebox.functions.casts import parse_date


def delivery_performance(shipments: DataFrame) -> DataFrame:
    """Compute shipment and delivery counts, and mean and p90 transit days, per carrier and month.

    Transit time is computed only if both dates are valid and delivery does not precede shipment.
    The percentile is exact; its aggregation state is one counter per distinct number of days, so
    it stays small for any carrier.
    """
    shipped_date = parse_date("shipped_date")
    is_delivered = F.col("shipment_status") == "DELIVERED"
    transit_days = F.datediff(parse_date("delivered_date"), shipped_date)
    return (
        latest_records(shipments, "shipment_id")
        .withColumn("days", F.when(is_delivered & (transit_days >= 0), transit_days))
        .groupBy("carrier", F.trunc(shipped_date, "month").alias("ship_month"))
        .agg(
            F.count("*").alias("shipment_count"),
            F.count_if(is_delivered).alias("delivered_count"),
            F.avg("days").alias("avg_days"),
            F.expr(
                "int(percentile_disc(0.9) WITHIN GROUP (ORDER BY days)) AS p90_days"
            ),
        )
    )

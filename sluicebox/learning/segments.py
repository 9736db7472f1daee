"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import GUEST_CUSTOMER_ID
from sluicebox.functions.casts import sum_money
from sluicebox.functions.times import utc_date
from sluicebox.session import checkpoint, map_concurrently

_RFM_FEATURES = ("recency_days", "order_count", "total_spend")

# K-means can converge to a poor local optimum, so keep the best of several seeded runs.
_SEEDS = (1, 2, 3)
# Convergence tolerance for centroid movement, in standard deviations.
_TOLERANCE = 0.01
# A standard deviation this small is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-9


def segment_customers(orders_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster non-guest customers with k-means, using active orders that have an order date.

    The RFM features are long-tailed, so they are log-transformed, then standardised to carry
    equal weight.
    """
    activity_df = checkpoint(
        orders_df.filter(
            f"order_date IS NOT NULL AND customer_id <> {GUEST_CUSTOMER_ID}"
        )
        .groupBy("customer_id")
        .agg(
            utc_date(F.max("order_date")).alias("last_day"),
            F.count("*").alias("order_count"),
            sum_money("total_amount").alias("total_spend"),
        )
    )
    last_day = activity_df.agg(F.max("last_day")).first()[0]
    rfm_df = activity_df.withColumn(
        "recency_days", F.datediff(F.lit(last_day), "last_day")
    )

    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _RFM_FEATURES
    ]
    moments = rfm_df.select(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if last_day is None or all(stddev <= _MIN_SPREAD for _, stddev in moments):
        # K-means needs at least two distinct points.
        return rfm_df.select("customer_id", *_RFM_FEATURES, F.lit(0).alias("segment"))

    standardised = (
        (col - mean) / stddev if stddev > _MIN_SPREAD else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, moments)
    )
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*standardised)))

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments,
            seed=seed,
            tol=_TOLERANCE,
            maxIter=40,
            predictionCol="segment",
        )
        return estimator.fit(features_df)

    models = map_concurrently(orders_df.sparkSession, fit, _SEEDS).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        "customer_id", *_RFM_FEATURES, "segment"
    )

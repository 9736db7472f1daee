"""Payment failure prediction from features known at initiation: method, time and amount."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.times import utc_date, utc_hour
from sluicebox.operators.frames import skew_safe_join
from sluicebox.session import checkpoint

HOURS_PER_BAND = 3

_BANDS = 24 // HOURS_PER_BAND
# Pseudo-count that smooths each payment method's failure rate towards the overall rate.
_PRIOR_PAYMENTS = 10


@dataclass(frozen=True)
class FailureModel:
    """Logistic regression: the log-odds of failure are an intercept plus one term per feature.

    Payment methods have unbounded cardinality, so they are target-encoded in the `methods` table.
    `method_risk` is a method's log-odds minus the overall log-odds, or zero for an unseen method.
    """

    base: float
    per_log_amount: float
    per_band: list[float]
    per_method_risk: float
    methods: DataFrame

    @classmethod
    def fit(cls, payments_df: DataFrame) -> FailureModel:
        """Fit the model on payments with a payment date and a final `is_failed` label.

        Features are binned, so a history of any size aggregates to a few thousand weighted rows
        per method before the optimiser runs.
        """
        binned_df = checkpoint(
            _with_features(payments_df)
            .groupBy(
                "method", "band", "log_amount", F.expr("double(is_failed) AS label")
            )
            .agg(F.count("*").alias("weight"))
        )
        num_payments, num_failed = (
            binned_df.selectExpr("sum(weight)", "sum(weight * label)").fillna(0).first()
        )
        prior_rate = (num_failed + 1) / (num_payments + 2)
        prior_log_odds = math.log(prior_rate / (1 - prior_rate))
        failures = F.sum(F.expr("weight * label")) + _PRIOR_PAYMENTS * prior_rate
        successes = F.sum("weight") + _PRIOR_PAYMENTS - failures
        method_risk = (F.ln(failures / successes) - prior_log_odds).alias("method_risk")
        methods_df = checkpoint(binned_df.groupBy("method").agg(method_risk))
        if not 0 < num_failed < num_payments:
            # With fewer than two classes, fall back to the smoothed overall failure rate.
            return cls(prior_log_odds, 0.0, [0.0] * _BANDS, 0.0, methods_df)

        one_hot_bands = (
            (F.col("band") == band).cast("double") for band in range(_BANDS)
        )
        features = array_to_vector(F.array("log_amount", "method_risk", *one_hot_bands))
        estimator = LogisticRegression(
            weightCol="weight", regParam=max(1e-4, 1 / num_payments), tol=1e-4
        )
        model = estimator.fit(
            skew_safe_join(binned_df, methods_df, ["method"]).withColumn(
                "features", features
            )
        )
        log_amount_coef, method_risk_coef, *band_coefs = (
            model.coefficients.toArray().tolist()
        )
        return cls(
            model.intercept, log_amount_coef, band_coefs, method_risk_coef, methods_df
        )

    def score(self, payments_df: DataFrame) -> DataFrame:
        """Add `failure_probability` to payments with a payment date. Supports streaming input."""
        log_odds = (
            self.base
            + self.per_log_amount * F.col("log_amount")
            + F.get(F.lit(self.per_band), "band")
            + self.per_method_risk * F.coalesce("method_risk", F.lit(0.0))
        )
        probability = (1 / (1 + F.exp(-log_odds))).alias("failure_probability")
        features_df = skew_safe_join(
            _with_features(payments_df), self.methods, ["method"], "left"
        )
        return features_df.select(*payments_df.columns, probability)


def _with_features(payments_df: DataFrame) -> DataFrame:
    return payments_df.withColumns(
        {
            "method": F.upper(F.trim("payment_method")),
            "band": F.floor(utc_hour("payment_date") / HOURS_PER_BAND).cast("int"),
            "log_amount": F.expr("round(ln(greatest(double(amount), 1)), 1)"),
        }
    )


def score_later_payments(payments_df: DataFrame, split_date: date) -> DataFrame:
    """Train on active, settled payments before `split_date` (UTC) and score those from then on."""
    settled_df = payments_df.filter("payment_status <> 'PENDING'")
    payment_day = utc_date("payment_date")
    model = FailureModel.fit(settled_df.filter(payment_day < split_date))
    scored_df = model.score(settled_df.filter(payment_day >= split_date))
    return scored_df.select("payment_id", "is_failed", "failure_probability")

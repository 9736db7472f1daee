"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.casts import coalesce_zero
from sluicebox.operators.frames import skew_safe_join
from sluicebox.operators.timeline import SUM, Timeline


def exact_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Return one row per key with the median of `value_col`, using `weight_col` as the frequency.

    With an even count the median is the mean of the two middle values. Values must not be null.
    `histogram` is read more than once, so checkpoint it if it is expensive to compute.

    Spark's `percentile` holds a key's distinct values in the memory of one task, so it is used
    only when there are no hot keys. Otherwise the median is computed from cumulative counts.
    """
    timeline = Timeline.of(histogram, keys, [value_col])
    if not timeline.split:
        return histogram.groupBy(*keys).agg(
            F.percentile(value_col, 0.5, F.col(weight_col)).alias(output_col)
        )

    totals = histogram.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    cumulative = timeline.running(histogram, "_below", F.col(weight_col), SUM)
    midpoint_offset = 2 * (coalesce_zero("_below") + F.col(weight_col)) - F.col(
        "_total"
    )
    value = F.col(value_col).cast("double")
    lower = F.min(F.when(midpoint_offset >= 0, value))
    upper = F.min(F.when(midpoint_offset > 0, value))
    median = ((lower + upper) / 2).alias(output_col)
    return skew_safe_join(cumulative, totals, keys).groupBy(*keys).agg(median)

"""Select or flag the latest row for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key according to `order_by`. Nulls sort lowest.

    Spark runs a `row_number() = 1` filter as a group limit on both sides of the shuffle, so a hot
    key shuffles one row per input partition. Unlike `max_by` over a struct of the row, this form
    also lets Spark prune the columns that the caller never reads.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def mark_current(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep all rows and flag each key's latest as `is_current`; `order_by` must be unique per key.

    A window would send a hot key's whole history to one task. Instead, the latest rows come from
    a partial aggregate and are joined back on `keys` *and* `order_by`, which avoids skew.
    """
    row_key = F.struct(*keys, *order_by)
    latest_keys = (
        df.groupBy(*keys).agg(F.max(row_key).alias("_winner")).select("_winner")
    )
    return (
        df.join(latest_keys, row_key == F.col("_winner"), "left")
        .withColumn("is_current", F.isnotnull("_winner"))
        .drop("_winner")
    )

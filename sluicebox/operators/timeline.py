"""Skew-safe window operations within a key: lag, lead, running aggregates and ranks.

A window function runs each key in a single task. `Timeline` first checks for hot keys. If there
are none, it uses plain windows. Otherwise the rows are range-partitioned by key and order, each
range is scanned independently, and one partial aggregate per range is merged across boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sluicebox.functions.casts import collection_literal
from sluicebox.operators.frames import create_small_df, skew_safe_join
from sluicebox.session import checkpoint, get_shuffle_partitions

# Session config: the maximum number of rows of one key to process in a single task.
MAX_GROUP_ROWS = "spark.sluicebox.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

# Up to this many hot keys are isolated by broadcast join. With more, all keys are range-partitioned.
MAX_LISTED_KEYS = 1000

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


class MergeableAggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two of its partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MIN = MergeableAggregate(F.min, F.least)
MAX = MergeableAggregate(F.max, F.greatest)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """A skew-safe window partitioned by `keys` and sorted by `order`. Nulls sort lowest."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ranges: int = 1
    hot_keys: tuple[tuple, ...] = ()
    descending: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Detect hot keys in `df` once; the result can scan it or any subset of its rows."""
        spark = df.sparkSession
        timeline = cls(tuple(keys), tuple(order_by))
        max_group_rows = int(
            spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS))
        )
        group_sizes = df.groupBy(*keys).count().filter(F.col("count") > max_group_rows)
        hot_groups = group_sizes.orderBy(F.desc("count")).take(MAX_LISTED_KEYS + 1)
        if not hot_groups:
            return timeline
        if len(hot_groups) > MAX_LISTED_KEYS:
            return replace(timeline, ranges=get_shuffle_partitions(spark))
        target_ranges = sum(row["count"] for row in hot_groups) // max_group_rows
        num_ranges = min(
            max(target_ranges, spark.sparkContext.defaultParallelism),
            get_shuffle_partitions(spark),
        )
        return replace(
            timeline, ranges=num_ranges, hot_keys=tuple(row[:-1] for row in hot_groups)
        )

    def parts(self, df: DataFrame) -> list[tuple[DataFrame, Timeline]]:
        """Split any listed hot keys from the rest of `df`, pairing each part with its timeline.

        Scanning the parts separately avoids the cost of range partitioning for non-skewed keys.
        """
        if not self.hot_keys:
            return [(df, self)]
        schema = df.select(*self.keys).schema.toDDL()
        hot_keys = F.broadcast(create_small_df(df.sparkSession, self.hot_keys, schema))
        return [
            (
                skew_safe_join(df, hot_keys, self.keys, "left_anti"),
                replace(self, ranges=1, hot_keys=()),
            ),
            (skew_safe_join(df, hot_keys, self.keys, "left_semi"), self),
        ]

    @property
    def split(self) -> bool:
        """Whether scans are range-partitioned because a key is too large for one task."""
        return self.ranges > 1

    def reversed(self) -> Timeline:
        """Return a copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    def running(
        self, df: DataFrame, output_col: str, value: Column, agg: MergeableAggregate
    ) -> DataFrame:
        """Add the aggregate of `value` over the key's preceding rows; null on its first row."""
        return self._scan(
            df,
            output_col,
            lambda window: agg.aggregate(value).over(_preceding_rows_frame(window)),
            value,
            agg,
        )

    def previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add `value` from the key's previous row, like `lag`; null on its first row."""
        if not self.split:
            return df.withColumn(
                output_col, F.lag(value).over(self._window(self.keys, self.order))
            )
        sortable_value = F.struct(*self.order, value.alias("_value"))
        agg = MIN if self.descending else MAX
        scanned = self._scan(
            df, output_col, F.lag(sortable_value).over, sortable_value, agg
        )
        return scanned.withColumn(output_col, F.col(f"{output_col}._value"))

    def following(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add `value` from the key's next row, like `lead`; null on its last row."""
        if not self.split:
            return df.withColumn(
                output_col, F.lead(value).over(self._window(self.keys, self.order))
            )
        return self.reversed().previous(df, output_col, value)

    def position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a consecutive row number within each key, starting at 1."""
        return self._count(df, output_col, F.row_number())

    def rank(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the rank within each key: 1 plus the number of rows that sort strictly earlier."""
        return self._count(df, output_col, F.rank())

    def _count(self, df: DataFrame, output_col: str, rank_expr: Column) -> DataFrame:
        return self._scan(
            df,
            output_col,
            lambda window: rank_expr.over(window).cast("bigint"),
            F.lit(1),
            SUM,
        )

    def _window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.descending else F.asc, order_by)
        )

    def _scan(
        self,
        df: DataFrame,
        output_col: str,
        window_fn: Callable[[WindowSpec], Column],
        value: Column,
        agg: MergeableAggregate,
    ) -> DataFrame:
        if not self.split:
            return df.withColumn(
                output_col, window_fn(self._window(self.keys, self.order))
            )

        # Range bounds are sampled, so the range ids must be checkpointed before being read twice.
        partitioned = df.repartitionByRange(self.ranges, *self.keys, *self.order)
        partitioned = checkpoint(
            partitioned.withColumn("_range", F.spark_partition_id())
        )
        range_keys = (*self.keys, "_range")

        # Only a key that crosses a range boundary has a carry-over, so at most one row per range.
        preceding_ranges = _preceding_rows_frame(self._window(self.keys, ["_range"]))
        carry_over = (
            partitioned.groupBy(*range_keys)
            .agg(agg.aggregate(value).alias("_carried"))
            .withColumn(
                "_carried", agg.aggregate(F.col("_carried")).over(preceding_ranges)
            )
            .filter("_carried IS NOT NULL")
        )
        # One task per range: hash partitioning could put several ranges of a hot key in one task.
        repartitioned = partitioned.repartitionById(self.ranges, "_range")
        scanned = repartitioned.withColumn(
            output_col, window_fn(self._window(range_keys, self.order))
        )
        return (
            skew_safe_join(scanned, F.broadcast(carry_over), range_keys, "left")
            .withColumn(output_col, agg.combine(F.col(output_col), F.col("_carried")))
            .drop("_range", "_carried")
        )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort all rows and number them from 1, avoiding the single task of an unpartitioned window."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    offset = F.get(collection_literal(list(offsets), "array<bigint>"), partition_id)
    return sorted_df.withColumn(output_col, offset + F.col(output_col) % 2**_ROW_BITS)

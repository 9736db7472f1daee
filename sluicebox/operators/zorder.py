"""Arrange rows along a Z-order curve, so that each file spans little of several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from sluicebox.functions.casts import collection_literal
from sluicebox.operators.frames import quoted

_MAX_RANK_BITS = 12
_CELL_BITS_PER_PARTITION = 6


def to_sortable_number(df: DataFrame, column: str) -> Column:
    """A number that sorts like the column: epoch microseconds for times, epoch days for dates."""
    data_type = df.schema[column].dataType
    if isinstance(data_type, TimestampType):
        return F.unix_micros(column)
    if isinstance(data_type, DateType):
        return F.unix_date(column)
    if isinstance(data_type, NumericType):
        return F.col(column)
    raise TypeError(
        f"{column} is {data_type.simpleString()}, not a number, date or timestamp"
    )


def zorder(
    df: DataFrame, columns: Sequence[str], partitions: int, within: Sequence[str] = ()
) -> DataFrame:
    """The same rows in `partitions` even, sorted pieces of the Z-order curve over `columns`.

    The curve runs over quantile ranks, not raw values, so outliers and uneven ids waste none of
    it. Null ranks lowest. Rows in one cell of the curve are split by a hash, so a hot value does
    not make a large partition. With `within`, the curve starts anew for each of their values.
    """
    cell_bits = (partitions - 1).bit_length() + _CELL_BITS_PER_PARTITION
    bits = min(-(-cell_bits // len(columns)), _MAX_RANK_BITS)
    values = {
        f"_value{n}": to_sortable_number(df, name).cast("double")
        for n, name in enumerate(columns)
    }
    ranks = [f"_rank{n}" for n in range(len(columns))]

    ranked = df.withColumns(values)
    shares = [step / 2**bits for step in range(2**bits)]
    quantiles = ranked.approxQuantile(list(values), shares, 0.25 / 2**bits)
    bounds = [collection_literal(found, "array<double>") for found in quantiles]

    # A binary search among the quantiles, one projection per bit, stays in generated code.
    ranked = ranked.withColumns(dict.fromkeys(ranks, F.lit(0)))
    for bit in reversed(range(bits)):
        steps = {}
        for rank, value, bound in zip(ranks, values, bounds):
            higher = F.expr(f"{rank} + {1 << bit}")
            steps[rank] = F.when(F.col(value) > F.get(bound, higher), higher).otherwise(
                F.col(rank)
            )
        ranked = ranked.withColumns(steps)

    woven = " | ".join(
        f"(bigint(bit_get({rank}, {bit})) << {bit * len(ranks) + lane})"
        for bit in range(bits)
        for lane, rank in enumerate(reversed(ranks))
    )
    kept = [quoted(name) for name in df.columns]
    return (
        ranked.selectExpr(*kept, f"{woven} AS _cell")
        .repartitionByRange(partitions, *within, "_cell", F.xxhash64(*kept))
        .sortWithinPartitions(*within, "_cell")
        .drop("_cell")
    )

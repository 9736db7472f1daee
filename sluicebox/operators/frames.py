"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.session import checkpoint, get_shuffle_partitions

MAX_CONTROL_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20


def quoted(name: str) -> str:
    """Quote an identifier that came from data, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few config rows. Using Arrow avoids starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema=to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def collect_control_rows(df: DataFrame, description: str) -> list[Row]:
    """Collect a control table such as the rules, raising if it exceeds `MAX_CONTROL_ROWS`."""
    rows = df.limit(MAX_CONTROL_ROWS + 1).collect()
    if len(rows) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"More than {MAX_CONTROL_ROWS:,} {description}; that is data, not configuration"
        )
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading `label_col` column."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *conditions: str,
) -> DataFrame:
    """Null-safe inner, left, semi or anti join for `rows` whose join keys may be skewed or null.

    Adaptive execution splits a skewed join only if both sides come straight from a shuffle, and a
    `table` that was just grouped by the keys does not. Null-safe keys hash differently from plain
    ones, so both sides get their own shuffle and a hot key is split over many tasks.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    equalities = (f"{key} <=> {alias}" for key, alias in aliases.items())
    condition = F.expr(
        " AND ".join(f"({predicate})" for predicate in (*equalities, *conditions))
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Checkpoint a lookup table, and broadcast it only if its measured size is small enough.

    Adaptive execution alone would shuffle the other side of the join before that size is known.
    """
    checkpointed = checkpoint(table)
    return F.broadcast(checkpointed) if can_broadcast(checkpointed) else checkpointed


def can_broadcast(table: DataFrame) -> bool:
    """Return whether the table's size, measured as JSON, is within `MAX_BROADCAST_BYTES`."""
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def repartition_for_write(
    df: DataFrame, columns: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Repartition for a partitioned write, with few files per directory and balanced tasks.

    Rows are range-partitioned by `columns`, and `tie_breaker` lets a hot value span several tasks.
    """
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *columns, tie_breaker
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one `table_name, row_count` row per table, with a count of 0 for an empty table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels(counts, "table_name")


def preview(
    df: DataFrame, rows: int, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first `rows` rows by `order_by` (arbitrary if unset). Zero rows keep the schema."""
    return (df.orderBy(*order_by) if order_by else df).limit(rows)


def fingerprint(df: DataFrame) -> Row:
    """Return the `row_count` and a `checksum` that is independent of row order and file layout."""
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_args = ", ".join(
        f"{column}, {column} IS NULL" for column in map(quoted, df.columns)
    )
    return df.selectExpr(
        "count(*) AS row_count",
        f"sum(CAST(xxhash64({hash_args}) AS decimal(28,0))) AS checksum",
    ).first()

"""Reports on a table's physical file layout and how well it supports data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.casts import coalesce_zero
from sluicebox.operators.frames import create_small_df, union_all
from sluicebox.operators.timeline import SUM, Timeline
from sluicebox.operators.zorder import to_sortable_number
from sluicebox.session import checkpoint
from sluicebox.sources.warehouse import Warehouse

_RANGE_STATS = ("min", "max")


def build_file_report(
    df: DataFrame, columns: Sequence[str] = (), partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the partition values, size, row count and column min/max of each data file."""
    min_max_exprs = (
        F.expr(f"{stat}({name}) AS {stat}_{name}")
        for name in columns
        for stat in _RANGE_STATS
    )
    return df.groupBy(
        *partition_by,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
    ).agg(F.count("*").alias("row_count"), *min_max_exprs)


def store_file_report(
    warehouse: Warehouse, table: str, columns: Sequence[str]
) -> DataFrame:
    """Write a table's file report to the governance layer, and return it."""
    report_df = build_file_report(
        warehouse.read(table), columns, warehouse.partition_columns(table)
    )
    report_table = f"governance.layout_{table.replace('.', '_')}"
    warehouse.overwrite(report_table, report_df, replace_schema=True)
    return warehouse.read(report_table)


def build_partition_report(
    file_report_df: DataFrame,
    columns: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a file report to one row per partition, or a single row without `partition_by`."""
    min_max_exprs = (
        F.expr(f"{stat}({stat}_{name}) AS {stat}_{name}")
        for name in columns
        for stat in _RANGE_STATS
    )
    return file_report_df.groupBy(*partition_by).agg(
        F.sum("row_count").alias("row_count"),
        *min_max_exprs,
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("size_bytes"),
    )


def build_clustering_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, min/max and `mean_span` for integer or temporal columns of a stored table.

    A file's span is the fraction of the column's values within that file's min/max range. A mean
    near 1 means a filter on the column must scan every file; a lower mean allows more skipping.
    Spans are exact, and use cumulative value counts to avoid a range join with the files.
    """
    unpivoted_df = df.select(
        F.col("_metadata.file_path").alias("file_path"),
        *(to_sortable_number(df, name).cast("bigint").alias(name) for name in columns),
    ).unpivot("file_path", list(columns), "column_name", "value")
    file_bounds_df = (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy("column_name", "file_path")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .selectExpr(
            "column_name", "stack(2, low, 1, 0, high, 0, 1) AS (value, starts, ends)"
        )
    )
    # Placeholder rows ensure every column is reported even when the table is empty.
    column_names_df = create_small_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )

    # For each value, count its rows and the files that have it as their min or max.
    value_counts_df = checkpoint(
        union_all(
            [unpivoted_df.withColumn("rows", F.lit(1)), file_bounds_df, column_names_df]
        )
        .groupBy("column_name", "value")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("rows", "starts", "ends")
            )
        )
    )
    timeline = Timeline.of(value_counts_df, ["column_name"], ["value"])
    spanned_rows_sql = "sum(ends * (below + rows) - starts * below)"
    max_spanned_rows_sql = "double(sum(starts)) * sum(if(value IS NULL, 0, rows))"
    return (
        timeline.running(value_counts_df, "below", F.col("rows"), SUM)
        .withColumn("below", coalesce_zero("below", "double"))
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("sum(if(value IS NULL, rows, 0)) AS null_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.lit(len(df.inputFiles())).cast("bigint").alias("file_count"),
            F.expr(
                f"try_divide({spanned_rows_sql}, {max_spanned_rows_sql}) AS mean_span"
            ),
        )
    )

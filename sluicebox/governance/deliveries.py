"""Detect delivery issues that row-level rules miss: stale feeds, duplicate files, malformed logs."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, SNAPSHOT_ORDER
from sluicebox.functions.times import micros_between
from sluicebox.governance.feed_health import LATE_ARRIVAL_THRESHOLD
from sluicebox.operators.frames import create_small_df, union_with_labels
from sluicebox.session import checkpoint


def compute_freshness(
    bronze_tables: Mapping[str, DataFrame], as_of: date | None
) -> DataFrame:
    """Compute each bronze table's load statistics and lag behind `as_of` (or the latest load overall).

    Feeds have different cadences, so a table `is_stale` when its lag exceeds its longest gap
    between consecutive loads, or when it has never been loaded.
    """
    dates_by_table = {
        name: df.select("load_date") for name, df in bronze_tables.items()
    }
    loads_df = checkpoint(union_with_labels(dates_by_table, "table_name").distinct())
    # One row per calendar day, so each window partition stays small.
    previous_date = F.lag("load_date").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    reference_date = (
        F.lit(as_of) if as_of else loads_df.select(F.max("load_date")).scalar()
    )
    tables_df = create_small_df(
        loads_df.sparkSession, zip(bronze_tables), "table_name string"
    )
    is_stale = "coalesce(days_behind > coalesce(longest_pause_days, 1), true)"
    return (
        tables_df.join(
            loads_df.withColumn("pause", F.datediff("load_date", previous_date)),
            "table_name",
            "left",
        )
        .groupBy("table_name")
        .agg(
            F.count("load_date").alias("load_days"),
            F.max("load_date").alias("last_load_date"),
            F.max("pause").alias("longest_pause_days"),
        )
        .withColumn("days_behind", F.datediff(reference_date, "last_load_date"))
        .withColumn("is_stale", F.expr(is_stale))
    )


def count_new_rows_per_file(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the distinct rows in each snapshot file that do not appear in an earlier file.

    A `new_share` near 0 indicates a duplicate snapshot or a stale export. Each row is attributed
    to the first file that contains it, which avoids pairwise file comparisons.
    """

    def compute_file_counts(name: str, df: DataFrame) -> DataFrame:
        first_file = F.min_by("source_file_name", F.struct(*SNAPSHOT_ORDER))
        first_seen_df = df.groupBy(*FEEDS[name].field_names).agg(
            first_file.alias("source_file_name")
        )
        file_stats_df = df.groupBy("source_file_name").agg(
            F.min("ingestion_timestamp").alias("ingestion_timestamp"),
            F.count("*").alias("row_count"),
        )
        new_counts_df = first_seen_df.groupBy("source_file_name").agg(
            F.count("*").alias("new_count")
        )
        return file_stats_df.join(new_counts_df, "source_file_name", "left").fillna(
            {"new_count": 0}
        )

    counts_by_table = {
        name: compute_file_counts(name, df) for name, df in bronze_tables.items()
    }
    new_share = F.expr("new_count / row_count")
    return union_with_labels(counts_by_table, "table_name").withColumn(
        "new_share", new_share
    )


def count_anomalous_log_lines(
    log_tables: Mapping[str, DataFrame],
    late_threshold: timedelta = LATE_ARRIVAL_THRESHOLD,
) -> DataFrame:
    """Count malformed, late and error-level lines per silver log table and load date.

    Logs bypass quality rules and quarantine, so format drift is only visible here.
    """
    lag_micros = micros_between("event_time", "ingestion_timestamp")
    common_columns = (
        "load_date",
        "ingestion_timestamp",
        "event_time",
        "log_level",
        "event_name",
    )
    lines_by_table = {
        name: df.select(*common_columns, "raw_line") for name, df in log_tables.items()
    }
    return (
        union_with_labels(lines_by_table, "table_name")
        .groupBy("table_name", "load_date")
        .agg(
            F.count("*").alias("line_count"),
            F.expr("count_if(trim(raw_line) = '') AS blank_count"),
            F.expr("count_if(event_time IS NULL) AS untimed_count"),
            F.expr("count_if(event_name = '') AS eventless_count"),
            F.count_if(lag_micros > late_threshold // timedelta(microseconds=1)).alias(
                "late_count"
            ),
            F.count_if(F.col("log_level").rlike("(?i)^error$")).alias("error_count"),
        )
    )

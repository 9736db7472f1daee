"""CDC feed health checks for missing, duplicate, out-of-order and late events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, RECORD_ORDER
from sluicebox.functions.casts import coalesce_zero
from sluicebox.functions.times import utc_date
from sluicebox.operators.frames import skew_safe_join, union_all, union_with_labels
from sluicebox.operators.timeline import MIN, Timeline

LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)
OFFSETS_PER_BLOCK = 2**16

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def change_events(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all events from bronze CDC tables, valid or not, keeping only monitoring columns."""

    def select_events(name: str) -> DataFrame:
        key = FEEDS[name].key
        return bronze_tables[name].selectExpr(
            f"if(payload.op <=> 'd', payload.before.{key}, payload.after.{key}) AS record_id",
            "payload.op AS op",
            "payload.source.lsn AS lsn",
            "payload.ts_ms AS ts_ms",
            *RECORD_ORDER,
        )

    return union_with_labels(
        {name: select_events(name) for name in bronze_tables}, "table_name"
    )


def count_anomalous_events(
    events_df: DataFrame, late_threshold: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Count total, delete, null-key, replayed, out-of-order and late events per table and load date.

    A replay duplicates the record ID and LSN of an earlier arrival. An event is out of order if
    one with the same record ID and a higher LSN arrived before it.
    """
    load_keys = ["table_name", "load_date"]
    deadline_sql = f"(CAST(ts_ms AS decimal(20,0)) + {late_threshold // timedelta(milliseconds=1)}) * 1000"
    event_counts_df = events_df.groupBy(
        "table_name", utc_date("ingestion_timestamp").alias("load_date")
    ).agg(
        F.count("*").alias("event_count"),
        F.expr("count_if(op = 'd') AS delete_count"),
        F.expr("count_if(record_id IS NULL) AS keyless_count"),
        F.expr(
            f"count_if(unix_micros(ingestion_timestamp) > {deadline_sql}) AS late_count"
        ),
    )

    # Deduplicate to first arrivals, aggregating before the shuffle; other keyed events are replays.
    keyed_df = events_df.filter("record_id IS NOT NULL")
    first_arrivals_df = keyed_df.groupBy("table_name", "record_id", "lsn").agg(
        F.min(F.struct(*RECORD_ORDER)).alias("arrival")
    )
    descending_timeline = Timeline.of(
        keyed_df, ["table_name", "record_id"], ["lsn"]
    ).reversed()
    running_min_dfs = (
        timeline.running(part_df, "successor_arrival", F.col("arrival"), MIN)
        for part_df, timeline in descending_timeline.parts(first_arrivals_df)
    )
    distinct_counts_df = (
        union_all(running_min_dfs)
        .groupBy(
            "table_name", utc_date("arrival.ingestion_timestamp").alias("load_date")
        )
        .agg(
            F.count("*").alias("originals"),
            F.expr("count_if(successor_arrival < arrival) AS overtaken"),
        )
    )
    return event_counts_df.join(distinct_counts_df, load_keys, "left").select(
        *load_keys,
        "event_count",
        "delete_count",
        "keyless_count",
        (F.expr("event_count - keyless_count") - coalesce_zero("originals")).alias(
            "replay_count"
        ),
        coalesce_zero("overtaken").alias("out_of_order_count"),
        "late_count",
    )


def estimate_lag_percentiles(
    events_df: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of event-to-ingestion lag per table, in milliseconds."""
    lag_ms = F.expr("unix_millis(ingestion_timestamp) - ts_ms")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        events_df.groupBy("table_name")
        .agg(
            F.count("*").alias("event_count"),
            F.percentile_approx(lag_ms, quantiles, _PERCENTILE_ACCURACY).alias(
                "lag_ms"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "table_name", "event_count", F.inline(F.arrays_zip("percentile", "lag_ms"))
        )
        .select("table_name", "percentile", "event_count", "lag_ms")
    )


def find_unloaded_changes(published_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Find changes that were published to the topics but have not been loaded into bronze.

    A change `is_overdue` if its table has already loaded a higher LSN; the others may simply be
    waiting for the next load.
    """
    change_keys = ["table_name", "record_id", "lsn"]
    dfs_by_side = {
        "sent": published_df.withColumnRenamed("source_name", "table_name"),
        "loaded": loaded_df,
    }
    missing_df = (
        union_with_labels(
            {side: df.select(change_keys) for side, df in dfs_by_side.items()}, "side"
        )
        .groupBy(change_keys)
        .agg(
            F.count("*").alias("message_count"),
            F.expr("bool_or(side = 'loaded') AS is_loaded"),
        )
        .filter("NOT is_loaded")
    )
    high_watermarks_df = loaded_df.groupBy("table_name").agg(
        F.max("lsn").alias("loaded_lsn")
    )
    return skew_safe_join(
        missing_df, high_watermarks_df, ["table_name"], "left"
    ).selectExpr(
        *change_keys, "message_count", "coalesce(lsn < loaded_lsn, false) AS is_overdue"
    )


def find_offset_gaps(
    messages_df: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find missing offset ranges between the received messages of each topic partition.

    A topic has few partitions, so sorting each in a single task would not scale. Gaps are detected
    within blocks of offsets, and then across the boundaries of adjacent blocks.
    """
    partition_keys = ("topic", "topic_partition")
    offsets_df = (
        messages_df.groupBy(*partition_keys, "message_offset")
        .agg(F.min("message_time").alias("message_time"))
        .selectExpr(
            *partition_keys,
            f"message_offset div {offsets_per_block} AS block",
            "struct(message_offset, message_time) AS higher",
        )
    )
    block_window = Window.partitionBy(*partition_keys, "block").orderBy(
        "higher.message_offset"
    )
    within_block_df = offsets_df.withColumn("lower", F.lag("higher").over(block_window))
    cross_block_df = (
        offsets_df.groupBy(*partition_keys, "block")
        .agg(F.min("higher").alias("higher"), F.max("higher").alias("lower"))
        .withColumn(
            "lower",
            F.lag("lower").over(Window.partitionBy(*partition_keys).orderBy("block")),
        )
    )
    return (
        within_block_df.unionByName(cross_block_df)
        .filter("higher.message_offset - 1 > lower.message_offset")
        .selectExpr(
            *partition_keys,
            "lower.message_offset + 1 AS first_missing",
            "higher.message_offset - 1 AS last_missing",
            "higher.message_offset - lower.message_offset - 1 AS missing_count",
            "lower.message_time AS time_before",
            "higher.message_time AS time_after",
        )
    )

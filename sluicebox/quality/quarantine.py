"""Shared quarantine table that stores each feed's rejected rows as JSON with failure reasons."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import RECORD_ORDER, Feed
from sluicebox.operators.frames import preview, quoted
from sluicebox.operators.timeline import add_global_row_number
from sluicebox.sources.warehouse import Partition, Warehouse

QUARANTINE_TABLE = "governance.quarantine_records"
QUARANTINE_PARTITIONS = ("table_name", "stage", "load_id")
QUARANTINE_SCHEMA = """
    source_name string, record_id string, record_data string, error_reason string,
    failed_rules string, source_file_name string, record_position int, error_timestamp timestamp,
    table_name string, stage string, load_id string
"""

SILVER_STAGE = "bronze_to_silver"
ALL_LOADS = "all"
ERROR_REASON = "One or more DQ rules failed"

# Spark's defaults would omit null fields and truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class TableSpec(NamedTuple):
    """Table metadata used in place of a `Feed` for rows that do not come from a feed."""

    name: str
    key: str
    columns: dict[str, str]


def to_record_data(record: Column) -> Column:
    """Serialize a struct to the JSON format stored in the quarantine table."""
    return F.to_json(record, _JSON_OPTIONS)


def parse_record_data(feed: Feed) -> Column:
    """Parse the quarantine's `record_data` column using the feed's schema."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in feed.columns.items()
    )
    return F.from_json("record_data", schema, _JSON_OPTIONS)


def to_quarantine_records(
    rejected_df: DataFrame, feed: Feed | TableSpec, stage: str = SILVER_STAGE
) -> DataFrame:
    """Convert a feed's rejected rows and their `failed_rules` to the quarantine schema."""

    def get_column_or_default(
        name: str, data_type: str, default: str | None = None
    ) -> Column:
        value = F.col(name) if name in rejected_df.columns else F.lit(default)
        return value.cast(data_type).alias(name)

    return rejected_df.select(
        F.lit(feed.name).alias("source_name"),
        F.col(quoted(feed.key)).cast("string").alias("record_id"),
        to_record_data(F.struct(*map(quoted, feed.columns))).alias("record_data"),
        F.lit(ERROR_REASON).alias("error_reason"),
        "failed_rules",
        get_column_or_default("source_file_name", "string"),
        get_column_or_default("record_position", "int"),
        F.current_timestamp().alias("error_timestamp"),
        F.lit(feed.name).alias("table_name"),
        F.lit(stage).alias("stage"),
        get_column_or_default("load_id", "string", ALL_LOADS),
    )


def store_rejected(
    warehouse: Warehouse,
    rejected_df: DataFrame,
    feed: Feed | TableSpec,
    keep_loads: Collection[str] = (),
    stage: str = SILVER_STAGE,
) -> None:
    """Overwrite the quarantined records for a feed and stage, so that reruns are idempotent.

    Old records are cleared even on empty input, except for `keep_loads`, which were not revalidated.
    """

    def is_stale(partition: Partition) -> bool:
        in_scope = (partition["table_name"], partition["stage"]) == (feed.name, stage)
        return in_scope and partition["load_id"] not in keep_loads

    records_df = to_quarantine_records(rejected_df, feed, stage)
    warehouse.replace_partitions(
        QUARANTINE_TABLE, records_df, QUARANTINE_PARTITIONS, clear=is_stale
    )


def store_rejected_batch(
    warehouse: Warehouse, rejected_df: DataFrame, feed: Feed, stage: str, load_id: str
) -> None:
    """Quarantine a merge or streaming batch's rejected rows. A replay overwrites its partition."""
    records_df = to_quarantine_records(rejected_df, feed, stage)
    warehouse.replace_slice(
        QUARANTINE_TABLE, records_df, table_name=feed.name, stage=stage, load_id=load_id
    )


def filter_quarantine(
    quarantine_df: DataFrame, feed: Feed, stage: str = SILVER_STAGE
) -> DataFrame:
    """Return the quarantined records for a feed and stage. Other partitions are pruned."""
    return quarantine_df.filter(
        (F.col("table_name") == feed.name) & (F.col("stage") == stage)
    )


def restore_rows(
    quarantine_df: DataFrame, feed: Feed, stage: str = SILVER_STAGE
) -> DataFrame:
    """Deserialize the quarantined JSON records for a feed and stage into typed rows."""
    # The generator parses the JSON once per row, however many downstream filters read its fields.
    fields = F.inline(F.array(parse_record_data(feed)))
    return filter_quarantine(quarantine_df, feed, stage).select(
        fields, "record_position", "load_id"
    )


def count_quarantined(quarantine_df: DataFrame, stage: str | None = None) -> DataFrame:
    """Count quarantined rows per table, optionally filtered by stage."""
    if stage is not None:
        quarantine_df = quarantine_df.filter(F.col("stage") == stage)
    return quarantine_df.groupBy("table_name").agg(
        F.count("*").alias("quarantine_count")
    )


def inspect_quarantine(
    quarantine_df: DataFrame,
    feed: Feed,
    stage: str = SILVER_STAGE,
    first: int | None = None,
) -> DataFrame:
    """Return a feed's typed rejected rows with a `position` row number, newest first.

    `first` limits the result to a preview of that many rows.
    """
    restored_df = restore_rows(quarantine_df, feed, stage)
    newest_first = [F.desc(name) for name in RECORD_ORDER]
    if first is not None:
        restored_df = preview(restored_df, first, newest_first)
    return add_global_row_number(restored_df, newest_first, "position").select(
        "position", *feed.columns
    )

"""Convert bronze rows to typed rows using projections that work in both batch and streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import MONEY_TYPE, Feed, Field, FeedKind
from sluicebox.functions.casts import parse_date, parse_text
from sluicebox.functions.log_text import (
    parse_log_level,
    parse_log_timestamp,
    parse_log_value,
)
from sluicebox.functions.times import from_epoch_millis

_DECODERS = {
    MONEY_TYPE: f"try_cast({{}} AS {MONEY_TYPE})",
    "timestamp": "timestamp_micros({})",
}


def conform(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's typed columns followed by bronze lineage. Invalid values become null."""
    transforms = {
        FeedKind.CHANGES: flatten_changes,
        FeedKind.SNAPSHOT: type_snapshot,
        FeedKind.LOG: parse_log,
        FeedKind.RECORDS: type_records,
    }
    return transforms[feed.kind](bronze, feed)


def type_snapshot(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Cast the string columns of a CSV snapshot to their declared types."""
    types = {
        field.name: field.data_type
        for field in feed.fields
        if field.data_type != "string"
    }
    typed_struct = F.struct(
        *(parse_text(name, types[name]).alias(name) for name in types)
    )
    # Use a generator so each value is parsed once. Spark would duplicate a plain expression in
    # every rule that references it.
    passthrough_columns = (name for name in bronze.columns if name not in types)
    return bronze.select(*passthrough_columns, F.inline(F.array(typed_struct))).select(
        *bronze.columns
    )


def type_records(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Flatten nested JSON fields and cast them to their declared types."""

    def cast_field(field: Field) -> Column:
        if field.data_type == "date":
            return parse_date(field.raw_name).alias(field.name)
        return F.col(field.raw_name).try_cast(field.data_type).alias(field.name)

    source_columns = {field.raw_name.partition(".")[0] for field in feed.fields}
    return bronze.select(
        *map(cast_field, feed.fields),
        *(c for c in bronze.columns if c not in source_columns),
    )


def flatten_changes(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Extract the row image from each CDC envelope: `before` for deletes, otherwise `after`."""

    def extract_field(field: Field) -> Column:
        raw_name = field.raw_name
        raw_expr = f"if(payload.op <=> 'd', payload.before.{raw_name}, payload.after.{raw_name})"
        return F.expr(
            f"{_DECODERS.get(field.data_type, '{}').format(raw_expr)} AS {field.name}"
        )

    return bronze.select(
        *map(extract_field, feed.fields),
        F.expr("payload.op AS cdc_operation"),
        F.expr("payload.source.lsn AS cdc_lsn"),
        from_epoch_millis("payload.ts_ms").alias("cdc_event_timestamp"),
        F.expr("payload.op <=> 'd' AS is_deleted"),
        *(name for name in bronze.columns if name != "payload"),
    )


def parse_log(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Parse the timestamp, level and declared keys from each log line, keeping the raw line."""
    return bronze.select(
        parse_log_timestamp("raw_line").alias("event_time"),
        parse_log_level("raw_line").alias("log_level"),
        *(
            parse_log_value("raw_line", field.raw_name, field.data_type).alias(
                field.name
            )
            for field in feed.fields
        ),
        "*",
    )

"""Erase the profile and clickstream data of customers who were deleted upstream.

Delete events are retained, with every customer field except the ID redacted. They identify whom to
erase, so retrying an interrupted erasure finds the same customers, and a rebuild from bronze does
not restore erased data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.feeds import CDC_ORDER, FEEDS
from sluicebox.functions.log_text import parse_log_value
from sluicebox.operators.current import latest_per_key
from sluicebox.operators.frames import broadcast_if_small, quoted, union_with_labels
from sluicebox.plans.maintenance import store_expired_files
from sluicebox.quality.quarantine import (
    QUARANTINE_TABLE,
    to_record_data,
    parse_record_data,
)
from sluicebox.session import map_concurrently
from sluicebox.sources.json_files import RAW_RECORD
from sluicebox.sources.warehouse import Warehouse
from sluicebox.timing import utc_now

_CUSTOMERS = FEEDS["customers"]
_ID, *_DETAILS = _CUSTOMERS.field_names
_CONTACT_COLUMNS = ("first_name", "last_name", "email", "phone")


class _ErasureSpec(NamedTuple):
    """Per-table expressions for identifying a row's customer and redacting delete events."""

    customer: Column
    has_contact: Column
    is_delete: Column
    reduced: Mapping[str, Column]


def _has_contact_info(*records: Column) -> Column:
    return F.coalesce(
        *(record[name] for record in records for name in _CONTACT_COLUMNS)
    ).isNotNull()


def _cdc_envelope_spec(schema: StructType) -> _ErasureSpec:
    payload = redacted = F.col("payload")
    for image_name in ("before", "after"):
        image = payload[image_name]
        for field in schema["payload"].dataType[image_name].dataType:
            if field.name != _ID:
                image = image.withField(
                    quoted(field.name), F.lit(None).cast(field.dataType)
                )
        redacted = redacted.withField(image_name, image)
    raw_record_redaction = (
        {RAW_RECORD: F.lit(None).cast("string")} if RAW_RECORD in schema.names else {}
    )
    is_delete = payload["op"].eqNullSafe("d")
    before = payload["before"]
    after = payload["after"]
    customer_id = F.when(is_delete, before[_ID]).otherwise(after[_ID])
    return _ErasureSpec(
        customer_id,
        _has_contact_info(before, after),
        is_delete,
        {"payload": redacted} | raw_record_redaction,
    )


def _typed_change_spec(schema: StructType) -> _ErasureSpec:
    redactions = {name: F.lit(None).cast(schema[name].dataType) for name in _DETAILS}
    return _ErasureSpec(
        F.col(_ID),
        _has_contact_info(F.struct(*_CONTACT_COLUMNS)),
        F.col("is_deleted"),
        redactions,
    )


def _quarantine_spec(_: StructType) -> _ErasureSpec:
    record = redacted = parse_record_data(_CUSTOMERS)
    for name in _DETAILS:
        redacted = redacted.withField(name, F.lit(None).cast("string"))
    redactions = {"record_data": to_record_data(redacted)}
    return _ErasureSpec(
        record[_ID], _has_contact_info(record), record["is_deleted"], redactions
    )


def _scd2_spec(_: StructType) -> _ErasureSpec:
    return _ErasureSpec(
        F.col(_ID), _has_contact_info(F.struct(*_CONTACT_COLUMNS)), F.lit(False), {}
    )


def _clickstream_spec(schema: StructType) -> _ErasureSpec:
    user_id = (
        F.col("user_id")
        if "user_id" in schema.names
        else parse_log_value("raw_line", "user_id", "bigint")
    )
    return _ErasureSpec(user_id, F.lit(False), F.lit(False), {})


PII_TABLES: dict[str, Callable[[StructType], _ErasureSpec]] = {
    "bronze.customers": _cdc_envelope_spec,
    "bronze.clickstream_logs": _clickstream_spec,
    "silver.customers": _typed_change_spec,
    "silver.clickstream_logs": _clickstream_spec,
    "silver.customers_from_topic": _typed_change_spec,
    "gold.dim_customer": _scd2_spec,
    "gold.click_sessions": _clickstream_spec,
    QUARANTINE_TABLE: _quarantine_spec,
}


def get_deleted_customer_ids(warehouse: Warehouse) -> DataFrame:
    """Return the `customer_id` of each customer whose latest valid CDC event is a delete."""
    latest_df = latest_per_key(warehouse.read("silver.customers"), [_ID], CDC_ORDER)
    return latest_df.filter(F.col("is_deleted") & F.col(_ID).isNotNull()).select(_ID)


def erase_deleted_customers(warehouse: Warehouse) -> dict[str, int]:
    """Rewrite the partitions of `PII_TABLES` that contain deleted customers' data.

    Superseded folders written by this `warehouse` instance are deleted. The library does not delete
    folders from earlier runs: they are added to the expired files list immediately, and their count
    is returned per table. Raw files are subject to their own retention policy.
    """
    deleted_ids_df = broadcast_if_small(
        get_deleted_customer_ids(warehouse).toDF("_erased")
    )

    def erase_from_table(table: str) -> int:
        df, spec = _read_pii_table(warehouse, table)
        columns = map(quoted, df.columns)
        partition_by = warehouse.partition_columns(table)
        joined_df = df.join(deleted_ids_df, spec.customer == F.col("_erased"), "left")
        is_deleted_customer, is_redacted = F.col("_erased").isNotNull(), spec.is_delete
        for name, value in spec.reduced.items():
            is_redacted &= F.col(name).eqNullSafe(value)

        partition_key = F.concat_ws("/", F.lit(""), *partition_by)
        affected_partitions = [
            row[0]
            for row in joined_df.filter(is_deleted_customer & ~is_redacted)
            .select(partition_key)
            .distinct()
            .collect()
        ]
        if affected_partitions:
            redactions = {
                c: F.when(is_deleted_customer, expr).otherwise(F.col(c))
                for c, expr in spec.reduced.items()
            }
            retained_df = joined_df.filter(
                partition_key.isin(affected_partitions)
                & (~is_deleted_customer | spec.is_delete)
            )
            warehouse.replace_partitions(
                table,
                retained_df.withColumns(redactions).select(*columns),
                partition_by,
                clear=lambda partition: "/".join(
                    ["", *filter(None, partition.values())]
                )
                in affected_partitions,
            )
        warehouse.discard_own_superseded(table)
        return store_expired_files(warehouse, table, utc_now(), timedelta(0))

    return map_concurrently(
        warehouse.spark, erase_from_table, filter(warehouse.exists, PII_TABLES)
    )


def count_customer_rows(warehouse: Warehouse) -> DataFrame:
    """Count all rows, and those with a name or contact info, per `table_name` and `customer_id`."""

    def count_by_customer(table: str) -> DataFrame:
        df, spec = _read_pii_table(warehouse, table)
        return df.groupBy(spec.customer.alias(_ID)).agg(
            F.count("*").alias("row_count"),
            F.count_if(spec.has_contact).alias("contact_rows"),
        )

    existing_tables = filter(warehouse.exists, PII_TABLES)
    return union_with_labels(
        {table: count_by_customer(table) for table in existing_tables}, "table_name"
    )


def _read_pii_table(warehouse: Warehouse, table: str) -> tuple[DataFrame, _ErasureSpec]:
    df = warehouse.read(
        table, lambda partition: partition.get("table_name") in (None, _CUSTOMERS.name)
    )
    return df, PII_TABLES[table](df.schema)

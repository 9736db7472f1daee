"""Streaming jobs over broker messages with at-least-once delivery.

Duplicates can arrive arbitrarily far apart, so no watermark could bound the deduplication state.
Each job deduplicates a batch against its own output table instead, reading only the row groups
that overlap the batch.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.json_text import append_json_field
from sluicebox.operators.current import latest_per_key
from sluicebox.operators.frames import skew_safe_join
from sluicebox.session import persisted, run_concurrently
from sluicebox.sources.file_sink import write_files
from sluicebox.sources.filesystem import escape_glob
from sluicebox.sources.json_files import explode_records
from sluicebox.sources.topics import (
    CHANGE_KEY_COLUMNS,
    MESSAGE_KEY_COLUMNS,
    classify_messages,
    identify_changes,
    quarantine_malformed_messages,
)
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.runner import get_checkpoint_path, drain

LEDGER_TABLE = "governance.message_ledger"
DISTINCT_CHANGES_TABLE = "bronze.distinct_changes"

# Each landed file covers one block of offsets, which bounds its size regardless of partition throughput.
OFFSETS_PER_FILE = 1000


def land_topics(
    warehouse: Warehouse, messages: DataFrame, raw_root: str, routes: Mapping[str, str]
) -> None:
    """Write each valid message to its topic's raw folder once and record all outcomes in the ledger.

    Envelopes are written as JSON arrays for the bronze loader, each with a `message` field holding
    its topic, partition and offset. Malformed messages are quarantined without failing the stream.
    """

    def land_batch(batch: DataFrame, load_id: str) -> None:
        deduplicated = latest_per_key(batch, MESSAGE_KEY_COLUMNS, ["message_time"])
        existing = _read_rows_near_batch(
            warehouse, LEDGER_TABLE, batch, "message_micros", load_id
        )
        with persisted(
            classify_messages(
                _exclude_existing_rows(deduplicated, existing, MESSAGE_KEY_COLUMNS),
                routes,
            )
        ) as new_messages:
            ledger_entries = new_messages.select(
                *MESSAGE_KEY_COLUMNS, "message_micros", "source_name", "outcome"
            )
            run_concurrently(
                warehouse.spark,
                lambda: write_files(
                    _group_into_files(
                        new_messages.filter("outcome = 'landed'"), load_id
                    ),
                    raw_root,
                ),
                lambda: quarantine_malformed_messages(warehouse, new_messages, load_id),
            )
            warehouse.replace_slice(LEDGER_TABLE, ledger_entries, load_id=load_id)

    messages_with_micros = messages.withColumn(
        "message_micros", F.unix_micros("message_time")
    )
    drain(
        messages_with_micros, get_checkpoint_path(warehouse, "land_topics"), land_batch
    )


def _group_into_files(landed: DataFrame, load_id: str) -> DataFrame:
    """Group envelopes into files with deterministic names and contents, so retries are idempotent."""
    envelope = append_json_field(
        F.col("message_value").cast("string"), "message", F.struct(*MESSAGE_KEY_COLUMNS)
    )
    offset_block = F.expr(f"message_offset div {OFFSETS_PER_FILE}")
    path_template = f"%s/topic_{load_id}_%05d_%016d.json"
    file_path = F.format_string(
        path_template, "source_name", "topic_partition", offset_block
    )
    sorted_envelopes = F.sort_array(
        F.collect_list(F.struct("message_offset", envelope.alias("text")))
    )
    content = F.concat(
        F.lit("[\n"), F.array_join(sorted_envelopes["text"], ",\n"), F.lit("\n]\n")
    )
    return landed.groupBy(file_path.alias("file_path")).agg(
        content.alias("file_content")
    )


def get_landing_outcomes(warehouse: Warehouse, raw_root: str) -> DataFrame:
    """Return every message in the ledger, with the `op` and `lsn` read from its landed file, if any."""
    files = warehouse.spark.read.text(
        escape_glob(raw_root),
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="topic_*",
    )
    schema = """message struct<topic string, topic_partition int, message_offset bigint>,
                payload struct<op string, source struct<lsn bigint>>"""
    records = explode_records(files.toDF("text"), schema)
    landed = records.select("message.*", "payload.op", "payload.source.lsn")
    ledger = warehouse.read(LEDGER_TABLE).select(
        *MESSAGE_KEY_COLUMNS, "source_name", "outcome"
    )
    return ledger.join(landed, list(MESSAGE_KEY_COLUMNS), "left")


def deduplicate_changes(warehouse: Warehouse, messages: DataFrame) -> None:
    """Append each CDC event to the output table once, even if it was sent at multiple offsets.

    The full envelope is stored as JSON.
    """

    def append_new_changes(batch: DataFrame, load_id: str) -> None:
        with persisted(batch):
            existing = _read_rows_near_batch(
                warehouse, DISTINCT_CHANGES_TABLE, batch, "lsn", load_id
            )
            new_changes = _exclude_existing_rows(
                latest_per_key(batch, CHANGE_KEY_COLUMNS, MESSAGE_KEY_COLUMNS),
                existing,
                CHANGE_KEY_COLUMNS,
            )
            warehouse.replace_slice(
                DISTINCT_CHANGES_TABLE, new_changes, load_id=load_id
            )

    checkpoint = get_checkpoint_path(warehouse, "deduplicate_changes")
    drain(identify_changes(messages), checkpoint, append_new_changes)


def _read_rows_near_batch(
    warehouse: Warehouse, table: str, batch: DataFrame, column: str, load_id: str
) -> DataFrame | None:
    """Read rows from other loads whose `column` falls within the batch's value ranges.

    `column` must be an increasing integer that is identical across duplicates. Values are bucketed
    by the bit length of their distance from the batch maximum, which gives at most 64 ranges. A
    late duplicate therefore adds its own range instead of forcing a scan of everything in between.
    """
    if not warehouse.exists(table):
        return None
    value = F.col(column)
    distance_from_max = F.lit(batch.agg(F.max(value)).first()[0]).cast("double") - value
    ranges = (
        batch.groupBy(F.floor(F.log2(distance_from_max + 1)))
        .agg(F.min(value), F.max(value))
        .collect()
    )
    range_filter = reduce(
        operator.or_,
        (value.between(low, high) for _, low, high in ranges),
        F.lit(False),
    )
    return warehouse.read(
        table, lambda slice_values: slice_values["load_id"] != load_id
    ).filter(range_filter)


def _exclude_existing_rows(
    rows: DataFrame, existing: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    return (
        rows
        if existing is None
        else skew_safe_join(rows, existing.select(*keys), keys, "left_anti")
    )

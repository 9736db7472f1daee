"""Table maintenance: compaction, Z-order clustering, and listing files past retention.

A rewrite is staged in a new directory and replaces the table only after its rows are verified
against the original, so an interrupted or failed rewrite leaves the old table readable.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache, partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.operators.frames import (
    broadcast_if_small,
    fingerprint,
    create_small_df,
    skew_safe_join,
)
from sluicebox.operators.zorder import zorder
from sluicebox.plans.layout import build_file_report, build_partition_report
from sluicebox.session import default_settings, map_concurrently
from sluicebox.sources.landing import RETENTION, list_files, find_files_past_retention
from sluicebox.sources.warehouse import Warehouse, write_of
from sluicebox.timing import utc_now

HISTORY_TABLE = "governance.table_history"
EXPIRED_FILES_TABLE = "governance.expired_files"

TARGET_FILE_BYTES = 128 * 2**20

# Data skipping needs multiple files, so even small tables are split, subject to a minimum row count.
MIN_CLUSTERED_FILES = 16
MIN_CLUSTERED_FILE_ROWS = 600

_ROWS_PER_CHUNK = 1024

# Spark sorts a task's uncompressed rows by partition before writing. With this setting it falls back
# to sorting only on reaching a second output partition, which a compaction task never does.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}

_HISTORY_SCHEMA = """
    table_name string, operation string, row_count bigint, files_before bigint, files_after bigint,
    files_digest string, rewritten_at timestamp
"""
_REPORT_SCHEMA = """
    table_name string, operation string, row_count bigint, distinct_ids bigint, live_files bigint,
    expired_files bigint
"""


class RowsChangedError(RuntimeError):
    """Raised when a rewritten table's rows do not match the original."""


class MaintenanceSpec(NamedTuple):
    """A table's id and clustering columns. A table with no clustering columns is not rewritten."""

    id_column: str
    cluster_by: tuple[str, ...] = ()


GOLD_MAINTENANCE_SPECS = {
    "gold.fact_orders": MaintenanceSpec("order_id", ("customer_id", "order_date")),
    "gold.fact_order_items": MaintenanceSpec(
        "order_item_id", ("product_id", "order_id")
    ),
    "gold.fact_payments": MaintenanceSpec("payment_id", ("order_id", "payment_date")),
    "gold.dim_product": MaintenanceSpec("product_id"),
    "gold.dim_customer": MaintenanceSpec("customer_id"),
}


def compact(
    warehouse: Warehouse,
    table: str,
    target_bytes: int = TARGET_FILE_BYTES,
    partition_by: Sequence[str] | None = None,
) -> None:
    """Compact each partition into files of about `target_bytes`, never increasing its file count.

    If the table is over-partitioned, pass the partition columns to keep as `partition_by`.
    """
    df = warehouse.read(table)
    if partition_by is None:
        partition_by = warehouse.partition_columns(table)
    partition_stats_df = build_partition_report(
        build_file_report(df, partition_by=partition_by), partition_by=partition_by
    )
    num_files_sql = (
        f"greatest(1, least(file_count, ceil(size_bytes / {target_bytes}))) AS _files"
    )
    file_counts_df = partition_stats_df.selectExpr(*partition_by, num_files_sql)
    if partition_by:
        compacted_df = _repartition_for_compaction(df, file_counts_df, partition_by)
    else:
        compacted_df = df.coalesce(file_counts_df.first()["_files"])
    with default_settings(warehouse.spark, _CONCURRENT_WRITER_CONF):
        _rewrite_table(warehouse, table, df, compacted_df, partition_by, "compact")


def _repartition_for_compaction(
    rows: DataFrame, file_counts_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Repartition to one task per target file, spreading skewed partitions across many tasks.

    Rows are assigned in contiguous chunks, which preserves most of their order for compression.
    """
    # The unpartitioned window processes only one row per table partition.
    cumulative_files = F.sum("_files").over(Window.orderBy(*partition_by))
    task_offsets_df = broadcast_if_small(
        file_counts_df.withColumn("_first_task", cumulative_files - F.col("_files"))
    )
    num_tasks = task_offsets_df.agg(F.sum("_files")).first()[0] or 1
    chunk_hash_sql = (
        f"xxhash64(_metadata.file_path, _metadata.row_index div {_ROWS_PER_CHUNK})"
    )
    joined_df = skew_safe_join(
        rows.withColumn("_run", F.expr(chunk_hash_sql)), task_offsets_df, partition_by
    )
    task_id = F.expr("int(_first_task + pmod(_run, _files))")
    return joined_df.repartitionById(num_tasks, task_id).select(*rows.columns)


def cluster(
    warehouse: Warehouse,
    table: str,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite a table in Z-order, so that a filter on any of `columns` can skip most files."""
    df = warehouse.read(table)
    table_stats = build_partition_report(build_file_report(df)).fillna(0).first()
    min_files = min(
        MIN_CLUSTERED_FILES, table_stats.row_count // MIN_CLUSTERED_FILE_ROWS
    )
    num_files = max(1, min_files, math.ceil(table_stats.size_bytes / target_bytes))
    partition_by = warehouse.partition_columns(table)
    _rewrite_table(
        warehouse,
        table,
        df,
        zorder(df, columns, num_files, partition_by),
        partition_by,
        "cluster",
    )


def is_clustered(warehouse: Warehouse, table: str) -> bool:
    """Return whether a table's files are unchanged since it was clustered."""
    if not warehouse.exists(HISTORY_TABLE):
        return False
    history_df = warehouse.read(HISTORY_TABLE).filter("operation = 'cluster'")
    return not history_df.filter(
        F.col("files_digest") == _files_digest(warehouse, table)
    ).isEmpty()


def _files_digest(warehouse: Warehouse, table: str) -> str:
    return hashlib.sha256(
        repr([table, *sorted(warehouse.read(table).inputFiles())]).encode()
    ).hexdigest()


def _rewrite_table(
    warehouse: Warehouse,
    table: str,
    original_df: DataFrame,
    output_df: DataFrame,
    partition_by: Sequence[str],
    operation: str,
) -> None:
    spark = warehouse.spark
    expected_fingerprint = fingerprint(original_df)

    def verify_rows_unchanged(staged_df: DataFrame) -> None:
        if fingerprint(staged_df) != expected_fingerprint:
            raise RowsChangedError(f"To {operation} {table} would change its rows")

    warehouse.overwrite(
        table,
        output_df,
        partition_by,
        replace_schema=True,
        verify=verify_rows_unchanged,
    )

    file_counts = (len(df.inputFiles()) for df in (original_df, warehouse.read(table)))
    history_row = (
        table,
        operation,
        expected_fingerprint.row_count,
        *file_counts,
        _files_digest(warehouse, table),
        utc_now(),
    )
    history_df = create_small_df(spark, [history_row], _HISTORY_SCHEMA)
    warehouse.replace_slice(HISTORY_TABLE, history_df, rewrite_id=uuid.uuid4().hex)


def find_expired_files(
    warehouse: Warehouse, table: str, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """List a table's superseded or orphaned files older than `retention`, without deleting them."""
    spark = warehouse.spark
    table_dir = warehouse.folder(table)
    # List live files last, so a write that commits between the two listings counts as live.
    all_files_df = list_files(spark, table_dir)
    live_files_df = list_files(spark, table_dir, warehouse.live_folders(table))
    expired_df = find_files_past_retention(
        all_files_df, live_files_df, F.lit(as_of), retention
    )
    return expired_df.withColumn(
        "file_path", F.concat(F.lit(f"{table_dir}/"), "file_path")
    )


def store_expired_files(
    warehouse: Warehouse, table: str, as_of: datetime, retention: timedelta = RETENTION
) -> int:
    """Overwrite a table's entries in the expired files table, and return their count."""
    expired_df = find_expired_files(warehouse, table, as_of, retention)
    warehouse.replace_slice(
        EXPIRED_FILES_TABLE, expired_df.hint("rebalance"), table_name=table
    )
    return (
        warehouse.read(EXPIRED_FILES_TABLE).filter(F.col("table_name") == table).count()
    )


def get_table_stats(
    warehouse: Warehouse, table: str, id_column: str
) -> tuple[int, int, int]:
    """Return a table's row count, distinct id count and live file count."""
    df = warehouse.read(table)
    counts = df.agg(F.count("*"), F.count_distinct(id_column)).first()
    return *counts, len(df.inputFiles())


def maintain_tables(
    warehouse: Warehouse,
    specs: Mapping[str, MaintenanceSpec] = GOLD_MAINTENANCE_SPECS,
    retention: timedelta = RETENTION,
    look_ahead: timedelta = timedelta(0),
) -> DataFrame:
    """Compact and cluster tables, then record their expired files.

    Expiry is evaluated at the current time plus `look_ahead`. Returns each table's statistics
    after its last `write`, and after `compact`, `cluster` and `expire`. A table that has not
    changed since it was last clustered is not rewritten.
    """

    def maintain_table(table: str) -> list[tuple]:
        id_column, cluster_by = specs[table]
        get_cached_stats = cache(
            lambda _digest: get_table_stats(warehouse, table, id_column)
        )

        def build_report_row(operation: str, expired_count: int = 0) -> tuple:
            return (
                table,
                operation,
                *get_cached_stats(_files_digest(warehouse, table)),
                expired_count,
            )

        report_rows = [build_report_row("write")]
        if cluster_by and not is_clustered(warehouse, table):
            compact(warehouse, table)
            report_rows.append(build_report_row("compact"))
            cluster(warehouse, table, cluster_by)
            report_rows.append(build_report_row("cluster"))
        expired_file_count = store_expired_files(
            warehouse, table, utc_now() + look_ahead, retention
        )
        return [*report_rows, build_report_row("expire", expired_file_count)]

    reports = map_concurrently(warehouse.spark, maintain_table, specs).values()
    return create_small_df(
        warehouse.spark, chain.from_iterable(reports), _REPORT_SCHEMA
    )


def maintain_unclustered_tables(
    warehouse: Warehouse, tables: Collection[str], retention: timedelta = RETENTION
) -> None:
    """Record the expired files of unclustered tables, then compact fragmented ones.

    Partitioned gold and governance tables are compacted if their live files span multiple writes.
    Files superseded by that compaction are left for the next maintenance run to list.
    """
    store_expired = partial(
        store_expired_files, warehouse, as_of=utc_now(), retention=retention
    )
    map_concurrently(
        warehouse.spark, store_expired, set(tables) - {EXPIRED_FILES_TABLE}
    )
    fragmented_tables = [
        table
        for table in set(warehouse.tables("gold", "governance")).intersection(tables)
        if table != HISTORY_TABLE
        and len(set(map(write_of, warehouse.live_folders(table)))) > 1
    ]
    map_concurrently(warehouse.spark, partial(compact, warehouse), fragmented_tables)

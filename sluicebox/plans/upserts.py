"""Update a stored table by rewriting only the partitions affected by a batch.

Tables merged on an integer key are partitioned into contiguous key ranges, each identified by its
lower bound. Most changes affect recent keys, so the highest range is small and each lower range
doubles in size, up to a byte limit. Range boundaries are recomputed whenever ranges are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.casts import collection_literal
from sluicebox.operators.current import latest_per_key
from sluicebox.operators.frames import can_broadcast, skew_safe_join, union_all
from sluicebox.session import checkpoint, persisted
from sluicebox.sources.warehouse import Warehouse, write_of

KEY_RANGE = "key_range"
SOURCE_RANGE = "source_range"

SMALLEST_RANGE_ROWS = 4096
MAX_RANGE_BYTES = 2**30

# Files this large are not worth compacting, so they are rewritten without a shuffle.
SETTLED_FILE_BYTES = 2 * 2**20

_COLOCATED_FLAG = "_settled"

# Lower bound of the first range, which also holds null keys.
_MIN_BOUND = -(2**63)


def overwrite_by_ranges(
    warehouse: Warehouse, table: str, rows: DataFrame, key: str
) -> None:
    """Overwrite a table, range-partitioned by `key` to support later merges."""
    with persisted(rows):
        ranged_df = _with_key_range(
            rows, key, [_MIN_BOUND, *_compute_split_points(rows, key, rows.count())]
        )
        rebalanced_df = ranged_df.hint("rebalance", KEY_RANGE)
        warehouse.overwrite(table, rebalanced_df, [KEY_RANGE], replace_schema=True)


def read_ranges_for_keys(
    warehouse: Warehouse, table: str, keys_df: DataFrame, key: str
) -> DataFrame:
    """Read the range partitions covering `keys_df`. Other ranges are pruned before file listing."""
    return _read_ranges(
        warehouse,
        table,
        _find_key_ranges(keys_df, key, _get_range_bounds(warehouse, table)),
    )


def replace_keys(
    warehouse: Warehouse, table: str, keys_df: DataFrame, rows: DataFrame, key: str
) -> None:
    """Replace all existing rows matching `keys_df` with `rows`, which may be empty.

    If the keys can be broadcast, unaffected rows in large files are not shuffled.
    """
    bounds = _get_range_bounds(warehouse, table)
    distinct_keys_df = checkpoint(keys_df.select(key).distinct())
    if affected_ranges := _find_key_ranges(distinct_keys_df, key, bounds):
        is_colocated = F.lit(False)
        incoming_df = rows.withColumn(_COLOCATED_FLAG, is_colocated)
        if can_broadcast(distinct_keys_df):
            distinct_keys_df = F.broadcast(distinct_keys_df)
            is_colocated = F.col("_metadata.file_size") >= SETTLED_FILE_BYTES
        existing_df = _read_ranges(warehouse, table, affected_ranges).withColumn(
            _COLOCATED_FLAG, is_colocated
        )
        with persisted(
            skew_safe_join(
                existing_df, distinct_keys_df, [key], "left_anti"
            ).unionByName(incoming_df)
        ) as merged_df:
            _rewrite_ranges(
                warehouse,
                table,
                merged_df,
                merged_df.count(),
                key,
                bounds,
                affected_ranges,
            )


def upsert_latest(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    subkeys: Sequence[str] = (),
) -> None:
    """Upsert the latest row per `key` and `subkeys`, ranked by `order_by`; existing rows win ties.

    The upsert is idempotent and independent of batch boundaries. Ranges with no inserts or updates
    are not rewritten. Deletes are retained as tombstones, so an older change cannot restore a
    deleted key. `rows` is evaluated twice, so cache it if it is expensive to compute.
    """
    merge_keys = [key, *subkeys]
    if not warehouse.exists(table):
        return overwrite_by_ranges(
            warehouse, table, latest_per_key(rows, merge_keys, order_by), key
        )
    bounds = _get_range_bounds(warehouse, table)
    existing_df = _read_ranges(warehouse, table, _find_key_ranges(rows, key, bounds))
    combined_df = union_all([existing_df.withColumn("_stored", F.lit(True)), rows])
    latest_df = _with_key_range(
        latest_per_key(combined_df, merge_keys, [*order_by, "_stored"]), key, bounds
    )
    with persisted(latest_df):
        range_counts = (
            latest_df.groupBy(KEY_RANGE).agg(F.count("*"), F.count("_stored")).collect()
        )
        if changed_ranges := {
            bound: count
            for bound, count, existing_count in range_counts
            if existing_count < count
        }:
            merged_df = latest_df.filter(F.col(KEY_RANGE).isin(*changed_ranges)).drop(
                "_stored", KEY_RANGE
            )
            _rewrite_ranges(
                warehouse,
                table,
                merged_df,
                sum(changed_ranges.values()),
                key,
                bounds,
                changed_ranges,
            )


def derive_by_ranges(
    warehouse: Warehouse,
    source: str,
    target: str,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally refresh `target` as `transform(source)`, recomputing only rewritten ranges.

    `transform` must preserve the `SOURCE_RANGE` column. It identifies each row's source write, so
    an interrupted run can determine the remaining work from the two tables alone.
    """
    versions_by_bound = {
        partition[KEY_RANGE]: f"{partition[KEY_RANGE]}_{write_of(folder)}"
        for folder, partition in warehouse.partitions(source).items()
    }
    source_versions = set(versions_by_bound.values())
    target_versions = {
        partition[SOURCE_RANGE] for partition in warehouse.partitions(target).values()
    }
    if source_versions != target_versions or not warehouse.exists(target):
        pending = {
            bound: version
            for bound, version in versions_by_bound.items()
            if version not in target_versions
        }
        source_df = warehouse.read(
            source, lambda partition: partition[KEY_RANGE] in pending
        )
        version = collection_literal(pending, "map<string, string>")[
            F.col(KEY_RANGE).cast("string")
        ]
        derived_df = transform(
            source_df.withColumn(SOURCE_RANGE, version).drop(KEY_RANGE)
        )
        rewrite_partitions(
            warehouse,
            target,
            derived_df,
            SOURCE_RANGE,
            target_versions - source_versions,
        )


def get_partition_values(batch: DataFrame, column: str) -> set:
    """Return the distinct values of a partition column in a batch."""
    return {row[0] for row in batch.select(column).distinct().collect()}


def rewrite_partitions(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    column: str,
    clear: Collection = (),
    batch: str | None = None,
) -> None:
    """Replace the partitions in `rows` or `clear`, rebalancing to avoid small files and skew."""
    values_to_clear = set(map(str, clear))
    rebalanced_df = _rebalance(rows, column)
    warehouse.replace_partitions(
        table,
        rebalanced_df,
        [column],
        clear=lambda partition: partition[column] in values_to_clear,
        batch=batch,
    )


def merge_batch_totals(
    warehouse: Warehouse,
    table: str,
    totals_df: DataFrame,
    column: str,
    combine: Callable[[DataFrame], DataFrame],
    batch: str,
) -> None:
    """Idempotently merge a micro-batch's totals into a table, creating the table if needed.

    `column` is the partition column and must be a string. `combine` receives the union of
    `totals_df` and the existing rows of the affected partitions.
    """
    if warehouse.last_batch(table) == batch:
        return
    with persisted(totals_df):
        combined_df = totals_df
        if warehouse.exists(table):
            affected_partitions = get_partition_values(totals_df, column)
            existing_df = warehouse.read(
                table, lambda partition: partition[column] in affected_partitions
            )
            combined_df = totals_df.unionByName(existing_df.select(*totals_df.columns))
        rewrite_partitions(warehouse, table, combine(combined_df), column, batch=batch)


def _rebalance(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance rows by `column`, skipping the shuffle for rows flagged as already colocated."""
    if _COLOCATED_FLAG not in rows.columns:
        return rows.hint("rebalance", column)
    rebalanced_df = (
        rows.filter(~F.col(_COLOCATED_FLAG))
        .drop(_COLOCATED_FLAG)
        .hint("rebalance", column)
    )
    return rows.filter(_COLOCATED_FLAG).drop(_COLOCATED_FLAG).union(rebalanced_df)


def _get_range_bounds(warehouse: Warehouse, table: str) -> list[int]:
    existing_bounds = (
        int(partition[KEY_RANGE]) for partition in warehouse.partitions(table).values()
    )
    return sorted({_MIN_BOUND, *existing_bounds})


def _read_ranges(
    warehouse: Warehouse, table: str, ranges: Collection[int]
) -> DataFrame:
    return warehouse.read(
        table, lambda partition: int(partition[KEY_RANGE]) in ranges
    ).drop(KEY_RANGE)


def _find_key_ranges(keys_df: DataFrame, key: str, bounds: Sequence[int]) -> set[int]:
    return get_partition_values(
        _with_key_range(keys_df.select(key), key, bounds), KEY_RANGE
    )


def _with_key_range(rows: DataFrame, key: str, bounds: Collection[int]) -> DataFrame:
    """Add the greatest bound <= the key, using a binary search with one projection per step."""
    sorted_bounds = collection_literal(sorted(set(bounds)), "array<bigint>")
    indexed_df = rows.withColumn(KEY_RANGE, F.lit(0))
    for bit in reversed(range((len(bounds) - 1).bit_length())):
        candidate_index = F.col(KEY_RANGE) + 2**bit
        next_index = F.when(
            F.col(key) >= F.get(sorted_bounds, candidate_index), candidate_index
        ).otherwise(F.col(KEY_RANGE))
        indexed_df = indexed_df.withColumn(KEY_RANGE, next_index)
    return indexed_df.withColumn(KEY_RANGE, F.get(sorted_bounds, KEY_RANGE))


def _compute_split_points(rows: DataFrame, key: str, count: int) -> list[int]:
    """Return the key values that split `count` rows into ranges."""
    max_range_rows = max(MAX_RANGE_BYTES // rows._jdf.schema().defaultSize(), 1)

    def iter_percentiles() -> Iterator[float]:
        rows_above = SMALLEST_RANGE_ROWS
        while rows_above + min(rows_above, max_range_rows) // 2 <= count:
            yield 1 - rows_above / count
            rows_above += min(rows_above, max_range_rows)

    percentiles = list(iter_percentiles())
    return (
        percentiles
        and rows.agg(F.percentile_approx(key, percentiles, 100_000)).first()[0]
    ) or []


def _rewrite_ranges(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    count: int,
    key: str,
    bounds: Sequence[int],
    replaced_ranges: Collection[int],
) -> None:
    # Only bounds between two replaced ranges may move; the others border an unchanged range.
    fixed_bounds = [
        high
        for low, high in pairwise(bounds)
        if low not in replaced_ranges or high not in replaced_ranges
    ]
    ranged_df = _with_key_range(
        rows, key, [_MIN_BOUND, *fixed_bounds, *_compute_split_points(rows, key, count)]
    )
    rewrite_partitions(warehouse, table, ranged_df, KEY_RANGE, replaced_ranges)

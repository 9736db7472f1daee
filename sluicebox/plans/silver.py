"""Rebuild silver tables from bronze, and release quarantined rows after the rules change."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_FEEDS, FEEDS, LOG_FEEDS, Feed
from sluicebox.operators.frames import skew_safe_join, union_with_labels
from sluicebox.plans.bronze import prepare_bronze, read_bronze, with_lineage
from sluicebox.plans.conform import conform
from sluicebox.quality.quarantine import (
    QUARANTINE_TABLE,
    filter_quarantine,
    restore_rows,
    store_rejected,
)
from sluicebox.quality.rules import (
    RuleBook,
    UnusableRuleError,
    load_active_rules,
    seed_default_rules,
)
from sluicebox.quality.screening import split_by_rules
from sluicebox.session import map_concurrently, run_concurrently
from sluicebox.sources.warehouse import Warehouse
from sluicebox.timing import Span, utc_now

log = logging.getLogger(__name__)

UNFINISHED = "unfinished"


class PromotionResult(NamedTuple):
    """The result of promoting a table to silver. On failure, it has an `error` and no counts."""

    span: Span
    valid_count: int | None = None
    rejected_count: int | None = None
    error: str | None = None


def build_silver(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame]
) -> dict[str, PromotionResult]:
    """Overwrite the silver table and quarantine slice of each feed in `bronze`.

    Rules are loaded from the rule table at call time. A table with an enabled but invalid rule
    fails without writing anything, and the other tables are still processed.
    """
    needs_rules = any(feed_name not in LOG_FEEDS for feed_name in bronze)
    rules = load_active_rules(warehouse) if needs_rules else RuleBook({})

    def promote_feed(feed_name: str) -> PromotionResult:
        start = utc_now()
        try:
            valid_count, rejected_count = _promote(
                warehouse, FEEDS[feed_name], bronze[feed_name], rules
            )
        except UnusableRuleError as error:
            log.error("silver.%s refused: %s", feed_name, error)
            return PromotionResult(Span(start, utc_now()), error=str(error))
        log.info(
            "silver.%s: %d valid, %d rejected", feed_name, valid_count, rejected_count
        )
        return PromotionResult(Span(start, utc_now()), valid_count, rejected_count)

    return map_concurrently(warehouse.spark, promote_feed, bronze)


def rebuild_silver(warehouse: Warehouse, feeds: Sequence[str]) -> dict[str, Span]:
    """Rebuild silver from stored bronze tables, and return each build's start and end time.

    Seeds default rules for tables that have none. Raises `UnusableRuleError` if any table fails
    because of an invalid rule.
    """
    seed_default_rules(warehouse)
    map_concurrently(warehouse.spark, partial(prepare_bronze, warehouse), feeds)
    results = build_silver(
        warehouse, {feed_name: read_bronze(warehouse, feed_name) for feed_name in feeds}
    )
    if errors := [result.error for result in results.values() if result.error]:
        raise UnusableRuleError("; ".join(errors))
    return {f"silver.{feed_name}": result.span for feed_name, result in results.items()}


def _promote(
    warehouse: Warehouse, feed: Feed, bronze: DataFrame, rules: RuleBook
) -> list[int]:
    """Write a table's valid and rejected rows, and return both counts from the Parquet footers."""
    table = f"silver.{feed.name}"

    def write_valid(rows: DataFrame) -> int:
        warehouse.overwrite(table, with_processed_timestamp(rows), replace_schema=True)
        return warehouse.read(table).count()

    def write_rejected(rows: DataFrame) -> int:
        store_rejected(warehouse, rows, feed)
        return filter_quarantine(warehouse.read(QUARANTINE_TABLE), feed).count()

    conformed_df = conform(bronze.drop("load_id"), feed)
    if feed.name in LOG_FEEDS:
        return [write_valid(conformed_df), 0]
    # Two shuffle-free Parquet scans are cheaper than caching the whole table between the writes.
    valid_df, rejected_df = split_by_rules(conformed_df, rules.complete(feed.name))
    mark_unfinished(warehouse, table)
    write_tasks = partial(write_valid, valid_df), partial(write_rejected, rejected_df)
    return run_concurrently(warehouse.spark, *write_tasks)


def mark_unfinished(warehouse: Warehouse, table: str) -> None:
    """Invalidate a table's incremental refresh state before its quarantined rows are overwritten.

    The marker is an empty batch named `UNFINISHED`. The next successful refresh clears it.
    """
    if warehouse.exists(table) and (partition_by := warehouse.partition_columns(table)):
        empty_df = warehouse.read(table, lambda _: False)
        warehouse.replace_partitions(table, empty_df, partition_by, batch=UNFINISHED)


def with_processed_timestamp(rows: DataFrame) -> DataFrame:
    """Add a `processed_timestamp` column recording when rows are loaded into silver."""
    return rows.withColumn("processed_timestamp", F.current_timestamp())


def replay_quarantine(
    warehouse: Warehouse, feeds: Iterable[str] = CDC_FEEDS
) -> DataFrame:
    """Revalidate quarantined CDC events with the current usable rules; move valid ones to silver.

    Returns each event's `outcome`: `released` or `held`. Silver is written first, skipping events
    it already contains, so an interrupted replay loses no data and is safe to retry.
    """
    rules = load_active_rules(warehouse)
    quarantine_df = warehouse.read(QUARANTINE_TABLE)
    event_key = ["source_file_name", "record_position"]

    def replay_feed(feed_name: str) -> DataFrame:
        feed = FEEDS[feed_name]
        table = f"silver.{feed_name}"
        released_df, held_df = split_by_rules(
            restore_rows(quarantine_df, feed), rules.usable(feed_name)
        )
        # Semi-join against the small set of released keys first to avoid shuffling silver.
        existing_keys_df = skew_safe_join(
            warehouse.read(table).select(*event_key),
            released_df,
            event_key,
            "left_semi",
        )
        missing_df = with_lineage(
            skew_safe_join(released_df, existing_keys_df, event_key, "left_anti"),
            feed_name,
        )
        _append_released(
            warehouse, table, with_processed_timestamp(missing_df.drop("load_id"))
        )
        store_rejected(warehouse, held_df, feed)
        outcomes_df = union_with_labels(
            {"released": released_df, "held": held_df}, "outcome"
        )
        return outcomes_df.selectExpr(
            "source_file_name", f"{feed.key} AS record_id", "outcome"
        )

    return union_with_labels(
        map_concurrently(warehouse.spark, replay_feed, feeds), "table_name"
    )


def _append_released(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Append released rows, using a dedicated partition if the table is refreshed incrementally."""
    if partition_by := warehouse.partition_columns(table):
        partition_values = dict.fromkeys(
            partition_by, F.lit(f"released-{uuid.uuid4().hex}")
        )
        warehouse.replace_partitions(
            table, rows.withColumns(partition_values), partition_by
        )
    else:
        warehouse.append(table, rows)

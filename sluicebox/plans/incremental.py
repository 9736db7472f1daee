"""Incrementally refresh silver by validating only unprocessed bronze loads.

The cost scales with the new data rather than the full history. Silver is partitioned by the bronze
`load_id` and a validation fingerprint, which identifies the rules and the write of the load they
were applied to. The partitions therefore track which loads have been processed. After a rule
change, a replaced load or a full rebuild, all loads are reprocessed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, LOG_FEEDS, Feed
from sluicebox.functions.casts import collection_literal
from sluicebox.plans.bronze import select_declared_columns, prepare_bronze
from sluicebox.plans.conform import conform
from sluicebox.plans.silver import UNFINISHED, mark_unfinished, with_processed_timestamp
from sluicebox.quality.quarantine import store_rejected
from sluicebox.quality.rules import Rule, load_active_rules, seed_default_rules
from sluicebox.quality.screening import split_by_rules
from sluicebox.session import map_concurrently
from sluicebox.sources.warehouse import Warehouse, write_of
from sluicebox.timing import Span, time_job

_PARTITION_COLUMNS = ("screening", "load_id")


def refresh_silver(warehouse: Warehouse, feeds: Sequence[str]) -> dict[str, Span]:
    """Incrementally produce the same rows as `rebuild_silver` and return per-table timings."""
    seed_default_rules(warehouse)
    rules = load_active_rules(warehouse)

    def refresh_feed(name: str) -> Span:
        feed_rules = rules.complete(name) if name not in LOG_FEEDS else []
        return time_job(lambda: _validate_new_loads(warehouse, FEEDS[name], feed_rules))

    spans = map_concurrently(warehouse.spark, refresh_feed, feeds)
    return {f"silver.{name}": span for name, span in spans.items()}


def _validate_new_loads(
    warehouse: Warehouse, feed: Feed, rules: Sequence[Rule]
) -> None:
    bronze_table = f"bronze.{feed.name}"
    silver_table = f"silver.{feed.name}"
    prepare_bronze(warehouse, feed.name)
    expected_loads = {
        partition["load_id"]: _validation_fingerprint(feed, rules, write_of(folder))
        for folder, partition in warehouse.partitions(bronze_table).items()
    }
    is_partitioned = warehouse.exists(silver_table) and warehouse.partition_columns(
        silver_table
    ) == list(_PARTITION_COLUMNS)
    silver_partitions = (
        warehouse.partitions(silver_table).values() if is_partitioned else ()
    )
    processed_loads = {
        partition["load_id"]: partition["screening"] for partition in silver_partitions
    }
    if (
        not processed_loads.items() <= expected_loads.items()
        or warehouse.last_batch(silver_table) == UNFINISHED
    ):
        mark_unfinished(warehouse, silver_table)
        processed_loads = {}

    pending_loads = {
        load_id: fingerprint
        for load_id, fingerprint in expected_loads.items()
        if load_id not in processed_loads
    }
    new_df = select_declared_columns(
        warehouse.read(
            bronze_table, lambda partition: partition["load_id"] in pending_loads
        ),
        feed,
    )
    valid_df, rejected_df = split_by_rules(conform(new_df, feed), rules)
    # Write silver last, because that write marks the loads as processed.
    if feed.name not in LOG_FEEDS:
        store_rejected(warehouse, rejected_df, feed, keep_loads=processed_loads)
    fingerprint_col = collection_literal(pending_loads, "map<string, string>")[
        F.col("load_id")
    ]
    silver_df = with_processed_timestamp(valid_df).withColumn(
        "screening", fingerprint_col
    )
    if not processed_loads:
        warehouse.overwrite(
            silver_table,
            silver_df,
            _PARTITION_COLUMNS,
            replace_schema=True,
            batch="finished",
        )
    elif pending_loads:
        warehouse.replace_partitions(silver_table, silver_df, _PARTITION_COLUMNS)


def _validation_fingerprint(feed: Feed, rules: Sequence[Rule], write_id: str) -> str:
    """Return a hash that changes when the feed's fields or rules change or the load is rewritten."""
    definition = repr((feed.fields, sorted(map(repr, rules)), write_id))
    return hashlib.sha256(definition.encode()).hexdigest()[:16]

"""Ingest configured topics and endpoints into the raw zone and report per-source counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.paths import top_folder
from sluicebox.operators.frames import create_small_df, union_all
from sluicebox.sources.endpoints import pull_responses
from sluicebox.sources.json_files import MALFORMED_TABLE
from sluicebox.sources.landing import list_files
from sluicebox.sources.settings import (
    CONFIGURATION_TABLE,
    API_SOURCE_TYPE,
    CDC_SOURCE_TYPE,
    get_configured_sources,
)
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.messages import LEDGER_TABLE

_COUNT_COLUMNS = ("received_count", "tombstone_count", "malformed_count", "row_count")


def get_topic_routes(warehouse: Warehouse) -> dict[str, str]:
    """Map each enabled topic to its raw folder."""
    enabled = (source for source in get_configured_sources(warehouse) if source.enabled)
    return {
        source.address: source.raw_folder
        for source in enabled
        if source.source_type == CDC_SOURCE_TYPE
    }


def pull_enabled_endpoints(
    warehouse: Warehouse, resources_df: DataFrame, raw_root: str
) -> int:
    """Fetch each resource once if its endpoint is enabled; return the number of new responses.

    Each row of `resources_df` has a `source_name`, a `resource` to append to that source's address,
    and the `file_name` under which to save the response in the source's raw folder.
    """
    endpoints = [
        (source.source_name, source.address, source.raw_folder)
        for source in get_configured_sources(warehouse)
        if source.enabled and source.source_type == API_SOURCE_TYPE
    ]
    schema = "source_name string, address string, raw_folder string"
    endpoints_df = F.broadcast(create_small_df(warehouse.spark, endpoints, schema))
    requests_df = resources_df.join(endpoints_df, "source_name").selectExpr(
        "address || resource AS url", "raw_folder || '/' || file_name AS file_path"
    )
    return pull_responses(requests_df, raw_root)


def build_ingestion_report(warehouse: Warehouse, raw_root: str) -> DataFrame:
    """Count received messages or files, tombstones, malformed inputs and bronze rows per source."""
    sources = get_configured_sources(warehouse)
    raw_folders = [
        s.raw_folder for s in sources if s.enabled and s.source_type != CDC_SOURCE_TYPE
    ]
    folder = top_folder(F.col("file_path"))
    files_df = list_files(warehouse.spark, raw_root).filter(folder.isin(raw_folders))
    zero_counts = (F.lit(0).alias(name) for name in _COUNT_COLUMNS[1:])
    count_dfs = [
        files_df.select(
            folder.alias("raw_folder"), F.lit(1).alias("received_count"), *zero_counts
        )
    ]

    if warehouse.exists(LEDGER_TABLE):
        count_dfs.append(
            warehouse.read(LEDGER_TABLE).selectExpr(
                "source_name AS raw_folder",
                "1 AS received_count",
                "int(outcome = 'tombstone') AS tombstone_count",
            )
        )
    if warehouse.exists(MALFORMED_TABLE):
        malformed_df = warehouse.read(MALFORMED_TABLE)
        count_dfs.append(
            malformed_df.selectExpr("source_name AS raw_folder", "1 AS malformed_count")
        )
    for source in sources:
        if warehouse.exists(table := f"bronze.{source.source_name}"):
            row_count_df = warehouse.read(table).agg(F.count("*").alias("row_count"))
            count_dfs.append(
                row_count_df.withColumn("raw_folder", F.lit(source.raw_folder))
            )

    totals_df = (
        union_all(count_dfs)
        .groupBy("raw_folder")
        .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
    )
    return (
        warehouse.read(CONFIGURATION_TABLE)
        .join(totals_df, "raw_folder", "left")
        .select("source_name", "source_type", "enabled", *_COUNT_COLUMNS)
        .fillna(0)
    )

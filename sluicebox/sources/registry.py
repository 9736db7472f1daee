"""The source registry: one row per raw folder, telling the bronze loader how to read it."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_FEEDS
from sluicebox.functions.paths import has_extension, top_folder
from sluicebox.operators.frames import collect_control_rows, create_small_df
from sluicebox.sources.landing import RAW_PREFIX
from sluicebox.sources.settings import (
    API_SOURCE_TYPE,
    FORMAT_BY_SOURCE_TYPE,
    CDC_SOURCE_TYPE,
    get_configured_sources,
    get_disabled_source_names,
)
from sluicebox.sources.warehouse import Warehouse
from sluicebox.timing import utc_now

log = logging.getLogger(__name__)

REGISTRY_TABLE = "governance.source_metadata"
REGISTRY_SCHEMA = """
    source_name string, source_type string, file_format string, raw_path string,
    bronze_table string, schema_path string, checkpoint_path string, source_system string,
    load_type string, enabled boolean, created_at timestamp
"""

FORMAT_BY_EXTENSION = {"csv": "csv", "json": "json", "log": "text"}
EXCLUDED_FOLDERS = ("config",)


def discover_formats(files: DataFrame) -> dict[str, str | None]:
    """Map each top-level folder in a file listing to its file format, or None if unknown.

    The format comes from the folder's lexicographically first path, so listing order has no effect.
    """
    folder = top_folder(F.col("file_path"))
    format_exprs = (
        F.when(has_extension(F.min("file_path"), extension), file_format)
        for extension, file_format in FORMAT_BY_EXTENSION.items()
    )
    folder_formats = (
        files.filter(~folder.isin(*EXCLUDED_FOLDERS))
        .groupBy(folder)
        .agg(F.coalesce(*format_exprs))
    )
    return dict(collect_control_rows(folder_formats, "sources"))


def refresh_registry(
    warehouse: Warehouse, files: DataFrame, disabled: Collection[str] = ()
) -> DataFrame:
    """Rebuild the registry table from a raw zone file listing and return it.

    Configured sources use their stored settings. Other sources are inferred from their folder name
    and files, or skipped with a warning. Sources already disabled or in `disabled` stay disabled.
    """
    sources_by_folder = {
        source.raw_folder: source for source in get_configured_sources(warehouse)
    }
    disabled_names = get_disabled_source_names(warehouse).union(disabled)
    now = utc_now()
    entries = []
    for folder, file_format in discover_formats(files).items():
        if source := sources_by_folder.get(folder):
            name = source.source_name
            file_format = FORMAT_BY_SOURCE_TYPE[source.source_type]
            source_type = {CDC_SOURCE_TYPE: "cdc", API_SOURCE_TYPE: "api"}.get(
                source.source_type, "file"
            )
        elif file_format:
            name = folder
            source_type = (
                "cdc"
                if name in CDC_FEEDS
                else "api" if name.endswith("_api") else "file"
            )
        else:
            log.warning(
                "Not loading %s: its first file has no known format; configure it",
                folder,
            )
            continue
        enabled = name not in disabled_names and (
            source is None or bool(source.enabled)
        )
        entries.append(
            (*_build_registry_row(name, source_type, file_format, folder), enabled, now)
        )
    warehouse.overwrite(
        REGISTRY_TABLE, create_small_df(warehouse.spark, entries, REGISTRY_SCHEMA)
    )
    return warehouse.read(REGISTRY_TABLE)


def _build_registry_row(
    name: str, source_type: str, file_format: str, folder: str
) -> tuple[str, ...]:
    state_path = f"{RAW_PREFIX}_checkpoints/bronze/{name}"
    paths = (
        f"{RAW_PREFIX}{folder}/",
        f"bronze.{name}",
        f"{state_path}/schema/",
        f"{state_path}/checkpoint/",
    )
    return (
        name,
        source_type,
        file_format,
        *paths,
        name,
        "cdc" if source_type == "cdc" else "full_load",
    )


def get_enabled_sources(
    registry: DataFrame, source_type: str | None = None
) -> DataFrame:
    """Return enabled sources sorted by name, optionally filtered by `source_type`."""
    if source_type is not None:
        registry = registry.filter(F.col("source_type") == source_type)
    return registry.filter("enabled").orderBy("source_name")

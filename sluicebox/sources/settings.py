"""Operator-managed control tables for source connection settings and enabled flags."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from sluicebox.feeds import Feed, FeedKind
from sluicebox.operators.frames import collect_control_rows, create_small_df
from sluicebox.sources.warehouse import Warehouse

CONFIGURATION_TABLE = "governance.source_configuration"
SWITCH_TABLE = "governance.source_switches"

CDC_SOURCE_TYPE = "postgres_cdc"
API_SOURCE_TYPE = "api"
FORMAT_BY_SOURCE_TYPE = {
    CDC_SOURCE_TYPE: "json",
    API_SOURCE_TYPE: "json",
    "csv": "csv",
    "json": "json",
    "log": "text",
}

_CONFIGURATION_SCHEMA = """
    source_name string, source_type string, address string, raw_folder string, enabled boolean
"""
_SOURCE_TYPE_BY_KIND = {
    FeedKind.CHANGES: CDC_SOURCE_TYPE,
    FeedKind.SNAPSHOT: "csv",
    FeedKind.LOG: "log",
    FeedKind.RECORDS: "json",
}


class Source(NamedTuple):
    """A configured source. `address` is a topic or URL; file sources do not need one."""

    source_name: str
    source_type: str
    address: str | None
    raw_folder: str
    enabled: bool | None = True

    @classmethod
    def of_feed(cls, feed: Feed) -> Source:
        return cls(feed.name, _SOURCE_TYPE_BY_KIND[feed.kind], feed.topic, feed.name)


def upsert_sources(warehouse: Warehouse, sources: Iterable[Source]) -> None:
    """Upsert sources into the configuration table, keyed by source name."""
    merged = {
        source.source_name: source
        for source in (*_read_stored_sources(warehouse), *sources)
    }
    for source in merged.values():
        if source.source_type not in FORMAT_BY_SOURCE_TYPE or "/" in source.raw_folder:
            raise ValueError(
                f"{source} needs a top-level folder and a type in {[*FORMAT_BY_SOURCE_TYPE]}"
            )
    df = create_small_df(warehouse.spark, merged.values(), _CONFIGURATION_SCHEMA)
    warehouse.overwrite(CONFIGURATION_TABLE, df)


def get_configured_sources(warehouse: Warehouse) -> list[Source]:
    """Return the configured sources. Disabling one in `SWITCH_TABLE` overrides its own flag."""
    disabled_names = get_disabled_source_names(warehouse)
    sources = _read_stored_sources(warehouse)
    return [
        s._replace(enabled=False) if s.source_name in disabled_names else s
        for s in sources
    ]


def set_sources_enabled(warehouse: Warehouse, enabled: Mapping[str, bool]) -> None:
    """Enable or disable sources by name, including ones that are not yet registered."""
    merged = _read_enabled_flags(warehouse) | dict(enabled)
    df = create_small_df(
        warehouse.spark, merged.items(), "source_name string, enabled boolean"
    )
    warehouse.overwrite(SWITCH_TABLE, df)


def get_disabled_source_names(warehouse: Warehouse) -> set[str]:
    return {
        name for name, enabled in _read_enabled_flags(warehouse).items() if not enabled
    }


def _read_stored_sources(warehouse: Warehouse) -> list[Source]:
    return [Source(*row) for row in _read_control_table(warehouse, CONFIGURATION_TABLE)]


def _read_enabled_flags(warehouse: Warehouse) -> dict[str, bool]:
    return dict(_read_control_table(warehouse, SWITCH_TABLE))


def _read_control_table(warehouse: Warehouse, table: str) -> list:
    return (
        collect_control_rows(warehouse.read(table), "sources")
        if warehouse.exists(table)
        else []
    )

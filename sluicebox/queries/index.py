"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sluicebox.queries import (
    analytics,
    gold,
    governance,
    ingestion,
    learning,
    maintenance,
    quality,
    silver,
    streams,
)

_QUERY_MODULES = (
    ingestion,
    silver,
    quality,
    gold,
    governance,
    maintenance,
    streams,
    analytics,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

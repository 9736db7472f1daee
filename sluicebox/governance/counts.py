"""Row counts for warehouse tables, with read failures isolated per table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sluicebox.operators.frames import collect_control_rows
from sluicebox.quality.quarantine import (
    QUARANTINE_TABLE,
    SILVER_STAGE,
    count_quarantined,
)
from sluicebox.session import map_concurrently
from sluicebox.sources.warehouse import MissingTableError, Warehouse


def describe_error(error: Exception) -> str:
    """Return the error message without any trailing JVM stack trace."""
    return str(error).partition("\n\tat ")[0]


@dataclass(frozen=True)
class TableCounts:
    """Row counts and read errors by table, plus rejected row counts by silver table."""

    rows: dict[str, int]
    errors: dict[str, str]
    rejected: dict[str, int]

    @classmethod
    def take(cls, warehouse: Warehouse, tables: Iterable[str]) -> TableCounts:
        """Count the rows of each distinct table concurrently. Counts come from Parquet footers."""
        table_counts = cls({}, {}, {})

        def count_rows(table: str) -> None:
            try:
                table_counts.rows[table] = warehouse.read(table).count()
            except (MissingTableError, PySparkException, Py4JJavaError) as error:
                table_counts.errors[table] = describe_error(error)

        map_concurrently(warehouse.spark, count_rows, set(tables))
        if warehouse.exists(QUARANTINE_TABLE):
            quarantine_counts_df = count_quarantined(
                warehouse.read(QUARANTINE_TABLE), SILVER_STAGE
            )
            for name, rejected_count in collect_control_rows(
                quarantine_counts_df, "tables"
            ):
                table_counts.rejected[f"silver.{name}"] = rejected_count
        return table_counts

    def error(self, *tables: str) -> str | None:
        """Return the combined error messages for `tables`, or None if there are none."""
        return (
            "; ".join(self.errors[table] for table in tables if table in self.errors)
            or None
        )

"""Expose the warehouse in Spark's catalog, so that people can query `silver.orders` in SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from sluicebox.governance.audit import AUDIT_SCHEMA, AUDIT_TABLE
from sluicebox.governance.sla import SLA_SCHEMA, SLA_TABLE
from sluicebox.governance.validation import VALIDATION_SCHEMA, VALIDATION_TABLE
from sluicebox.operators.frames import create_small_df, quoted, count_table_rows
from sluicebox.quality.quarantine import (
    QUARANTINE_PARTITIONS,
    QUARANTINE_SCHEMA,
    QUARANTINE_TABLE,
)
from sluicebox.quality.rules import RULE_SCHEMA, RULE_TABLE
from sluicebox.session import map_concurrently
from sluicebox.sources.registry import REGISTRY_SCHEMA, REGISTRY_TABLE
from sluicebox.sources.warehouse import LAYERS, Warehouse

# Schema and partition columns of each governance table.
GOVERNANCE_TABLES = {
    REGISTRY_TABLE: (REGISTRY_SCHEMA, ()),
    RULE_TABLE: (f"{RULE_SCHEMA}, created_at timestamp", ()),
    QUARANTINE_TABLE: (QUARANTINE_SCHEMA, QUARANTINE_PARTITIONS),
    AUDIT_TABLE: (AUDIT_SCHEMA, ()),
    VALIDATION_TABLE: (VALIDATION_SCHEMA, ()),
    SLA_TABLE: (SLA_SCHEMA, ()),
}


def _to_sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


@dataclass(frozen=True)
class Catalog:
    """External tables over the warehouse, with one database per layer named `prefix + layer`."""

    warehouse: Warehouse
    prefix: str = ""

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified SQL name of a warehouse table."""
        layer, _, name = table.partition(".")
        return f"{quoted(self.prefix + layer)}.{quoted(name)}"

    def set_up(self, *, reset: bool = False) -> None:
        """Create any missing databases and governance tables, then publish every table.

        Existing governance tables keep their rows unless `reset` is set.
        """
        warehouse = self.warehouse
        for layer in LAYERS:
            database = quoted(self.prefix + layer)
            location = _to_sql_literal(f"{warehouse.root}/{layer}")
            warehouse.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"
            )

        def create_table(table: str) -> None:
            warehouse.create(table, *GOVERNANCE_TABLES[table], reset=reset)

        map_concurrently(warehouse.spark, create_table, GOVERNANCE_TABLES)
        map_concurrently(warehouse.spark, self.publish, warehouse.tables())

    def register(self, table: str, location: str) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        self._define(table, f"USING parquet LOCATION {_to_sql_literal(location)}")

    def publish(self, table: str) -> None:
        """Point the catalog at a table's current data folders. Call again after each rewrite."""
        warehouse = self.warehouse
        table_ddl = f"({warehouse.read(table).schema.toDDL()}) USING parquet"
        if partition_by := warehouse.partition_columns(table):
            table_ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
        location = (
            warehouse.folder(table)
            if partition_by
            else warehouse.live_folders(table)[0]
        )
        self._define(table, f"{table_ddl} LOCATION {_to_sql_literal(location)}")

        partition_clauses = []
        for folder, values in warehouse.partitions(table).items():
            spec = ", ".join(
                f"{column} = {_to_sql_literal(value)}"
                for column, value in values.items()
            )
            partition_clauses.append(
                f"PARTITION ({spec}) LOCATION {_to_sql_literal(folder)}"
            )
        if partition_clauses:
            warehouse.spark.sql(
                f"ALTER TABLE {self.qualified(table)} ADD {' '.join(partition_clauses)}"
            )

    def _define(self, table: str, definition: str) -> None:
        spark = self.warehouse.spark
        name = self.qualified(table)
        if spark.catalog.tableExists(name):
            # DROP only removes metadata for an external table, but deletes a managed table's files.
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is taken by a table that is not external")
            spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} {definition}")

    def describe(self, layer: str) -> DataFrame:
        """Return each top-level column in a layer with its position, type and table row count."""
        spark = self.warehouse.spark
        listing_df = spark.sql(f"SHOW TABLES IN {quoted(self.prefix + layer)}").filter(
            "NOT isTemporary"
        )
        tables = {
            row.tableName: spark.table(self.qualified(f"{layer}.{row.tableName}"))
            for row in listing_df.collect()
        }
        schema = "table_name string, column_name string, position int, data_type string"
        if not tables:
            return create_small_df(spark, [], f"{schema}, row_count bigint")
        column_metadata = [
            (table, column, position, data_type.partition("<")[0])
            for table, df in tables.items()
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return create_small_df(spark, column_metadata, schema).join(
            count_table_rows(tables), "table_name"
        )

"""Parquet tables named `layer.table`, under one root folder.

Spark's overwrite mode clears a Parquet folder before writing, so a failed job would lose the table
and a job could not overwrite its own input. Each write is therefore staged in a new folder,
optionally verified, and then published through a manifest listing the table's current partitions:

    <root>/silver/orders/write_id=<id>/[<partition folders>/]part-*.parquet
    <root>/silver/orders/_published/00000007.json

Only the latest manifest is read. Superseded data remains until it is listed for retention cleanup.
Each table is assumed to have a single writer process at a time.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from posixpath import basename
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.functions.schemas import contains, merge_schemas
from sluicebox.operators.frames import create_small_df, quoted
from sluicebox.session import default_settings
from sluicebox.sources.filesystem import FileSystem, escape_glob, small_file_settings

LAYERS = ("bronze", "silver", "gold", "governance")

# Maps partition column names to their string values.
Partition = Mapping[str, str | None]

_PUBLISHED = "_published"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

_publish_lock = threading.Lock()


class MissingTableError(LookupError):
    """Raised when a table does not exist in the warehouse."""


class SchemaMismatchError(ValueError):
    """Raised when a write's columns, types or partitioning do not match the target table."""


class _TableState(NamedTuple):
    """Metadata for a published table version. `folders` are relative to the table folder."""

    fields: dict
    partition_by: list[str]
    folders: list[str]
    last_batch: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.fields)


class Warehouse:
    """Reads and writes the tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.root
        self._own_folders: dict[str, set[str]] = {}

    def folder(self, table: str) -> str:
        """Return the folder containing a table's current and superseded files."""
        layer, _, name = table.partition(".")
        if layer not in LAYERS or not re.fullmatch(r"[^/.][^/]*", name):
            raise MissingTableError(
                f"{table!r} is not layer.table with a layer in {LAYERS}"
            )
        return f"{self.root}/{layer}/{name}"

    def tables(self, *layers: str) -> list[str]:
        """List qualified table names in the given layers, or in all layers by default."""
        paths = self.files.find(
            self.root, f"{{{','.join(layers or LAYERS)}}}/*/{_PUBLISHED}"
        )
        return sorted(
            filter(self._state, (".".join(path.split("/")[-3:-1]) for path in paths))
        )

    def exists(self, table: str) -> bool:
        return self._newest(table) is not None

    def schema(self, table: str) -> StructType:
        return self._require(table).schema

    def last_batch(self, table: str) -> str | None:
        """Return the last `batch` committed to the table, so that a retry can skip it."""
        return state.last_batch if (state := self._state(table)) else None

    def partition_columns(self, table: str) -> list[str]:
        return self._require(table).partition_by

    def live_folders(self, table: str) -> list[str]:
        """Return the table's current data folders: one per partition, or one if unpartitioned."""
        return [
            f"{self.folder(table)}/{folder}" for folder in self._require(table).folders
        ]

    def partitions(self, table: str) -> dict[str, Partition]:
        """Return the current partitions keyed by folder, or an empty dict if the table is missing."""
        state = self._state(table)
        folders = state.folders if state and state.partition_by else []
        return {
            f"{self.folder(table)}/{folder}": _parse_partition_path(folder)
            for folder in folders
        }

    def read(
        self, table: str, partition_filter: Callable[[Partition], bool] | None = None
    ) -> DataFrame:
        """Read a table snapshot, optionally pruning partitions. Later writes do not affect it."""
        state = self._require(table)
        table_path = self.folder(table)
        folders = [
            folder
            for folder in state.folders
            if not partition_filter or partition_filter(_parse_partition_path(folder))
        ]
        return self._scan(table_path, folders, state.schema)

    def create(
        self,
        table: str,
        schema: str,
        partition_by: Sequence[str] = (),
        *,
        reset: bool = False,
    ) -> None:
        """Create an empty table if it does not exist, or recreate it if `reset` is set."""
        if reset or not self.exists(table):
            empty_df = create_small_df(self.spark, [], schema)
            self.overwrite(table, empty_df, partition_by, replace_schema=True)

    def overwrite(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        replace_schema: bool = False,
        verify: Callable[[DataFrame], None] | None = None,
        batch: str | None = None,
    ) -> None:
        """Overwrite the table. `verify` receives the staged data and can raise to abort the commit."""
        if not replace_schema:
            rows = self._conformed(table, rows, partition_by)
        staged_folders = self._write(table, rows, partition_by)
        if verify:
            verify(self._scan(self.folder(table), staged_folders, rows.schema))
        self._publish(
            table, rows.schema, partition_by, staged_folders, lambda _: True, batch
        )

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if needed.

        Not idempotent: a retry appends duplicates. Use `replace_slice` for exactly-once writes.
        """
        if not self.exists(table):
            return self.overwrite(table, rows)
        with default_settings(rows.sparkSession, _WRITE_SETTINGS):
            self._conformed(table, rows, ()).write.mode("append").parquet(
                *self.live_folders(table)
            )

    def replace_slice(self, table: str, rows: DataFrame, **partition_spec: str) -> None:
        """Overwrite a single partition with `rows`, clearing it if `rows` is empty."""
        partition_rows = rows.withColumns(
            {column: F.lit(value) for column, value in partition_spec.items()}
        )
        self.replace_partitions(
            table,
            partition_rows,
            list(partition_spec),
            clear=lambda partition: partition == partition_spec,
        )

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        *,
        clear: Callable[[Partition], bool] = lambda _: False,
        batch: str | None = None,
    ) -> None:
        """Atomically overwrite the partitions in `rows` and drop any others that match `clear`."""
        rows = self._conformed(table, rows, partition_by)
        staged_folders = self._write(table, rows, partition_by)
        self._publish(table, rows.schema, partition_by, staged_folders, clear, batch)

    def add_columns(self, table: str, schema: StructType) -> None:
        """Add missing fields from `schema`, including nested ones. They are null in existing rows."""
        state = self._require(table)
        merged_schema = merge_schemas(state.schema, schema)
        if not contains(merged_schema, schema):
            raise SchemaMismatchError(f"The new schema retypes a field of {table}")
        if merged_schema != state.schema:
            self._publish(table, merged_schema, state.partition_by, [], lambda _: False)

    def discard_own_superseded(self, table: str) -> None:
        """Delete superseded folders, but only those written by this `Warehouse` instance."""
        with _publish_lock:
            superseded = self._own_folders.get(table, set()) - set(
                self._require(table).folders
            )
            self._own_folders.get(table, set()).difference_update(superseded)
        for folder in superseded:
            self.files.remove_own_folder(f"{self.folder(table)}/{folder}")

    def _write(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        """Stage rows in a new folder and return its relative path, or those of its partitions."""
        table_path = self.folder(table)
        folder = f"write_id={uuid.uuid4()}"
        with default_settings(rows.sparkSession, _WRITE_SETTINGS):
            rows.write.partitionBy(*partition_by).parquet(f"{table_path}/{folder}")
        paths = self.files.find(
            table_path, "/".join([folder, *["*=*"] * len(partition_by)])
        )
        return [path.removeprefix(f"{table_path}/") for path in paths]

    def _publish(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str],
        staged_folders: list[str],
        clear: Callable[[Partition], bool],
        batch: str | None = None,
    ) -> None:
        replaced_partitions = {folder.partition("/")[2] for folder in staged_folders}
        with _publish_lock:
            old_state = self._state(table) or _TableState({}, [], [])
            retained_folders = [
                folder
                for folder in old_state.folders
                if folder.partition("/")[2] not in replaced_partitions
                and not clear(_parse_partition_path(folder))
            ]
            new_state = _TableState(
                schema.jsonValue(),
                [*partition_by],
                retained_folders + staged_folders,
                batch or old_state.last_batch,
            )
            version = (
                int(basename(self._newest(table) or "0").removesuffix(".json")) + 1
            )
            path = f"{self.folder(table)}/{_PUBLISHED}/{version:08d}.json"
            self.files.write_text(path, json.dumps(new_state._asdict()))
            self._own_folders.setdefault(table, set()).update(staged_folders)

    def _newest(self, table: str) -> str | None:
        return self.files.find_last(self.folder(table), f"{_PUBLISHED}/[0-9]*.json")

    def _state(self, table: str) -> _TableState | None:
        path = self._newest(table)
        return _TableState(**json.loads(self.files.read_text(path))) if path else None

    def _require(self, table: str) -> _TableState:
        if state := self._state(table):
            return state
        raise MissingTableError(f"Table {table} does not exist")

    def _scan(
        self, table_path: str, folders: list[str], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        with small_file_settings(self.spark):
            df = reader.parquet(
                *(escape_glob(f"{table_path}/{folder}") for folder in folders)
            )
        return df.selectExpr(*map(quoted, schema.names))

    def _conformed(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """Validate the schema and partitioning, then return `rows` in the table's column order."""
        if not (state := self._state(table)):
            return rows
        table_dtypes = {
            field.name: field.dataType.simpleString() for field in state.schema
        }
        if differences := sorted(set(table_dtypes.items()) ^ set(rows.dtypes)):
            raise SchemaMismatchError(
                f"{table} and the new rows differ in {differences}"
            )
        if state.partition_by != list(partition_by):
            raise SchemaMismatchError(f"{table} is partitioned by {state.partition_by}")
        return (
            rows
            if rows.columns == list(table_dtypes)
            else rows.select(*map(quoted, table_dtypes))
        )


def write_of(folder: str) -> str:
    """Return the folder's write ID, which distinguishes versions of the same partition."""
    return folder.rpartition("write_id=")[2].partition("/")[0]


def _parse_partition_path(folder: str) -> Partition:
    pairs = (segment.split("=") for segment in folder.split("/")[1:])
    return {
        column: None if value == _NULL_PARTITION else unquote(value)
        for column, value in pairs
    }

"""Append each source's new raw files to its bronze table, exactly once.

Each source is a file stream with its own checkpoint. Each batch is written to one `load_id`
partition, so reprocessing a batch overwrites its rows instead of duplicating them.

No source data is dropped. JSON table schemas evolve to include any new column or nested field that
has a value, and `raw_record` keeps the original record to preserve values that do not match their
field's type. CSV tables keep unexpected fields in `rescued_data`.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluicebox.feeds import FEEDS, Feed
from sluicebox.functions.json_text import is_valid_json_records
from sluicebox.functions.schemas import merge_schemas
from sluicebox.functions.times import utc_date
from sluicebox.operators.frames import (
    broadcast_if_small,
    collect_control_rows,
    create_small_df,
    skew_safe_join,
    count_table_rows,
)
from sluicebox.session import persisted, map_concurrently, run_concurrently
from sluicebox.sources.csv_files import (
    parse_by_header,
    parse_headers,
    with_line_position,
)
from sluicebox.sources.filesystem import small_file_settings
from sluicebox.sources.json_files import (
    RAW_RECORD,
    explode_feed_records,
    explode_records,
    infer_fields,
    quarantine_unreadable_inputs,
)
from sluicebox.sources.landing import RAW_PREFIX, list_files
from sluicebox.sources.raw_streams import batch_listing_settings, read_text_stream
from sluicebox.sources.registry import (
    FORMAT_BY_EXTENSION,
    REGISTRY_TABLE,
    get_enabled_sources,
    refresh_registry,
)
from sluicebox.sources.warehouse import Partition, Warehouse
from sluicebox.streaming.runner import drain, get_load_id_prefix
from sluicebox.timing import Span, time_job

log = logging.getLogger(__name__)

HISTORY_LOAD = "history"
ADOPTED_FILES = "governance.adopted_files"

_LINEAGE_COLUMNS = {
    "source_file_name": "string",
    "ingestion_timestamp": "timestamp",
    "source_system": "string",
    "load_date": "date",
}
_FORMAT_COLUMNS = {
    "csv": {"rescued_data": "string"},
    "json": {"record_position": "int"},
}

# Column names reserved by the loader. Undeclared source fields must not use them.
_RESERVED_COLUMNS = {
    *_LINEAGE_COLUMNS,
    "rescued_data",
    "record_position",
    RAW_RECORD,
    "load_id",
    "write_id",
}


def load_bronze(
    warehouse: Warehouse,
    raw_root: str,
    source_type: str | None = None,
    *,
    use_file_times: bool = False,
) -> dict[str, Span]:
    """Load new files for the registry's enabled sources and return per-table timings.

    The ingestion timestamp defaults to the load time. Set `use_file_times` for backfills to
    preserve the order of historical snapshots. Sources in an unknown format are skipped.
    """
    enabled_df = get_enabled_sources(warehouse.read(REGISTRY_TABLE), source_type)
    sources = {}
    for source in collect_control_rows(enabled_df, "sources"):
        if source.file_format in FORMAT_BY_EXTENSION.values():
            sources[source.bronze_table] = source
        else:
            log.warning(
                "Skipping %s: unknown format %r", source.source_name, source.file_format
            )

    def load_table(table: str) -> Span:
        return time_job(
            _SourceLoader(warehouse, raw_root, sources[table], use_file_times).run
        )

    with small_file_settings(warehouse.spark), batch_listing_settings(
        warehouse.spark, raw_root
    ):
        return map_concurrently(warehouse.spark, load_table, sources)


def discover_and_load(warehouse: Warehouse, raw_root: str) -> dict[str, Span]:
    """Register the sources currently in the raw zone and load their new files."""
    refresh_registry(warehouse, list_files(warehouse.spark, raw_root))
    return load_bronze(warehouse, raw_root)


def count_source_rows(warehouse: Warehouse) -> DataFrame:
    """Return `source_name`, `enabled` and the current `row_count` for each registered source."""
    registry_df = warehouse.read(REGISTRY_TABLE)
    if not (tables := warehouse.tables("bronze")):
        return registry_df.selectExpr("source_name", "enabled", "0L AS row_count")
    counts_df = count_table_rows({table: warehouse.read(table) for table in tables})
    joined_df = registry_df.join(counts_df, F.expr("bronze_table = table_name"), "left")
    return joined_df.select("source_name", "enabled", "row_count").fillna(0)


def bronze_schema(feed: Feed) -> str:
    """Return a feed's bronze schema as DDL: raw fields, format-specific columns and lineage."""
    metadata_columns = _FORMAT_COLUMNS.get(feed.file_format, {}) | _LINEAGE_COLUMNS
    return ", ".join([feed.raw_schema, *map(" ".join, metadata_columns.items())])


def prepare_bronze(warehouse: Warehouse, name: str) -> None:
    """Create a feed's bronze table, or add newly declared fields if it already exists."""
    table = f"bronze.{name}"
    schema = f"{bronze_schema(FEEDS[name])}, load_id string"
    if warehouse.exists(table):
        warehouse.add_columns(table, StructType.fromDDL(schema))
    else:
        warehouse.create(table, schema, ["load_id"])


def read_bronze(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a feed's declared bronze columns, or return an empty DataFrame if it has no table yet."""
    schema = bronze_schema(FEEDS[name])
    if not warehouse.exists(f"bronze.{name}"):
        return create_small_df(warehouse.spark, [], schema)
    return select_declared_columns(warehouse.read(f"bronze.{name}"), FEEDS[name])


def select_declared_columns(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Drop bronze columns added by schema evolution to keep the silver schema stable."""
    declared_columns = {*StructType.fromDDL(bronze_schema(feed)).names, "load_id"}
    return bronze.select(*(name for name in bronze.columns if name in declared_columns))


def import_history(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Import bronze rows that were loaded elsewhere. Later loads skip their source files."""
    prepare_bronze(warehouse, name)
    aligned_df = rows.to(warehouse.schema(f"bronze.{name}").toNullable())
    warehouse.replace_slice(f"bronze.{name}", aligned_df, load_id=HISTORY_LOAD)


def with_lineage(rows: DataFrame, source_system: str) -> DataFrame:
    """Add the source system and load date to rows that have a file name and an ingestion time."""
    return rows.withColumns(
        {
            "source_system": F.lit(source_system),
            "load_date": utc_date("ingestion_timestamp"),
        }
    )


def stream_feed(spark: SparkSession, raw_root: str, feed: Feed) -> DataFrame:
    """Read a log or JSON feed's raw folder as a stream of bronze rows for streaming jobs.

    Malformed files are skipped here; the bronze load quarantines them.
    """
    if feed.file_format == "csv":
        raise ValueError(f"{feed.name} is read by header, which needs whole batches")
    raw_df = read_text_stream(spark, raw_root, feed.name, feed.file_format)
    if feed.file_format == "text":
        return with_lineage(raw_df.withColumnRenamed("text", "raw_line"), feed.name)
    return with_lineage(
        explode_feed_records(raw_df.filter(is_valid_json_records(F.col("text"))), feed),
        feed.name,
    )


class _SourceLoader:
    """Loads one registered source. Its checkpoint path is relative to the warehouse root."""

    def __init__(
        self, warehouse: Warehouse, raw_root: str, source: Row, use_file_times: bool
    ):
        self.warehouse = warehouse
        self.raw_root = raw_root
        self.source = source
        self.use_file_times = use_file_times
        self.folder = source.raw_path.removeprefix(RAW_PREFIX).rstrip("/")
        feed = FEEDS.get(source.source_name)
        self.feed = feed if feed and feed.file_format == source.file_format else None

    def run(self) -> None:
        spark = self.warehouse.spark
        file_format = self.source.file_format
        if self.feed and self.warehouse.exists(self.source.bronze_table):
            prepare_bronze(self.warehouse, self.feed.name)
        raw_df = read_text_stream(
            spark, self.raw_root, self.folder, file_format, self.use_file_times
        )
        handlers = {
            "text": self._load_lines,
            "csv": self._load_csv,
            "json": self._load_json,
        }
        drain(
            raw_df,
            f"{self.warehouse.root}/{self.source.checkpoint_path}",
            handlers[file_format],
        )

    def _load_lines(self, batch: DataFrame, load_id: str) -> None:
        self._append(
            self._unloaded(batch, load_id).withColumnRenamed("text", "raw_line"),
            load_id,
        )

    def _load_csv(self, batch: DataFrame, load_id: str) -> None:
        lines_df = with_line_position(batch)
        columns = (
            self._known_fields()
            or _filter_source_fields(_infer_header_schema(lines_df))
        ).names or ["value"]
        self._append(
            self._unloaded(parse_by_header(lines_df, columns), load_id), load_id
        )

    def _load_json(self, batch: DataFrame, load_id: str) -> None:
        with persisted(
            batch.withColumn("is_sound", is_valid_json_records(F.col("text")))
        ) as flagged_df:
            documents_df = self._unloaded(flagged_df, load_id)
            malformed_df = documents_df.filter("NOT is_sound").select(
                F.lit(self.folder).alias("source_name"),
                "source_file_name",
                F.col("text").alias("content"),
            )
            valid_df = documents_df.filter("is_sound").drop("is_sound")
            inferred_schema, malformed_count = run_concurrently(
                batch.sparkSession, lambda: infer_fields(valid_df), malformed_df.count
            )
            if malformed_count:
                quarantine_unreadable_inputs(self.warehouse, malformed_df, load_id)
            schema = merge_schemas(
                self._known_fields(), _filter_source_fields(inferred_schema)
            ).toDDL()
            if self.feed:
                records_df = explode_feed_records(
                    valid_df, self.feed, schema, keep_text=True
                )
            else:
                records_df = explode_records(valid_df, schema, keep_text=True)
            self._append(records_df.hint("rebalance"), load_id)

    def _known_fields(self) -> StructType:
        """Return the existing table's source fields, falling back to the declared schema."""
        if self.warehouse.exists(self.source.bronze_table):
            return _filter_source_fields(
                self.warehouse.schema(self.source.bronze_table)
            ).toNullable()
        return StructType.fromDDL(self.feed.raw_schema) if self.feed else StructType()

    def _append(self, rows: DataFrame, load_id: str) -> None:
        table = self.source.bronze_table
        bronze_df = with_lineage(rows, self.source.source_system)
        if self.warehouse.exists(table):
            self.warehouse.add_columns(table, bronze_df.schema)
        self.warehouse.replace_slice(table, bronze_df, load_id=load_id)

    def _unloaded(self, rows: DataFrame, load_id: str) -> DataFrame:
        """Drop rows from files already loaded by an import or under a lost checkpoint.

        Files are matched by name only. Matches are rare, so the rows themselves are not shuffled.
        """
        if (
            loaded_files_df := self._adopted_files(get_load_id_prefix(load_id))
        ) is None:
            return rows
        join_keys = ["source_file_name"]
        duplicate_files_df = (
            rows.select(join_keys)
            .distinct()
            .join(loaded_files_df, join_keys, "left_semi")
        )
        return skew_safe_join(
            rows, broadcast_if_small(duplicate_files_df), join_keys, "left_anti"
        )

    def _adopted_files(self, load_id_prefix: str) -> DataFrame | None:
        """Return the names of files loaded outside this stream. The list is stored for reuse."""
        warehouse = self.warehouse
        table = self.source.bronze_table

        def is_external_load(partition: Partition) -> bool:
            return not partition["load_id"].startswith(load_id_prefix)

        folders = [
            folder
            for folder, partition in warehouse.partitions(table).items()
            if is_external_load(partition)
        ]
        if not folders:
            return None
        loads_hash = hashlib.sha256(repr(sorted(folders)).encode()).hexdigest()
        partition_spec = {"bronze_table": table, "loads": loads_hash}
        if partition_spec not in warehouse.partitions(ADOPTED_FILES).values():
            file_names_df = (
                warehouse.read(table, is_external_load)
                .select("source_file_name")
                .distinct()
            )
            warehouse.replace_slice(ADOPTED_FILES, file_names_df, **partition_spec)
        return warehouse.read(
            ADOPTED_FILES, lambda partition: partition == partition_spec
        )


def _filter_source_fields(fields: StructType) -> StructType:
    source_fields = [
        field
        for field in fields
        if field.name and field.name.lower() not in _RESERVED_COLUMNS
    ]
    return merge_schemas(StructType(), StructType(source_fields))


def _infer_header_schema(lines_df: DataFrame) -> StructType:
    names = (
        parse_headers(lines_df).agg(F.min_by("names", "source_file_name")).first()[0]
    )
    return StructType([StructField(name, StringType()) for name in names or []])

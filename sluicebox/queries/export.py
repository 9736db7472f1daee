"""Read an export of the shop's data: a folder with one `<name>.parquet` per table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.feeds import CDC_FEEDS, FEEDS, SILVER_FEEDS, SNAPSHOT_FEEDS, FeedKind
from sluicebox.functions.json_text import is_valid_json_records
from sluicebox.functions.paths import is_data_file, top_folder
from sluicebox.governance.audit import AUDIT_SCHEMA
from sluicebox.operators.frames import union_all
from sluicebox.plans.bronze import HISTORY_LOAD, bronze_schema, with_lineage
from sluicebox.plans.conform import conform
from sluicebox.plans.gold import FACT_PREFIX, GOLD_TABLES
from sluicebox.plans.star import FACTS
from sluicebox.quality.rules import RULE_FILE, RULE_SCHEMA, RuleBook, read_rule_file
from sluicebox.quality.screening import filter_valid_rows
from sluicebox.session import scratch_folder
from sluicebox.sources.file_sink import write_files
from sluicebox.sources.filesystem import escape_glob
from sluicebox.sources.json_files import explode_feed_records
from sluicebox.sources.topics import MESSAGE_SCHEMA
from sluicebox.sources.warehouse import Partition, Warehouse

_LINEAGE_SCHEMA = "source_file_name string, ingestion_timestamp timestamp"
_HISTORY_PARTITION = {"load_id": HISTORY_LOAD}

BRONZE_EXPORTS = {
    **{
        f"cdc_{name}": f"""{_LINEAGE_SCHEMA}, lsn bigint, op string, ts_ms bigint,
            before {FEEDS[name].image_type}, after {FEEDS[name].image_type}"""
        for name in CDC_FEEDS
    },
    **{name: f"{FEEDS[name].raw_schema}, {_LINEAGE_SCHEMA}" for name in SNAPSHOT_FEEDS},
    "log_lines": f"raw_line string, {_LINEAGE_SCHEMA}, source_system string",
}
EXPORT_SCHEMAS = BRONZE_EXPORTS | {
    "raw_files": "file_path string, modified_at timestamp, file_content string",
    "topic_messages": MESSAGE_SCHEMA,
    "quality_rules": f"{RULE_SCHEMA}, created_at timestamp",
    "audit_runs": AUDIT_SCHEMA,
}


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


@dataclass(frozen=True)
class Export:
    """Reads an export and lazily derives any layer from it using the built-in quality rules."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an exported table unchanged. The explicit schema avoids a schema inference job."""
        reader = self.spark.read.schema(EXPORT_SCHEMAS[name])
        return reader.parquet(escape_glob(self.location(name)))

    def rules(self) -> DataFrame:
        """Read the user-maintained quality rule table."""
        return self.table("quality_rules")

    def proposed_rules(self) -> DataFrame:
        """Read the rules from the raw zone's rule file."""
        return read_rule_file(
            self.spark, f"{self.unpack_raw_zone(['config'])}/{RULE_FILE}"
        )

    def audit_log(self) -> DataFrame:
        """Read the audit entries of previous runs."""
        return self.table("audit_runs")

    def raw_files(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Return the archived raw zone files, optionally filtered by top-level folder."""
        size_bytes = F.octet_length("file_content").cast("bigint")
        files = self.table("raw_files").withColumn("size_bytes", size_bytes)
        if folders is None:
            return files
        return files.filter(top_folder(F.col("file_path")).isin(*folders))

    def visible_files(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Return the archived data files that a raw zone listing would include."""
        return self.raw_files(folders).filter(
            is_data_file(F.col("file_path"), F.col("size_bytes"))
        )

    def unpack_raw_zone(self, folders: Iterable[str] | None = None) -> str:
        """Extract archived files to a shared scratch folder and return its path."""
        raw_root = scratch_folder(self.spark, "raw")
        num_partitions = self.spark.sparkContext.defaultParallelism
        write_files(
            self.raw_files(folders).repartition(num_partitions, "file_path"), raw_root
        )
        return raw_root

    def bronze(self, name: str) -> DataFrame:
        """Return a feed's rows in its bronze schema, omitting fields that were not exported."""
        feed = FEEDS[name]
        match feed.kind:
            case FeedKind.SNAPSHOT:
                snapshots = self.table(name).withColumn(
                    "rescued_data", F.lit(None).cast("string")
                )
                return with_lineage(snapshots, name)
            case FeedKind.LOG:
                log_lines = self.table("log_lines").filter(
                    F.col("source_system") == name
                )
                return with_lineage(log_lines, name)
            case FeedKind.RECORDS:
                documents = self.visible_files([name]).selectExpr(
                    "file_content AS text",
                    "file_path AS source_file_name",
                    "modified_at AS ingestion_timestamp",
                )
                valid_documents = documents.filter(is_valid_json_records(F.col("text")))
                return with_lineage(explode_feed_records(valid_documents, feed), name)
            case FeedKind.CHANGES:
                events = self.table(f"cdc_{name}").selectExpr(
                    "struct(before, after, struct(lsn) AS source, op, ts_ms) AS payload",
                    "0 AS record_position",
                    "source_file_name",
                    "ingestion_timestamp",
                )
                return with_lineage(events, name)

    def typed(self, name: str) -> DataFrame:
        """Return all of a feed's rows cast to their target types, before quality checks."""
        return conform(self.bronze(name), FEEDS[name])

    def silver(self, name: str) -> DataFrame:
        """Return a feed's typed rows that pass the built-in quality rules."""
        return filter_valid_rows(self.typed(name), RuleBook.shipped().complete(name))

    def live(self, name: str) -> DataFrame:
        """Return the current, non-deleted fact rows for a CDC feed."""
        return FACTS[name].live(self.silver(name))

    def gold_inputs(self, name: str) -> list[DataFrame]:
        """Return the input DataFrames for a gold table."""

        def resolve_input(table: str) -> DataFrame:
            if table.startswith(FACT_PREFIX):
                return self.live(table.removeprefix(FACT_PREFIX))
            layer, _, short_name = table.partition(".")
            return (
                self.silver(short_name) if layer == "silver" else self.gold(short_name)
            )

        return [resolve_input(table) for table in GOLD_TABLES[name].inputs]

    def gold(self, name: str) -> DataFrame:
        """Build a gold table from its inputs."""
        return GOLD_TABLES[name].build(*self.gold_inputs(name))


class ExportBackedWarehouse(Warehouse):
    """A new warehouse whose bronze tables are seeded with an export's rows, read in place."""

    def __init__(self, export: Export):
        super().__init__(export.spark, scratch_folder(export.spark, "warehouse"))
        self._export = export
        self._feeds = {f"bronze.{name}": name for name in SILVER_FEEDS}

    def exists(self, table: str) -> bool:
        return table in self._feeds or super().exists(table)

    def schema(self, table: str) -> StructType:
        if table in self._feeds and not super().exists(table):
            return StructType.fromDDL(
                f"{bronze_schema(FEEDS[self._feeds[table]])}, load_id string"
            )
        return super().schema(table)

    def add_columns(self, table: str, schema: StructType) -> None:
        if super().exists(table):
            super().add_columns(table, schema)

    def partitions(self, table: str) -> dict[str, Partition]:
        history_partitions = (
            {self._export.folder: _HISTORY_PARTITION} if table in self._feeds else {}
        )
        return history_partitions | super().partitions(table)

    def read(
        self, table: str, partition_filter: Callable[[Partition], bool] | None = None
    ) -> DataFrame:
        if table not in self._feeds:
            return super().read(table, partition_filter)
        history = self._export.bronze(self._feeds[table]).withColumn(
            "load_id", F.lit(HISTORY_LOAD)
        )
        history = history.filter(
            F.lit(not partition_filter or partition_filter(_HISTORY_PARTITION))
        )
        return (
            union_all([super().read(table, partition_filter), history])
            if super().exists(table)
            else history
        )

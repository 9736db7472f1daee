"""Queries that ingest topics, API responses and raw files into bronze."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_FEEDS, FEEDS, LOG_FEEDS
from sluicebox.functions.casts import collection_literal
from sluicebox.functions.paths import top_folder, url_encode_path
from sluicebox.functions.times import from_epoch_millis
from sluicebox.governance.validation import silver_check, validate_counts
from sluicebox.operators.frames import create_small_df, skew_safe_join, union_all
from sluicebox.operators.timeline import Timeline
from sluicebox.plans.bronze import discover_and_load, read_bronze
from sluicebox.plans.silver import rebuild_silver
from sluicebox.queries.export import Export, create_scratch_warehouse
from sluicebox.session import checkpoint, scratch_folder
from sluicebox.sources.endpoints import folder_url, pull_responses
from sluicebox.sources.file_sink import write_files
from sluicebox.sources.json_files import (
    MALFORMED_TABLE,
    RAW_RECORD,
    flatten_record_values,
)
from sluicebox.sources.landing import validate_landing_zone, list_files
from sluicebox.sources.registry import (
    REGISTRY_TABLE,
    discover_formats,
    get_enabled_sources,
    refresh_registry,
)
from sluicebox.sources.settings import Source, upsert_sources
from sluicebox.sources.topics import build_topic_routes
from sluicebox.sources.warehouse import Warehouse
from sluicebox.streaming.messages import LEDGER_TABLE, land_topics, get_landing_outcomes
from sluicebox.streaming.replay import replay

# File modification time cutoffs for the first two of the three JSON source loads.
EVOLUTION_RUNS = (datetime(2026, 2, 1, tzinfo=UTC), datetime(2026, 4, 1, tzinfo=UTC))

_LINEAGE_SCHEMA = "source_system string, source_file_name string"

# Per record feed, maps common output columns to source fields so that feeds can be unioned.
_FILE_FEED_COLUMN_MAP = {
    "customer_feedback": {
        "record_date": "feedback_date",
        "record_text": "feedback_text",
    },
    "marketing_campaigns": {
        "record_date": "start_date",
        "record_text": "campaign_name",
    },
    "return_requests": {"record_date": "return_date", "record_text": "return_reason"},
}
_ENDPOINT_COLUMN_MAP = {
    "shipments_api": {
        "record_date": "shipped_date",
        "record_text": "carrier",
        "record_status": "shipment_status",
    },
    "product_reviews_api": {"record_date": "review_date", "record_text": "review_text"},
    "support_tickets_api": {
        "record_date": "created_date",
        "record_text": "issue_type",
        "record_status": "status",
    },
}


def _land_topics(spark: SparkSession, data_dir: str) -> tuple[Warehouse, str]:
    warehouse = create_scratch_warehouse(spark)
    raw_root = scratch_folder(spark, "raw")
    for open_stream in replay(
        Export(spark, data_dir).table("topic_messages"), "message_time"
    ):
        land_topics(warehouse, open_stream(), raw_root, build_topic_routes())
    return warehouse, raw_root


def land_change_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CDC topics in the raw zone exactly once and return each message's outcome."""
    return get_landing_outcomes(*_land_topics(spark, data_dir))


def change_topics_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CDC topics through the raw zone and bronze into silver, counting rows per stage.

    No rows were lost if the landed count equals bronze, and bronze equals valid plus rejected.
    """
    warehouse, raw_root = _land_topics(spark, data_dir)
    discover_and_load(warehouse, raw_root)
    rebuild_silver(warehouse, CDC_FEEDS)
    checks = [silver_check(name)._replace(name=name) for name in CDC_FEEDS]
    counts = validate_counts(warehouse, checks).withColumnRenamed(
        "validation_name", "source_name"
    )
    landed_counts = (
        warehouse.read(LEDGER_TABLE)
        .filter("outcome = 'landed'")
        .groupBy("source_name")
        .count()
    )
    return counts.join(landed_counts, "source_name", "left").selectExpr(
        "source_name",
        "coalesce(count, 0) AS landed_count",
        "source_count AS bronze_count",
        "target_count AS valid_count",
        "failed_count AS rejected_count",
    )


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its size, timestamp and upload target; fail if there are none."""
    return validate_landing_zone(
        create_scratch_warehouse(spark), Export(spark, data_dir).unpack_raw_zone()
    )


def source_registry_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the source registry from the raw zone's files, and list the enabled sources."""
    registry = refresh_registry(
        create_scratch_warehouse(spark), Export(spark, data_dir).visible_files()
    )
    return get_enabled_sources(registry).drop("created_at")


def _create_warehouse_for_feeds(spark: SparkSession, feeds: Iterable[str]) -> Warehouse:
    """Create a warehouse that reads `feeds` in their declared formats, regardless of file name."""
    warehouse = create_scratch_warehouse(spark)
    upsert_sources(warehouse, (Source.of_feed(FEEDS[name]) for name in feeds))
    return warehouse


def _load_raw_folders(
    spark: SparkSession, data_dir: str, folders: Collection[str]
) -> Warehouse:
    warehouse = _create_warehouse_for_feeds(spark, folders)
    discover_and_load(warehouse, Export(spark, data_dir).unpack_raw_zone(folders))
    return warehouse


def bronze_load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all registered sources and return each file's row count and malformed flag."""
    warehouse = create_scratch_warehouse(spark)
    raw_root = Export(spark, data_dir).unpack_raw_zone()
    discover_and_load(warehouse, raw_root)

    file_col = "source_file_name"
    tagged_dfs = [
        list_files(spark, raw_root).selectExpr(
            f"file_path AS {file_col}", "'listed' AS trace"
        )
    ]
    for table in warehouse.tables("bronze"):
        tagged_dfs.append(warehouse.read(table).selectExpr(file_col, "'row' AS trace"))
    if warehouse.exists(MALFORMED_TABLE):
        tagged_dfs.append(
            warehouse.read(MALFORMED_TABLE).selectExpr(file_col, "'malformed' AS trace")
        )
    return (
        union_all(tagged_dfs)
        .groupBy(file_col)
        .agg(
            F.expr("count_if(trace = 'row') AS row_count"),
            F.expr("bool_or(trace = 'malformed') AS is_malformed"),
        )
        .withColumn("source_system", top_folder(F.col(file_col)))
        .join(warehouse.read(REGISTRY_TABLE), "source_system", "left_semi")
    )


def bronze_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog's CSV files by header name, keeping unexpected fields in `rescued_data`."""
    feed = FEEDS["product_catalog"]
    catalog = read_bronze(_load_raw_folders(spark, data_dir, [feed.name]), feed.name)
    return catalog.select(*feed.field_names, "rescued_data", "source_file_name")


def _list_records(
    warehouse: Warehouse,
    column_map: Mapping[str, Mapping[str, str]],
    extra_columns: Sequence[str],
) -> DataFrame:
    def read_records(name: str) -> DataFrame:
        source_fields = {"record_id": FEEDS[name].key, **column_map[name]}
        common_columns = {alias: F.col(field) for alias, field in source_fields.items()}
        return read_bronze(warehouse, name).withColumns(common_columns)

    base_columns = (
        "source_system",
        "source_file_name",
        "record_id",
        "record_date",
        "record_text",
    )
    return union_all(map(read_records, column_map)).selectExpr(
        *base_columns, *extra_columns
    )


def bronze_json_feeds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feedback, campaign and return files into nested tables, and list their records."""
    warehouse = _load_raw_folders(spark, data_dir, _FILE_FEED_COLUMN_MAP)
    numeric_columns = (
        "customer_id",
        "order_id",
        "product_id",
        "rating",
        "budget",
        "refund_amount",
    )
    columns = (*numeric_columns, "return_status", "target_segment.city AS target_city")
    return _list_records(warehouse, _FILE_FEED_COLUMN_MAP, columns)


def bronze_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shipment, review and ticket API responses into bronze, and list their records.

    The export contains recorded responses, so they are fetched through `file:` URLs. This requires
    the shared scratch folder to be mounted on the executors.
    """
    responses_root = Export(spark, data_dir).unpack_raw_zone(_ENDPOINT_COLUMN_MAP)
    url = F.concat(
        F.lit(folder_url(spark, responses_root)), url_encode_path(F.col("file_path"))
    )

    warehouse = _create_warehouse_for_feeds(spark, _ENDPOINT_COLUMN_MAP)
    raw_root = scratch_folder(spark, "raw")
    pull_responses(list_files(spark, responses_root).withColumn("url", url), raw_root)
    discover_and_load(warehouse, raw_root)
    columns = (
        "record_status",
        "order_id",
        "customer_id",
        "product_id",
        "rating",
        "delivered_date",
    )
    return _list_records(warehouse, _ENDPOINT_COLUMN_MAP, columns)


def bronze_change_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CDC envelope files of the four database tables, and list their events."""
    warehouse = _load_raw_folders(spark, data_dir, CDC_FEEDS)

    def read_events(name: str) -> DataFrame:
        return read_bronze(warehouse, name).select(
            "source_system",
            "source_file_name",
            "payload.op",
            "payload.source.lsn",
            F.expr("payload.source.txId AS tx_id"),
            from_epoch_millis("payload.ts_ms").alias("event_time"),
            F.expr(f"payload.before.{FEEDS[name].key} AS before_id"),
            F.expr(f"payload.after.{FEEDS[name].key} AS after_id"),
        )

    return union_all(map(read_events, CDC_FEEDS))


def bronze_log_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs over three runs and return each line with the run that appended it.

    The first half of each folder's files lands before run 1, none before run 2, and the rest
    before run 3. Each run resumes from the previous run's checkpoint.
    """
    files = Export(spark, data_dir).visible_files(LOG_FEEDS)
    paths_df = files.select("file_path", top_folder(F.col("file_path")).alias("folder"))
    ranked_df = Timeline.of(paths_df, ["folder"], ["file_path"]).position(
        paths_df, "place"
    )
    ranked_with_counts = skew_safe_join(
        ranked_df, paths_df.groupBy("folder").count(), ["folder"]
    )
    run_assignments = checkpoint(
        ranked_with_counts.selectExpr(
            "file_path", "if(2 * place <= count + 1, 1, 3) AS run"
        )
    )
    schema = f"{_LINEAGE_SCHEMA}, raw_line string"
    return _load_in_runs(
        _create_warehouse_for_feeds(spark, LOG_FEEDS),
        files.join(run_assignments, "file_path"),
        schema,
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON sources over three runs as their schemas evolve and return all stored values."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    formats = discover_formats(export.visible_files())
    folders = [
        folder for folder, file_format in formats.items() if file_format == "json"
    ]
    upsert_sources(
        warehouse, (Source(folder, "json", None, folder) for folder in folders)
    )

    run_number = 1 + sum(
        (F.col("modified_at") >= cutoff).cast("int") for cutoff in EVOLUTION_RUNS
    )
    files = export.visible_files(folders).withColumn("run", run_number)
    schema = f"{_LINEAGE_SCHEMA}, record_position int, {RAW_RECORD} string"
    flattened_df = flatten_record_values(_load_in_runs(warehouse, files, schema))
    return flattened_df.select(
        *(name for name in flattened_df.columns if name != "load_run"), "load_run"
    )


def _load_in_runs(warehouse: Warehouse, files: DataFrame, schema: str) -> DataFrame:
    """Load each file in its `run` (1-3) and return the bronze columns in `schema` plus `load_run`."""
    raw_root = scratch_folder(warehouse.spark, "raw")
    run_by_load_id = {}
    for run_number in (1, 2, 3):
        write_files(files.filter(F.col("run") == run_number), raw_root)
        discover_and_load(warehouse, raw_root)
        for table in warehouse.tables("bronze"):
            run_by_load_id = {
                partition["load_id"]: run_number
                for partition in warehouse.partitions(table).values()
            } | run_by_load_id
    empty_df = create_small_df(warehouse.spark, [], f"{schema}, load_id string")
    bronze_dfs = (
        warehouse.read(table).select(*empty_df.columns)
        for table in warehouse.tables("bronze")
    )
    load_run = collection_literal(run_by_load_id, "map<string, int>")[F.col("load_id")]
    return (
        union_all([empty_df, *bronze_dfs])
        .withColumn("load_run", load_run)
        .drop("load_id")
    )

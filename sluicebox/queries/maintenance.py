"""Table maintenance queries for file layout and retention."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.times import utc_date
from sluicebox.operators.frames import repartition_for_write, union_with_labels
from sluicebox.plans import layout, maintenance
from sluicebox.queries.export import Export, create_scratch_warehouse
from sluicebox.session import checkpoint, map_concurrently
from sluicebox.sources.landing import RETENTION, find_expired_raw_files

_APPEND_COUNT = 3


def table_maintenance_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append five gold tables in batches, run maintenance, and report stats after each operation.

    Expiry is evaluated just past the retention period, so it lists every file this run superseded.
    """
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)

    def append_in_batches(table: str) -> None:
        gold_df = checkpoint(export.gold(table.removeprefix("gold.")))
        hash_bucket = F.pmod(F.xxhash64(*gold_df.columns), F.lit(_APPEND_COUNT))
        for batch_index in range(_APPEND_COUNT):
            warehouse.append(table, gold_df.filter(hash_bucket == batch_index))

    map_concurrently(spark, append_in_batches, maintenance.GOLD_MAINTENANCE_SPECS)
    report_df = maintenance.maintain_tables(
        warehouse, look_ahead=RETENTION + timedelta(hours=1)
    )
    return report_df.withColumn("table_name", F.substring_index("table_name", ".", -1))


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate nightly log loads, compact the files, and report row and file stats per source."""
    warehouse = create_scratch_warehouse(spark)
    table = "bronze.log_lines"
    group_cols = ["source_system"]
    # Partitioning by load date writes one file per source and date; compaction drops that level.
    # Avoid partitioning on `source_system` itself, as Spark reads an empty value back as null.
    partition_cols = {
        "log": F.concat("source_system", F.lit(".log")),
        "load_date": utc_date("ingestion_timestamp"),
    }
    logs_df = Export(spark, data_dir).table("log_lines").withColumns(partition_cols)
    warehouse.overwrite(
        table,
        repartition_for_write(logs_df, [*partition_cols], "_metadata.row_index"),
        [*partition_cols],
    )

    def count_files(output_col: str) -> DataFrame:
        report_df = layout.build_file_report(
            warehouse.read(table), partition_by=group_cols
        )
        return report_df.groupBy(group_cols).agg(F.count("*").alias(output_col))

    files_before_df = count_files("files_before")
    maintenance.compact(warehouse, table, partition_by=["log"])
    return (
        warehouse.read(table)
        # Rebalance so that one task does not hold all the distinct lines of a compacted file.
        .hint("rebalance", "raw_line")
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("raw_line").alias("distinct_lines"),
            F.sum(F.octet_length("raw_line")).alias("line_bytes"),
            F.count_distinct("source_file_name").alias("source_files"),
        )
        .join(files_before_df, group_cols)
        .join(count_files("files_after"), group_cols)
    )


def cluster_fact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-order each fact table on two columns and report how much of each range its files span."""
    export = Export(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    cluster_cols = {
        table.removeprefix("gold."): spec.cluster_by
        for table, spec in maintenance.GOLD_MAINTENANCE_SPECS.items()
        if spec.cluster_by
    }

    def cluster_and_report(name: str) -> DataFrame:
        table = f"gold.{name}"
        warehouse.overwrite(table, export.gold(name))
        maintenance.cluster(warehouse, table, cluster_cols[name])
        return layout.build_clustering_report(warehouse.read(table), cluster_cols[name])

    return union_with_labels(
        map_concurrently(spark, cluster_and_report, cluster_cols), "table_name"
    )


def layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition `fact_orders` by day and report row count, size and value ranges per partition."""
    warehouse = create_scratch_warehouse(spark)
    table = "gold.fact_orders"
    stats_cols = ("customer_id", "order_date")
    partition_cols = ["order_day"]
    orders_df = Export(spark, data_dir).gold("fact_orders")
    dated_df = orders_df.withColumn("order_day", utc_date("order_date"))
    warehouse.overwrite(
        table,
        repartition_for_write(dated_df, partition_cols, "source_file_name"),
        partition_cols,
    )
    return layout.build_partition_report(
        layout.store_file_report(warehouse, table, stats_cols),
        stats_cols,
        partition_cols,
    )


def expired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw files past retention as of the latest file's arrival. Nothing is deleted."""
    export = Export(spark, data_dir)
    latest_modified_at = export.raw_files().select(F.max("modified_at")).scalar()
    return find_expired_raw_files(export.visible_files(), as_of=latest_modified_at)

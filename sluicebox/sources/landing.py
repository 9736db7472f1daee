"""List and validate files in the raw zone, and find those past their retention period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.paths import is_data_file, relative_path, top_folder
from sluicebox.functions.times import MICROS_PER_HOUR, micros_between
from sluicebox.operators.current import latest_per_key
from sluicebox.session import checkpoint
from sluicebox.sources.filesystem import FileSystem, escape_glob
from sluicebox.sources.warehouse import Warehouse

MANIFEST_TABLE = "governance.landing_manifest"
RAW_PREFIX = "raw/"
RETENTION = timedelta(hours=168)


class EmptyLandingError(RuntimeError):
    """Raised when the raw zone is missing or empty, indicating an upstream delivery failure."""


def list_files(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Recursively list non-hidden files under `root` as `file_path, size_bytes, modified_at`.

    Paths are relative to `root`; `folders` restricts the listing. File contents are not read.
    """
    fs = FileSystem(spark, root)
    search_folders = [fs.root] if folders is None else folders
    # Without a checkpoint, a downstream join is pushed into the scan and set up again every few files.
    return checkpoint(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([escape_glob(folder) for folder in search_folders])
        .select(
            relative_path("_metadata.file_path", fs.root_depth).alias("file_path"),
            F.col("length").alias("size_bytes"),
            F.col("modificationTime").alias("modified_at"),
        )
        .filter(is_data_file(F.col("file_path"), F.col("size_bytes")))
        # Spark would otherwise size tasks by file length, even though only metadata is read.
        .coalesce(spark.sparkContext.defaultParallelism)
    )


def build_landing_manifest(
    files: DataFrame, target_prefix: str = RAW_PREFIX
) -> DataFrame:
    """Add the source folder, file name and upload target path to a file listing.

    Timestamps are truncated to seconds, the precision supported by all file systems.
    """
    path = F.col("file_path")
    return files.select(
        path,
        top_folder(path).alias("source_folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
        "size_bytes",
        F.timestamp_seconds(F.unix_seconds("modified_at")).alias("modified_at"),
        F.concat(F.lit(target_prefix), F.translate(path, "\\", "/")).alias(
            "target_path"
        ),
    )


def validate_landing_zone(warehouse: Warehouse, raw_root: str) -> DataFrame:
    """Write and return the raw zone manifest. Raise `EmptyLandingError` if there are no files."""
    if not FileSystem(warehouse.spark, raw_root).exists(raw_root):
        raise EmptyLandingError(f"The raw zone {raw_root} does not exist")

    def require_files(manifest: DataFrame) -> None:
        if manifest.isEmpty():
            raise EmptyLandingError(f"The raw zone {raw_root} holds no file")

    manifest = build_landing_manifest(list_files(warehouse.spark, raw_root))
    warehouse.overwrite(
        MANIFEST_TABLE, manifest.hint("rebalance"), verify=require_files
    )
    return warehouse.read(MANIFEST_TABLE)


def find_files_past_retention(
    files: DataFrame,
    active_files: DataFrame,
    as_of: Column,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Return files older than `retention` that are not in `active_files`, adding `age_hours`."""
    return (
        files.withColumn("_age", micros_between("modified_at", as_of))
        .filter(F.col("_age") > retention // timedelta(microseconds=1))
        .join(active_files.select("file_path"), "file_path", "left_anti")
        .withColumn("age_hours", F.expr(f"_age div {MICROS_PER_HOUR}"))
        .drop("_age")
    )


def find_expired_raw_files(
    files: DataFrame, as_of: Column, retention: timedelta = RETENTION
) -> DataFrame:
    """Return expired files in source folders. The latest file in each folder never expires."""
    source_files = files.withColumn("source_folder", top_folder(F.col("file_path")))
    source_files = source_files.filter("source_folder IS NOT NULL")
    latest_files = latest_per_key(
        source_files, ["source_folder"], ["modified_at", "file_path"]
    )
    return find_files_past_retention(
        source_files, latest_files, as_of, retention
    ).select("file_path", "source_folder", "modified_at", "age_hours", "size_bytes")

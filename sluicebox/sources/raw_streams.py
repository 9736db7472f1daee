"""Stream documents or lines from a raw folder, regardless of file extension."""

from __future__ import annotations

from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.paths import is_data_file, relative_path
from sluicebox.session import default_settings
from sluicebox.sources.filesystem import FileSystem, escape_glob
from sluicebox.streaming.runner import FILE_SOURCE_OPTIONS

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# File extensions that Spark's text reader always tries to decompress.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"
# Leading bytes that identify each compression codec.
_MAGIC_NUMBERS = {b"\x1f\x8b": "gzip", b"BZh": "bz2", b"\x28\xb5\x2f\xfd": "zstd"}

# On local mounts, Hadoop's checksum file lookup fails for file names that contain a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def batch_listing_settings(
    spark: SparkSession, raw_root: str
) -> AbstractContextManager[None]:
    """Return a context manager that avoids per-batch listing jobs on a locally mounted raw zone.

    The stream has already listed the batch's files, but Spark fetches each file's status again on
    the executors. That only helps on remote storage, where every lookup is a network request.
    """
    max_files_per_trigger = FILE_SOURCE_OPTIONS["maxFilesPerTrigger"]
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": max_files_per_trigger
    }
    is_local = FileSystem(spark, raw_root).root.startswith("file:")
    return default_settings(spark, settings if is_local else {})


def read_text_stream(
    spark: SparkSession,
    raw_root: str,
    folder: str,
    file_format: str,
    use_file_times: bool = False,
) -> DataFrame:
    """Stream a folder's non-hidden files as `text`: one row per file for JSON, otherwise per line.

    Line-based files are split across tasks. Files with a compression extension are read whole
    instead, and decompressed only if they start with a known magic number.
    """
    fs = FileSystem(spark, raw_root)
    file_path = relative_path("_metadata.file_path", fs.root_depth)
    ingestion_time = (
        F.col("_metadata.file_modification_time")
        if use_file_times
        else F.current_timestamp()
    )
    metadata_columns = [
        file_path.alias("source_file_name"),
        ingestion_time.alias("ingestion_timestamp"),
    ]
    if file_format == "csv":
        metadata_columns.append(F.expr("_metadata.file_block_start AS block_start"))

    def read_file_stream(source_format: str, schema: str) -> DataFrame:
        reader = spark.readStream.format(source_format).schema(schema)
        reader = reader.options(**FILE_SOURCE_OPTIONS, **_NO_CHECKSUM_OPTIONS)
        stream = reader.load(escape_glob(f"{fs.root}/{folder}"))
        return stream.filter(is_data_file(file_path, F.col("_metadata.file_size")))

    # Opening a small file as binary is several times faster than opening it as whole text.
    binary_files = read_file_stream("binaryFile", _BINARY_FILE_SCHEMA)
    if file_format == "json":
        return binary_files.select(F.expr("string(content) AS text"), *metadata_columns)
    has_codec_extension = F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    plain_lines = read_file_stream("text", "value string").filter(~has_codec_extension)
    decompressed_lines = binary_files.filter(has_codec_extension).select(
        F.explode(_split_lines(F.col("content"))), *metadata_columns
    )
    return plain_lines.select(F.col("value").alias("text"), *metadata_columns).union(
        decompressed_lines
    )


def _split_lines(content: Column) -> Column:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def decompress(data: bytes) -> bytes:
        codec = next(
            (name for magic, name in _MAGIC_NUMBERS.items() if data.startswith(magic)),
            None,
        )
        return pa.input_stream(pa.py_buffer(data), compression=codec).read()

    decompress_udf = F.arrow_udf(
        lambda contents: pa.array(map(decompress, contents.to_pylist()), pa.binary()),
        "binary",
    )
    text = F.regexp_replace(
        decompress_udf(content).cast("string"), r"\A\uFEFF|(?:\r\n?|\n)\z", ""
    )
    return F.split(text, r"\r\n?|\n")

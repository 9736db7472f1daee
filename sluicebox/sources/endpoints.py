"""Ingest REST API responses into the raw zone for the bronze loader."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sluicebox.operators.frames import create_small_df
from sluicebox.sources.file_sink import write_files
from sluicebox.sources.filesystem import FileSystem
from sluicebox.sources.landing import list_files

TIMEOUT_SECONDS = 30


def build_requests(
    spark: SparkSession, endpoints: Mapping[str, str], run_name: str
) -> DataFrame:
    """Build one request per `source name: URL` entry, with `run_name` in the output file name."""
    rows = [
        (url, f"{source}/{source}_{run_name}.json") for source, url in endpoints.items()
    ]
    return create_small_df(spark, rows, "url string, file_path string")


def folder_url(spark: SparkSession, directory: str) -> str:
    """Return the base URL for files in a mounted directory, such as recorded responses."""
    return quote(f"{FileSystem(spark, directory).root}/", safe=":/")


def pull_responses(
    requests_df: DataFrame, raw_root: str, timeout: float = TIMEOUT_SECONDS
) -> int:
    """GET each `url`, write the body to its `file_path`, and return the number of new files.

    Requests are distributed across executors. Those with an existing response file are skipped, so
    a partially failed run is safe to retry. An HTTP error or a timeout fails the job.
    """
    spark = requests_df.sparkSession
    if FileSystem(spark, raw_root).exists(raw_root):
        requests_df = requests_df.join(
            list_files(spark, raw_root), "file_path", "left_anti"
        )

    # Nested functions are pickled by value, so executors do not need this package installed.
    def fetch_responses(batches):
        for batch in batches:
            for url, path in zip(*batch.to_pydict().values()):
                with urlopen(url, timeout=timeout) as response:
                    body = response.read()
                yield pa.record_batch({"file_path": [path], "file_content": [body]})

    # Requests are tiny but slow, so set the partition count rather than partitioning by size.
    repartitioned_df = requests_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    pending_df = repartitioned_df.select("url", "file_path").distinct()
    return write_files(
        pending_df.mapInArrow(fetch_responses, "file_path string, file_content binary"),
        raw_root,
    )

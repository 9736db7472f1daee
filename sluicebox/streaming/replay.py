"""Backfill a streaming job from historical data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.session import scratch_folder
from sluicebox.sources.filesystem import FileSystem
from sluicebox.streaming.runner import FILE_SOURCE_OPTIONS


def replay(
    history_df: DataFrame, arrival_column: str, num_deliveries: int = 3
) -> Iterator[Callable[[], DataFrame]]:
    """Replay `history_df` into an input directory in chunks ordered by `arrival_column`.

    After each delivery, yield a function that opens the directory as a stream. Running the job to
    completion each time limits a batch to a fraction of the history, and makes every run after the
    first resume from the job's checkpoint, as its nightly runs will.
    """
    spark = history_df.sparkSession
    fs = FileSystem(spark, scratch_folder(spark, "replay"))
    staging_dir = f"{fs.root}/waiting"
    input_dir = f"{fs.root}/inbox"

    arrival_seconds = F.unix_seconds(arrival_column)
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = history_df.select(arrival_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.02
    )
    delivery_index = sum(
        ((arrival_seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    history_df.withColumn("delivery", delivery_index).write.partitionBy(
        "delivery"
    ).parquet(staging_dir)
    if not fs.find(staging_dir, "delivery=*"):
        # Emit one batch even for empty input so that the job creates its tables.
        history_df.write.parquet(f"{staging_dir}/delivery=0")

    def open_stream() -> DataFrame:
        return (
            spark.readStream.schema(history_df.schema)
            .options(**FILE_SOURCE_OPTIONS)
            .parquet(input_dir)
        )

    fs.make_folder(input_dir)
    for partition_dir in fs.find(staging_dir, "delivery=*"):
        fs.rename(partition_dir, f"{input_dir}/{basename(partition_dir)}")
        yield open_stream

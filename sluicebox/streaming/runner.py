"""Run a streaming query over all available input, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sluicebox.sources.warehouse import Warehouse

FILE_SOURCE_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default Spark ignores files a week older than the newest one, but late files must load too.
    "maxFileAge": "36500d",
    # Split a large backlog into micro-batches so that a restart reprocesses only the last one.
    "maxFilesPerTrigger": "100000",
}

# Enabled on the streaming query's own session, where Spark may disable AQE. Without them, a cached
# batch would keep every shuffle partition, however small, and write one file per partition.
_BATCH_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
)


def get_checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    """Return a checkpoint path under the warehouse root, so it moves or resets with the tables."""
    return f"{warehouse.root}/_checkpoints/{job_name}"


def get_load_id_prefix(load_id: str) -> str:
    """Return the prefix shared by all load IDs from the same checkpoint."""
    return load_id.rpartition("-")[0]


def drain(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, str], None],
) -> None:
    """Call `handler(batch, load_id)` for each micro-batch of new input since the checkpoint.

    An interrupted batch is retried with the same rows and `load_id`, so a handler that keys its
    writes on that ID has exactly-once semantics. The ID includes the checkpoint's query ID, so
    batches from a new checkpoint never overwrite those from an earlier one.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for setting in _BATCH_SETTINGS:
            batch.sparkSession.conf.set(setting, "true")
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, f"{query_id}-{batch_id:08d}")

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

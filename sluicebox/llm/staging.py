"""Stage intermediate tables and join operator results back to the documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.session import default_settings, materialise, scratch_folder
from sluicebox.sources.filesystem import FileSystem

Materializer = Callable[[DataFrame], DataFrame]

MAX_BROADCAST_BYTES = 16 * 2**20

# Staged tables are never recomputed, so their shuffle files can be deleted after the write.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def staging(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that stages a DataFrame in shared storage until the context exits.

    Staged tables survive executor loss. They are written to a new directory that is deleted on
    exit; use `materialise` for results that are read afterwards.
    """
    staging_dir = scratch_folder(spark, "staging")
    table_ids = count()

    def stage(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield stage
    finally:
        FileSystem(spark, staging_dir).remove_own_folder(staging_dir)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    how: str = "left",
    stage: Materializer = materialise,
) -> tuple[DataFrame, str]:
    """Join `findings` to `docs` and return the result with the new name of the value column.

    `findings` must have two columns: a unique join key and a value. It is materialized and its size
    determines the join strategy. Small tables are broadcast to avoid shuffling the texts. Large
    ones use a shuffle hash join, so texts are shuffled once and never sorted.
    """
    join_key = findings.columns[0]
    value_col = unique_column_name(docs, "_found")
    staged = stage(findings.toDF(join_key, value_col))
    size_bytes = (
        staged.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    strategy = "broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "shuffle_hash"
    return docs.join(staged.hint(strategy), join_key, how), value_col


def group_with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Collect `df` into a `rows` array per `doc_id` and join it to the document's `text`.

    Never broadcasts, because `df` is expected to cover a large fraction of the documents.
    """
    grouped = df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*df.columns)).alias("rows")
    )
    return docs.select("doc_id", "text").join(grouped.hint("shuffle_hash"), "doc_id")

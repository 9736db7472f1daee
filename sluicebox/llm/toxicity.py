"""Train a subword toxicity classifier on labelled documents, and score a corpus with it.

Tasks tokenize texts into subwords, and Spark selects the subwords associated with the label. Only
those get an embedding, which prevents overfitting on a small sample and keeps the model small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sluicebox.llm.arrays import chunk_batches
from sluicebox.llm.staging import staging
from sluicebox.llm.subword_model import (
    TABLE_ROWS,
    SubwordBags,
    SparseEntries,
    TrainingBatch,
    SubwordModel,
    loss_gradient,
    train,
)
from sluicebox.session import get_shuffle_partitions

# Feature selection thresholds: a subword needs a G statistic significant at p = 0.001, and its
# relative document frequency in one class must be at least `_MIN_RATIO` times that in the other.
_MIN_G_STATISTIC = 10.83
_MIN_RATIO = 4

_TRAINING_CHUNK_BYTES = 2**17
_TRAINING_BATCH_ROWS = 256
_MIN_TASKS = 6


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    *,
    entries_per_task: int = 2**21,
) -> SubwordModel:
    """Fit a model to the full texts of at most `max_rows` of the `labels` (`doc_id, toxic`).

    Rows are sampled by a hash of their id, so reruns are deterministic. Every discriminative
    subword is trained. The (subword, document) pairs are partitioned at about `entries_per_task`
    per task, and each step sums the per-task gradients. If the pairs fit in one task, they are
    collected and the model is trained on the driver.

    Labels that are null or have no matching document are ignored. Duplicate rows count once, and
    as toxic if any of them is labelled toxic. With single-class labels or no labels, every text
    gets the same score; with no labels, that score is below 0.5.
    """
    valid_labels = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int") != 0).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    with staging(docs.sparkSession) as stage:
        sample = stage(
            docs.select(F.col("doc_id").cast("long"), "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .repartition(get_shuffle_partitions(docs.sparkSession), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.make_valid_utf8(F.max("text")).alias("text"))
        )
        is_toxic = sample.select("toxic").toArrow()["toxic"].to_numpy()
        features = _select_discriminative_subwords(sample, is_toxic).toArrow()
        rows = np.sort(features["row"].to_numpy())
        num_tasks = -(-int(features["holders"].to_numpy().sum()) // entries_per_task)
        # A fixed order keeps the sums, and so the model, independent of the input partitioning.
        partitioned = sample.repartition(
            max(num_tasks, _MIN_TASKS), "doc_id"
        ).sortWithinPartitions("doc_id")
        examples = partitioned.rdd.mapPartitions(partial(_iter_training_batches, rows))
        if num_tasks <= 1:
            return train(rows, is_toxic, partial(loss_gradient, examples.collect()))
        examples.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return train(rows, is_toxic, partial(_aggregate_gradients, examples))
        finally:
            examples.unpersist()


def score_toxicity(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add `toxicity`, the probability from 0 to 1 that the whole text is toxic.

    Scores depend only on the text, so duplicate rows get the same score. A null or wordless text
    gets the score of a text with no discriminative subwords. Texts may have any length. Other
    columns pass through, and an empty input returns no rows.
    """

    @F.arrow_udf("double")
    def score_texts(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        log_odds = model.log_odds_table()
        for batch in chunk_batches(
            (pa.record_batch({"text": texts}) for texts in text_arrays), "text"
        ):
            # Round off noise from the summation order, which depends on other texts in the batch.
            yield pa.array(
                model.probabilities(SubwordBags.of(batch["text"]), log_odds).round(9)
            )

    return docs.withColumn("toxicity", score_texts(F.make_valid_utf8("text")))


def _select_discriminative_subwords(sample: DataFrame, labels: np.ndarray) -> DataFrame:
    """Return `row` and `holders` (document frequency) for subwords associated with one class."""
    toxic_total = int(labels.sum())
    clean_total = int((~labels).sum())
    counts = sample.mapInArrow(
        _count_document_frequencies, "row long, clean int, toxic int"
    )
    counts = counts.groupBy("row").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    g_statistic = 2 * (
        _entropy(F.lit(toxic_total), F.lit(clean_total))
        - _entropy(toxic, clean)
        - _entropy(toxic_total - toxic, clean_total - clean)
    )
    scaled_freqs = toxic * clean_total, clean * toxic_total
    is_discriminative = (g_statistic >= _MIN_G_STATISTIC) & (
        F.greatest(*scaled_freqs) >= _MIN_RATIO * F.least(*scaled_freqs)
    )
    return counts.filter(is_discriminative).select(
        "row", (toxic + clean).alias("holders")
    )


def _entropy(count_a: Column, count_b: Column) -> Column:
    """Return the entropy of a two-class split, multiplied by the total count."""

    def xlogx(count: Column) -> Column:
        return count * F.ln(F.greatest(count, F.lit(1)))

    return xlogx(count_a + count_b) - xlogx(count_a) - xlogx(count_b)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * TABLE_ROWS, np.int32)
    for batch in chunk_batches(batches, "text", _TRAINING_CHUNK_BYTES):
        entries = SubwordBags.of(batch["text"]).entries()
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[entries.texts]
        np.add.at(counts, toxic * TABLE_ROWS + entries.rows, np.int32(1))
    clean, toxic = counts.reshape(2, -1)
    rows = np.flatnonzero(clean | toxic)
    yield pa.record_batch({"row": rows, "clean": clean[rows], "toxic": toxic[rows]})


def _iter_training_batches(
    rows: np.ndarray, sample: Iterable[Row]
) -> Iterator[TrainingBatch]:
    feature_indices = np.full(TABLE_ROWS, -1, np.int32)
    feature_indices[rows] = np.arange(len(rows))
    sample = iter(sample)
    while records := list(islice(sample, _TRAINING_BATCH_ROWS)):
        texts = pa.array([row.text for row in records], pa.large_string())
        full_batch = pa.record_batch(
            {"text": texts, "toxic": [float(row.toxic) for row in records]}
        )
        for batch in chunk_batches([full_batch], "text", _TRAINING_CHUNK_BYTES):
            entries = SubwordBags.of(batch["text"]).entries()
            entries = entries._replace(rows=feature_indices[entries.rows])
            selected_entries = SparseEntries(
                *(values[entries.rows >= 0] for values in entries)
            )
            yield TrainingBatch(selected_entries, batch["toxic"].to_numpy())


def _aggregate_gradients(examples: RDD, log_odds: np.ndarray) -> np.ndarray:
    log_odds_bc = examples.context.broadcast(log_odds)
    try:
        gradients = examples.mapPartitions(
            lambda batches: [loss_gradient(batches, log_odds_bc.value)]
        )
        return gradients.treeReduce(np.add)
    finally:
        log_odds_bc.destroy()

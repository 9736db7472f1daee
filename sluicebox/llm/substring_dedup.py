"""Seed-and-extend substring deduplication: keep a long passage only in its first document.

Winnowing selects anchors so that identical word windows have the same anchor. An anchor shared by
two documents is a seed, from which the match is extended in both directions. Occurrences of an
anchor are never compared all-pairs, so the cost is linear in the number of copies, even for a
passage that appears in a third of all documents:

1. Occurrences with identical context are deduplicated, keeping the first.
2. Each remaining occurrence is extended against the anchor's first occurrence (the leader).
3. Windows outside that match can only equal each other, and are joined on their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.arrays import (
    RaggedArray,
    hash_ngrams,
    chunk_batches,
    tokenize_whitespace,
    expand_counts,
)
from sluicebox.llm.spans import (
    extract_spans,
    merge_spans,
    coalesce_spans,
    remove_spans,
    with_span_content,
)
from sluicebox.llm.staging import Materializer, join_findings, staging
from sluicebox.llm.text import words
from sluicebox.llm.winnowing import winnow
from sluicebox.operators.frames import skew_safe_join

_SPAN_COLUMNS = ("doc_id", "start", "end")
_ANCHOR_SCHEMA = (
    "doc_id long, start int, end int, anchor_at int, anchor long, digest long"
)
_MATCH_SCHEMA = "doc_id long, start int, end int, anchor long, unmatched long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Adds `removed_spans`
    (maximal duplicate spans, as UTF-8 byte ranges) and `n_removed` (their word count). The spans
    are removed from `text` and all other whitespace is preserved. `anchor_words` only affects
    performance.

    Null or empty texts become empty strings. Repeats within a single document are kept, as are
    duplicate rows. Rows with a null `doc_id` are skipped and keep their text. Texts may be any
    length. Other columns pass through, and empty input returns no rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    with staging(docs.sparkSession) as stage:
        seeds = _find_shared_anchors(
            texts, min_words, min(anchor_words, min_words), stage
        )
        first_seed = F.min(F.struct(*_SPAN_COLUMNS, "anchor_at", "varied")).alias(
            "first"
        )
        distinct_seeds = stage(seeds.groupBy("anchor", "digest").agg(first_seed))
        duplicates = skew_safe_join(
            seeds,
            distinct_seeds,
            ["anchor", "digest"],
            "inner",
            "doc_id > first.doc_id",
        )
        variants = (
            distinct_seeds.select("anchor", "first.*").filter("varied").drop("varied")
        )
        extended = _find_extended_matches(
            stage(with_span_content(variants, texts)), min_words, stage
        )
        joined, spans_col = join_findings(
            docs, merge_spans(duplicates.select(*_SPAN_COLUMNS).union(extended))
        )
    removed_spans = F.col("removed_spans")
    return (
        joined.withColumn("removed_spans", coalesce_spans(spans_col))
        .withColumn(
            "n_removed",
            F.size(words(extract_spans("text", removed_spans))).cast("long"),
        )
        .withColumn("text", remove_spans("text", removed_spans))
        .drop(spans_col)
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, anchor_words: int, stage: Materializer
) -> DataFrame:
    """Return occurrences of anchors shared across documents; `varied` flags differing contexts."""
    occurrences = stage(
        texts.mapInArrow(
            partial(_extract_anchors, window, anchor_words), _ANCHOR_SCHEMA
        )
    )
    anchors = occurrences.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS shared"),
        F.expr("min(digest) < max(digest) AS varied"),
    )
    return stage(
        skew_safe_join(occurrences, anchors.filter("shared").drop("shared"), ["anchor"])
    )


def _find_extended_matches(
    variants: DataFrame, window: int, stage: Materializer
) -> DataFrame:
    """Return spans of `variants` that match an earlier document's variant of the same anchor."""
    leader = F.min(F.struct("doc_id", "start", "anchor_at", "content")).alias("leader")
    pairs = skew_safe_join(variants, variants.groupBy("anchor").agg(leader), ["anchor"])
    pairs = pairs.filter("doc_id > leader.doc_id OR start > leader.start")
    extended = stage(pairs.mapInArrow(partial(_extend_matches, window), _MATCH_SCHEMA))

    unmatched = extended.filter("unmatched IS NOT NULL")
    join_keys = ["anchor", "unmatched"]
    doc_id_bounds = unmatched.groupBy(*join_keys).agg(
        F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")
    )
    duplicates = skew_safe_join(
        unmatched,
        doc_id_bounds.filter("owner < last"),
        join_keys,
        "inner",
        "doc_id > owner",
    )
    return (
        extended.filter("unmatched IS NULL")
        .select(*_SPAN_COLUMNS)
        .union(duplicates.select(*_SPAN_COLUMNS))
    )


def _extract_anchors(
    window: int, anchor_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        tokens = tokenize_whitespace(batch["text"])
        for pieces in winnow(tokens.hashes, window, anchor_words):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.rows),
                    "start": tokens.byte_offset(pieces.rows, pieces.starts).astype(
                        np.int32
                    ),
                    "end": tokens.byte_offset(pieces.rows, pieces.ends).astype(
                        np.int32
                    ),
                    "anchor_at": pieces.anchor_offsets.astype(np.int32),
                    "anchor": pieces.anchors,
                    "digest": pieces.digests,
                }
            )


def _extend_matches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matches of at least `window` words against a leader from an earlier document.

    Each window outside the match is also yielded, with its fingerprint in `unmatched`.
    """
    for batch in chunk_batches(batches, "content"):
        leader = batch["leader"]
        tokens = tokenize_whitespace(batch["content"])
        low, high = _match_around_anchors(
            tokens.hashes,
            batch["anchor_at"].to_numpy(),
            tokenize_whitespace(leader.field("content")).hashes,
            leader.field("anchor_at").to_numpy(),
        )
        is_later_doc = batch["doc_id"].to_numpy() > leader.field("doc_id").to_numpy()
        matched = np.flatnonzero(is_later_doc & (high - low >= window))

        rows, starts = expand_counts(np.maximum(tokens.hashes.lengths - window + 1, 0))
        is_unmatched = (starts < low[rows]) | (starts + window > high[rows])
        rows = rows[is_unmatched]
        starts = starts[is_unmatched]
        fingerprints = hash_ngrams(tokens.hashes.values, window)[
            tokens.hashes.offsets[rows] + starts
        ]

        for span_rows, span_starts, span_ends, unmatched in (
            (matched, low[matched], high[matched], pa.nulls(len(matched), pa.int64())),
            (rows, starts, starts + window, fingerprints.view(np.int64)),
        ):
            base = batch["start"].to_numpy()[span_rows]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(span_rows),
                    "start": (base + tokens.byte_offset(span_rows, span_starts)).astype(
                        np.int32
                    ),
                    "end": (base + tokens.byte_offset(span_rows, span_ends)).astype(
                        np.int32
                    ),
                    "anchor": batch["anchor"].take(span_rows),
                    "unmatched": unmatched,
                }
            )


def _match_around_anchors(
    left: RaggedArray,
    left_anchors: np.ndarray,
    right: RaggedArray,
    right_anchors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Align each pair at its anchors and extend in both directions to the first mismatch.

    Returns the matching `[low, high)` word range in `left`.
    """
    shifts = (right_anchors - left_anchors).astype(np.int64)
    low = np.maximum(-shifts, 0)
    high = np.minimum(left.lengths, right.lengths - shifts)
    rows, offsets = expand_counts(np.maximum(high - low, 0))
    positions = low[rows] + offsets
    is_mismatch = (
        left.values[left.offsets[rows] + positions]
        != right.values[(right.offsets[:-1] + shifts)[rows] + positions]
    )
    rows = rows[is_mismatch]
    positions = positions[is_mismatch]
    before_anchor = positions < left_anchors[rows]
    np.maximum.at(low, rows[before_anchor], positions[before_anchor] + 1)
    np.minimum.at(high, rows[~before_anchor], positions[~before_anchor])
    return low, high

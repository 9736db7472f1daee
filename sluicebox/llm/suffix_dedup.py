"""Suffix-array deduplication: remove every long byte string that occurs more than once.

A corpus-wide suffix array would not fit in one task, and is not needed. Winnowing splits the texts
into pieces so that identical substrings fall in pieces with the same anchor, and Spark
hash-partitions the anchors into small buckets. Each bucket is split into shards, each with its own
Burrows-Wheeler transform (BWT). Merging the shards gives the longest common prefix (LCP) of adjacent
suffixes, which identifies the intervals of suffixes that start with the same long substring.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm import bwt
from sluicebox.llm.arrays import chunk_batches, encode_utf8
from sluicebox.llm.spans import (
    merge_spans,
    coalesce_spans,
    remove_spans,
    with_span_content,
)
from sluicebox.llm.staging import Materializer, join_findings, staging
from sluicebox.llm.winnowing import winnow
from sluicebox.operators.frames import skew_safe_join
from sluicebox.session import get_shuffle_partitions

_SHARDS_PER_BUCKET = 2
_BUCKETS_PER_TASK = 64
_WINNOW_CHUNK_BYTES = 2**16
_PIECE_KEYS = ["anchor", "digest"]
_SHARD_SCHEMA = "bucket long, symbols binary, anchors array<long>, digests array<long>, copies array<long>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 200,
    anchor_length: int = 32,
    bucket_bytes: int = 2**17,
) -> DataFrame:
    """Remove all repeated substrings of at least `min_length` UTF-8 bytes.

    Every occurrence is removed, including the first. Occurrences may overlap or be in the same
    document, but never cross document boundaries. Adds `removed_spans` (maximal byte ranges) and
    `kept_bytes`. `text` is replaced by the remaining bytes, with U+FFFD for any split character.
    `anchor_length` and `bucket_bytes` only affect performance.

    Null or empty texts become empty strings. Duplicate rows count as repeats. Rows with a null
    `doc_id` are skipped and keep their text. Texts may be any length. Other columns pass through,
    and empty input returns no rows.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "text", "1L AS copies"
    )
    with staging(docs.sparkSession) as stage:
        spans = _find_repeated_spans(
            texts, min_length, min(anchor_length, min_length), bucket_bytes, stage
        )
        joined, spans_col = join_findings(docs, merge_spans(spans))
    return (
        joined.withColumn("removed_spans", coalesce_spans(spans_col))
        .withColumn(
            "kept_bytes", remove_spans("text", F.col("removed_spans")).cast("binary")
        )
        .withColumn("text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
        .drop(spans_col)
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_length: int,
    bucket_bytes: int,
    stage: Materializer,
) -> DataFrame:
    """Return repeated spans as `doc_id, start, end` rows, counting each text `copies` times."""
    schema = texts.select("doc_id", "copies").schema.toDDL()
    schema += ", start int, end int, anchor long, digest long"
    pieces = stage(
        texts.mapInArrow(partial(_winnow_batches, length, anchor_length), schema)
    )
    repeated_anchors = (
        pieces.groupBy("anchor").agg(F.sum("copies").alias("total")).filter("total > 1")
    )
    pieces = stage(
        skew_safe_join(
            pieces, repeated_anchors.select("anchor"), ["anchor"], "left_semi"
        )
    )

    # Deduplicate pieces so that each is transformed once, weighted by its occurrence count.
    distinct = pieces.groupBy(*_PIECE_KEYS).agg(
        F.min(F.struct("doc_id", "start", "end")).alias("first"),
        F.sum("copies").alias("copies"),
    )
    contents = with_span_content(
        distinct.select(*_PIECE_KEYS, "copies", "first.*"), texts
    )
    contents = stage(
        contents.selectExpr(*_PIECE_KEYS, "copies", "content", "end - start AS size")
    )
    anchor_sizes = contents.groupBy("anchor").agg(F.sum("size").alias("load"))
    total_bytes, max_anchor_bytes = anchor_sizes.agg(
        F.sum("load"), F.max("load")
    ).first()
    num_buckets = (total_bytes or 0) // bucket_bytes + 1

    if anchor_length == length or (max_anchor_bytes or 0) <= bucket_bytes:
        ranges = _find_repeated_piece_ranges(contents, length, num_buckets)
    else:
        # Recursively split the pieces of skewed anchors using longer anchors. In the worst case,
        # recursion stops when an anchor spans a whole window and so has a single distinct piece.
        skewed_anchors = stage(
            anchor_sizes.filter(F.col("load") > bucket_bytes).select("anchor")
        )
        skewed_pieces = skew_safe_join(
            contents, skewed_anchors, ["anchor"], "left_semi"
        ).dropDuplicates(_PIECE_KEYS)
        skewed_pieces = skewed_pieces.selectExpr(
            "struct(anchor, digest) AS doc_id", "content AS text", "copies"
        )
        next_anchor_length = length - (length - anchor_length) // 16
        unskewed_pieces = skew_safe_join(
            contents, skewed_anchors, ["anchor"], "left_anti"
        )
        ranges = _find_repeated_piece_ranges(
            unskewed_pieces, length, num_buckets
        ).union(
            _find_repeated_spans(
                skewed_pieces, length, next_anchor_length, bucket_bytes, stage
            ).select("doc_id.*", "start", "end")
        )
    return skew_safe_join(pieces, ranges, _PIECE_KEYS).selectExpr(
        "doc_id", "start + low AS start", "start + high AS end"
    )


def _winnow_batches(
    length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text", _WINNOW_CHUNK_BYTES):
        for pieces in winnow(encode_utf8(batch["text"]), length, anchor_length):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.rows),
                    "copies": batch["copies"].take(pieces.rows),
                    "start": pieces.starts.astype(np.int32),
                    "end": pieces.ends.astype(np.int32),
                    "anchor": pieces.anchors,
                    "digest": pieces.digests,
                }
            )


def _find_repeated_piece_ranges(
    contents: DataFrame, length: int, num_buckets: int
) -> DataFrame:
    """Return the repeated range `[low, high)` of each distinct piece that has one."""
    num_partitions = max(
        get_shuffle_partitions(contents.sparkSession), num_buckets // _BUCKETS_PER_TASK
    )
    bucketed = contents.withColumns(
        {
            "bucket": F.pmod(F.xxhash64("anchor"), F.lit(num_buckets)),
            "shard": F.pmod("digest", F.lit(_SHARDS_PER_BUCKET)),
        }
    )
    return (
        bucketed.repartition(num_partitions, "bucket", "shard")
        .groupBy("bucket", "shard")
        .applyInArrow(lambda pieces: _transform_shard(pieces), _SHARD_SCHEMA)
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _merge_shards(shards, length),
            "anchor long, digest long, low int, high int",
        )
    )


def _transform_shard(pieces: pa.Table) -> pa.Table:
    # Drop the extra pieces produced by duplicate input rows; `copies` already accounts for them.
    pieces = pieces.group_by(
        ["bucket", *_PIECE_KEYS, "copies", "content"], use_threads=False
    )
    pieces = pieces.aggregate([])
    return pa.table(
        {
            "bucket": pieces["bucket"][:1],
            "symbols": [
                bwt.transform(encode_utf8(pieces["content"].combine_chunks())).tobytes()
            ],
            "anchors": [pieces["anchor"].to_numpy()],
            "digests": [pieces["digest"].to_numpy()],
            "copies": [pieces["copies"].to_numpy()],
        }
    )


def _merge_shards(shards: pa.Table, length: int) -> pa.Table:
    merged, *others = (
        np.frombuffer(data, np.uint16) for data in shards["symbols"].to_pylist()
    )
    for other in others or [bwt.EMPTY]:
        merged, lcp = bwt.merge(merged, other)
    anchors, digests, copies = (
        shards[name].combine_chunks().flatten().to_numpy()
        for name in ("anchors", "digests", "copies")
    )
    piece_ids, suffix_lengths = bwt.locate(merged)
    piece_lengths = (np.bincount(piece_ids) - 1).astype(np.int32)

    interval_ids = np.cumsum(lcp < length)
    occurrences = np.bincount(interval_ids, copies[piece_ids])[interval_ids]
    is_repeated = (occurrences > 1) & (suffix_lengths >= length)
    piece_ids = piece_ids[is_repeated]
    starts = piece_lengths[piece_ids] - suffix_lengths[is_repeated]

    # Every window in a piece contains its anchor, so repeated windows form one contiguous range.
    low = piece_lengths.copy()
    high = np.zeros_like(piece_lengths)
    np.minimum.at(low, piece_ids, starts)
    np.maximum.at(high, piece_ids, starts + length)
    ranges = pa.table({"anchor": anchors, "digest": digests, "low": low, "high": high})
    return ranges.filter(high > 0)

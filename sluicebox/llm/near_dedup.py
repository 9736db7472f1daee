"""Near-duplicate document detection using SimHash and bit-sliced comparison.

Fingerprints are deduplicated first, then bucketed by bit blocks using the pigeonhole principle.
Each task compares the fingerprints in a bucket over bit planes and emits a spanning forest rather
than all similar pairs. Spark then merges the forests into connected components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.bit_slices import find_pairs_within_radius
from sluicebox.llm.simhash import block_masks, simhash
from sluicebox.llm.staging import join_findings, staging
from sluicebox.llm.text import words
from sluicebox.operators.frames import skew_safe_join
from sluicebox.operators.graphs import connected_components
from sluicebox.session import materialise, get_shuffle_partitions

_CHANCE_BUCKET_SIZE = 1024


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 2**15,
) -> DataFrame:
    """Return one `doc_id, fingerprint, component_id` row per document.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id`
    is the smallest `doc_id` in the connected component. A task compares at most about twice
    `tile_rows` fingerprints; a larger bucket is split into tiles that together cover all its pairs.

    Null, empty and blank texts get a zero fingerprint, which is matched normally. Duplicate rows
    produce one row, and rows with a null `doc_id` are dropped. Texts may have any length. Other
    columns are ignored, and empty input returns no rows.
    """
    with staging(docs.sparkSession) as materializer:
        fingerprints = materialise(compute_fingerprints(docs, shingle_words))
        nodes = materialise(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
        )
        components = connected_components(
            materializer(_build_similarity_edges(nodes, max_distance, tile_rows))
        )
    labels = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return skew_safe_join(fingerprints, labels, ["fingerprint"])


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the lowest `doc_id` per `find_near_duplicate_groups` group, and rows with a null ID."""
    duplicates = find_near_duplicate_groups(docs, **options).filter(
        "doc_id <> component_id"
    )
    joined, component_col = join_findings(
        docs, duplicates.select("doc_id", "component_id")
    )
    return joined.filter(F.col(component_col).isNull()).drop(component_col)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash of each document's ASCII-lowercased word shingles, including duplicates.

    Shingles are hashed with XXH64, seed 42. A text shorter than `shingle_words` is a single shingle.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), "text"
    )
    lower_ascii = F.arrow_udf(lambda batch: pc.ascii_lower(batch), "string")
    tokenized = texts.select("doc_id", words(lower_ascii("text")).alias("words"))
    num_shingles = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    shifted_words = (
        F.slice("words", i + 1, num_shingles).alias(f"w{i}")
        for i in range(shingle_words)
    )
    shingles = tokenized.select("doc_id", F.inline_outer(F.arrays_zip(*shifted_words)))
    shingle_hash = F.when(
        F.col("w0").isNotNull(), F.xxhash64(F.concat_ws(" ", *shingles.columns[1:]))
    )
    return simhash(shingles.select("doc_id", shingle_hash.alias("hash")), ["doc_id"])


def _build_similarity_edges(nodes: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Build edges that connect all nodes whose fingerprints differ by at most `radius` bits."""
    num_nodes = nodes.count()
    masks = block_masks(radius, num_nodes, _CHANCE_BUCKET_SIZE)
    buckets = (
        F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    )

    # Most buckets are tiny, so hash-partition them into cells that a task processes in one batch.
    num_cells = max(
        4 * num_nodes * len(masks) // tile_rows,
        2 * get_shuffle_partitions(nodes.sparkSession),
    )
    bucketed = nodes.withColumn("bucket", F.explode(F.array(*buckets)))
    bucketed = bucketed.withColumn("cell", F.pmod("bucket", F.lit(num_cells)))
    band_counts = bucketed.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_rows).alias("bands")
    )
    tiled = (
        skew_safe_join(bucketed, band_counts, ["cell"])
        .withColumn("band", F.expr("pmod(xxhash64(fingerprint), bands)"))
        .withColumn("other", F.expr("explode(sequence(0, bands - 1))"))
        .filter("bands = 1 OR band <> other")
        .withColumn(
            "tile", F.expr("least(band, other) * bands + greatest(band, other)")
        )
        .select("cell", "tile", "bucket", "fingerprint", "node")
    )
    return tiled.groupBy("cell", "tile").applyInArrow(
        lambda tile: _spanning_forest(tile, radius), "node long, root long"
    )


def _spanning_forest(tile: pa.Table, radius: int) -> pa.Table:
    tile = tile.sort_by([("bucket", "ascending"), ("node", "ascending")])
    buckets, fingerprints, nodes = (
        tile[name].to_numpy() for name in ("bucket", "fingerprint", "node")
    )
    roots = np.arange(len(nodes))
    for left, right in find_pairs_within_radius(
        fingerprints.view(np.uint64), np.searchsorted(buckets, buckets), radius
    ):
        roots = _union_trees(roots, left, right)
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's trees and compress paths so every row points to its tree's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

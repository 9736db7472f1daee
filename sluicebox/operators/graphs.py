"""Graph algorithms as iterative joins that converge fast on long chains and handle hubs cheaply."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.frames import skew_safe_join
from sluicebox.session import materialise, get_shuffle_partitions

# A join of up to this many rows is small enough for one task.
SMALL_JOIN_ROWS = 1_000_000
_PATHS_PER_BAND = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected `node` with the smallest node of its `component`.

    `edges` is a two-column undirected edge list; nodes with only self-loops are excluded. This is
    the alternating large-star, small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). A neighbourhood is only ever aggregated to its minimum, never
    collected, so a high-degree node costs no more than its edges.
    """
    oriented_edges = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    oriented_edges = materialise(oriented_edges.filter("high <> low").distinct())
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialise(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.selectExpr("low AS node", "low AS component").distinct()
    return oriented_edges.selectExpr("high AS node", "low AS component").unionByName(
        roots
    )


def _min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node)).agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_safe_join(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = skew_safe_join(edges, _min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every `origin, destination` with a directed path, and the fewest hops as `distance`.

    A node is never paired with itself. A shortest path longer than `depth` is a prefix of exactly
    that length plus a known suffix, so an iteration can up to double the depth. That suits chains,
    but in a dense graph it produces many duplicate pairs. Each iteration therefore computes its
    join size first, and takes the largest step that is small or costs only a few single-hop joins.
    """
    pair_cols = ["origin", "destination"]
    distinct_edges = edges.toDF(*pair_cols).filter("origin <> destination").distinct()
    paths = frontier = materialise(distinct_edges.withColumn("distance", F.lit(1)))
    depth = 1
    while True:
        prefixes = frontier.filter(f"distance = {depth}").selectExpr(
            "origin", "destination AS via"
        )
        suffixes = paths.selectExpr("origin AS via", "destination", "distance")
        step, join_rows = _plan_path_expansion(prefixes, suffixes)
        if not join_rows:
            return paths
        suffixes = suffixes.filter(f"distance <= {step}")
        joined = (
            prefixes.join(suffixes, "via")
            if join_rows <= SMALL_JOIN_ROWS
            else _salted_join(prefixes, suffixes)
        )
        frontier = materialise(
            joined.filter("origin <> destination")
            .groupBy(*pair_cols)
            .agg((F.min("distance") + depth).alias("distance"))
            .join(paths, pair_cols, "left_anti")
        )
        paths = paths.unionByName(frontier)
        depth = depth + step


def _plan_path_expansion(prefixes: DataFrame, suffixes: DataFrame) -> tuple[int, int]:
    """Return the maximum suffix length to join in this iteration, and the join's row count."""
    prefix_counts = prefixes.groupBy("via").count()
    join_sizes = (
        skew_safe_join(suffixes, prefix_counts, ["via"])
        .groupBy("distance")
        .agg(F.sum("count"))
    )
    totals = list(
        accumulate(row_count for _, row_count in sorted(join_sizes.collect()))
    ) or [0]
    within_budget = [
        total for total in totals if total <= max(SMALL_JOIN_ROWS, 4 * totals[0])
    ]
    return len(within_budget), within_budget[-1]


def _salted_join(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Join on `via`, salting the key to spread a high-degree node's prefixes across tasks."""
    bucket_counts = prefixes.groupBy("via").agg(
        F.ceil(F.count("*") / _PATHS_PER_BAND).alias("bands")
    )
    num_partitions = get_shuffle_partitions(prefixes.sparkSession)
    join_keys = ["via", "band"]

    def add_salt(paths: DataFrame, salt_expr: str) -> DataFrame:
        salted = skew_safe_join(paths, bucket_counts, ["via"]).withColumn(
            "band", F.expr(salt_expr)
        )
        return salted.drop("bands").repartition(num_partitions, *join_keys)

    hash_salt = "pmod(xxhash64(origin), bands)"
    all_salts = "explode(sequence(0, bands - 1))"
    return add_salt(prefixes, hash_salt).join(add_salt(suffixes, all_salts), join_keys)

"""Tests comparing general-purpose operators with brute-force reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from sluicebox.operators import frames, graphs
from sluicebox.operators.baskets import find_frequent_pairs
from sluicebox.operators.current import latest_per_key, mark_current
from sluicebox.operators.frames import create_small_df
from sluicebox.operators.graphs import connected_components, shortest_paths
from sluicebox.operators.intervals import point_in_time_join
from sluicebox.operators.quantiles import exact_median
from sluicebox.operators.timeline import (
    MAX_GROUP_ROWS,
    MIN,
    SUM,
    Timeline,
    add_global_row_number,
)
from sluicebox.operators.versions import build_scd2_versions
from sluicebox.operators.zorder import zorder
from tests.builders import parse_utc, collect_multiset, get_physical_plan

KEYS = ["hot"] * 6 + ["a", "b", None]
POINT_COLUMNS = {"key": "key", "point_id": "point", "at": "time", "priority": "version"}
HOT_KEY_CASES = [
    "no hot key",
    "one hot key",
    "all keys hot",
    "too many hot keys to list",
]


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def test_latest_row_is_selected_by_descending_order_with_nulls_last(spark):
    rows = [(1, None, "z"), (1, 5, "a"), (1, 5, "b")]
    rows += [(None, 1, "a"), (None, 2, None), (2, None, None)]
    df = create_small_df(spark, rows, "id int, lsn int, file string")
    latest_rows = {(1, 5, "b"), (None, 2, None), (2, None, None)}
    assert collect_multiset(latest_per_key(df, ["id"], ["lsn", "file"])) == Counter(
        latest_rows
    )
    flagged_df = mark_current(df, ["id"], ["lsn", "file"])
    assert collect_multiset(flagged_df) == Counter(
        (*row, row in latest_rows) for row in rows
    )


def test_timeline_window_functions_match_sequential_reference(spark, rng, key_sizes):
    rows = [
        (rng.choice(KEYS), step, rng.choice([None, 1, 2, 30]))
        for step in [*range(120), None]
    ]
    df = create_small_df(spark, rows, "key string, step int, value bigint")
    timeline = Timeline.of(df, ["key"], ["step"])
    value_col = F.col("value")
    df = timeline.following(
        timeline.previous(df, "previous", value_col), "following", value_col
    )
    df = timeline.running(
        timeline.position(df, "position"), "sum_before", value_col, SUM
    )
    df = timeline.reversed().running(df, "min_after", value_col, MIN)

    expected = []
    for key in set(KEYS):
        key_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda r: (r[1] is not None, r[1]),
        )
        values = [None, *(row[2] for row in key_rows), None]
        for n, row in enumerate(key_rows, start=1):
            preceding = list(filter(None, values[:n]))
            following = filter(None, values[n + 1 :])
            aggregates = (
                sum(preceding) if preceding else None,
                min(following, default=None),
            )
            expected.append((*row, values[n - 1], values[n + 1], n, *aggregates))
    assert collect_multiset(df) == Counter(expected)


def test_rows_are_numbered_across_partitions(spark, rng, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scores = rng.choices(range(40), k=200)
    df = create_small_df(
        spark, [(score,) for score in scores], "score int"
    ).repartition(4)
    numbered_df = add_global_row_number(df, [F.desc("score")], "place").select(
        "place", "score"
    )
    assert len(collect_multiset(numbered_df, "spark_partition_id()")) > 4
    assert numbered_df.collect() == list(
        enumerate(sorted(scores, reverse=True), start=1)
    )


def test_ties_share_a_rank(spark, rng, key_sizes):
    rows = [(rng.choice(KEYS), rng.randrange(12)) for _ in range(80)]
    df = create_small_df(spark, rows, "key string, score int")
    ranked_df = Timeline.of(df, ["key"], ["score"]).reversed().rank(df, "rank")
    assert collect_multiset(ranked_df) == Counter(
        (key, score, 1 + sum(k == key and s > score for k, s in rows))
        for key, score in rows
    )


def test_medians_are_exact(spark, rng, key_sizes):
    rows = [
        (rng.choice(KEYS), rng.randrange(-50, 50), rng.randrange(1, 4))
        for _ in range(90)
    ]
    rows += [("even", 1, 2), ("even", 4, 2), ("single", 9, 1)]
    values_by_key = defaultdict(list)
    for key, value, weight in rows:
        values_by_key[key] += [value] * weight
    df = create_small_df(spark, rows, "key string, value int, weight bigint")
    medians_df = exact_median(df, ["key"], "value", "weight", "median")
    assert collect_multiset(medians_df) == Counter(
        (key, statistics.median(values)) for key, values in values_by_key.items()
    )


@pytest.mark.parametrize(
    "group_rows, listed_keys", [(1000, 9), (50, 9), (2, 9), (2, 1)], ids=HOT_KEY_CASES
)
def test_scd2_versions_match_cdc_log_replay(
    spark, rng, configure, monkeypatch, group_rows, listed_keys
):
    configure({MAX_GROUP_ROWS: group_rows})
    monkeypatch.setattr("sluicebox.operators.timeline.MAX_LISTED_KEYS", listed_keys)
    cdc_log = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(60), file, rng.random() < 0.2, city)
        for file, city in enumerate(
            rng.choices(["Velmora", "Velmora", "Ostmora", None], k=150)
        )
    ]
    expected_versions, open_versions = [], {}
    for key, lsn, _, is_deleted, city in {
        row[:2]: row for row in sorted(cdc_log)
    }.values():
        if key in open_versions and (is_deleted or open_versions[key][2] != city):
            open_versions.pop(key)[4:] = [lsn, False]
        if key not in open_versions and not is_deleted:
            open_versions[key] = [key, lsn, city, lsn, None, True]
            expected_versions.append(open_versions[key])

    df = create_small_df(
        spark, cdc_log, "id int, cdc_lsn int, file int, is_deleted boolean, city string"
    )
    changes_df = df.withColumn("cdc_event_timestamp", F.col("cdc_lsn"))
    assert collect_multiset(
        build_scd2_versions(changes_df, "id", ["city"], ["file"])
    ) == Counter(map(tuple, expected_versions))


def test_point_in_time_join_selects_highest_valid_version(spark, rng, key_sizes):
    epoch = parse_utc("1970-01-01 00:00:00")
    offsets = [sign * 4**power for power in range(0, 26, 2) for sign in (-1, 1)]
    timestamps = [
        epoch + timedelta(microseconds=offset + shift)
        for offset in offsets
        for shift in range(3)
    ]
    points = [
        (rng.randrange(9), n, rng.choice([*timestamps, None])) for n in range(900)
    ]
    intervals = [
        (rng.randrange(8), rng.choice(timestamps), rng.choice(timestamps))
        for _ in range(120)
    ]
    intervals += [(rng.randrange(8), *bounds) for bounds in pairwise(timestamps)]
    intervals += [
        (0, timestamps[0], None),
        (0, timestamps[9], None),
        (1, timestamps[-1], None),
    ]
    rng.shuffle(intervals)

    def find_highest_valid_version(key, time):
        valid_versions = (
            version
            for version, (interval_key, valid_from, valid_to) in enumerate(intervals)
            if key == interval_key
            and time
            and valid_from <= time
            and (valid_to is None or time < valid_to)
        )
        return max(valid_versions, default=None)

    schema = "key int, valid_from timestamp, valid_to timestamp, version int"
    joined_df = point_in_time_join(
        create_small_df(spark, points, "key int, point int, time timestamp"),
        create_small_df(
            spark,
            [(*interval, version) for version, interval in enumerate(intervals)],
            schema,
        ),
        **POINT_COLUMNS,
    )
    expected = Counter(
        (point, find_highest_valid_version(key, time)) for key, point, time in points
    )
    assert collect_multiset(joined_df, "point", "version") == expected


def test_point_in_time_join_avoids_row_explosion_on_overlapping_versions(spark):
    base_df = spark.range(60_000).withColumn("key", F.lit(1))
    points_df = base_df.selectExpr(
        "key", "id AS point", "timestamp_seconds(id) AS time"
    )
    nested_intervals_df = base_df.selectExpr(
        "key",
        "id AS version",
        "timestamp_seconds(id) AS valid_from",
        "timestamp_seconds(120000 - id) AS valid_to",
    )
    assert collect_multiset(
        point_in_time_join(points_df, nested_intervals_df, **POINT_COLUMNS),
        "version - point",
    ) == {0: 60_000}


def test_connected_components_handles_chains_stars_and_cycles(spark, rng):
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:380]
    cycle = nodes[380:399]
    isolated_node = nodes[399]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    df = create_small_df(
        spark,
        [*edges, *edges[:9], (isolated_node, isolated_node), (isolated_node, None)],
        "a int, b int",
    )
    expected = Counter(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    )
    assert collect_multiset(connected_components(df)) == expected


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(20_000).selectExpr("id AS a", "id + 1 AS b")
    assert collect_multiset(connected_components(chain_df), "component") == {0: 20_001}


@pytest.mark.parametrize("small_join_rows", [0, 10**6])
def test_shortest_paths_match_breadth_first_search(
    spark, rng, monkeypatch, small_join_rows
):
    monkeypatch.setattr(graphs, "SMALL_JOIN_ROWS", small_join_rows)
    monkeypatch.setattr(graphs, "_PATHS_PER_BAND", 2)
    edges = [*pairwise(range(40)), (39, 30), (5, 5), (3, 9), (3, 9)]
    edges += [(rng.randrange(50, 62), rng.randrange(50, 62)) for _ in range(20)]
    expected = Counter()
    for origin in range(62):
        seen, frontier, distance = {origin}, {origin}, 0
        while frontier := {b for a, b in edges if a in frontier} - seen:
            seen, distance = seen | frontier, distance + 1
            expected.update((origin, node, distance) for node in frontier)
    assert (
        collect_multiset(
            shortest_paths(create_small_df(spark, [*edges, (1, None)], "a int, b int"))
        )
        == expected
    )


@pytest.mark.parametrize("small_basket_items", [1, 4, 20, 1000])
def test_pair_counts_are_independent_of_basket_size_threshold(
    spark, rng, small_basket_items
):
    sizes = [60, 25, 25, 12, 8, *rng.choices([1, 2, 3, 4], k=80)]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_small_df(spark, basket_items, "basket int, item int")
    pairs_df = find_frequent_pairs(df, small_basket_items)
    assert collect_multiset(pairs_df) == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    large_basket_df = spark.range(100_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(100_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    pairs_df = find_frequent_pairs(large_basket_df.union(two_item_baskets_df))
    assert collect_multiset(
        pairs_df, "item_a % 2", "item_b - item_a", "pair_count"
    ) == {(0, 1, 2): 50_000}


def test_zorder_preserves_rows_and_clusters_both_columns_despite_skew(spark):
    df = spark.range(12_000).selectExpr(
        "id",
        "if(id % 3 = 0, 7, nullif(pow(id, 3), 1)) AS x",
        "timestamp_seconds(hash(id)) AS y",
    )
    clustered_df = zorder(df, ["x", "y"], 16)
    assert frames.fingerprint(clustered_df) == frames.fingerprint(df)

    partition_stats_df = clustered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.expr("(cbrt(max(x)) - cbrt(min(x))) / 12000 AS x"),
        F.expr("(unix_seconds(max(y)) - unix_seconds(min(y))) / pow(2, 32) AS y"),
    )
    num_partitions, max_rows, mean_x_span, mean_y_span = partition_stats_df.selectExpr(
        "count(*)", "max(rows)", "avg(x)", "avg(y)"
    ).first()
    assert num_partitions == 16 and max_rows < 1.5 * 12_000 / 16
    assert mean_x_span < 0.6 and mean_y_span < 0.6


def test_zorder_rejects_string_columns(spark):
    with pytest.raises(TypeError, match="name is string"):
        zorder(create_small_df(spark, [], "name string"), ["name"], 2)


def test_fingerprint_detects_null_positions_and_duplicates_but_ignores_row_order(spark):
    def hash_rows(*rows):
        return frames.fingerprint(create_small_df(spark, rows, "a string, b string"))

    row_a, row_b = ("x", None), (None, "x")
    assert hash_rows(row_a, row_b) == hash_rows(row_b, row_a)
    assert (
        len(
            {
                hash_rows(row_a),
                hash_rows(row_b),
                hash_rows(row_a, row_a),
                hash_rows(row_b, row_b),
                hash_rows(),
            }
        )
        == 5
    )


def test_empty_preview_preserves_schema_and_has_zero_row_count(spark):
    df = spark.range(5)
    empty_df = frames.preview(df, 0)
    assert empty_df.schema == df.schema
    assert set(collect_multiset(frames.preview(df, 2, [F.desc("id")]), "id")) == {3, 4}
    assert set(collect_multiset(frames.count_table_rows({"a": df, "b": empty_df}))) == {
        ("a", 5),
        ("b", 0),
    }


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (100, False)])
def test_table_is_broadcast_only_below_size_threshold(
    spark, configure, monkeypatch, limit, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
    joined_df = frames.skew_safe_join(
        spark.range(500), frames.broadcast_if_small(spark.range(99)), ["id"]
    )
    assert (
        "Broadcast" in get_physical_plan(joined_df)
    ) == is_broadcast and joined_df.count() == 99


def test_collect_control_rows_rejects_oversized_table(spark):
    with pytest.raises(ValueError, match="rules"):
        frames.collect_control_rows(spark.range(frames.MAX_CONTROL_ROWS + 1), "rules")

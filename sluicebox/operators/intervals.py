"""Point-in-time joins against validity intervals, without a per-key Cartesian product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.current import latest_per_key
from sluicebox.operators.frames import skew_safe_join, union_all
from sluicebox.operators.timeline import MAX, MIN, Timeline
from sluicebox.session import checkpoint

# Cell widths grow 64-fold per grid level; the widest cell covers half the timestamp range.
_GRID_STEP_BITS = 6
_MAX_GRID_BITS = 63
_MAX_EPOCH_MICROS = 2**63 - 1


def point_in_time_join(
    points: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    point_id: str,
    at: str,
    priority: str,
) -> DataFrame:
    """Left join each point to the version of its key for which `valid_from <= at < valid_to`.

    A null `valid_to` is open-ended. Where versions overlap, the highest `priority` is used.

    An equi-join on the key alone would test each of a hot key's points against each of its
    versions. Instead, a version is binned into the one or two cells it overlaps on a grid whose
    cell width roughly matches its duration, and a point probes one cell on each grid its key uses.
    """
    grid_level = f"ceil(log2(double(_last) - _first + 1) / {_GRID_STEP_BITS})"
    binned_versions = (
        _limit_overlap_depth(versions, key, priority)
        .withColumn(
            "_bits",
            F.expr(f"int(least({grid_level} * {_GRID_STEP_BITS}, {_MAX_GRID_BITS}))"),
        )
        .withColumn(
            "_cell", F.expr("explode(sequence(_first >> _bits, _last >> _bits))")
        )
    )
    probes = skew_safe_join(
        points, binned_versions.select(key, "_bits").distinct(), [key], "left"
    )
    probes = probes.withColumn("_cell", F.expr(f"unix_micros({at}) >> _bits"))
    in_interval = f"unix_micros({at}) >= _first AND unix_micros({at}) <= _last"
    joined = skew_safe_join(
        probes, binned_versions, [key, "_bits", "_cell"], "left", in_interval
    )
    return latest_per_key(joined, [point_id], [priority]).drop(
        "_first", "_last", "_bits", "_cell"
    )


def _limit_overlap_depth(versions: DataFrame, key: str, priority: str) -> DataFrame:
    """Convert versions to microsecond intervals `[_first, _last]` that overlap at most 64 deep.

    As in an interval tree, the time range is bisected recursively and each interval belongs to the
    first split point it crosses. Intervals at one split point all overlap, so the higher-priority
    ones cover a contiguous range, and only the parts of an interval outside that range are kept.
    """
    intervals = checkpoint(
        versions.withColumn("_first", F.unix_micros("valid_from"))
        .withColumn(
            "_last", F.expr(f"coalesce(unix_micros(valid_to) - 1, {_MAX_EPOCH_MICROS})")
        )
        .filter("_first <= _last")
        .withColumn("_depth", F.expr("length(bin(_first ^ _last))"))
        .withColumn("_cut", F.expr("if(_depth = 64, 0, _first >> _depth)"))
    )

    def add_covered_range(df: DataFrame, timeline: Timeline) -> DataFrame:
        df = timeline.running(df, "_hidden_first", F.col("_first"), MIN)
        return timeline.running(df, "_hidden_last", F.col("_last"), MAX)

    by_priority_desc = Timeline.of(
        intervals, [key, "_depth", "_cut"], [priority]
    ).reversed()
    uncovered_ranges = """stack(2,
        _first, least(_last, _hidden_first - 1),
        if(_hidden_last < _last, greatest(_first, _hidden_last + 1), NULL), _last
    ) AS (_first, _last)"""
    return (
        union_all(
            add_covered_range(*part) for part in by_priority_desc.parts(intervals)
        )
        .selectExpr(*versions.columns, uncovered_ranges)
        .filter("_first <= _last")
    )

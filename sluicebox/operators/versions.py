"""Build type 2 slowly changing dimensions (SCD2) from a CDC log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluicebox.operators.current import latest_per_key
from sluicebox.operators.frames import union_all
from sluicebox.operators.timeline import Timeline


def build_scd2_versions(
    changes: DataFrame, key: str, attributes: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return one row per period in which a key's `attributes` were unchanged.

    `changes` has the CDC columns of a silver table. Changes with the same key and LSN are
    deduplicated, keeping the highest by `precedence`. A delete closes the open version and a later
    insert opens a new one. A version is valid from `valid_from` (inclusive) to `valid_to`
    (exclusive), which is null for the current version.
    """
    parts = Timeline.of(changes, [key], ["cdc_lsn"]).parts(changes)
    return union_all(_derive_versions(*part, attributes, precedence) for part in parts)


def _derive_versions(
    changes: DataFrame,
    timeline: Timeline,
    attributes: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    (key,) = timeline.keys
    if not timeline.split:
        # With no hot keys, one shuffle by key can serve the deduplication and both windows.
        changes = changes.repartition(key)

    # A deleted key has a null state, just like a key before its first change.
    state = F.when(~F.col("is_deleted"), F.struct(*attributes))
    deduped = latest_per_key(changes, [key, "cdc_lsn"], precedence)
    transitions = timeline.previous(deduped, "_before", state).filter(
        ~state.eqNullSafe(F.col("_before"))
    )
    return (
        timeline.following(
            transitions.drop("_before"), "_closing", F.struct("cdc_event_timestamp")
        )
        .filter("NOT is_deleted")
        .selectExpr(
            key,
            "cdc_lsn AS version_lsn",
            *attributes,
            "cdc_event_timestamp AS valid_from",
            "_closing.cdc_event_timestamp AS valid_to",
            "_closing IS NULL AS is_current",
        )
    )

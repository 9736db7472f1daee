"""Shared helpers for the JSON record feeds, which resend a record whenever it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluicebox.feeds import RECORD_ORDER
from sluicebox.operators.current import latest_per_key

VALID_RATING = "rating BETWEEN 1 AND 5"


def latest_records(bronze_records: DataFrame, key: str) -> DataFrame:
    """Return the most recently ingested record for each key, dropping records with a null key."""
    return latest_per_key(bronze_records.dropna(subset=key), [key], RECORD_ORDER)

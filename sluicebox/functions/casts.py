"""Safe casts that return null for invalid values instead of failing the job."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.feeds import MONEY_TYPE

MONEY_TOTAL_TYPE = "decimal(38,2)"

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Spark's casts are too permissive for source data: they accept exponents, control characters, etc.
_TYPE_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    MONEY_TYPE: DECIMAL_PATTERN,
    "boolean": "(?i:true|t|yes|y|1|false|f|no|n|0)",
}


def _cast_if_matching(column: str, pattern: str, data_type: str) -> Column:
    # Matching first also avoids the cost of a JVM exception for each failed `try_cast`.
    text = F.col(column)
    return F.when(text.rlike(rf"\A{pattern}\z"), text).try_cast(data_type)


def parse_text(column: str, data_type: str) -> Column:
    """Parse an integer, money amount (rounded half up) or boolean, ignoring whitespace padding."""
    return _cast_if_matching(column, rf"\s*{_TYPE_PATTERNS[data_type]}\s*", data_type)


def parse_date(column: str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return _cast_if_matching(column, r"(?!0000)\d{4}-\d\d-\d\d", "date")


def sum_money(amount: Column | str) -> Column:
    """Return the exact decimal sum of `amount`, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount), MONEY_TOTAL_TYPE)


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Replace null with 0 and cast to `data_type`."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null on division by zero."""
    return F.try_divide(F.call_function("double", numerator), denominator)


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal in one call, avoiding the per-element calls of `F.lit`."""
    return F.from_json(F.lit(json.dumps(value)), data_type)

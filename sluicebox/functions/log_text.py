"""Parse log lines in the format `yyyy-MM-dd HH:mm:ss LEVEL key=value ...`."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluicebox.feeds import MONEY_TYPE

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_VALUE_PATTERNS = {"string": r"\S+", "bigint": r"\d+", MONEY_TYPE: r"[\d.]+"}


def parse_log_timestamp(line: Column | str) -> Column:
    """Parse the leading timestamp as UTC, returning null if it is missing or invalid."""
    has_timestamp = F.rlike(line, F.lit(rf"\A(?!0000){_TIMESTAMP_PATTERN}"))
    timestamp_text = F.concat(
        F.substring(line, 1, len("yyyy-MM-dd HH:mm:ss")), F.lit("Z")
    )
    return F.when(has_timestamp, timestamp_text).try_cast("timestamp")


def parse_log_level(line: Column | str) -> Column:
    """Extract the log level after the leading timestamp, or '' if it is missing."""
    return F.regexp_extract(line, rf"\A{_TIMESTAMP_PATTERN}\s+(\w+)", 1)


def parse_log_value(line: Column | str, key: str, data_type: str = "string") -> Column:
    """Extract the first non-empty value of `key`, defaulting to '' (strings) or null (numbers).

    The key must start the line or follow whitespace, so `status` does not match
    `payment_status`. The lookbehind for this comes *after* the key: a pattern that starts with
    a literal lets the regex engine skip through the line, which is several times faster.
    """
    prefix = f"{re.escape(key)}="
    pattern = rf"{prefix}(?<!\S{prefix})({_VALUE_PATTERNS[data_type]})"
    if data_type == "string":
        return F.regexp_extract(line, pattern, 1)
    # A non-match must be null before the cast, because casting '' costs a JVM exception per row.
    return F.get(F.regexp_extract_all(line, F.lit(pattern)), 0).try_cast(data_type)

"""Strict parsing of JSON documents that contain one object or an array of objects."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_VALIDATION_SCHEMA = "documents array<array<struct<seal string>>>, error string"

# With this setting, a variant keeps the last value of a duplicate key.
VARIANT_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _starts_with_object(text: Column) -> Column:
    return text.rlike(r"\A\s*\{")


def _as_array(text: Column) -> Column:
    return F.when(
        _starts_with_object(text), F.concat(F.lit("["), text, F.lit("]"))
    ).otherwise(text)


def is_valid_json_records(text: Column) -> Column:
    """Check whether the entire text is one JSON object or one array of objects. Never null.

    `from_json` ignores trailing content after the first value, so the text is wrapped in an array
    between two random sentinels. If malformed input alters the wrapper's structure, at least one
    sentinel is missing from its expected position.
    """
    sentinel = uuid.uuid4().hex
    sentinel_json = f'[{{"seal":"{sentinel}"}}]'
    wrapped_json = F.concat(
        F.lit(f'{{"documents":[{sentinel_json},'),
        _as_array(text),
        F.lit(f",{sentinel_json}]}}"),
    )
    parsed_wrapper = F.from_json(
        wrapped_json,
        _VALIDATION_SCHEMA,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"},
    )

    def is_valid(parsed: Column) -> Column:
        before, records, after = (F.get(parsed["documents"], i) for i in range(3))
        return (
            (F.get(before, 0)["seal"] == sentinel)
            & (F.get(after, 0)["seal"] == sentinel)
            & parsed["error"].isNull()
            & F.forall(records, lambda record: record.isNotNull())
            & (~_starts_with_object(text) | (F.size(records) == 1))
        )

    # Bind the wrapper to a lambda variable so it is parsed only once for all five checks.
    return F.exists(F.array(parsed_wrapper), is_valid).eqNullSafe(True)


def is_single_json_object(text: Column) -> Column:
    """Check whether the entire text is exactly one JSON object. Never null."""
    return _starts_with_object(text) & is_valid_json_records(text)


def parse_records(text: Column, schema: str) -> Column:
    """Parse a valid JSON document into an array of structs.

    Fields that are missing or do not match their numeric or nested type are null.
    """
    return F.from_json(
        _as_array(text), f"array<struct<{schema}>>", _STRICT_JSON_OPTIONS
    )


def split_json_records(text: Column) -> Column:
    """Split a valid JSON document into an array of JSON strings, one per record."""
    return F.from_json(_as_array(text), "array<string>", _STRICT_JSON_OPTIONS)


def append_json_field(text: Column, name: str, value: Column) -> Column:
    """Append a struct as the last field of a JSON object, preserving the existing text."""
    unclosed_json = F.regexp_replace(text, r"\}\s*\z", "")
    separator = F.when(text.rlike(r"\A\s*\{\s*\}"), "").otherwise(",")
    return F.concat(
        unclosed_json, separator, F.lit(f'"{name}":'), F.to_json(value), F.lit("}")
    )

"""Additive schema evolution: fields may be added at any depth, but never change type."""

from __future__ import annotations

from pyspark.sql.types import DataType, StructField, StructType


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Recursively append new fields from `other` to `schema`. Case-insensitive, like Spark."""
    fields = {field.name.lower(): field for field in schema}
    for other_field in other:
        field = fields.setdefault(other_field.name.lower(), other_field)
        if isinstance(field.dataType, StructType) and isinstance(
            other_field.dataType, StructType
        ):
            merged_type = merge_schemas(field.dataType, other_field.dataType)
            fields[field.name.lower()] = StructField(
                field.name, merged_type, field.nullable
            )
    return StructType(list(fields.values()))


def contains(superset: DataType, subset: DataType) -> bool:
    """Check whether `superset` has every field of `subset`, with the same type."""
    if not (isinstance(superset, StructType) and isinstance(subset, StructType)):
        return superset.simpleString() == subset.simpleString()
    return all(
        field.name in superset.names
        and contains(superset[field.name].dataType, field.dataType)
        for field in subset
    )

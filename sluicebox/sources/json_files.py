"""Parse JSON documents into rows and quarantine malformed input."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sluicebox.feeds import Feed, FeedKind
from sluicebox.functions.json_text import (
    VARIANT_SETTINGS,
    parse_records,
    split_json_records,
)
from sluicebox.functions.schemas import merge_schemas
from sluicebox.session import default_settings, materialise
from sluicebox.sources.warehouse import Warehouse

MALFORMED_TABLE = "governance.malformed_inputs"
RAW_RECORD = "raw_record"

_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_LEVELS_PER_PASS = 8


def explode_records(
    documents: DataFrame, schema: str, keep_text: bool = False
) -> DataFrame:
    """Explode each valid JSON document in the `text` column into one row per record.

    Each row has the fields in `schema`, the record's zero-based `record_position`, and the
    document's other columns. If `keep_text` is set, the record's JSON is included as `RAW_RECORD`.
    """
    passthrough_columns = [name for name in documents.columns if name != "text"]
    text = F.col("text")
    arrays = {"record": parse_records(text, schema)}
    if keep_text:
        arrays[RAW_RECORD] = split_json_records(text)
    zipped = F.arrays_zip(*(array.alias(name) for name, array in arrays.items()))
    exploded = documents.select(
        *passthrough_columns, F.posexplode(zipped).alias("record_position", "parts")
    )
    exploded = exploded.select("parts.*", "record_position", *passthrough_columns)
    return exploded.select(
        *map(_extract_field, exploded.schema["record"].dataType), *exploded.columns[1:]
    )


def explode_feed_records(
    documents: DataFrame, feed: Feed, schema: str | None = None, keep_text: bool = False
) -> DataFrame:
    """Apply `explode_records` with the feed's declared schema, or a wider `schema` if given."""
    schema = schema or feed.raw_schema
    if feed.kind is not FeedKind.CHANGES:
        return explode_records(documents, schema, keep_text)
    # Parse `op` as a variant: as a string, a number or object would be accepted as an operation.
    variant_schema = StructType.fromDDL(schema)
    variant_schema["payload"].dataType["op"].dataType = VariantType()
    records = explode_records(documents, variant_schema.toDDL(), keep_text)
    op = F.expr(
        "if(schema_of_variant(payload.op) = 'STRING', string(payload.op), NULL)"
    )
    return records.withColumn("payload", F.col("payload").withField("op", op))


def infer_fields(documents: DataFrame) -> StructType:
    """Infer the record schema of the valid JSON documents in `text`, omitting all-null fields.

    Array elements and mixed-type fields are typed as strings.
    """
    with default_settings(documents.sparkSession, VARIANT_SETTINGS):
        records = documents.select(
            F.explode(split_json_records(F.col("text"))).alias("record")
        )
        variant_schema = records.agg(
            F.schema_of_variant_agg(F.try_parse_json("record"))
        ).first()[0]
    ddl = re.sub(
        r"(`(?:[^`]|``)*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_schema
    )
    return _to_storable_type(DataType.fromDDL(ddl)) or StructType()


def _to_storable_type(inferred: DataType) -> DataType | None:
    match inferred:
        case StructType():
            field_types = (
                (field.name, _to_storable_type(field.dataType))
                for field in inferred
                if field.name
            )
            fields = [
                StructField(name, dtype)
                for name, dtype in field_types
                if dtype is not None
            ]
            return merge_schemas(StructType(), StructType(fields)) if fields else None
        case ArrayType():
            return ArrayType(StringType())
        case DecimalType():
            return DoubleType()
        case VariantType():
            return StringType()
        case NullType():
            return None
    return inferred


def flatten_record_values(records: DataFrame) -> DataFrame:
    """Flatten `RAW_RECORD` into one row per non-null scalar at any depth, keeping other columns.

    `field_path` is the dot-separated path of field names and array indexes. Numbers and numeric
    strings go in `number_value`; other strings and booleans go in `text_value`.
    """
    passthrough_columns = [name for name in records.columns if name != RAW_RECORD]
    map_expr = "try_cast(value AS map<string, variant>)"
    array_expr = "try_cast(value AS array<variant>)"
    format_child = (
        "struct(concat_ws('.', field_path, {}) AS field_path, {} AS value)".format
    )
    children_expr = f"""inline(coalesce(
        transform(map_entries({map_expr}), member -> {format_child("member.key", "member.value")}),
        transform({array_expr}, (element, n) -> {format_child("n", "element")}),
        array(struct(field_path, value))))"""

    with default_settings(records.sparkSession, VARIANT_SETTINGS):
        root_exprs = "string(NULL) AS field_path", f"parse_json({RAW_RECORD}) AS value"
        nodes, has_nested = records.selectExpr(*passthrough_columns, *root_exprs), True
        while has_nested:
            for _ in range(_LEVELS_PER_PASS):
                nodes = nodes.selectExpr(*passthrough_columns, children_expr)
            nodes = materialise(nodes)
            has_nested = not nodes.filter(
                f"{map_expr} IS NOT NULL OR {array_expr} IS NOT NULL"
            ).isEmpty()

    text = F.col("value").cast("string")
    is_number = ~F.schema_of_variant("value").isin("STRING", "BOOLEAN") | text.rlike(
        _JSON_NUMBER
    )
    return nodes.filter(text.isNotNull()).select(
        *passthrough_columns,
        "field_path",
        F.when(is_number, text).cast("double").alias("number_value"),
        F.when(~is_number, text).alias("text_value"),
    )


def _extract_field(field: StructField) -> Column:
    value = F.col("record")[field.name]
    if isinstance(field.dataType, DoubleType):
        # The parser returns infinity for numbers that overflow a double.
        value = F.when(F.abs(value) < float("inf"), value)
    return value.alias(field.name)


def quarantine_unreadable_inputs(
    warehouse: Warehouse, inputs: DataFrame, load_id: str
) -> None:
    """Store a load's malformed inputs (`source_name, source_file_name, content`) for inspection."""
    quarantined = inputs.selectExpr(
        "source_name",
        "source_file_name",
        "binary(content) AS content",
        "current_timestamp() AS error_timestamp",
    )
    warehouse.replace_slice(MALFORMED_TABLE, quarantined, load_id=load_id)

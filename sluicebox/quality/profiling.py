"""Profile raw data: string column statistics and schema drift in CSV headers and JSON fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, SNAPSHOT_FEEDS
from sluicebox.functions.casts import collection_literal
from sluicebox.functions.csv_text import parse_header
from sluicebox.functions.json_text import (
    VARIANT_SETTINGS,
    is_valid_json_records,
    split_json_records,
)
from sluicebox.functions.paths import has_extension, top_folder
from sluicebox.operators.frames import (
    create_small_df,
    quoted,
    union_all,
    union_with_labels,
)
from sluicebox.session import default_settings, materialise

COLUMN_KEY = ("table_name", "column_name")


def value_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `frequency` of each `value`, including null, per column of all-string tables."""
    unpivoted_dfs = {
        table: df.unpivot([], list(map(quoted, df.columns)), "column_name", "value")
        for table, df in tables.items()
    }
    grouped = union_with_labels(unpivoted_dfs, "table_name").groupBy(
        *COLUMN_KEY, "value"
    )
    return grouped.agg(F.count("*").alias("frequency"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact null, distinct and padded value counts and the mode of each string column.

    Ties for the mode resolve to the smallest value. Each table is scanned once.
    """
    frequencies_df = value_frequencies(tables)
    # A zero-frequency row per column keeps the columns of empty tables in the profile.
    placeholders_df = create_small_df(
        frequencies_df.sparkSession,
        [(table, name, None, 0) for table, df in tables.items() for name in df.columns],
        "table_name string, column_name string, value string, frequency bigint",
    )
    metric_exprs = (
        "sum(frequency) AS row_count",
        "sum(if(value IS NULL, frequency, 0)) AS null_count",
        "count(value) AS distinct_count",
        "sum(if(value LIKE ' %' OR value LIKE '% ', frequency, 0)) AS padded_count",
        "max(length(value)) AS max_length",
        "min_by(value, struct(-frequency, value)) FILTER (WHERE value IS NOT NULL) AS top_value",
        "max(if(value IS NULL, 0, frequency)) AS top_count",
    )
    return (
        frequencies_df.unionByName(placeholders_df)
        .groupBy(*COLUMN_KEY)
        .agg(*map(F.expr, metric_exprs))
    )


def csv_header_history(files_df: DataFrame) -> DataFrame:
    """Return each CSV feed's headers, their drift from the declared header, and when they occurred.

    `files_df` holds the `file_path, modified_at, file_content` of non-hidden files.
    """
    declared_headers = {name: FEEDS[name].field_names for name in SNAPSHOT_FEEDS}
    expected_header = collection_literal(
        declared_headers, "map<string, array<string>>"
    )[F.col("source_name")]
    first_line = F.regexp_extract("file_content", r"[^\r\n ][^\r\n]*", 0)
    return (
        files_df.withColumn("source_name", top_folder(F.col("file_path")))
        .filter(F.col("source_name").isin(*SNAPSHOT_FEEDS))
        .groupBy("source_name", parse_header(first_line).alias("names"))
        .agg(F.count("*").alias("file_count"), *_first_and_last_seen())
        .withColumn("expected", expected_header)
        .selectExpr(
            "source_name",
            "array_join(names, ',') AS header",
            "array_join(array_except(expected, names), ',') AS missing_columns",
            "array_join(array_except(names, expected), ',') AS unexpected_columns",
            "array_intersect(names, expected) <> array_intersect(expected, names) AS is_reordered",
            "file_count",
            "first_seen",
            "last_seen",
        )
    )


def _first_and_last_seen() -> tuple[Column, Column]:
    return F.min("modified_at").alias("first_seen"), F.max("modified_at").alias(
        "last_seen"
    )


def json_field_history(files_df: DataFrame) -> DataFrame:
    """Return record counts and first/last seen times per source, dotted field path and JSON type.

    See `csv_header_history` for `files_df`. Records are grouped by schema, and only one sample per
    schema is flattened, one nesting level at a time.
    """
    path = F.col("file_path")
    content = F.col("file_content")
    documents_df = files_df.filter(
        has_extension(path, "json")
        & path.contains("/")
        & is_valid_json_records(content)
    )
    explode_expr = "explode(try_cast(value AS map<string, variant>)) AS (name, member)"
    json_type = """CASE regexp_extract(schema_of_variant(member), '^[A-Z]+', 0)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'VOID' THEN 'null' ELSE 'number' END AS json_type"""
    field_exprs = (
        "concat_ws('.', field_path, name) AS field_path",
        json_type,
        "member AS value",
    )
    summary_columns = ("source_name", "shape", "records", "first_seen", "last_seen")

    with default_settings(files_df.sparkSession, VARIANT_SETTINGS):
        objects_df = (
            documents_df.withColumn("record", F.explode(split_json_records(content)))
            .withColumn("shape", F.md5(F.schema_of_variant(F.parse_json("record"))))
            .groupBy(top_folder(path).alias("source_name"), "shape")
            .agg(
                F.count("*").alias("records"),
                *_first_and_last_seen(),
                F.min("record").alias("one"),
            )
            .selectExpr(
                *summary_columns,
                "string(NULL) AS field_path",
                "parse_json(one) AS value",
            )
        )
        level_dfs = []
        while not level_dfs or not objects_df.isEmpty():
            fields_df = objects_df.selectExpr("*", explode_expr).selectExpr(
                *summary_columns, *field_exprs
            )
            level_dfs.append(materialise(fields_df))
            objects_df = level_dfs[-1].filter("json_type = 'object'")
    return (
        union_all(level_dfs)
        .drop("value")
        .distinct()
        .groupBy("source_name", "field_path", "json_type")
        .agg(
            F.sum("records").alias("record_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )

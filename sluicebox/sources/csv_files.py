"""Read CSV files, resolving columns by name from each file's header.

Spark's CSV reader applies one schema to all files by position, so a file with reordered columns
silently swaps values. This module scans files as splittable text and joins each line to its
file's header instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.functions.csv_text import parse_header, split_fields
from sluicebox.operators.frames import broadcast_if_small, skew_safe_join
from sluicebox.sources.filesystem import escape_glob

_LINE_COLUMNS = ("text", "block_start", "place")


def with_line_position(scan_df: DataFrame) -> DataFrame:
    """Drop blank lines and add a `place` column that sorts in file order.

    `scan_df` must have `source_file_name, text, block_start` and come directly from a text reader,
    with no shuffle in between. Such a scan always yields the same rows in the same order, which
    makes the positions deterministic.
    """
    line_position = F.struct(
        "block_start", F.monotonically_increasing_id().alias("line")
    )
    return scan_df.filter("trim(text) <> ''").withColumn("place", line_position)


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the trimmed column `names` and position (`header_place`) of each file's first line."""
    first_lines_df = lines_df.groupBy("source_file_name").agg(
        F.min(F.struct("place", "text")).alias("first")
    )
    names = parse_header(F.col("first.text")).alias("names")
    return first_lines_df.select(
        "source_file_name", F.col("first.place").alias("header_place"), names
    )


def parse_by_header(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data line into string `columns` and `rescued_data`, keeping passthrough columns.

    Empty or missing fields are null. Unexpected fields are stored in `rescued_data` as a JSON
    object; those beyond the header, or under a duplicate name, are named `_c<position>`.
    """
    expected_names = F.array(*map(F.lit, columns))
    field_indices = F.transform(
        expected_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    headers_df = broadcast_if_small(
        parse_headers(lines_df).withColumn("slots", field_indices)
    )
    data_df = (
        skew_safe_join(lines_df, headers_df, ["source_file_name"])
        .filter("place <> header_place")
        .withColumn("fields", split_fields(F.col("text")))
    )
    parsed_cols = (
        F.expr(f"nullif(get(fields, slots[{index}]), '')").alias(name)
        for index, name in enumerate(columns)
    )
    passthrough_cols = (name for name in lines_df.columns if name not in _LINE_COLUMNS)
    return data_df.select(
        *parsed_cols, _rescued_fields().alias("rescued_data"), *passthrough_cols
    )


def _rescued_fields() -> Column:
    def rescue_if_unmapped(value: Column, position: Column) -> Column:
        name = F.get("names", position)
        is_first_occurrence = F.array_position("names", name) == position + 1
        name = F.when(is_first_occurrence, name).otherwise(
            F.concat(F.lit("_c"), position)
        )
        is_unmapped = (value != "") & ~F.array_contains("slots", position)
        return F.when(is_unmapped, F.struct(name.alias("name"), value.alias("value")))

    def to_json_member(field: Column) -> Column:
        json_object = F.to_json(F.create_map(field["name"], field["value"]))
        return F.btrim(json_object, F.lit("{}"))

    fields = F.sort_array(F.array_compact(F.transform("fields", rescue_if_unmapped)))
    json_members = F.nullif(
        F.array_join(F.transform(fields, to_json_member), ","), F.lit("")
    )
    return F.concat(F.lit("{"), json_members, F.lit("}"))


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read `columns` by name from a CSV file or a directory of CSV files."""
    scan_df = spark.read.text(escape_glob(path)).selectExpr(
        "_metadata.file_path AS source_file_name",
        "value AS text",
        "_metadata.file_block_start AS block_start",
    )
    return parse_by_header(with_line_position(scan_df), columns)

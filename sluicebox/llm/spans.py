"""Merge, extract and remove spans: `[start, end)` byte ranges in UTF-8 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.llm.staging import group_with_texts
from sluicebox.llm.text import let, coalesce_empty

_SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def coalesce_spans(spans: Column | str) -> Column:
    return F.coalesce(spans, F.array().cast(_SPANS_SCHEMA))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `doc_id, start, end` rows into sorted `spans` per document."""
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("apart").over(window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def with_span_content(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a `content` column with the bytes of each `doc_id, start, end` span in `texts`."""

    def add_content(data: Column) -> Column:
        return F.transform(
            "rows", lambda span: span.withField("content", _slice(data, span))
        )

    with_content = group_with_texts(spans, texts).select(
        F.inline(let(F.col("text").cast("binary"), add_content))
    )
    return with_content.filter("octet_length(content) = end - start")


def extract_spans(text: Column | str, spans: Column) -> Column:
    """Concatenate the given spans of `text`. Splitting a character produces invalid UTF-8."""

    def slice_spans(data: Column) -> Column:
        return F.transform(spans, lambda span: _slice(data, span).cast("string"))

    return F.array_join(let(coalesce_empty(text).cast("binary"), slice_spans), "")


def remove_spans(text: Column | str, spans: Column) -> Column:
    """Remove `spans` from `text`. The spans must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(coalesce_empty(text)))
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return extract_spans(text, gaps)


def _slice(data: Column, span: Column) -> Column:
    return F.substring(data, span["start"] + 1, span["end"] - span["start"])

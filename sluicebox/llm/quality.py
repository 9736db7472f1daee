"""Quality rules: compute text metrics, strip per-host boilerplate and flag low-quality documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.llm.staging import (
    Materializer,
    join_findings,
    staging,
    unique_column_name,
)
from sluicebox.llm.text import (
    WORD_PATTERN,
    let,
    split_lines,
    explode_lines,
    coalesce_empty,
    select_lines,
    remove_lines,
    words,
)
from sluicebox.operators.frames import skew_safe_join

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality checks and boilerplate detection.

    A line is boilerplate for a host if it appears in more than `max_line_documents` of the host's
    documents and in more than `max_line_share` of them. Regardless of share, it is also boilerplate
    if it appears in more than `max_line_texts` distinct texts of the host; duplicate texts count
    once. A document is rejected if boilerplate removal leaves fewer than `min_words` words, or less
    than `min_kept_percent` of its original words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_kept_percent: int = 25
    max_line_texts: int = 100


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text` and check each document against `limits`.

    Adds the `QUALITY_METRICS` of the input text (see `compute_quality_metrics`), `base_failed`
    (input too short or too repetitive), `n_boilerplate_lines`, and `kept` (passes the base checks
    and retains enough words). Lines are compared by their lowercased letters only, so a line
    without letters is never boilerplate.

    Null or empty texts have no words and fail. Null is treated as a regular host. A document counts
    once towards a line's frequency, even if the line or row is duplicated. Rows with a null
    `doc_id` get metrics and flags, but no lines are removed. Texts may have any length. Other
    columns pass through, and empty input returns no rows.
    """
    metrics_col = unique_column_name(docs, "_measures")
    # Exploding blocks pushdown of later filters, which would recompute the metrics.
    with_metrics = docs.withColumn(
        metrics_col, F.explode(F.array(compute_quality_metrics(coalesce_empty("text"))))
    )
    with staging(docs.sparkSession) as materializer:
        joined, boilerplate_col = join_findings(
            with_metrics, _find_boilerplate_lines(docs, host, limits, materializer)
        )

    removed_lines = F.coalesce(boilerplate_col, F.array().cast("array<int>"))
    total_words = F.col(metrics_col)["n_words"]
    repeated_words = F.col(metrics_col)["n_repeat_words"]
    removed_words = F.size(
        words(F.array_join(select_lines("text", removed_lines), " "))
    )
    remaining_words = total_words - F.when(
        F.col(boilerplate_col).isNull(), 0
    ).otherwise(removed_words)
    base_failed = (total_words < limits.min_words) | (
        100 * repeated_words > limits.max_repeat_percent * total_words
    )
    retention_threshold = F.greatest(
        F.lit(100 * limits.min_words), limits.min_kept_percent * total_words
    )
    quality_cols = {
        **{name: F.col(metrics_col)[name] for name in QUALITY_METRICS},
        "base_failed": base_failed,
        "n_boilerplate_lines": F.size(removed_lines).cast("long"),
        "kept": ~base_failed & (100 * remaining_words >= retention_threshold),
    }
    cleaned_text = remove_lines(F.col("text"), F.col(boilerplate_col))
    return (
        joined.withColumns(quality_cols)
        .withColumn("text", cleaned_text)
        .drop(metrics_col, boilerplate_col)
    )


def compute_quality_metrics(text: Column) -> Column:
    """Return a struct of the `QUALITY_METRICS`.

    The metrics count words, code points in words, the characters `#*$%&|<>`, lines that contain a
    word and duplicate an earlier line, and words covered by 5-grams that occur more than once.
    """
    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(tokens: Column) -> Column:
        values = (
            F.size(tokens),
            F.length(F.array_join(tokens, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            let(lines_with_words, _count_duplicates),
            _count_words_in_repeats(tokens),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(QUALITY_METRICS, values)
            )
        )

    return let(words(text), build_metrics)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeats(tokens: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(tokens) - _REPEAT_WINDOW)

    def hash_ngrams(word_hashes: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(word_hashes, start + i) for i in range(_REPEAT_WINDOW))
            ),
        )

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash = F.get(sorted_ngrams, index - 1)["hash"]
            next_hash = F.get(sorted_ngrams, index + 1)["hash"]
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        indexed_ngrams = F.transform(
            hashes,
            lambda value, start: F.struct(value.alias("hash"), start.alias("at")),
        )
        repeated_words = let(
            let(F.sort_array(indexed_ngrams), find_duplicate_positions),
            count_covered_words,
        )
        return F.when(_count_duplicates(hashes) == 0, 0).otherwise(repeated_words)

    ngram_hashes = let(F.transform(tokens, lambda word: F.xxhash64(word)), hash_ngrams)
    return F.when(F.size(tokens) <= _REPEAT_WINDOW, 0).otherwise(
        let(ngram_hashes, count_repeated_words)
    )


def _find_boilerplate_lines(
    docs: DataFrame,
    host: Column | str,
    limits: QualityThresholds,
    materializer: Materializer,
) -> DataFrame:
    """Return each document's boilerplate line numbers. Only hashes are shuffled, never text."""
    host_docs = docs.select("doc_id", "text", host).toDF("doc_id", "text", "host")
    normalized_line = F.regexp_replace(F.lower("line"), _NON_LETTER_PATTERN, "")
    with_digest = host_docs.withColumn("digest", F.xxhash64("text"))
    line_hashes = explode_lines(with_digest, "host", "digest").withColumn(
        "line", F.xxhash64(normalized_line)
    )
    line_hashes = materializer(line_hashes).filter(
        F.col("line") != F.xxhash64(F.lit(""))
    )

    host_sizes = host_docs.groupBy("host").agg(
        F.count_distinct("doc_id").alias("host_documents")
    )
    doc_lines = line_hashes.groupBy("host", "line", "doc_id").agg(
        F.min("digest").alias("digest")
    )
    line_counts = doc_lines.groupBy("host", "line").agg(
        F.count("*").alias("documents"), F.count_distinct("digest").alias("texts")
    )
    exceeds_doc_limit = F.col("documents") > limits.max_line_documents
    exceeds_text_limit = F.col("texts") > limits.max_line_texts
    frequent_lines = skew_safe_join(
        line_counts.filter(exceeds_doc_limit | exceeds_text_limit), host_sizes, ["host"]
    ).filter(
        exceeds_text_limit
        | (F.col("documents") > limits.max_line_share * F.col("host_documents"))
    )
    boilerplate_lines = skew_safe_join(
        line_hashes,
        materializer(frequent_lines.select("host", "line")),
        ["host", "line"],
        "left_semi",
    )
    return boilerplate_lines.groupBy("doc_id").agg(F.collect_set("line_no"))

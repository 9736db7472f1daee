"""Infer candidate rules from historical loads for a data steward to enable or discard."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, MONEY_TYPE, Feed, FeedKind
from sluicebox.functions.casts import safe_divide
from sluicebox.operators.frames import skew_safe_join, union_with_labels
from sluicebox.quality.profiling import COLUMN_KEY, value_frequencies
from sluicebox.quality.rules import (
    NUMERIC_TYPES,
    RULE_IDENTITY,
    Rule,
    RuleBook,
    rules_to_df,
)
from sluicebox.quality.screening import count_rule_failures
from sluicebox.session import checkpoint, run_concurrently

# Values or patterns with a lower relative frequency are treated as data errors.
_MIN_SHARE = 0.005
# Suggest a rule when the frequent values or patterns cover more than this fraction of rows.
_MIN_COVERAGE = 0.9
# Multiplier applied to the 99th percentile to get a suggested upper bound.
_HEADROOM = 3


def suggest_rules(
    tables: Mapping[str, DataFrame], tolerance: float = 0.03
) -> DataFrame:
    """Suggest rules for each typed table with a failure rate of at most `tolerance`.

    Candidates are derived from the schema, percentiles, and frequent string values and patterns.
    Each is then evaluated on all rows using the silver layer's validation logic. The result has the
    rule table's columns, with `enabled` set to false, plus `checked_count`, `failed_count` and
    `pass_rate`.
    """
    spark = next(iter(tables.values())).sparkSession
    non_deleted_dfs = {
        name: (
            df.filter("NOT is_deleted") if FEEDS[name].kind is FeedKind.CHANGES else df
        )
        for name, df in tables.items()
    }
    range_rules, text_rules = run_concurrently(
        spark,
        lambda: _suggest_range_rules(non_deleted_dfs),
        lambda: _suggest_text_rules(non_deleted_dfs),
    )
    structural_rules = [
        rule for name in tables for rule in _suggest_structural_rules(FEEDS[name])
    ]
    candidates = [
        rule._replace(severity="warning")
        for rule in structural_rules + range_rules + text_rules
    ]

    failure_counts_df = count_rule_failures(
        tables, RuleBook(dict.fromkeys(candidates, "ok"))
    )
    return (
        skew_safe_join(
            rules_to_df(spark, candidates),
            failure_counts_df.drop("null_count"),
            RULE_IDENTITY,
        )
        .withColumn("enabled", F.lit(False))
        .withColumn("pass_rate", 1 - safe_divide("failed_count", "checked_count"))
        .filter(F.col("pass_rate") >= 1 - tolerance)
        .orderBy(*RULE_IDENTITY)
    )


def _columns_of_type(feed: Feed, *data_types: str) -> list[str]:
    return [field.name for field in feed.fields if field.data_type in data_types]


def _suggest_structural_rules(feed: Feed) -> Iterator[Rule]:
    for field in feed.fields:
        yield Rule(feed.name, field.name, "not_null")
    for left_column, right_column in permutations(
        _columns_of_type(feed, MONEY_TYPE), 2
    ):
        yield Rule(feed.name, left_column, "less_than_equal_column", right_column)


def _suggest_range_rules(tables: Mapping[str, DataFrame]) -> list[Rule]:
    unpivoted_dfs = {
        table: df.select(
            *(F.col(name).cast("double") for name in numeric_columns)
        ).unpivot([], numeric_columns, "column_name", "value")
        for table, df in tables.items()
        if (numeric_columns := _columns_of_type(FEEDS[table], *NUMERIC_TYPES))
    }
    if not unpivoted_dfs:
        return []
    percentiles_df = (
        union_with_labels(unpivoted_dfs, "table_name")
        .filter("value IS NOT NULL")
        .groupBy(*COLUMN_KEY)
        .agg(F.percentile_approx("value", [0.02, 0.99], 1000))
    )
    rules = []
    for table, column, (p02, p99) in percentiles_df.collect():
        if p02 >= 0:
            rules.append(
                Rule(
                    table, column, "greater_than" if p02 else "greater_than_equal", "0"
                )
            )
        # IDs and epoch timestamps keep increasing, so an upper bound would reject future rows.
        if p99 > 0 and not column.endswith(("_id", "_raw")):
            upper_bound = _ceil_to_one_significant_digit(p99 * _HEADROOM)
            rules.append(Rule(table, column, "less_than_equal", str(upper_bound)))
    return rules


def _ceil_to_one_significant_digit(value: float) -> int:
    """Round up to an integer with one significant digit, e.g. 3,210 to 4,000."""
    magnitude = 10 ** max(0, math.floor(math.log10(value)))
    return math.ceil(value / magnitude) * magnitude


def _infer_pattern(text: Column) -> Column:
    """Infer a regex for the text by replacing runs of letters or digits with character classes."""
    collapsed = F.regexp_replace(F.regexp_replace(text, r"\p{L}+", "a"), "[0-9]+", "1")
    escaped = F.regexp_replace(collapsed, r"(\p{Punct})", r"\\$1")
    return F.regexp_replace(F.regexp_replace(escaped, "1", "[0-9]+"), "a", r"\\p{L}+")


def _suggest_text_rules(tables: Mapping[str, DataFrame]) -> list[Rule]:
    string_dfs = {
        table: df.select(*string_columns)
        for table, df in tables.items()
        if (string_columns := _columns_of_type(FEEDS[table], "string"))
    }
    if not string_dfs:
        return []
    frequencies_df = checkpoint(
        value_frequencies(string_dfs)
        .filter("value IS NOT NULL")
        .withColumn("shape", _infer_pattern(F.col("value")))
        .unpivot([*COLUMN_KEY, "frequency"], ["value", "shape"], "kind", "form")
        .groupBy(*COLUMN_KEY, "kind", "form")
        .agg(F.sum("frequency").alias("frequency"))
    )
    totals_df = frequencies_df.groupBy(*COLUMN_KEY, "kind").agg(
        F.sum("frequency").alias("total")
    )
    # Each list holds at most 1 / _MIN_SHARE frequent values or patterns, so it is safe to collect.
    frequent_df = (
        skew_safe_join(frequencies_df, totals_df, [*COLUMN_KEY, "kind"])
        .withColumn("share", safe_divide("frequency", "total"))
        .filter(f"share >= {_MIN_SHARE} AND frequency > 1")
        .groupBy(*COLUMN_KEY)
        .pivot("kind", ["value", "shape"])
        .agg(
            F.sort_array(F.collect_list("form")).alias("forms"),
            F.sum("share").alias("share"),
        )
    )
    rules = []
    for (
        table,
        column,
        values,
        value_coverage,
        patterns,
        pattern_coverage,
    ) in frequent_df.collect():
        allowed_values = [
            value
            for value in values or []
            if "," not in value and value == value.strip()
        ]
        if (
            allowed_values
            and value_coverage > _MIN_COVERAGE
            and not column.endswith("_id")
        ):
            rules.append(
                Rule(table, column, "allowed_values", ",".join(allowed_values))
            )
        if patterns and pattern_coverage > _MIN_COVERAGE:
            rules.append(Rule(table, column, "regex", rf"^(?:{'|'.join(patterns)})\z"))
    return rules

"""Validate typed rows. Rules compile to native Spark predicates, so no shuffle is needed."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from decimal import ROUND_CEILING, ROUND_FLOOR, Decimal
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, FeedKind
from sluicebox.operators.frames import quoted, union_all, union_with_labels
from sluicebox.quality.rules import Rule, RuleBook, UnusableRuleError

# Integer and money values are multiples of 0.01. Rounding a threshold to cents with these modes
# preserves comparisons against them, and lets a threshold of any precision fit in a decimal.
_COMPARISONS = {
    "greater_than": (operator.gt, ROUND_FLOOR),
    "greater_than_equal": (operator.ge, ROUND_CEILING),
    "less_than": (operator.lt, ROUND_CEILING),
    "less_than_equal": (operator.le, ROUND_FLOOR),
}
_CENT = Decimal("0.01")
_SUB_CENT_TYPE_PATTERN = r"float|double|,([3-9]|\d\d)\)"
_MAX_THRESHOLD = Decimal(10) ** 20

_RULE_COUNTS_TYPE = """array<struct<
    table_name string, column_name string, rule_type string, rule_value string,
    checked_count bigint, failed_count bigint, null_count bigint>>"""


class ValidationResult(NamedTuple):
    """Valid rows that pass every rule, and rejected rows with their `failed_rules`."""

    valid: DataFrame
    rejected: DataFrame


def rule_predicate(rule: Rule) -> Column:
    """Build a predicate that is true for passing rows; comparisons with a null operand yield null."""
    column = F.col(quoted(rule.column_name))
    if rule.rule_type in _COMPARISONS:
        compare, rounding_mode = _COMPARISONS[rule.rule_type]
        threshold = max(-_MAX_THRESHOLD, min(Decimal(rule.rule_value), _MAX_THRESHOLD))
        predicate = compare(column, F.lit(threshold.quantize(_CENT, rounding_mode)))
        if threshold % _CENT:
            has_sub_cent_precision = F.typeof(column).rlike(_SUB_CENT_TYPE_PATTERN)
            predicate = F.when(
                has_sub_cent_precision, compare(column, float(threshold))
            ).otherwise(predicate)
        # Spark constant-folds comparisons with literals outside the 64-bit range, even for nulls.
        return (
            predicate
            if abs(threshold) < 2**63 - 1
            else F.when(column.isNotNull(), predicate)
        )
    match rule.rule_type:
        case "not_null":
            return column.isNotNull()
        case "less_than_equal_column":
            return column <= F.col(quoted(rule.rule_value))
        case "allowed_values":
            return column.isin([item.strip() for item in rule.rule_value.split(",")])
        case "regex":
            return column.rlike(rule.rule_value)
    raise UnusableRuleError(f"Unknown rule type {rule.rule_type!r}")


def _exempts_deletes(rule: Rule) -> bool:
    """Return whether CDC deletes skip the rule. They often hold just a key, so only key rules apply."""
    feed = FEEDS.get(rule.table_name)
    return (
        feed is not None
        and feed.kind is FeedKind.CHANGES
        and rule.column_name != feed.key
    )


def _evaluate_rule(rule: Rule) -> Column:
    return (
        F.col("is_deleted") | rule_predicate(rule)
        if _exempts_deletes(rule)
        else rule_predicate(rule)
    )


def _all_of(predicates: Iterable[Column]) -> Column:
    return reduce(operator.and_, predicates, F.lit(True))


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the typed rows that pass all of their table's rules."""
    return df.filter(_all_of(map(_evaluate_rule, rules)))


def split_by_rules(
    df: DataFrame, rules: Sequence[Rule], on_null: Literal["fail", "drop"] = "fail"
) -> ValidationResult:
    """Split typed rows into valid and rejected DataFrames. With no rules, every row is valid.

    By default, a rule that evaluates to null fails, so each row appears in exactly one output. With
    `on_null="drop"`, a row with null results but no false result is dropped from both.
    `failed_rules` is a sorted, comma-separated list of `column:rule_type` labels.
    """
    if on_null not in ("fail", "drop"):
        raise ValueError(f"on_null must be 'fail' or 'drop', not {on_null!r}")
    predicates: dict[str, Column] = {}
    for rule in rules:
        predicate = (
            _evaluate_rule(rule).eqNullSafe(True)
            if on_null == "fail"
            else _evaluate_rule(rule)
        )
        predicates[rule.label] = (
            predicates[rule.label] & predicate
            if rule.label in predicates
            else predicate
        )

    is_valid = _all_of(predicates.values())
    failed_rules = F.concat_ws(
        ",", *(F.when(~predicates[label], label) for label in sorted(predicates))
    )
    return ValidationResult(
        df.filter(is_valid),
        df.filter(~is_valid).withColumn("failed_rules", failed_rules),
    )


def count_rule_failures(tables: Mapping[str, DataFrame], rules: RuleBook) -> DataFrame:
    """Count checked rows, failed rows and failures caused by nulls for each valid rule.

    All of a table's rules are evaluated in a single scan.
    """

    def build_rule_counts(rule: Rule, result_column: str) -> Column:
        failed_expr = f"count_if({result_column} IS NOT TRUE)"
        count_exprs = (
            "count_if(NOT is_deleted)" if _exempts_deletes(rule) else "count(*)",
            failed_expr,
            (
                failed_expr
                if rule.rule_type == "not_null"
                else f"count_if({result_column} IS NULL)"
            ),
        )
        return F.struct(*map(F.lit, rule.identity), *map(F.expr, count_exprs))

    def count_table_failures(table: str, df: DataFrame) -> DataFrame:
        rules_by_alias = {
            f"_outcome{index}": rule for index, rule in enumerate(rules.usable(table))
        }
        results_df = df.withColumns(
            {alias: _evaluate_rule(rule) for alias, rule in rules_by_alias.items()}
        )
        rule_counts = F.array(
            *(build_rule_counts(rule, alias) for alias, rule in rules_by_alias.items())
        )
        return results_df.agg(
            rule_counts.cast(_RULE_COUNTS_TYPE).alias("tallies")
        ).select(F.inline("tallies"))

    return union_all(count_table_failures(table, df) for table, df in tables.items())


def measure_null_loss(tables: Mapping[str, DataFrame], rules: RuleBook) -> DataFrame:
    """Count the rows per table that `on_null="drop"` would keep, reject and silently drop."""

    def count_outcomes(table: str, df: DataFrame) -> DataFrame:
        is_valid = _all_of(map(_evaluate_rule, rules.complete(table)))
        return df.select(is_valid.alias("passes")).selectExpr(
            "count(*) AS source_count",
            "count_if(passes) AS target_count",
            "count_if(NOT passes) AS failed_count",
            "count_if(passes IS NULL) AS difference_count",
            "if(count_if(passes IS NULL) = 0, 'PASS', 'FAIL') AS validation_status",
        )

    counts_by_table = {table: count_outcomes(table, df) for table, df in tables.items()}
    return union_with_labels(counts_by_table, "table_name")

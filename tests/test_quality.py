"""Tests for data quality rules, row validation and rule suggestions."""

from __future__ import annotations

import operator
from collections import Counter
from decimal import Decimal

import pytest

from sluicebox.feeds import FEEDS
from sluicebox.operators.frames import create_small_df
from sluicebox.plans.conform import conform
from sluicebox.quality import rules
from sluicebox.quality.rules import Rule, RuleBook, UnusableRuleError
from sluicebox.quality.screening import (
    count_rule_failures,
    filter_valid_rows,
    split_by_rules,
)
from sluicebox.quality.suggestions import suggest_rules
from sluicebox.queries.export import Export
from sluicebox.queries.quality import quality_rule_suggestions
from tests.builders import collect_multiset, make_bronze_changes, make_cdc_envelope


def make_typed_orders(spark, *envelopes):
    return conform(
        make_bronze_changes(spark, "orders", list(envelopes)), FEEDS["orders"]
    )


def make_rules_df(spark, *rule_specs, enabled=True):
    rows = [(*spec, None, "critical", enabled) for spec in rule_specs]
    return create_small_df(spark, rows, rules.RULE_SCHEMA)


def test_all_thirty_default_rules_are_valid(spark):
    assert collect_multiset(rules.check_rules(rules.rules_to_df(spark)), "verdict") == {
        "ok": 30
    }


@pytest.mark.parametrize(
    "rule_type, compare",
    [
        ("greater_than", operator.gt),
        ("greater_than_equal", operator.ge),
        ("less_than", operator.lt),
        ("less_than_equal", operator.le),
    ],
)
def test_arbitrary_precision_thresholds_compare_exactly(spark, rule_type, compare):
    rows = [(2**53 + offset, Decimal(offset) / 100) for offset in (-1, 0, 1, 2)]
    df = create_small_df(
        spark, [*rows, (None, None)], "product_id bigint, mrp decimal(10,2)"
    )
    thresholds = [
        " 0.01 ",
        "-0.005",
        "0." + "0" * 50 + "1",
        str(2**53 + 1),
        "-" + "9" * 60,
    ]
    for index, column in enumerate(df.columns):
        for threshold in thresholds:
            valid_df = filter_valid_rows(
                df, [Rule("product_catalog", column, rule_type, threshold)]
            )
            expected = {row for row in rows if compare(row[index], Decimal(threshold))}
            assert set(collect_multiset(valid_df)) == expected


@pytest.mark.parametrize(
    "rule_type, value, passing",
    [
        ("not_null", None, {"", "A", " A", "a", "xAx", "a@b.example", "a@b.example\n"}),
        ("allowed_values", " A ,B", {"A"}),
        ("regex", "A", {"A", " A", "xAx"}),
        ("regex", rules.EMAIL_PATTERN, {"a@b.example"}),
    ],
)
def test_string_rules(spark, rule_type, value, passing):
    brands = [None, "", "A", " A", "a", "xAx", "a@b.example", "a@b.example\n"]
    df = create_small_df(spark, [(brand,) for brand in brands], "brand string")
    valid_df, rejected_df = split_by_rules(
        df, [Rule("product_catalog", "brand", rule_type, value)]
    )
    assert set(collect_multiset(valid_df, "brand")) == passing
    assert set(collect_multiset(rejected_df, "brand")) == set(brands) - passing


def test_nulls_are_rejected_by_default_and_discarded_under_drop_policy(spark):
    orders_df = make_typed_orders(
        spark,
        make_cdc_envelope("orders", 1),
        make_cdc_envelope("orders", 2, total_amount=None),
        make_cdc_envelope("orders", 3, total_amount=None, customer_id=None),
        make_cdc_envelope("orders", 4, "d"),
        make_cdc_envelope("orders", 5, "d", order_id=None),
    )
    default_rules = RuleBook.shipped().complete("orders")
    valid_df, rejected_df = split_by_rules(orders_df, default_rules)
    assert set(collect_multiset(valid_df, "cdc_lsn")) == {1, 4}
    assert set(collect_multiset(rejected_df, "cdc_lsn", "failed_rules")) == {
        (2, "total_amount:greater_than"),
        (3, "customer_id:not_null,total_amount:greater_than"),
        (5, "order_id:not_null"),
    }
    valid_df, rejected_df = split_by_rules(orders_df, default_rules, on_null="drop")
    assert (
        set(collect_multiset(valid_df, "cdc_lsn")),
        set(collect_multiset(rejected_df, "cdc_lsn")),
    ) == ({1, 4}, {3, 5})
    assert [df.count() for df in split_by_rules(orders_df, [])] == [5, 0]


def test_check_rules_returns_first_applicable_verdict(spark):
    expected_verdicts = {
        ("gifts", "x", "?", None): "unknown_table",
        (None, "order_id", "not_null", None): "unknown_table",
        ("orders", "ORDER_ID", "?", None): "unknown_column",
        ("orders", "city", None, "x"): "unknown_type",
        ("orders", "city", "less_than", None): "wrong_column_type",
        ("orders", "is_deleted", "regex", "("): "wrong_column_type",
        ("orders", "city", "regex", "(["): "bad_value",
        ("orders", "city", "allowed_values", None): "bad_value",
        ("orders", "order_id", "less_than", "NaN"): "bad_value",
        ("orders", "order_id", "less_than_equal_column", "city"): "bad_value",
        ("orders", "order_id", "less_than_equal_column", "cdc_lsn"): "ok",
        ("orders", "city", "regex", r"(?<=a)\p{javaLowerCase}++"): "ok",
    }
    checked_df = rules.check_rules(make_rules_df(spark, *expected_verdicts))
    assert {row[:4]: row.verdict for row in checked_df.collect()} == expected_verdicts


def test_invalid_rule_blocks_its_table_only_when_enabled(spark):
    valid_spec = ("orders", "city", "not_null", None)
    invalid_spec = ("orders", "town", "not_null", None)
    rules_df = make_rules_df(spark, valid_spec, valid_spec).union(
        make_rules_df(spark, invalid_spec, enabled=None)
    )
    assert RuleBook.from_table(rules_df).complete("orders") == [Rule(*valid_spec)]

    rule_set = RuleBook.from_table(make_rules_df(spark, valid_spec, invalid_spec))
    assert (rule_set.usable("orders"), rule_set.complete("payments")) == (
        [Rule(*valid_spec)],
        [],
    )
    with pytest.raises(UnusableRuleError, match=r"town:not_null \(unknown_column\)"):
        rule_set.complete("orders")


@pytest.mark.parametrize("mode, columns", [("replace", "bxxyz"), ("seed", "abcz")])
def test_rule_updates_are_idempotent(spark, mode, columns):
    def make_not_null_specs(*pairs):
        return [(table, column, "not_null", None) for table, column in pairs]

    stored_df = make_rules_df(
        spark,
        *make_not_null_specs(("orders", "a"), ("payments", "b"), (None, "c")),
        enabled=False,
    )
    new_df = make_rules_df(
        spark,
        *make_not_null_specs(
            ("orders", "x"), ("orders", "x"), (None, "y"), ("gifts", "z")
        ),
    )
    updated_df = rules.UPDATE_MODES[mode](stored_df, new_df)
    assert collect_multiset(updated_df, "column_name") == Counter(columns)
    assert collect_multiset(
        rules.UPDATE_MODES[mode](updated_df, new_df)
    ) == collect_multiset(updated_df)


def test_seeding_default_rules_preserves_user_edits(spark, warehouse):
    rules.store_rules(
        warehouse, make_rules_df(spark, ("orders", "city", "not_null", None))
    )
    original_created_at = collect_multiset(
        warehouse.read(rules.RULE_TABLE), "created_at"
    )
    for _ in range(2):
        rules.seed_default_rules(warehouse)
    stored_df = warehouse.read(rules.RULE_TABLE)
    assert stored_df.count() == 30 - 3 + 1
    assert (
        collect_multiset(stored_df.filter("table_name = 'orders'"), "created_at")
        == original_created_at
    )


def test_missing_rule_file_returns_no_rules(spark, tmp_path):
    assert rules.read_rule_file(spark, str(tmp_path / "absent.csv")).isEmpty()


def test_suggestions_are_valid_disabled_and_cover_expected_rule_types(spark, samples):
    suggestions_df = rules.check_rules(
        quality_rule_suggestions(spark, str(samples / "sf0.01"))
    )
    rows = suggestions_df.collect()
    assert {(row.verdict, row.enabled) for row in rows} == {("ok", False)}
    assert min(row.pass_rate for row in rows) >= 0.97
    assert {
        (
            "payments",
            "payment_status",
            "allowed_values",
            "FAILED,PENDING,REFUNDED,SUCCESS",
        ),
        ("product_catalog", "selling_price", "less_than_equal_column", "mrp"),
        ("vendor_master", "vendor_id", "regex", r"^(?:\p{L}+[0-9]+)\z"),
        ("order_items", "quantity", "greater_than", "0"),
        ("orders", "customer_id", "not_null", None),
    } <= {row[:4] for row in rows}
    assert ("payments", "transaction_id", "not_null") not in {row[:3] for row in rows}


def test_allowed_values_suggestion_includes_all_frequent_values(spark):
    cities = sorted(f"city {index}" for index in range(30))
    orders_df = make_typed_orders(
        spark, *(make_cdc_envelope("orders", 1, city=city) for city in cities * 2)
    )
    allowed_values_df = suggest_rules({"orders": orders_df}).filter(
        "rule_type = 'allowed_values'"
    )
    assert ("city", ",".join(cities)) in collect_multiset(
        allowed_values_df, "column_name", "rule_value"
    )


def test_suggestions_fit_typical_rows_and_reject_only_outliers(spark):
    def make_order(lsn: int, **overrides):
        defaults = {
            "order_status": "AB"[lsn % 2],
            "city": f"(é{lsn}).*",
            "total_amount": 10,
        }
        return make_cdc_envelope("orders", lsn, **defaults | overrides)

    outliers = [
        {"order_status": "a"},
        {"city": "x"},
        {"total_amount": 9e6},
        {"total_amount": None},
    ]
    events = [
        *map(make_order, range(300)),
        *(make_order(0, **outlier) for outlier in outliers),
    ]
    orders_df = make_typed_orders(
        spark, *events, *[make_cdc_envelope("orders", 1, "d")] * 50
    )
    suggestions_df = suggest_rules({"orders": orders_df})
    assert {
        ("order_status", "allowed_values", "A,B", 1),
        ("city", "regex", r"^(?:\(\p{L}+[0-9]+\)\.\*)\z", 1),
        ("total_amount", "less_than_equal", "30", 2),
        ("total_amount", "not_null", None, 1),
    } <= set(
        collect_multiset(
            suggestions_df, "column_name", "rule_type", "rule_value", "failed_count"
        )
    )
    assert "state" not in collect_multiset(suggestions_df, "column_name")
    assert suggest_rules({"orders": orders_df.limit(0)}).isEmpty()


def test_rules_suggested_from_early_loads_generalize_to_later_loads(spark, samples):
    payments_df = Export(spark, str(samples / "sf0.01")).typed("payments")
    suggestions = suggest_rules(
        {"payments": payments_df.filter("load_date < DATE'2026-04-01'")}
    ).collect()
    rule_set = RuleBook({Rule(*row[:4]): "ok" for row in suggestions})
    failure_counts_df = count_rule_failures(
        {"payments": payments_df.filter("load_date >= DATE'2026-04-01'")}, rule_set
    )
    assert (
        len(suggestions) > 10
        and max(collect_multiset(failure_counts_df, "failed_count / checked_count"))
        < 0.05
    )

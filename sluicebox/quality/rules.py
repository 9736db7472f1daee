"""Define the default data quality rules, and load, update and validate the rule table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, MONEY_TYPE, RECORD_FEEDS, QUALITY_CHECKED_FEEDS
from sluicebox.functions.casts import DECIMAL_PATTERN, collection_literal, parse_text
from sluicebox.operators.frames import (
    collect_control_rows,
    create_small_df,
    skew_safe_join,
)
from sluicebox.sources.csv_files import read_csv
from sluicebox.sources.filesystem import FileSystem
from sluicebox.sources.warehouse import Warehouse

RULE_TABLE = "governance.data_quality_rules"
RULE_FILE = "config/data_quality_rules.csv"

RULE_IDENTITY = ("table_name", "column_name", "rule_type", "rule_value")
RULE_COLUMNS = (*RULE_IDENTITY, "error_message", "severity", "enabled")
RULE_SCHEMA = """
    table_name string, column_name string, rule_type string, rule_value string,
    error_message string, severity string, enabled boolean
"""

# Table name -> column name -> data type, for the tables that rules may reference.
TableSchemas = Mapping[str, Mapping[str, str]]

NUMERIC_TYPES = ("int", "bigint", MONEY_TYPE)
_ANY_NUMERIC_TYPE = r"\A(?:(?:tiny|small|big)?int|float|double|decimal\(.*)\z"
THRESHOLD_RULES = ("greater_than", "greater_than_equal", "less_than", "less_than_equal")
NUMERIC_RULES = (*THRESHOLD_RULES, "less_than_equal_column")
TEXT_RULES = ("allowed_values", "regex")

_RULE_DESCRIPTIONS = {
    "not_null": "must have a value",
    "greater_than": "must be above {}",
    "greater_than_equal": "must be at least {}",
    "less_than": "must be below {}",
    "less_than_equal": "must be at most {}",
    "less_than_equal_column": "must not exceed {}",
    "allowed_values": "must be one of {}",
    "regex": "must match {}",
}


class UnusableRuleError(ValueError):
    """An enabled rule cannot be applied to its table."""


class Rule(NamedTuple):
    """A constraint on one column. Severity is informational: warnings also reject rows."""

    table_name: str
    column_name: str
    rule_type: str
    rule_value: str | None = None
    severity: str = "critical"

    @property
    def identity(self) -> tuple[str, str, str, str | None]:
        return self.table_name, self.column_name, self.rule_type, self.rule_value

    @property
    def label(self) -> str:
        return f"{self.column_name}:{self.rule_type}"

    @property
    def message(self) -> str:
        return f"{self.column_name} {_RULE_DESCRIPTIONS[self.rule_type].format(self.rule_value)}"


# Email address format. Anchored with \z because $ would allow a trailing newline.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
# Allowed payment statuses.
PAYMENT_STATUSES = "SUCCESS,FAILED,PENDING,REFUNDED"

# Rules used to seed a new warehouse.
DEFAULT_RULES = (
    Rule("customers", "customer_id", "not_null"),
    Rule("customers", "first_name", "not_null"),
    Rule("customers", "last_name", "not_null"),
    Rule("customers", "email", "not_null"),
    Rule("customers", "email", "regex", EMAIL_PATTERN, "warning"),
    Rule("orders", "order_id", "not_null"),
    Rule("orders", "customer_id", "not_null"),
    Rule("orders", "total_amount", "greater_than", "0"),
    Rule("order_items", "order_item_id", "not_null"),
    Rule("order_items", "order_id", "not_null"),
    Rule("order_items", "product_id", "not_null"),
    Rule("order_items", "quantity", "greater_than", "0"),
    Rule("order_items", "unit_price", "greater_than", "0"),
    Rule("order_items", "item_total", "greater_than_equal", "0"),
    Rule("order_items", "discount_amount", "greater_than_equal", "0", "warning"),
    Rule("payments", "payment_id", "not_null"),
    Rule("payments", "order_id", "not_null"),
    Rule("payments", "amount", "greater_than", "0"),
    Rule("payments", "payment_status", "allowed_values", PAYMENT_STATUSES, "warning"),
    Rule("product_catalog", "product_id", "not_null"),
    Rule("product_catalog", "product_name", "not_null"),
    Rule("product_catalog", "mrp", "greater_than", "0"),
    Rule("product_catalog", "selling_price", "greater_than", "0"),
    Rule("product_catalog", "selling_price", "less_than_equal_column", "mrp"),
    Rule("inventory_snapshot", "product_id", "not_null"),
    Rule("inventory_snapshot", "stock_quantity", "greater_than_equal", "0"),
    Rule("vendor_master", "vendor_id", "not_null"),
    Rule("vendor_master", "vendor_name", "not_null"),
    Rule("vendor_master", "vendor_contact_email", "not_null", None, "warning"),
    Rule("vendor_master", "vendor_contact_email", "regex", EMAIL_PATTERN, "warning"),
)


@dataclass(frozen=True)
class RuleBook:
    """The active rules, each with its verdict from `check_rules`."""

    verdicts: Mapping[Rule, str]

    @classmethod
    def shipped(cls) -> RuleBook:
        return cls(dict.fromkeys(DEFAULT_RULES, "ok"))

    @classmethod
    def from_table(
        cls, rules_df: DataFrame, schemas: TableSchemas | None = None
    ) -> RuleBook:
        """Build a rule set from the distinct enabled rules in a rule table."""
        checked_df = check_rules(rules_df.filter("enabled"), schemas).select(
            *RULE_IDENTITY, "verdict"
        )
        rows = collect_control_rows(checked_df, "rules")
        return cls({Rule(*identity): verdict for *identity, verdict in rows})

    def usable(self, table: str) -> list[Rule]:
        """Return a table's rules, excluding invalid ones."""
        return [
            rule
            for rule, verdict in self.verdicts.items()
            if rule.table_name == table and verdict == "ok"
        ]

    def complete(self, table: str) -> list[Rule]:
        """Return a table's rules; raise on an invalid one, as skipping it lets bad rows into silver."""
        errors = [
            f"{rule.label} ({verdict})"
            for rule, verdict in self.verdicts.items()
            if rule.table_name == table and verdict != "ok"
        ]
        if errors:
            raise UnusableRuleError(f"{table} has unusable rules: {', '.join(errors)}")
        return self.usable(table)


def check_rules(rules_df: DataFrame, schemas: TableSchemas | None = None) -> DataFrame:
    """Validate each rule and add a `verdict` column: `ok`, or the first validation error.

    The errors are `unknown_table`, `unknown_column`, `unknown_type`, `wrong_column_type` and
    `bad_value`. `schemas` defaults to the schemas of the feeds that have default rules.
    """
    catalog = schemas or {name: FEEDS[name].columns for name in QUALITY_CHECKED_FEEDS}
    column_types = collection_literal(catalog, "map<string, map<string, string>>")[
        F.col("table_name")
    ]
    column_type = column_types[F.col("column_name")]
    rule_type = F.col("rule_type")
    rule_value = F.col("rule_value")

    is_type_compatible = (
        F.when(rule_type.isin(*NUMERIC_RULES), column_type.rlike(_ANY_NUMERIC_TYPE))
        .when(rule_type.isin(*TEXT_RULES), column_type == "string")
        .when(rule_type == "not_null", True)
    )
    has_valid_value = (
        F.when(
            rule_type.isin(*THRESHOLD_RULES),
            rule_value.rlike(rf"\A *{DECIMAL_PATTERN} *\z"),
        )
        .when(
            rule_type == "less_than_equal_column",
            column_types[rule_value].rlike(_ANY_NUMERIC_TYPE),
        )
        .when(rule_type == "allowed_values", rule_value.isNotNull())
        .when(rule_type == "regex", rule_value.isin(_valid_patterns(rules_df)))
        .otherwise(True)
    )
    return rules_df.withColumn(
        "verdict",
        F.when(column_types.isNull(), "unknown_table")
        .when(column_type.isNull(), "unknown_column")
        .when(is_type_compatible.isNull(), "unknown_type")
        .when(~is_type_compatible, "wrong_column_type")
        .when(has_valid_value, "ok")
        .otherwise("bad_value"),
    )


def _valid_patterns(rules_df: DataFrame) -> list[str]:
    """Return the rule regexes that compile in Java. Spark SQL cannot test one without raising."""
    java_pattern = getattr(rules_df.sparkSession._jvm, "java.util.regex.Pattern")

    def is_valid_regex(pattern: str) -> bool:
        try:
            java_pattern.compile(pattern)
        except IllegalArgumentException:
            return False
        return True

    patterns_df = rules_df.filter(
        "rule_type = 'regex' AND rule_value IS NOT NULL"
    ).select("rule_value")
    return sorted(
        filter(
            is_valid_regex,
            {row.rule_value for row in collect_control_rows(patterns_df, "patterns")},
        )
    )


def rules_to_df(
    spark: SparkSession, rules: Iterable[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Convert rules to enabled rows with the rule table's schema."""
    rows = ((*rule.identity, rule.message, rule.severity, True) for rule in rules)
    return create_small_df(spark, rows, RULE_SCHEMA)


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from CSV, allowing padded or reordered headers. A missing file yields no rules."""
    if not FileSystem(spark, path).exists(path):
        return rules_to_df(spark, [])
    rules_df = read_csv(spark, path, RULE_COLUMNS).select(*RULE_COLUMNS)
    return rules_df.withColumn("enabled", parse_text("enabled", "boolean"))


def replace_rules(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Replace all rules for the tables in `new`, leaving other tables' rules unchanged."""
    unchanged_df = skew_safe_join(stored, new, ["table_name"], "left_anti")
    return unchanged_df.unionByName(new, allowMissingColumns=True)


def seed_rules(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add new rules only for tables with no stored rules, whether enabled or disabled."""
    inserts_df = skew_safe_join(new, stored, ["table_name"], "left_anti")
    return stored.unionByName(inserts_df, allowMissingColumns=True)


UPDATE_MODES = {"replace": replace_rules, "seed": seed_rules}


def store_rules(warehouse: Warehouse, rules_df: DataFrame) -> None:
    """Overwrite the rule table, defaulting missing `created_at` values to the current time."""
    now = F.current_timestamp()
    created_at = (
        F.coalesce("created_at", now) if "created_at" in rules_df.columns else now
    )
    warehouse.overwrite(
        RULE_TABLE, rules_df.withColumn("created_at", created_at), replace_schema=True
    )


def load_active_rules(warehouse: Warehouse) -> RuleBook:
    """Load the currently enabled rules from the warehouse's rule table."""
    return RuleBook.from_table(
        warehouse.read(RULE_TABLE), get_rule_target_schemas(warehouse)
    )


def get_rule_target_schemas(warehouse: Warehouse) -> TableSchemas:
    """Return schemas of all non-log feeds and stored tables that rules reference as `layer.table`."""
    schemas = {
        name: FEEDS[name].columns for name in QUALITY_CHECKED_FEEDS + RECORD_FEEDS
    }
    qualified_names_df = (
        warehouse.read(RULE_TABLE).select("table_name").filter("table_name LIKE '%.%'")
    )
    if referenced_tables := {
        row.table_name for row in collect_control_rows(qualified_names_df, "rules")
    }:
        for table in referenced_tables.intersection(warehouse.tables()):
            schemas[table] = {
                f.name: f.dataType.simpleString() for f in warehouse.schema(table)
            }
    return schemas


def seed_default_rules(warehouse: Warehouse) -> None:
    """Seed the default rules for every table that has no rules yet."""
    defaults_df = rules_to_df(warehouse.spark)
    if not warehouse.exists(RULE_TABLE):
        store_rules(warehouse, defaults_df)
        return
    # Write only when there are rules to add, to avoid overwriting a data steward's concurrent edit.
    existing_df = warehouse.read(RULE_TABLE)
    tables_with_rules = {
        row.table_name
        for row in collect_control_rows(existing_df.select("table_name"), "rules")
    }
    if not tables_with_rules.issuperset(QUALITY_CHECKED_FEEDS):
        store_rules(warehouse, seed_rules(existing_df, defaults_df))

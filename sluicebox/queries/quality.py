"""Data quality queries for rule management, profiling and schema drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, QUALITY_CHECKED_FEEDS, SNAPSHOT_FEEDS
from sluicebox.operators.frames import union_with_labels
from sluicebox.quality import rules
from sluicebox.quality.profiling import (
    csv_header_history,
    json_field_history,
    profile_columns,
)
from sluicebox.quality.screening import count_rule_failures, measure_null_loss
from sluicebox.quality.suggestions import suggest_rules
from sluicebox.queries.export import Export, create_scratch_warehouse
from sluicebox.queries.layers import open_layers
from sluicebox.session import map_concurrently


def _read_typed_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    layers = open_layers(spark, data_dir)
    return {name: layers.typed(name) for name in QUALITY_CHECKED_FEEDS}


def rules_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the rule table with the rule file in the raw zone."""
    warehouse = create_scratch_warehouse(spark)
    rules.store_rules(warehouse, Export(spark, data_dir).proposed_rules())
    return warehouse.read(rules.RULE_TABLE).select(*rules.RULE_COLUMNS)


def rules_replace_and_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rule file in each update mode and return the resulting rules with their `origin`.

    `replace` overwrites the rules of every table in the file; `seed` only populates tables that
    have no rules.
    """
    export = Export(spark, data_dir)
    stored_rules_df = export.rules().withColumn("origin", F.lit("stored"))
    new_rules_df = export.proposed_rules().withColumn("origin", F.lit("new"))

    def apply_update(mode: str) -> DataFrame:
        warehouse = create_scratch_warehouse(spark)
        rules.store_rules(
            warehouse, rules.UPDATE_MODES[mode](stored_rules_df, new_rules_df)
        )
        return warehouse.read(rules.RULE_TABLE).select("origin", *rules.RULE_COLUMNS)

    return union_with_labels(
        map_concurrently(spark, apply_update, rules.UPDATE_MODES), "mode"
    )


def rules_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored rule so that invalid rules are caught before they fail a load."""
    checked_rules_df = rules.check_rules(open_layers(spark, data_dir).rules())
    return checked_rules_df.select(*rules.RULE_IDENTITY, "enabled", "verdict")


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and rejected rows independently for each enabled, valid stored rule."""
    rule_set = rules.RuleBook.from_table(open_layers(spark, data_dir).rules())
    return count_rule_failures(_read_typed_tables(spark, data_dir), rule_set)


def null_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that would miss both silver and quarantine if null results did not fail a rule."""
    return measure_null_loss(
        _read_typed_tables(spark, data_dir), rules.RuleBook.shipped()
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw CSV column for null, distinct, padded and most frequent values."""
    layers = open_layers(spark, data_dir)
    bronze_dfs = {
        name: layers.bronze(name).select(*FEEDS[name].field_names)
        for name in SNAPSHOT_FEEDS
    }
    return profile_columns(bronze_dfs)


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON source's fields and types, and when they were first and last seen."""
    return json_field_history(Export(spark, data_dir).visible_files())


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headers seen in each CSV feed, with missing, added and reordered columns."""
    return csv_header_history(Export(spark, data_dir).visible_files())


def quality_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer candidate rules from the seven quality-checked tables, with each rule's pass rate."""
    return suggest_rules(_read_typed_tables(spark, data_dir))

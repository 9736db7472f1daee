"""Validate stored tables in any layer against the rules that reference them as `layer.table`."""

from __future__ import annotations

import logging

from sluicebox.quality.quarantine import TableSpec, store_rejected
from sluicebox.quality.rules import UnusableRuleError, load_active_rules
from sluicebox.quality.screening import split_by_rules
from sluicebox.session import map_concurrently, run_concurrently
from sluicebox.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE_VALIDATION_STAGE = "table_screening"


def valid_table_name(table: str) -> str:
    """Return the name of the output table for the valid rows of `table`."""
    return f"{table}_valid"


def validate_stored_tables(warehouse: Warehouse) -> dict[str, str | None]:
    """Write valid and quarantined rows for each table with rules; return each table's error or None.

    Rules are checked against the table's own schema. A table with an invalid rule is skipped:
    nothing is written for it, and the other tables are still processed.
    """
    rules = load_active_rules(warehouse)

    def validate_table(table: str) -> str | None:
        df = warehouse.read(table)
        try:
            valid_df, rejected_df = split_by_rules(df, rules.complete(table))
        except UnusableRuleError as error:
            log.error("Refused: %s", error)
            return str(error)
        table_spec = TableSpec(table, df.columns[0], dict(df.dtypes))
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.overwrite(
                valid_table_name(table), valid_df, replace_schema=True
            ),
            lambda: store_rejected(
                warehouse, rejected_df, table_spec, stage=TABLE_VALIDATION_STAGE
            ),
        )
        return None

    tables_with_rules = {rule.table_name for rule in rules.verdicts}
    return map_concurrently(
        warehouse.spark,
        validate_table,
        sorted(tables_with_rules.intersection(warehouse.tables())),
    )

"""Compare query results with reference SQL on sample and edge-case exports."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from sluicebox.feeds import FEEDS
from sluicebox.operators.timeline import MAX_GROUP_ROWS
from sluicebox.queries.index import QUERIES
from tests.builders import get_physical_plan
from tests.comparison import EXPECTED_SQL, assert_same_rows, run_sql

# Queries with model-derived, approximate or file-dependent columns, mapped to the reference SQL
# for their remaining columns.
PARTIAL_SQL_REFERENCES = {
    "approx_active_users": "daily_click_counts",
    "approx_change_lag_quantiles": "change_lag_groups",
    "category_demand_forecast": "held_out_demand",
    "cluster_fact_tables": "clustered_column_ranges",
    "compact_small_files": "log_line_totals",
    "customer_segments": "customer_activity",
    "gold_incremental_refresh": "facts_and_summaries",
    "layout_report": "daily_order_ranges",
    "payment_failure_model": "held_out_payments",
    "product_recommendations": "recommendation_slots",
    "quarantine_records": "quarantine_reasons",
    "table_maintenance_run": "maintained_row_counts",
}
TESTED_ELSEWHERE = {
    "approx_hot_keys",
    "change_topics_to_silver",
    "daily_run_end_to_end",
    "quality_rule_suggestions",
    "silver_incremental_refresh",
}
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name not in TESTED_ELSEWHERE]

# Physical operators that perform cross joins, nested loop joins or row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        result_df = QUERIES[name](spark, data_dir)
    plans.append(get_physical_plan(result_df))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]

    actual = result_df.toArrow()
    expected = run_sql(EXPECTED_SQL[PARTIAL_SQL_REFERENCES.get(name, name)], data_dir)
    if name in PARTIAL_SQL_REFERENCES:
        actual = actual.select(expected.column_names)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, samples, name):
    assert_query_matches_sql(spark, name, str(samples / "sf0.001"))


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql_on_edge_cases_with_hot_keys(
    spark, awkward, configure, name
):
    configure({MAX_GROUP_ROWS: 2})
    assert_query_matches_sql(spark, name, awkward)


@pytest.mark.parametrize(
    "name",
    [
        "bronze_csv_load",
        "bronze_json_feeds_load",
        "bronze_api_load",
        "bronze_change_files_load",
        "bronze_log_load_restart",
    ],
)
def test_unrelated_file_does_not_prevent_loading_its_folder(
    spark, samples, tmp_path, name
):
    for table_path in (samples / "sf0.001").iterdir():
        if table_path.name != "raw_files.parquet":
            (tmp_path / table_path.name).symlink_to(table_path)
    raw_files = pq.read_table(samples / "sf0.001/raw_files.parquet")
    row_by_folder = {
        row["file_path"].partition("/")[0]: row for row in raw_files.to_pylist()
    }
    readme_rows = [
        row | {"file_path": f"{folder}/README.txt", "file_content": "A made-up note"}
        for folder, row in row_by_folder.items()
        if folder in FEEDS
    ]
    files_with_readmes = pa.concat_tables(
        [raw_files, pa.Table.from_pylist(readme_rows, raw_files.schema)]
    )
    pq.write_table(files_with_readmes, tmp_path / "raw_files.parquet")
    assert_query_matches_sql(spark, name, str(tmp_path))


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 2], "share": [0.5, 0.2501]},
        {"id": [1, 2], "share": [0.5, None]},
        {"id": [1, 2, 2], "share": [0.5, 0.25, 0.25]},
        {"id": ["1", "2"], "share": [0.5, 0.25]},
        {"share": [0.5, 0.25], "id": [1, 2]},
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    table = pa.table({"id": [2, 1], "share": [0.25, 0.5]})
    assert_same_rows(table, pa.table({"id": [1, 2], "share": [0.5, 0.25 + 1e-15]}))
    with pytest.raises(AssertionError):
        assert_same_rows(table, pa.table(other))

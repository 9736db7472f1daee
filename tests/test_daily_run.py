"""End-to-end pipeline tests, from raw files and topics to silver and gold."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from sluicebox.feeds import CDC_FEEDS, FEEDS, LOG_FEEDS, SNAPSHOT_FEEDS
from sluicebox.governance import audit, sla, validation
from sluicebox.governance.catalog import GOVERNANCE_TABLES
from sluicebox.plans.daily_run import STAGES, DailyRun, layer_row_counts
from sluicebox.quality.rules import Rule, UnusableRuleError, rules_to_df, store_rules
from sluicebox.queries.governance import daily_run_end_to_end
from sluicebox.queries.ingestion import change_topics_to_silver
from sluicebox.queries.silver import silver_incremental_refresh
from sluicebox.sources.landing import EmptyLandingError
from sluicebox.sources.warehouse import Warehouse
from tests.builders import collect_multiset, write_sample_shop_files
from tests.comparison import EXPECTED_SQL, assert_same_rows, connect, run_sql


def add_rows(connection, table: str, rows_sql: str, *, keep_old: bool = True) -> None:
    """Append rows to an export table's DuckDB view, or replace its rows if `keep_old` is false."""
    existing_rows_sql = f"SELECT * FROM {table} WHERE {keep_old}"
    connection.execute(
        f"CREATE TABLE grown_{table} AS {existing_rows_sql} UNION ALL BY NAME ({rows_sql})"
    )
    connection.execute(f"CREATE OR REPLACE VIEW {table} AS FROM grown_{table}")


def change_rows(connection, feed_name: str, envelopes_sql: str) -> str:
    """Build SQL that maps a `(name, time, envelope)` query to the exported CDC table's schema."""
    row_image_type = connection.sql(f"SELECT after FROM cdc_{feed_name}").types[0]
    schema_json = json.dumps(
        {field: str(data_type) for field, data_type in row_image_type.children}
    )

    def extract_bigint(path: str) -> str:
        return f"TRY_CAST(regexp_extract((e -> '{path}')::VARCHAR, '^-?[0-9]+$') AS BIGINT)"

    return f"""
        SELECT name AS source_file_name, time AS ingestion_timestamp, e ->> '$.payload.op' AS op,
            {extract_bigint("$.payload.source.lsn")} AS lsn, {extract_bigint("$.payload.ts_ms")} AS ts_ms,
            json_transform(e -> '$.payload.before', '{schema_json}') AS before,
            json_transform(e -> '$.payload.after', '{schema_json}') AS after
        FROM ({envelopes_sql}) AS envelopes(name, time, e)"""


@pytest.fixture(scope="module", params=["sample", "odd rows"])
def data_dir(request, samples, awkward) -> str:
    return str(samples / "sf0.01") if request.param == "sample" else awkward


@pytest.fixture(scope="module")
def counts_after_the_day(data_dir) -> pa.Table:
    """Compute expected row counts for each layer in DuckDB, from history plus the new raw files."""
    connection = connect(data_dir)
    for name in ("json_records", "csv_rows", "file_lines"):
        connection.execute(f"CREATE TABLE {name} AS {EXPECTED_SQL[name]}")
    lineage_columns = (
        "file_path AS source_file_name, modified_at AS ingestion_timestamp"
    )

    def build_new_file_filter(table: str) -> str:
        return f"file_path NOT IN (SELECT source_file_name FROM {table})"

    for name in CDC_FEEDS:
        table = f"cdc_{name}"
        # The reference queries break ties by file name, so append the record position to it.
        rows_sql = f"""SELECT printf('%s %05d', file_path, place), modified_at, record
                  FROM json_records WHERE folder = '{name}'"""
        add_rows(
            connection,
            table,
            change_rows(
                connection, name, f"{rows_sql} AND {build_new_file_filter(table)}"
            ),
        )
    for name in SNAPSHOT_FEEDS:
        select_list = ", ".join(
            f"fields['{field}'] AS {field}" for field in FEEDS[name].field_names
        )
        rows_sql = f"SELECT {select_list}, {lineage_columns} FROM csv_rows WHERE folder = '{name}'"
        add_rows(connection, name, f"{rows_sql} AND {build_new_file_filter(name)}")
    rows_sql = f"""SELECT line AS raw_line, folder AS source_system, {lineage_columns}
              FROM file_lines WHERE folder IN {LOG_FEEDS}"""
    add_rows(
        connection, "log_lines", f"{rows_sql} AND {build_new_file_filter('log_lines')}"
    )
    return connection.sql(EXPECTED_SQL["layer_row_counts"]).to_arrow_table()


def test_daily_run_row_counts_match_reference_sql(
    spark, data_dir, counts_after_the_day
):
    assert_same_rows(
        daily_run_end_to_end(spark, data_dir).toArrow(), counts_after_the_day
    )


def test_incremental_refresh_adds_only_new_rows(spark, data_dir, counts_after_the_day):
    history_counts = run_sql(EXPECTED_SQL["layer_row_counts"], data_dir)
    before, after = (
        {
            row["table_name"]: row
            for row in counts.to_pylist()
            if row["layer"] == "silver"
        }
        for counts in (history_counts, counts_after_the_day)
    )
    assert set(collect_multiset(silver_incremental_refresh(spark, data_dir))) == {
        (
            name,
            new["row_count"],
            new["row_count"] - old["row_count"],
            new["rejected_count"],
        )
        for name, old, new in ((name, before[name], after[name]) for name in after)
    }


def test_every_landed_message_reaches_silver_or_quarantine(spark, data_dir):
    connection, count_queries = connect(data_dir), []
    for name in CDC_FEEDS:
        envelopes_sql = f"""SELECT topic, now(), envelope FROM ({EXPECTED_SQL["message_envelopes"]})
                     WHERE source_name = '{name}' AND envelope IS NOT NULL"""
        add_rows(
            connection,
            f"cdc_{name}",
            change_rows(connection, name, envelopes_sql),
            keep_old=False,
        )
        count_queries.append(
            f"""
            SELECT '{name}' AS source_name, count(*) AS landed_count, count(*) AS bronze_count,
                max(valid) AS valid_count, count(*) - max(valid) AS rejected_count
            FROM cdc_{name}, (SELECT count(*) AS valid FROM ({EXPECTED_SQL[f"silver_{name}"]}))"""
        )
    expected = connection.sql(" UNION ALL ".join(count_queries)).to_arrow_table()
    assert_same_rows(change_topics_to_silver(spark, data_dir).toArrow(), expected)


def test_stage_by_stage_run_matches_full_rerun(spark, warehouse, raw):
    write_sample_shop_files(raw)
    for table, definition in GOVERNANCE_TABLES.items():
        warehouse.create(table, *definition)
    for stage in STAGES:
        DailyRun(Warehouse(spark, warehouse.root), raw.root).run([stage])
    first_run_counts = collect_multiset(layer_row_counts(warehouse))
    job_times = audit.read_job_times(warehouse)
    assert {
        ("bronze", "orders", 3, 0),
        ("silver", "orders", 2, 1),
        ("gold", "fact_orders", 2, 0),
        ("gold", "daily_sales_summary", 1, 0),
        ("silver", "inventory_snapshot", 0, 0),
    } <= set(first_run_counts)
    sla_df = warehouse.read(sla.SLA_TABLE)
    assert set(collect_multiset(sla_df, "start_time", "end_time")) == set(
        job_times.values()
    )

    DailyRun(warehouse, raw.root).run()
    assert collect_multiset(layer_row_counts(warehouse)) == first_run_counts
    assert collect_multiset(warehouse.read(audit.AUDIT_TABLE), "status") == {
        "SUCCESS": 2 * len(job_times)
    }
    assert collect_multiset(
        warehouse.read(validation.VALIDATION_TABLE), "validation_status"
    ) == {"PASS": 20}
    assert collect_multiset(warehouse.read(sla.SLA_TABLE), "sla_status") == {
        "MET": 2 * len(job_times)
    }


def test_failed_stage_aborts_run(spark, warehouse, raw):
    with pytest.raises(EmptyLandingError):
        DailyRun(warehouse, raw.root).run()
    assert not warehouse.tables("bronze")

    write_sample_shop_files(raw)
    store_rules(warehouse, rules_to_df(spark, [Rule("orders", "town", "not_null")]))
    with pytest.raises(UnusableRuleError, match="town"):
        DailyRun(warehouse, raw.root).run()
    assert warehouse.exists("silver.payments") and not warehouse.tables("gold")
    failures = collect_multiset(warehouse.read(audit.AUDIT_TABLE), "job_name", "status")
    assert set(failures) == {("landing_stage", "FAILED"), ("silver_stage", "FAILED")}


def test_unknown_stage_raises(warehouse, raw):
    with pytest.raises(ValueError, match="platinum"):
        DailyRun(warehouse, raw.root).run(["gold", "platinum"])

"""End-to-end CLI tests, from raw file ingestion to reports."""

from __future__ import annotations

import uuid

import pytest

from sluicebox.cli import STREAM_JOBS, main
from sluicebox.queries import analytics, learning
from sluicebox.queries.index import QUERIES
from sluicebox.sources.warehouse import Warehouse
from tests.builders import RawZone, collect_multiset, write_sample_shop_files

REPORTS = [
    *(
        name
        for name, query in QUERIES.items()
        if query.__module__ in (analytics.__name__, learning.__name__)
    ),
    "audit_summary",
    "bronze_column_profile",
    "change_feed_health",
    "feed_freshness",
    "referential_integrity",
    "rule_failure_counts",
    "table_lineage_closure",
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> tuple[Warehouse, RawZone]:
    """Return the warehouse and raw zone after one daily run on the sample shop files."""
    root_dir = tmp_path_factory.mktemp("shop")
    warehouse = Warehouse(spark, str(root_dir))
    raw = RawZone(root_dir / "raw")
    write_sample_shop_files(raw)
    assert main(["daily", "--warehouse", warehouse.root, "--raw", raw.root]) == 0
    return warehouse, raw


@pytest.mark.parametrize("name", REPORTS)
def test_report_schema_matches_between_warehouse_and_export(spark, shop, awkward, name):
    warehouse_df, export_df = (
        QUERIES[name](spark, data_dir) for data_dir in (shop[0].root, awkward)
    )
    assert warehouse_df.dtypes == export_df.dtypes
    warehouse_df.collect()


def test_query_writes_result_to_parquet(spark, shop, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "order_payment_reconciliation",
            "--data",
            shop[0].root,
            "--output",
            output_path,
        ]
    )
    assert set(
        collect_multiset(spark.read.parquet(output_path), "order_id", "payment_state")
    ) == {(1, "PAID")}


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_populates_gold_tables_from_raw_zone(shop, job):
    warehouse, raw = shop
    tables_before = set(warehouse.tables("gold"))
    assert main(["stream", job, "--warehouse", warehouse.root, "--raw", raw.root]) == 0
    new_tables = set(warehouse.tables("gold")) - tables_before
    assert new_tables and not any(
        warehouse.read(table).isEmpty() for table in new_tables
    )


def test_releases_quarantined_row_after_rule_is_relaxed(spark, shop, tmp_path, capsys):
    warehouse = shop[0]
    rule_file = tmp_path / "rules.csv"

    def run_cli(*command: str) -> str:
        assert main([*command, "--warehouse", warehouse.root]) == 0
        return capsys.readouterr().out

    assert "orders/free.json" in run_cli("quarantine", "orders")
    header = "table_name,column_name,rule_type,enabled"
    rule_file.write_text(
        f"{header}\norders,order_id,not_null,y\norders,town,not_null,n"
    )
    assert "unknown_column" in run_cli("load-rules", str(rule_file))
    assert "released" in run_cli("release")
    assert "orders/free.json" in run_cli("show", "silver.orders")
    assert "cluster" in run_cli("maintain")

    prefix = f"test_{uuid.uuid4().hex}_"
    run_cli("publish", "--prefix", prefix)
    assert spark.table(f"{prefix}silver.orders").count() == 3


def test_adopt_export_is_idempotent(warehouse, awkward):
    for _ in range(2):
        assert main(["adopt", "--warehouse", warehouse.root, "--export", awkward]) == 0
    assert (
        len(warehouse.tables("bronze")) == 10
        and warehouse.read("bronze.orders").count() == 160
    )


def test_pull_writes_response_to_raw_zone(spark, raw, tmp_path):
    (tmp_path / "body").write_text("[]")
    endpoint_args = ["--endpoint", "shipments_api", (tmp_path / "body").as_uri()]
    assert main(["pull", "--raw", raw.root, "--name", "x", *endpoint_args]) == 0
    assert (raw.folder / "shipments_api/shipments_api_x.json").read_text() == "[]"


@pytest.mark.parametrize(
    "command",
    [
        ["daily", "--raw", "absent"],
        ["show", "gold.absent"],
        ["load-rules", "absent.csv"],
        ["adopt", "--export", "absent"],
    ],
)
def test_user_error_is_logged_and_returns_nonzero_exit_code(warehouse, caplog, command):
    assert main([*command, "--warehouse", warehouse.root]) == 1
    assert "absent" in caplog.records[-1].getMessage()

"""Tests for table reads, writes and registration in the Spark catalog."""

from __future__ import annotations

import uuid
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from sluicebox.governance.audit import AUDIT_TABLE, Job, audit_jobs
from sluicebox.governance.catalog import GOVERNANCE_TABLES, Catalog
from sluicebox.operators.frames import create_small_df
from sluicebox.session import map_concurrently
from sluicebox.sources.filesystem import FileSystem
from sluicebox.sources.warehouse import (
    MissingTableError,
    SchemaMismatchError,
    Warehouse,
)
from tests.builders import collect_multiset

TABLE = "silver.things"


@pytest.fixture
def catalog(warehouse) -> Catalog:
    return Catalog(warehouse, prefix=f"test_{uuid.uuid4().hex}_")


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    warehouse.overwrite(TABLE, spark.range(3))
    snapshot_df = warehouse.read(TABLE)
    warehouse.overwrite(TABLE, snapshot_df.filter("id > 1"))
    warehouse.append(TABLE, spark.range(2, 4))
    assert collect_multiset(warehouse.read(TABLE), "id") == {2: 2, 3: 1}
    assert set(collect_multiset(snapshot_df, "id")) == {0, 1, 2}


def test_failed_write_or_verification_preserves_existing_rows(spark, warehouse):
    def fail_verification(written_df):
        raise ValueError(f"{written_df.count()} rows")

    warehouse.overwrite(TABLE, spark.range(1))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.overwrite(TABLE, spark.range(9).selectExpr("1 div (id - 8) AS id"))
    with pytest.raises(ValueError, match="5 rows"):
        warehouse.overwrite(TABLE, spark.range(5), verify=fail_verification)
    assert collect_multiset(warehouse.read(TABLE), "id") == {0: 1}


def test_schema_change_requires_replace_schema(spark, warehouse):
    warehouse.overwrite(TABLE, spark.range(1))
    string_id_df = spark.range(1).selectExpr("string(id) AS id")
    for write in (warehouse.overwrite, warehouse.append):
        with pytest.raises(SchemaMismatchError, match="string"):
            write(TABLE, string_id_df)
    warehouse.overwrite(TABLE, string_id_df, replace_schema=True)
    assert warehouse.read(TABLE).dtypes == [("id", "string")]


def test_partitions_are_replaced_independently_even_with_empty_input(spark, warehouse):
    def write_partition(store):
        warehouse.replace_slice(TABLE, spark.range(1), store=store)

    map_concurrently(spark, write_partition, ["007", "b", "c d/e=[f]%"])
    warehouse.replace_slice(TABLE, spark.range(5, 6), store="b")
    warehouse.replace_slice(TABLE, spark.range(0), store="c d/e=[f]%")
    assert collect_multiset(warehouse.read(TABLE)) == {(0, "007"): 1, (5, "b"): 1}
    with pytest.raises(SchemaMismatchError, match="partitioned"):
        warehouse.append(TABLE, warehouse.read(TABLE))


def test_date_and_null_partitions_are_supported_and_overwrite_clears_all_partitions(
    spark, warehouse
):
    def make_df(*rows):
        return create_small_df(spark, rows, "day date, n int")

    first_day = date(2026, 3, 1)
    second_day = date(2026, 3, 2)
    warehouse.overwrite(
        TABLE, make_df((first_day, 1), (second_day, 1), (None, 1)), ["day"]
    )
    warehouse.replace_partitions(
        TABLE,
        make_df((second_day, 2)),
        ["day"],
        clear=lambda partition: not partition["day"],
    )
    assert set(collect_multiset(warehouse.read(TABLE))) == {
        (first_day, 1),
        (second_day, 2),
    }
    warehouse.overwrite(TABLE, make_df(), ["day"])
    assert warehouse.read(TABLE).isEmpty() and warehouse.read(TABLE).columns == [
        "day",
        "n",
    ]


def test_filesystem_calls_per_read_do_not_grow_with_writes(
    spark, warehouse, monkeypatch
):
    def count_filesystem_calls() -> int:
        with monkeypatch.context() as patch:
            fs_spy = Mock(wraps=FileSystem(spark, warehouse.root))
            patch.setattr(warehouse, "files", fs_spy)
            warehouse.read(TABLE)
        return len(fs_spy.method_calls)

    call_counts = set()
    for store in "abcd":
        warehouse.replace_slice(TABLE, spark.range(1), store=store)
        call_counts.add(count_filesystem_calls())
    assert call_counts == {2}


@pytest.mark.parametrize(
    "name", ["silver.absent", "lead.things", "silver.../gold/x", "silver"]
)
def test_unknown_or_unsafe_name_raises_missing_table_error(warehouse, name):
    with pytest.raises(MissingTableError):
        warehouse.read(name)


def test_root_path_can_contain_glob_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "shop [eu]" / "year=2026 {a,b}"))
    warehouse.replace_slice(TABLE, spark.range(2), store="a")
    assert warehouse.tables("silver") == [TABLE] and warehouse.read(TABLE).count() == 2


def test_repeated_catalog_setup_preserves_rows_unless_reset(spark, warehouse, catalog):
    catalog.set_up()
    assert warehouse.tables("governance") == sorted(GOVERNANCE_TABLES)
    assert catalog.describe("gold").isEmpty()
    audit_jobs(warehouse, [Job("bronze.absent", "silver.absent")])
    catalog.set_up()
    assert spark.table(catalog.qualified(AUDIT_TABLE)).count() == 1
    catalog.set_up(reset=True)
    assert spark.table(catalog.qualified(AUDIT_TABLE)).count() == 0


def test_catalog_table_exposes_current_partitions(spark, warehouse, catalog):
    df = create_small_df(
        spark, [(1, "a"), (2, "it's 5%"), (3, None)], "id bigint, store string"
    )
    warehouse.overwrite(TABLE, df, ["store"])
    warehouse.replace_slice(TABLE, spark.range(9, 10), store="a")
    catalog.set_up()
    assert set(collect_multiset(spark.table(catalog.qualified(TABLE)))) == {
        (9, "a"),
        (2, "it's 5%"),
        (3, None),
    }
    assert set(collect_multiset(catalog.describe("silver"))) == {
        ("things", "id", 1, "bigint", 3),
        ("things", "store", 2, "string", 3),
    }


def test_register_does_not_replace_managed_table(spark, warehouse, catalog):
    catalog.set_up()
    spark.range(4).write.saveAsTable(catalog.qualified("gold.theirs"))
    with pytest.raises(ValueError, match="not external"):
        catalog.register("gold.theirs", warehouse.root)
    assert spark.table(catalog.qualified("gold.theirs")).count() == 4

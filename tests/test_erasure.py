"""Tests for erasing deleted customers' PII. Customer and clickstream data is synthetic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from sluicebox.plans.bronze import discover_and_load
from sluicebox.plans.erasure import PII_TABLES, erase_deleted_customers
from sluicebox.plans.gold import build_gold
from sluicebox.plans.maintenance import EXPIRED_FILES_TABLE
from sluicebox.plans.silver import rebuild_silver
from sluicebox.sources.warehouse import Warehouse
from tests.builders import collect_multiset, make_cdc_envelope

FEEDS = ("customers", "clickstream_logs")
PII_MARKER = "Forgetmenot"


@pytest.fixture(autouse=True)
def shop(warehouse, raw):
    delete_event = make_cdc_envelope("customers", 3, "d", customer_id=2)
    delete_event["payload"]["before"] |= {"city": PII_MARKER, "nickname": PII_MARKER}
    invalid_event = make_cdc_envelope("customers", 2, customer_id=2, email=PII_MARKER)
    events = [
        make_cdc_envelope("customers", 1),
        make_cdc_envelope("customers", 1, customer_id=2, city=PII_MARKER),
        invalid_event,
        delete_event,
    ]
    raw.put("customers/a.json", events)
    raw.put(
        "clickstream_logs/a.log",
        f"INFO user_id=2 page={PII_MARKER}\nINFO user_id=1\nINFO",
    )
    discover_and_load(warehouse, raw.root)
    rebuild_silver(warehouse, FEEDS)
    build_gold(warehouse, ["dim_customer"])


def find_files_with_pii(warehouse) -> set[Path]:
    files = Path(urlparse(warehouse.root).path).rglob("part-*.parquet")
    return {
        path
        for path in files
        if PII_MARKER in str(pq.ParquetFile(path).read().to_pylist())
    }


def test_erasure_is_idempotent_and_leaves_no_pii_after_rebuild(warehouse):
    assert len(find_files_with_pii(warehouse)) == 6
    assert set(erase_deleted_customers(warehouse).values()) == {0}
    tables = list(filter(warehouse.exists, PII_TABLES))
    folders_before = list(map(warehouse.live_folders, tables))
    erase_deleted_customers(warehouse)
    assert list(map(warehouse.live_folders, tables)) == folders_before

    rebuild_silver(warehouse, FEEDS)
    assert not find_files_with_pii(warehouse)
    customers = collect_multiset(
        warehouse.read("silver.customers"), "customer_id", "first_name", "is_deleted"
    )
    assert set(customers) == {(1, "Ada", False), (2, None, True)}
    assert collect_multiset(warehouse.read("silver.clickstream_logs"), "user_id") == {
        1: 1,
        None: 1,
    }


def test_files_from_earlier_run_are_listed_as_expired_but_not_deleted(spark, warehouse):
    pii_files_before = find_files_with_pii(warehouse)
    erase_deleted_customers(Warehouse(spark, warehouse.root))
    expired_files = {
        Path(urlparse(uri).path)
        for uri in collect_multiset(warehouse.read(EXPIRED_FILES_TABLE), "file_path")
    }
    assert find_files_with_pii(warehouse) == pii_files_before <= expired_files

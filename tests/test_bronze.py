"""Tests for the raw zone, source registry and incremental loads. Malformed files are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from sluicebox.feeds import FEEDS, Field
from sluicebox.governance.audit import audit_jobs, bronze_job
from sluicebox.operators.frames import create_small_df
from sluicebox.plans.bronze import (
    ADOPTED_FILES,
    discover_and_load,
    import_history,
    load_bronze,
    read_bronze,
)
from sluicebox.plans.daily_run import DailyRun
from sluicebox.plans.silver import rebuild_silver
from sluicebox.sources import landing
from sluicebox.sources.endpoints import pull_responses, build_requests
from sluicebox.sources.file_sink import write_files
from sluicebox.sources.json_files import MALFORMED_TABLE, flatten_record_values
from sluicebox.sources.registry import (
    REGISTRY_TABLE,
    get_enabled_sources,
    refresh_registry,
)
from sluicebox.sources.settings import Source, upsert_sources, set_sources_enabled
from sluicebox.sources.topics import MESSAGE_SCHEMA, normalize_kafka_records
from sluicebox.sources.warehouse import SchemaMismatchError
from tests.builders import (
    LOADED_AT,
    parse_utc,
    collect_multiset,
    make_bronze_changes,
    make_cdc_envelope,
)


@pytest.fixture
def load(spark, warehouse, raw):
    def run_load(source_type=None, disabled=(), **options):
        refresh_registry(warehouse, landing.list_files(spark, raw.root), disabled)
        return load_bronze(warehouse, raw.root, source_type, **options)

    return run_load


def test_missing_or_empty_raw_zone_raises(warehouse, raw):
    with pytest.raises(landing.EmptyLandingError, match="does not exist"):
        landing.validate_landing_zone(warehouse, raw.root)
    for path, content in {
        "orders/.keep": "x",
        "orders/a.json": "",
        "_tmp/a.json": "{}",
    }.items():
        raw.put(path, content)
    with pytest.raises(landing.EmptyLandingError, match="holds no file"):
        landing.validate_landing_zone(warehouse, raw.root)


def test_loads_each_file_once_regardless_of_modification_time(warehouse, raw, load):
    raw.put("clickstream_logs/new.log", "one\n\none\n")
    load()
    load()
    os.utime(
        raw.put("clickstream_logs/old.log", "two"),
        (0, parse_utc("2001-02-03").timestamp()),
    )
    load(use_file_times=True)

    lines_df = read_bronze(warehouse, "clickstream_logs")
    assert collect_multiset(lines_df, "raw_line") == {"one": 2, "": 1, "two": 1}
    lineage_columns = (
        "source_file_name",
        "ingestion_timestamp",
        "source_system",
        "string(load_date)",
    )
    assert set(
        collect_multiset(lines_df.filter("raw_line = 'two'"), *lineage_columns)
    ) == {
        (
            "clickstream_logs/old.log",
            parse_utc("2001-02-03"),
            "clickstream_logs",
            "2001-02-03",
        )
    }


def test_new_checkpoint_does_not_duplicate_or_overwrite_earlier_loads(
    warehouse, raw, load
):
    raw.put("clickstream_logs/a.log", "one")
    load()
    updated_registry_df = warehouse.read(REGISTRY_TABLE).withColumn(
        "checkpoint_path", F.lit("elsewhere/")
    )
    warehouse.overwrite(REGISTRY_TABLE, updated_registry_df)
    raw.put("clickstream_logs/b.log", "two")
    load_bronze(warehouse, raw.root)
    assert collect_multiset(read_bronze(warehouse, "clickstream_logs"), "raw_line") == {
        "one": 1,
        "two": 1,
    }


def test_skips_files_already_in_imported_history(spark, warehouse, raw, load):
    import_history(
        warehouse,
        "orders",
        make_bronze_changes(spark, "orders", [make_cdc_envelope("orders", 1)]),
    )
    raw.put("orders/0000.json", make_cdc_envelope("orders", 1))
    raw.put("orders/0001.json", make_cdc_envelope("orders", 2))
    load()
    assert collect_multiset(read_bronze(warehouse, "orders"), "payload.source.lsn") == {
        1: 1,
        2: 1,
    }

    folders_before = warehouse.live_folders(ADOPTED_FILES)
    raw.put("orders/0002.json", make_cdc_envelope("orders", 3))
    load()
    assert (
        warehouse.live_folders(ADOPTED_FILES) == folders_before
    ), "history is not scanned again"
    import_history(
        warehouse,
        "orders",
        make_bronze_changes(spark, "orders", [make_cdc_envelope("orders", 9)]),
    )
    assert collect_multiset(read_bronze(warehouse, "orders"), "payload.source.lsn") == {
        9: 1,
        2: 1,
        3: 1,
    }


def test_configured_source_loads_files_regardless_of_name(warehouse, raw, load, caplog):
    file_names = ("README.txt", "a_10:00.log", "plain.log.gz", "packed.log.gz")
    for file_name in file_names:
        path = raw.put(f"clicks/{file_name}", f"{file_name}\r\n\n")
    path.write_bytes(gzip.compress(path.read_bytes()))
    assert load() == {} and "Not loading clicks" in caplog.text

    upsert_sources(warehouse, [Source("clickstream_logs", "log", None, "clicks")])
    load()
    line_counts = collect_multiset(
        read_bronze(warehouse, "clickstream_logs"), "raw_line"
    )
    assert line_counts == dict.fromkeys(file_names, 1) | {"": 4}


def test_daily_runs_skip_disabled_source_and_backfill_once_enabled(warehouse, raw):
    def load_and_list_tables() -> list[str]:
        DailyRun(warehouse, raw.root).run(["landing", "bronze"])
        return warehouse.tables("bronze")

    set_sources_enabled(warehouse, {"orders": False})
    raw.put("orders/a.json", make_cdc_envelope("orders", 1))
    assert load_and_list_tables() == load_and_list_tables() == []
    set_sources_enabled(warehouse, {"orders": True})
    assert load_and_list_tables() == ["bronze.orders"]


def test_audit_log_counts_rows_per_load_not_per_table(warehouse, raw):
    for line_count in (3, 2):
        raw.put(f"clickstream_logs/{line_count}.log", "line\n" * line_count)
        discover_and_load(warehouse, raw.root)
        audit_df = audit_jobs(warehouse, [bronze_job("bronze.clickstream_logs")])
        assert set(collect_multiset(audit_df, "records_read", "records_written")) == {
            (line_count, line_count)
        }


def test_loads_only_enabled_sources_of_requested_type_and_supported_format(
    warehouse, raw, load
):
    for path in (
        "orders/a.json",
        "payments/a.json",
        "shipments_api/a.json",
        "gifts/a.xml",
    ):
        raw.put(path, "{}")
    assert list(load("cdc", disabled=["payments"])) == ["bronze.orders"]
    registry_df = warehouse.read(REGISTRY_TABLE)
    assert [row[0] for row in get_enabled_sources(registry_df).collect()] == [
        "orders",
        "shipments_api",
    ]

    warehouse.overwrite(
        REGISTRY_TABLE, registry_df.withColumn("file_format", F.lit("avro"))
    )
    assert load_bronze(warehouse, raw.root) == {}
    assert warehouse.tables("bronze") == ["bronze.orders"]


def test_quarantines_malformed_json_and_preserves_before_image_types(
    warehouse, raw, load
):
    raw.put(
        "orders/good.json",
        [
            make_cdc_envelope("orders", 1),
            make_cdc_envelope("orders", 2, 5, customer_id="n/a"),
        ],
    )
    raw.put("orders/cut.json", '{"payload": {"op": "c"')
    load()
    orders_df = read_bronze(warehouse, "orders")
    events = collect_multiset(
        orders_df, "record_position", "payload.op", "payload.after.customer_id"
    )
    assert set(events) == {(0, "u", 1), (1, None, None)}
    assert orders_df.select("payload.before.order_id").dtypes == [
        ("order_id", "bigint")
    ]
    assert set(
        collect_multiset(
            warehouse.read(MALFORMED_TABLE), "source_file_name", "string(content)"
        )
    ) == {("orders/cut.json", '{"payload": {"op": "c"')}


def test_maps_csv_columns_by_name_and_rescues_extra_fields(warehouse, raw, load):
    reordered_header_lines = [
        "vendor_name, vendor_id ,note",
        '"Ash, ""Ltd""",V1,,x',
        "",
        "B",
        "",
    ]
    duplicate_header_lines = [
        "vendor_id,z,a,vendor_id",
        " V2,{1},é,again",
        "vendor_id,z,a,vendor_id",
    ]
    raw.put("vendor_master/a.csv", "\r\n".join(reordered_header_lines))
    raw.put("vendor_master/b.CSV", "\n".join(duplicate_header_lines))
    load()
    vendors_df = read_bronze(warehouse, "vendor_master")
    assert set(
        collect_multiset(vendors_df, "vendor_id", "vendor_name", "rescued_data")
    ) == {
        ("V1", 'Ash, "Ltd"', '{"_c3":"x"}'),
        (None, "B", None),
        (" V2", None, '{"_c3":"again","a":"é","z":"{1}"}'),
        ("vendor_id", None, '{"_c3":"vendor_id","a":"a","z":"z"}'),
    }


def test_large_csv_file_is_split_across_tasks(warehouse, raw, load, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lines = ["vendor_name,vendor_id", *(f"name {n},{n}" for n in range(3000))]
    raw.put("vendor_master/a.csv", "\n".join(lines))
    load()
    vendors_df = read_bronze(warehouse, "vendor_master")
    assert len(vendors_df.inputFiles()) > 5
    assert sorted(collect_multiset(vendors_df, "int(vendor_id)").elements()) == list(
        range(3000)
    )


def test_json_schema_evolves_and_raw_record_preserves_mismatched_values(
    warehouse, raw, load
):
    drifted_record = {
        "code": "B",
        "off": "half",
        "meta": {"a.b": True, "tags": [1, {}]},
        "load_id": 7,
    }
    for index, document in enumerate(
        [[], [{"code": "A", "off": 5, "meta": {"by": "x"}}], drifted_record]
    ):
        raw.put(f"coupons/{index}.json", document)
        load()
    coupons_df = warehouse.read("bronze.coupons")
    rows = collect_multiset(
        coupons_df, "code", "off", "meta.by", "meta.`a.b`", "meta.tags[1]"
    )
    assert set(rows) == {("A", 5, "x", None, None), ("B", None, None, True, "{}")}
    assert (
        json.loads(coupons_df.filter("code = 'B'").first().raw_record) == drifted_record
    )


def test_declared_source_adds_nested_fields_without_changing_silver_columns(
    warehouse, raw, load
):
    silver_columns = []
    for index, extra_fields in enumerate([{}, {"channel": "app"}]):
        raw.put(
            f"orders/{index}.json",
            make_cdc_envelope("orders", 1, **extra_fields) | extra_fields,
        )
        load()
        rebuild_silver(warehouse, ["orders"])
        silver_columns.append(warehouse.read("silver.orders").columns)
    channels = collect_multiset(
        warehouse.read("bronze.orders"), "payload.after.channel", "channel"
    )
    assert (
        set(channels) == {(None, None), ("app", "app")}
        and silver_columns[0] == silver_columns[1]
    )


def test_flattens_nested_record_values_to_dotted_paths(spark):
    nested_json = '{"d":' * 10 + "1" + "}" * 10
    record = f'{{"a": 1, "a": [["-2e1", "007"], false, null], "A": {{}}, "b": {nested_json}}}'
    flattened_df = flatten_record_values(
        create_small_df(spark, [(record,)], "raw_record string")
    )
    assert set(collect_multiset(flattened_df)) == {
        ("a.0.0", -20, None),
        ("a.0.1", None, "007"),
        ("a.1", None, "false"),
        ("b" + ".d" * 10, 1, None),
    }


def test_undeclared_csv_source_rescues_new_columns(warehouse, raw, load):
    raw.put("stores/a.csv", "name\nNorth")
    load()
    raw.put("stores/b.csv", "size,name\n9,South")
    load()
    stores = collect_multiset(warehouse.read("bronze.stores"), "name", "rescued_data")
    assert set(stores) == {("North", None), ("South", '{"size":"9"}')}


def test_feed_schema_allows_new_fields_but_rejects_type_changes(
    warehouse, raw, load, monkeypatch
):
    feed = FEEDS["orders"]
    raw.put("orders/a.json", make_cdc_envelope("orders", 1))
    load()
    monkeypatch.setitem(
        FEEDS, "orders", replace(feed, fields=(*feed.fields, Field("channel")))
    )
    rebuild_silver(warehouse, ["orders"])
    raw.put("orders/b.json", make_cdc_envelope("orders", 2, channel="app"))
    load()
    rebuild_silver(warehouse, ["orders"])
    assert collect_multiset(warehouse.read("silver.orders"), "channel") == {
        None: 1,
        "app": 1,
    }

    incompatible_feed = replace(feed, fields=(*feed.fields, Field("channel", "bigint")))
    monkeypatch.setitem(FEEDS, "orders", incompatible_feed)
    with pytest.raises(SchemaMismatchError, match="retypes"):
        load()


def test_pull_is_idempotent_and_raises_on_failed_request(spark, raw, tmp_path):
    (tmp_path / "body").write_text('[{"shipment_id": "S1"}]')
    valid_endpoints, broken_endpoints = (
        {"shipments_api": (tmp_path / name).as_uri()} for name in ("body", "absent")
    )

    assert (
        pull_responses(build_requests(spark, valid_endpoints, "monday"), raw.root) == 1
    )
    assert (
        pull_responses(build_requests(spark, broken_endpoints, "monday"), raw.root) == 0
    )
    with pytest.raises(PythonException, match="URLError"):
        pull_responses(build_requests(spark, broken_endpoints, "tuesday"), raw.root)
    landed_files = {path.name: path.read_text() for path in raw.folder.glob("*/*")}
    assert landed_files == {"shipments_api_monday.json": '[{"shipment_id": "S1"}]'}


def test_write_files_rejects_path_traversal(spark, raw):
    files_df = create_small_df(
        spark, [("a/../../x", "text")], "file_path string, file_content string"
    )
    with pytest.raises(PythonException, match="out of the root"):
        write_files(files_df, raw.root)


def test_retention_keeps_files_at_cutoff_and_latest_file_per_folder(spark):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    ages = {
        "a/new": microsecond,
        "a/edge": day,
        "a/old": day + microsecond,
        "b/only": 9 * day,
        "loose": 9 * day,
    }
    file_rows = [(path, 1, LOADED_AT - age) for path, age in ages.items()]
    files_df = create_small_df(
        spark, file_rows, "file_path string, size_bytes int, modified_at timestamp"
    )
    expired_df = landing.find_expired_raw_files(
        files_df, F.lit(LOADED_AT), retention=day
    )
    assert set(collect_multiset(expired_df, "file_path", "age_hours")) == {
        ("a/old", 24)
    }


def test_normalizes_kafka_records_to_message_schema(spark):
    kafka_schema = """key binary, value binary, topic string, partition int, offset bigint,
               timestamp timestamp, timestampType int"""
    messages_df = normalize_kafka_records(
        create_small_df(spark, [(b"k", b"v", "t", 1, 2, LOADED_AT, 0)], kafka_schema)
    )
    assert messages_df.dtypes == create_small_df(spark, [], MESSAGE_SCHEMA).dtypes
    assert set(collect_multiset(messages_df)) == {("t", 1, 2, LOADED_AT, "k", b"v")}


def test_large_batch_of_mounted_files_does_not_trigger_listing_job(
    spark, warehouse, raw, load
):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count_load_jobs(file_count: int) -> int:
        for index in range(file_count):
            raw.put(f"clickstream_logs/{file_count}-{index}.log", "line")
        jobs_before = scheduler.numTotalJobs()
        load()
        return scheduler.numTotalJobs() - jobs_before

    _, small_batch_jobs, large_batch_jobs = map(count_load_jobs, (1, 20, 80))
    assert (
        large_batch_jobs == small_batch_jobs
        and warehouse.read("bronze.clickstream_logs").count() == 101
    )

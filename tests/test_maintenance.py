"""Tests for compaction, clustering, retention and layout reports."""

from __future__ import annotations

import statistics
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from sluicebox.operators.frames import fingerprint
from sluicebox.plans import layout, maintenance
from sluicebox.queries.maintenance import cluster_fact_tables
from sluicebox.timing import utc_now
from tests.builders import collect_multiset

TABLE = "gold.things"


def list_data_files(warehouse) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in warehouse.read(TABLE).inputFiles()}


@pytest.fixture
def things(spark):
    return spark.range(0, 30_000, 1, 12).selectExpr(
        "id",
        "nullif(pmod(xxhash64(id), 500), 0) AS x",
        "timestamp_seconds(hash(id)) AS y",
        "CASE id % 10 WHEN 0 THEN 'cold' WHEN 1 THEN NULL ELSE 'hot' END AS store",
    )


def test_compaction_sizes_files_per_partition(warehouse, things):
    warehouse.overwrite(TABLE, things, ["store"])
    hot_partition_bytes = sum(
        path.stat().st_size
        for path in list_data_files(warehouse)
        if "=hot" in str(path)
    )
    maintenance.compact(warehouse, TABLE, target_bytes=hot_partition_bytes // 3 + 1)

    file_report_df = layout.build_file_report(warehouse.read(TABLE), [], ["store"])
    assert collect_multiset(file_report_df, "store") == {"hot": 3, "cold": 1, None: 1}
    assert (
        len({path.name.split("-")[1] for path in list_data_files(warehouse)}) == 5
    ), "one task each"
    assert fingerprint(warehouse.read(TABLE)) == fingerprint(things)


def test_compaction_does_not_increase_file_count(warehouse, things):
    warehouse.overwrite(TABLE, things)
    maintenance.compact(warehouse, TABLE, target_bytes=1)
    assert len(list_data_files(warehouse)) <= 12


def test_rewrite_that_changes_rows_is_not_committed(warehouse, things, monkeypatch):
    warehouse.overwrite(TABLE, things)
    files_before = list_data_files(warehouse)
    monkeypatch.setattr(maintenance, "zorder", lambda df, *_: df.fillna(0))
    with pytest.raises(maintenance.RowsChangedError):
        maintenance.cluster(warehouse, TABLE, ["x", "y"])
    assert list_data_files(warehouse) == files_before


def test_reported_spans_match_parquet_statistics(warehouse, things, key_sizes):
    warehouse.overwrite(TABLE, things)
    maintenance.cluster(warehouse, TABLE, ["x", "y"])
    parquet_files = [pq.ParquetFile(path) for path in list_data_files(warehouse)]

    for row in layout.build_clustering_report(
        warehouse.read(TABLE), ["x", "y"]
    ).collect():
        column_index = things.columns.index(row.column_name)
        values = [
            value
            for file in parquet_files
            for value in file.read()[column_index].drop_null().to_pylist()
        ]
        file_stats = [
            file.metadata.row_group(0).column(column_index).statistics
            for file in parquet_files
        ]
        spans = [
            sum(stats.min <= value <= stats.max for value in values) / len(values)
            for stats in file_stats
        ]
        assert (
            row.mean_span == pytest.approx(statistics.mean(spans))
            and row.mean_span < 0.6
        )
        assert (row.file_count, row.null_count) == (16, 30_000 - len(values))


def test_clustered_fact_tables_enable_data_skipping_on_both_columns(spark, samples):
    report_rows = cluster_fact_tables(spark, str(samples / "sf0.1")).collect()
    assert len(report_rows) == 6
    assert all(row.file_count >= 16 and row.mean_span <= 0.7 for row in report_rows)


def test_maintenance_lists_superseded_files_without_deleting_them(warehouse, things):
    warehouse.overwrite(TABLE, things)
    specs = {TABLE: maintenance.MaintenanceSpec("id", ("x", "y"))}
    report_df = maintenance.maintain_tables(
        warehouse, specs, look_ahead=timedelta(hours=169)
    )
    assert set(
        collect_multiset(
            report_df, "operation", "row_count", "live_files", "expired_files"
        )
    ) == {
        ("write", 30_000, 12, 0),
        ("compact", 30_000, 1, 0),
        ("cluster", 30_000, 16, 0),
        ("expire", 30_000, 16, 13),
    }
    history_df = warehouse.read(maintenance.HISTORY_TABLE)
    assert set(
        collect_multiset(history_df, "operation", "files_before", "files_after")
    ) == {
        ("compact", 12, 1),
        ("cluster", 1, 16),
    }

    files_on_disk = set(Path(urlparse(warehouse.folder(TABLE)).path).rglob("part-*"))
    expired_uris = collect_multiset(
        warehouse.read(maintenance.EXPIRED_FILES_TABLE), "file_path"
    )
    assert {
        Path(urlparse(uri).path) for uri in expired_uris
    } == files_on_disk - list_data_files(warehouse)
    before_expiry = utc_now() + timedelta(hours=167)
    assert maintenance.find_expired_files(warehouse, TABLE, before_expiry).isEmpty()

    files_before = list_data_files(warehouse)
    assert set(
        collect_multiset(maintenance.maintain_tables(warehouse, specs), "operation")
    ) == {"write", "expire"}
    assert list_data_files(warehouse) == files_before
    warehouse.append(TABLE, things.limit(1))
    assert not maintenance.is_clustered(warehouse, TABLE)


def test_unclustered_maintenance_compacts_incremental_writes_and_lists_superseded_files(
    spark, warehouse
):
    for row_count in (1, 2, 3):
        warehouse.replace_slice(
            TABLE, spark.range(0, row_count, 1, 1), store=f"s{row_count % 2}"
        )
        warehouse.overwrite("silver.things", spark.range(0, row_count, 1, 1))
    warehouse.create("gold.unused", "id int, store string", ["store"])
    rows_before = collect_multiset(warehouse.read(TABLE))

    # Files superseded by the first run's compaction are not listed until the second run.
    for superseded_count in (1, 3):
        maintenance.maintain_unclustered_tables(
            warehouse, warehouse.tables(), retention=timedelta(0)
        )
        assert collect_multiset(warehouse.read(TABLE)) == rows_before
        assert len({path.parents[1] for path in list_data_files(warehouse)}) == 1
        expired_counts = collect_multiset(
            warehouse.read(maintenance.EXPIRED_FILES_TABLE), "table_name"
        )
        assert expired_counts == {TABLE: superseded_count, "silver.things": 2}

    expired_uris = collect_multiset(
        warehouse.read(maintenance.EXPIRED_FILES_TABLE), "file_path"
    )
    assert not {Path(urlparse(uri).path) for uri in expired_uris} & list_data_files(
        warehouse
    )


def test_compaction_writes_without_sorting(spark, warehouse, things, monkeypatch):
    warehouse.overwrite(TABLE, things, ["store"])
    things.limit(0).write.partitionBy("store").saveAsTable("planned")
    plans = {}
    original_overwrite = warehouse.overwrite

    def spy_overwrite(table, df, *args, **kwargs):
        plans[table] = spark.sql(
            "EXPLAIN INSERT INTO planned TABLE {rows}", rows=df
        ).first()[0]
        original_overwrite(table, df, *args, **kwargs)

    monkeypatch.setattr(warehouse, "overwrite", spy_overwrite)
    try:
        maintenance.compact(warehouse, TABLE)
    finally:
        spark.sql("DROP TABLE planned")
    assert "WriteFiles" in plans[TABLE] and "Sort " not in plans[TABLE]

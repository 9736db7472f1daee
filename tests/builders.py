"""Builders for small test inputs. All names, addresses and amounts are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sluicebox.feeds import FEEDS
from sluicebox.operators.frames import create_small_df
from sluicebox.plans.bronze import with_lineage
from sluicebox.sources.json_files import explode_feed_records
from sluicebox.sources.topics import MESSAGE_SCHEMA


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_micros(text: str) -> int:
    dt = parse_utc(text)
    return int(dt.replace(microsecond=0).timestamp()) * 1_000_000 + dt.microsecond


LOADED_AT = parse_utc("2026-03-02 00:10:00")

VALID_IMAGES = {
    "customers": {
        "customer_id": 1,
        "first_name": "Ada",
        "last_name": "Ve",
        "email": "a@v.example",
    },
    "orders": {
        "order_id": 1,
        "customer_id": 1,
        "order_status": "PLACED",
        "order_date": to_epoch_micros("2026-03-01 12:00:00"),
        "total_amount": 10.0,
    },
    "order_items": {
        "order_item_id": 1,
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": 10.0,
        "item_total": 10.0,
        "discount_amount": 0.0,
    },
    "payments": {
        "payment_id": 1,
        "order_id": 1,
        "payment_amount": 10,
        "payment_status": "SUCCESS",
    },
}


def make_cdc_envelope(
    feed_name: str,
    lsn: int | None,
    op: str | None = "u",
    ts_ms: int | None = None,
    **fields,
):
    """Build a CDC envelope from a valid row image with `fields` overrides. Deletes hold only the key."""
    key = FEEDS[feed_name].key
    image = VALID_IMAGES[feed_name] | fields
    images = (
        {"before": {key: image[key]}} if op == "d" else {"before": None, "after": image}
    )
    event_time_ms = (lsn or 0) * 1000 if ts_ms is None else ts_ms
    return {
        "payload": {**images, "source": {"lsn": lsn}, "op": op, "ts_ms": event_time_ms}
    }


def make_bronze_changes(
    spark: SparkSession, feed_name: str, envelopes: list[dict]
) -> DataFrame:
    """Build a bronze DataFrame from CDC envelopes, with one source file per envelope."""
    files = [
        (json.dumps(envelope), f"{feed_name}/{n:04d}.json", LOADED_AT)
        for n, envelope in enumerate(envelopes)
    ]
    schema = "text string, source_file_name string, ingestion_timestamp timestamp"
    return with_lineage(
        explode_feed_records(create_small_df(spark, files, schema), FEEDS[feed_name]),
        feed_name,
    )


def message(
    topic: str, offset: int, value: dict | bytes | None, partition: int = 0
) -> tuple:
    """Build a broker message row. A feed name passed as `topic` resolves to that feed's topic."""
    payload = json.dumps(value).encode() if isinstance(value, dict) else value
    return (
        FEEDS[topic].topic if topic in FEEDS else topic,
        partition,
        offset,
        LOADED_AT,
        None,
        payload,
    )


def make_messages_df(spark: SparkSession, messages: list[tuple]) -> DataFrame:
    return create_small_df(spark, messages, MESSAGE_SCHEMA)


def collect_multiset(df: DataFrame, *expressions: str) -> Counter:
    """Collect rows as a multiset of tuples, or of scalars if a single expression is selected."""

    def normalize(value: object) -> object:
        if isinstance(value, tuple):
            return tuple(map(normalize, value))
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    selected_df = df.selectExpr(*expressions) if expressions else df
    rows = map(normalize, selected_df.collect())
    return Counter(row[0] if len(expressions) == 1 else row for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After `df.collect()`, this is the final AQE plan."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


class RawZone:
    """A raw zone directory that tests write input files to."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.root = str(folder)

    def put(self, path: str, content: str | dict | list) -> Path:
        target = self.folder / path
        target.parent.mkdir(parents=True, exist_ok=True)
        text = content if isinstance(content, str) else json.dumps(content, indent=2)
        target.write_bytes(text.encode())
        return target


def write_sample_shop_files(raw: RawZone) -> None:
    """Write raw files for one customer: a paid order with one update, and an invalid order."""
    for feed_name in VALID_IMAGES:
        raw.put(f"{feed_name}/first.json", make_cdc_envelope(feed_name, 1, "c"))
    raw.put(
        "orders/second.json", make_cdc_envelope("orders", 2, order_status="SHIPPED")
    )
    raw.put(
        "orders/free.json",
        make_cdc_envelope("orders", 3, "c", order_id=2, total_amount=0),
    )
    raw.put(
        "product_catalog/a.csv",
        "product_id,product_name,mrp,selling_price\n1,Kite,12,10",
    )
    log_events = {
        "clickstream_logs": ["user_id=1 session_id=S1 event=PAGE_VIEW"],
        "app_events_logs": [
            "event=PAYMENT_INITIATED payment_id=1",
            "event=LOW_STOCK product_id=1",
        ],
        "payment_gateway_logs": [
            "gateway=g event=PAYMENT_SUCCESS payment_id=1 amount=10"
        ],
    }
    for feed_name, lines in log_events.items():
        raw.put(
            f"{feed_name}/a.log",
            "".join(f"2026-03-01 12:00:00 INFO {line}\n" for line in lines),
        )

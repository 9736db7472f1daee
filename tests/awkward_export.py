"""Generate a small synthetic export in which nearly every row is an edge case.

IDs, timestamps and amounts are sampled from small pools, so ties, duplicates, hot keys, nulls and
boundary values are common. Malformed JSON, CSV and log text is intentional.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.feeds import (
    CDC_FEEDS,
    FEEDS,
    LOG_FEEDS,
    QUALITY_CHECKED_FEEDS,
    SNAPSHOT_FEEDS,
    Feed,
    FeedKind,
)
from sluicebox.quality.rules import NUMERIC_TYPES, THRESHOLD_RULES
from sluicebox.queries.export import EXPORT_SCHEMAS
from tests.builders import parse_utc

START = parse_utc("2026-03-20 00:00:00")

IDS = [1000] * 6 + [*range(1, 14), 2**20, 2**40 + 1, 2**62, -5]
AMOUNTS = [10.0, 20.0, 2.675, 1.005, 99.99] * 5 + [
    0.0,
    0.004,
    -3.0,
    1e8,
    math.nan,
    math.inf,
]
INTEGER_TEXTS = ["0", "1", "2", "3", "5", "1000"] * 4
INTEGER_TEXTS += [" 7\t", "+4", "-2", "7.0", "1e2", "", "9" * 12]
MONEY_TEXTS = ["5", "10.00", "10.005", " 12.5 "] * 4
MONEY_TEXTS += [".5", "7.", "-1", "1,200", "99999999.995", "n/a"]
FLAG_TEXTS = ["true", " YES ", "t", "0", "No", "maybe", ""]
DATE_TEXTS = [f"2026-03-{day}" for day in (20, 21, 25, 31)] * 3
DATE_TEXTS += ["2026-04-20", "2026-02-30", "2026-3-1"]
CITIES = ["Velmora", " velmora ", "SÃO VERITH", "São Verith", ""]
TEXTS = {
    "email": [f"{name}@shop.example" for name in "abcdefghijklmnopqrstA"]
    + ["a@b.example\n", "no"],
    "phone": [None] * 20 + ["12-3", "(123)", "456", "none", ""],
    "city": CITIES,
    "order_status": ["PLACED", "SHIPPED", "DELIVERED", "placed "],
    "payment_status": ["SUCCESS", "FAILED", "PENDING", "REFUNDED"] * 3 + ["success"],
    "payment_method": ["CARD", "COD", "card"],
    "vendor_id": ["V1", "V2", "v1", "V3 "],
    "vendor_contact_email": ["desk@v.example", "sales@v.example", " desk@v.example"],
    "category": ["Toys", "Décor", "toys"],
    "return_status": ["APPROVED", "APPROVED", "REJECTED"],
    "shipment_status": ["DELIVERED", "DELIVERED", "IN_TRANSIT"],
    "status": ["RESOLVED", "OPEN"],
}
PLAIN_TEXTS = ["a"] * 8 + ["b", "", ' é,"😀" ']
LOG_EVENTS = {
    "clickstream_logs": ["PAGE_VIEW", "ADD_TO_CART", "CHECKOUT_STARTED"],
    "app_events_logs": [
        "ORDER_CREATED",
        "PAYMENT_INITIATED",
        "PAYMENT_SUCCESS",
        "LOW_STOCK",
    ],
    "payment_gateway_logs": [
        "PAYMENT_REQUEST",
        "PAYMENT_SUCCESS",
        "PAYMENT_FAILED",
        "REFUND_INITIATED",
    ],
}
FILE_STEMS = ["a", "b c", "d+e%20", "f[1]{2}*", "g/h", "ü#?", "day=1/i", "j\\k"]
HIDDEN_STEMS = ["_draft", ".part", "_day=1/a", "tmp/_a"]
BROKEN_JSON = ['{"a": 1', "[1, 2]", '[{"a": 1}, null]', "{} {}", "{},{}"]
BROKEN_JSON += ["null", '"text"', " ", "{'a': 1}"]


class EdgeCaseExportGenerator:
    """Generate all tables of an export from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def write(self, output_dir: Path) -> str:
        tables = {f"cdc_{name}": self.change_rows(FEEDS[name]) for name in CDC_FEEDS}
        tables |= {name: self.snapshot_rows(FEEDS[name]) for name in SNAPSHOT_FEEDS}
        tables |= {
            "log_lines": self.log_rows(),
            "topic_messages": self.messages(),
            "raw_files": self.files(),
            "quality_rules": self.rules(),
            "audit_runs": self.runs(),
        }
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(EXPORT_SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)

    def maybe(self, value, null_probability: float = 0.04):
        return None if self.random.random() < null_probability else value

    def moment(self) -> datetime:
        """Return a random timestamp within a second of midnight or a 10- or 15-minute boundary."""
        days = self.pick([0, 1, 2, 3, 11, 12, 23, 25, 31])
        minutes = self.pick([0, 10, 15, 30, 60])
        return START + timedelta(
            days=days, minutes=minutes, seconds=self.pick([0, 0, 0, 1, -1])
        )

    def text(self, name: str) -> str:
        return self.pick(
            DATE_TEXTS if name.endswith("_date") else TEXTS.get(name, PLAIN_TEXTS)
        )

    def image(self, feed: Feed) -> dict:
        def generate_value(name: str, data_type: str):
            if name.endswith(("_at", "_date")):
                return int(self.moment().timestamp()) * 10**6 + self.pick(
                    [0, 0, 999_999]
                )
            if name == "order_item_id":
                return (
                    self.pick(IDS)
                    if self.random.random() < 0.4
                    else self.random.randrange(200)
                )
            if name == "quantity":
                return self.pick([1, 1, 2, 3, 0, 2**33])
            if data_type == "string":
                return self.text(name)
            return self.pick(IDS if data_type == "bigint" else AMOUNTS)

        return {
            f.raw_name: self.maybe(generate_value(f.raw_name, f.data_type))
            for f in feed.fields
        }

    def event(self, feed: Feed) -> dict:
        return {
            "lsn": self.random.randrange(40),
            "op": self.pick(["c", "u", "u", "u", "u", "r", "d", "D", None]),
            "ts_ms": int(self.moment().timestamp()) * 1000,
            "before": self.maybe(
                self.pick([self.image(feed), {feed.key: self.pick(IDS)}])
            ),
            "after": self.maybe(self.image(feed)),
        }

    def envelope(self, feed: Feed) -> dict:
        event = json.loads(json.dumps(self.event(feed)), parse_constant=lambda _: "n/a")
        lsn = self.pick([event.pop("lsn")] * 15 + [None, "7", 1.5])
        return {
            "payload": event
            | {"source": {"lsn": lsn}, "ts_ms": self.maybe(event["ts_ms"])}
        }

    def change_rows(self, feed: Feed) -> list[dict]:
        file_names = [f"{feed.name}/{index}.json" for index in range(160)]
        return [
            self.event(feed)
            | {"source_file_name": file_name, "ingestion_timestamp": self.moment()}
            for file_name in file_names
        ]

    def snapshot_row(self, feed: Feed) -> dict:
        values_by_type = {
            "int": INTEGER_TEXTS,
            "bigint": INTEGER_TEXTS,
            "boolean": FLAG_TEXTS,
        }
        return {
            field.name: self.maybe(
                self.text(field.name)
                if field.data_type == "string"
                else self.pick(values_by_type.get(field.data_type, MONEY_TEXTS))
            )
            for field in feed.fields
        }

    def snapshot_rows(self, feed: Feed) -> list[dict]:
        loads = [
            (f"{feed.name}/{self.pick('xyz')}.csv", self.moment()) for _ in range(8)
        ]
        rows = [
            self.snapshot_row(feed)
            | {"source_file_name": file_name, "ingestion_timestamp": ingested_at}
            for file_name, ingested_at in loads * 12
        ]
        return rows + rows[:9]

    def log_line(self, feed: Feed) -> str:
        def generate_value(name: str, data_type: str) -> str:
            if self.random.random() < 0.08:
                return self.pick(["", "-4", "x9", "12abc", "1.2.3", "9" * 25, "é=1"])
            if name == "event":
                return self.pick(LOG_EVENTS[feed.name])
            if data_type == "string":
                return f"s{self.random.randrange(30 if name == 'session_id' else 2)}"
            return (
                str(self.pick(IDS[:10]))
                if data_type == "bigint"
                else self.pick(["10", "2.675"])
            )

        timestamp = f"{self.moment():%Y-%m-%d %H:%M:%S}"
        prefix = self.pick(
            [timestamp] * 25
            + [f"{timestamp}.5", f" {timestamp}", "2026-02-30 10:00:00", ""]
        )
        pairs = [
            f"{f.raw_name}={generate_value(f.raw_name, f.data_type)}"
            for f in feed.fields
        ]
        extra_field = self.pick(feed.fields)
        pairs.append(
            f"{self.pick(['', 'old_', '&'])}{extra_field.raw_name}={self.pick(['', '3'])}"
        )
        self.random.shuffle(pairs)
        line = self.pick([" "] * 8 + ["\t", "  "]).join(
            [prefix, self.pick(["INFO", "warn"]), *pairs]
        )
        return self.pick([line] * 30 + [line[:40], ""])

    def log_rows(self) -> list[dict]:
        rows = [
            {
                "raw_line": self.log_line(FEEDS[name]),
                "source_system": self.pick([name] * 40 + ["Other logs/1%", "007", ""]),
                "source_file_name": f"{name}/{self.pick('ax')}.log",
                "ingestion_timestamp": self.moment(),
            }
            for name in LOG_FEEDS * 250
        ]
        return rows + rows[:40]

    def messages(self) -> list[dict]:
        rows = []
        for offset in self.random.sample(
            [*range(900, 1200), *range(65_500, 65_600), 2**40], 320
        ):
            feed = FEEDS[self.pick(CDC_FEEDS)]
            valid_payload = json.dumps(self.envelope(feed)).encode()
            edge_case_payloads = [
                None,
                b"",
                b'{"a": "\xff"}',
                b"{ }\n",
                b"[{}]",
                self.pick(BROKEN_JSON).encode(),
            ]
            rows.append(
                {
                    "topic": self.pick(
                        [feed.topic] * 12 + [feed.topic.upper(), "shop.heartbeat"]
                    ),
                    "topic_partition": self.pick([0, 0, 2, 10]),
                    "message_offset": offset,
                    "message_time": self.moment(),
                    "message_value": self.pick(
                        [valid_payload] * 30 + edge_case_payloads
                    ),
                }
            )
        return rows + rows[:30]

    def csv_file(self, feed: Feed) -> str:
        def format_csv_row(cells: list[str | None]) -> str:
            values = [cell or "" for cell in cells]
            return ",".join(
                '"' + v.replace('"', '""') + '"' if "," in v else v for v in values
            )

        columns = self.random.sample(
            [*feed.field_names, "note", "Batch"], len(feed.fields) + 1
        )
        lines = [format_csv_row([self.pick(["", " "]) + name for name in columns])]
        for _ in range(self.pick([0, 6, 6])):
            row = self.snapshot_row(feed)
            cells = [
                row.get(name, self.pick(["{x}", "", 'a,"b"\\'])) for name in columns
            ]
            lines += [
                format_csv_row(
                    self.pick([cells] * 4 + [cells[:2], [*cells, "", "x", "y"], []])
                )
            ]
        return self.pick(["\n", "\r\n"]).join(lines) + self.pick(["", "\n"])

    def record(self, feed: Feed) -> dict:
        def generate_value(name: str, data_type: str):
            if name == feed.key:
                return f"R{self.random.randrange(25)}"
            if name == "target_segment":
                return self.pick(
                    [{"city": self.maybe(self.pick(CITIES))}] * 6 + ["all", []]
                )
            if data_type == "string":
                return self.text(name)
            return self.pick(
                [*(IDS if data_type == "bigint" else AMOUNTS[:20]), "n/a", "3", 2**70]
            )

        record = {
            f.name: self.maybe(generate_value(f.name, f.data_type)) for f in feed.fields
        }
        nested = {"a": {"b": {"c": [{"d": 1}]}}, "a.b": {}, "ok": True}
        record["meta"] = self.pick([None, 1, nested])
        return {name: value for name, value in record.items() if self.maybe(True)}

    def file_content(self, feed: Feed) -> str:
        if feed.kind is FeedKind.SNAPSHOT:
            return self.csv_file(feed)
        if feed.kind is FeedKind.LOG:
            return "".join(
                self.log_line(feed) + self.pick(["\n", "\r\n", "\r"]) for _ in range(4)
            )
        generate_record = (
            self.envelope if feed.kind is FeedKind.CHANGES else self.record
        )
        records = [generate_record(feed) for _ in range(12)]
        document = json.dumps(
            self.pick([records] * 4 + [records[0], []]), indent=self.pick([None, 1])
        )
        return self.pick([document] * 5 + [self.pick(BROKEN_JSON)])

    def files(self) -> list[dict]:
        contents = {
            "notes.json": '{"in": "the root"}',
            "empty/a.csv": "",
            "partner/a.xml": "<a/>",
            "partner/b.json": "{}",
            "new feed_api/a.JSON": '[{"id": 1, "a.b": {"c": 2}, "load_date": "x"}]',
            "new feed_api/b.txt": '{"id": "two"}',
            "coupons/a.csv": "code,Code,code, a.b ,\n1,2,3,4,5\n\n",
            "coupons/b.csv": "other\n1\n1\n",
            "trace/a.log": "\n\none",
            "only_broken/a.json": "{",
            "orders/0.json": json.dumps(self.envelope(FEEDS["orders"])),
            "config/data_quality_rules.csv": (
                "enabled, table_name ,note,rule_value\r\n"
                ' Y ,orders,x,"a,""b"""\r\n\r\nno,\r\n,gifts'
            ),
        }
        for feed in FEEDS.values():
            extension = feed.file_format.replace("text", "log")
            for stem in [*self.random.sample(FILE_STEMS, 5), self.pick(HIDDEN_STEMS)]:
                contents[f"{feed.name}/{stem}.{extension}"] = self.file_content(feed)
        subsecond_offsets = [timedelta(0), timedelta(microseconds=999_999)]
        return [
            {
                "file_path": path,
                "file_content": text,
                "modified_at": self.moment() + self.pick(subsecond_offsets),
            }
            for path, text in contents.items()
        ]

    def rule(self) -> dict:
        feed = FEEDS[self.pick(QUALITY_CHECKED_FEEDS)]
        column, data_type = self.pick(list(feed.columns.items()))
        numeric_columns = [
            name
            for name, column_type in feed.columns.items()
            if column_type in NUMERIC_TYPES
        ]
        thresholds = ["2.675", " 10 ", "-.5", "1000"]
        numeric_rules = [
            (rule_type, self.pick(thresholds)) for rule_type in THRESHOLD_RULES
        ]
        numeric_rules.append(
            ("less_than_equal_column", self.pick(numeric_columns or ["vendor_id"]))
        )
        string_rules = [
            ("regex", r"^\S"),
            ("regex", "[a-z]"),
            ("allowed_values", "a, b ,CARD,,u"),
        ]
        invalid_rules = [
            ("regex", "(["),
            ("less_than", "ten"),
            ("unique", None),
            ("allowed_values", None),
        ]

        enabled = self.pick([True, False, None])
        if not enabled or self.random.random() < 0.1:
            candidate_rules = numeric_rules + string_rules + invalid_rules
        else:
            candidate_rules = (
                numeric_rules
                if column in numeric_columns
                else string_rules if data_type == "string" else []
            )
        rule_type, rule_value = self.pick([("not_null", None), *candidate_rules])
        return {
            "table_name": self.maybe(feed.name),
            "column_name": self.maybe(column, 0.02),
            "rule_type": rule_type,
            "rule_value": rule_value,
            "enabled": enabled,
            "created_at": START,
        }

    def rules(self) -> list[dict]:
        rules = [self.rule() for _ in range(60)]
        return rules + rules[:5]

    def runs(self) -> list[dict]:
        def generate_run(index: int) -> dict:
            start = self.moment()
            source_index = self.random.randrange(22)
            minutes = self.pick([15, 20, 30, 0.125, -1])
            extra_micros = self.pick([0, 0, 1])
            target_index = self.pick(
                [source_index + 1] * 30 + [source_index, source_index // 2]
            )
            count_columns = ("records_read", "records_written", "records_failed")
            nullable_fields = {
                "job_layer": self.pick(["bronze", "silver", "gold", "Gold"]),
                "source_table": f"shop.gold.fact_{source_index}",
                "target_table": self.pick(
                    [f"shop.gold.fact_{target_index}"] * 9 + ["shop.gold.factual"]
                ),
                "start_time": start,
                "end_time": start
                + timedelta(minutes=minutes, microseconds=extra_micros),
                "status": self.pick(["SUCCESS"] * 6 + ["FAILED", "success"]),
                **{
                    name: self.pick([0, 0, 1, 5, 5, 6, 10, 2**40])
                    for name in count_columns
                },
            }
            job_name = self.pick(["hot"] * 5 + ["warm"] * 3 + [f"rare{index % 9}"])
            required_fields = {
                "audit_id": str(index),
                "job_name": job_name,
                "created_at": start,
            }
            return required_fields | {
                name: self.maybe(value) for name, value in nullable_fields.items()
            }

        return [generate_run(index) for index in range(200)]

"""Definitions and typed schemas of the shop's sixteen source feeds.

Jobs are driven by these definitions, so adding a feed or column only requires an entry here.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

MONEY_TYPE = "decimal(10,2)"
GUEST_CUSTOMER_ID = 1000

# Source file and ingestion time of each row.
INGESTION_METADATA_COLUMNS = {
    "source_file_name": "string",
    "ingestion_timestamp": "timestamp",
}

CDC_COLUMNS = {
    "cdc_operation": "string",
    "cdc_lsn": "bigint",
    "cdc_event_timestamp": "timestamp",
    "is_deleted": "boolean",
}

# Event timestamps tie within a transaction, so CDC events must be ordered by LSN.
CDC_ORDER = ("cdc_lsn", "source_file_name", "record_position")
SNAPSHOT_ORDER = ("ingestion_timestamp", "source_file_name")
RECORD_ORDER = ("ingestion_timestamp", "source_file_name", "record_position")

# Wire types for values with no native JSON type. Row timestamps are epoch microseconds.
_WIRE_TYPES = {MONEY_TYPE: "double", "timestamp": "bigint", "date": "string"}

# CDC envelope payload fields other than the `before` and `after` row images.
_PAYLOAD_MEMBERS = """
    source struct<
        version string, connector string, name string, ts_ms bigint, snapshot string, db string,
        sequence string, ts_us bigint, ts_ns bigint, schema string, table string, txId bigint,
        lsn bigint, xmin bigint>,
    transaction struct<id string, total_order bigint, data_collection_order bigint>,
    op string, ts_ms bigint, ts_us bigint, ts_ns bigint
"""


class FeedKind(Enum):
    """The delivery format of a feed."""

    CHANGES = "database change events in JSON envelopes"
    SNAPSHOT = "repeated full CSV snapshots"
    LOG = "lines of `time LEVEL key=value ...`"
    RECORDS = "JSON records from files or endpoints"


_FILE_FORMATS = {
    FeedKind.CHANGES: "json",
    FeedKind.SNAPSHOT: "csv",
    FeedKind.LOG: "text",
    FeedKind.RECORDS: "json",
}


@dataclass(frozen=True)
class Field:
    """A typed column. `sent_as` is its source name, if different; dots denote nested fields."""

    name: str
    data_type: str = "string"
    sent_as: str | None = None

    @property
    def raw_name(self) -> str:
        return self.sent_as or self.name

    @property
    def wire_type(self) -> str:
        return _WIRE_TYPES.get(self.data_type, self.data_type)


@dataclass(frozen=True)
class Feed:
    """A data source definition. The first field is the primary key, except in log feeds."""

    name: str
    kind: FeedKind
    fields: tuple[Field, ...]
    topic: str | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def file_format(self) -> str:
        return _FILE_FORMATS[self.kind]

    @property
    def columns(self) -> dict[str, str]:
        """Column names and types of a parsed record, as used by quality rules and quarantine."""
        feed_columns = {field.name: field.data_type for field in self.fields}
        if self.kind is FeedKind.CHANGES:
            feed_columns |= CDC_COLUMNS
        elif self.kind is FeedKind.LOG:
            feed_columns = {
                "event_time": "timestamp",
                "log_level": "string",
                **feed_columns,
                "raw_line": "string",
            }
        return feed_columns | INGESTION_METADATA_COLUMNS

    @property
    def image_type(self) -> str:
        """Struct type of the `before` and `after` row images of a CDC event."""
        return f"struct<{_build_json_schema({field.raw_name: field.wire_type for field in self.fields})}>"

    @property
    def raw_schema(self) -> str:
        """Schema used to read the raw files into bronze."""
        if self.kind is FeedKind.CHANGES:
            image_fields = f"before {self.image_type}, after {self.image_type}"
            return f"payload struct<{image_fields}, {_PAYLOAD_MEMBERS}>"
        if self.kind is FeedKind.LOG:
            return "raw_line string"
        if self.kind is FeedKind.SNAPSHOT:
            return ", ".join(f"{field.name} string" for field in self.fields)
        return _build_json_schema(
            {field.raw_name: field.wire_type for field in self.fields}
        )


def _build_json_schema(types_by_path: dict[str, str]) -> str:
    """Build a nested DDL schema from a mapping of dotted field paths to types."""
    groups: dict[str, dict[str, str]] = {}
    for path, data_type in types_by_path.items():
        name, _, subpath = path.partition(".")
        groups.setdefault(name, {})[subpath] = data_type
    return ", ".join(
        (
            f"{name} {child_types['']}"
            if "" in child_types
            else f"{name} struct<{_build_json_schema(child_types)}>"
        )
        for name, child_types in groups.items()
    )


def _string_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name) for name in names)


def _bigint_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "bigint") for name in names)


def _date_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "date") for name in names)


def _money_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, MONEY_TYPE) for name in names)


_ALL_FEEDS = (
    Feed(
        "customers",
        FeedKind.CHANGES,
        (
            *_bigint_fields("customer_id"),
            *_string_fields(
                "first_name", "last_name", "email", "phone", "city", "state", "country"
            ),
            Field("created_at", "timestamp"),
            Field("updated_at", "timestamp"),
        ),
        topic="shop.public.customers",
    ),
    Feed(
        "orders",
        FeedKind.CHANGES,
        (
            *_bigint_fields("order_id", "customer_id"),
            Field("order_date_raw", "bigint", sent_as="order_date"),
            *_string_fields("order_status"),
            *_money_fields("total_amount"),
            *_string_fields("city", "state"),
            Field("updated_at_raw", "bigint", sent_as="updated_at"),
        ),
        topic="shop.public.orders",
    ),
    Feed(
        "order_items",
        FeedKind.CHANGES,
        (
            *_bigint_fields("order_item_id", "order_id", "product_id", "quantity"),
            *_money_fields("unit_price", "item_total", "discount_amount"),
            Field("created_at", "timestamp"),
        ),
        topic="shop.public.order_items",
    ),
    Feed(
        "payments",
        FeedKind.CHANGES,
        (
            *_bigint_fields("payment_id", "order_id"),
            Field("amount", MONEY_TYPE, sent_as="payment_amount"),
            *_string_fields("payment_status", "payment_method", "transaction_id"),
            Field("payment_date_raw", "bigint", sent_as="payment_date"),
            Field("updated_at_raw", "bigint", sent_as="updated_at"),
        ),
        topic="shop.public.payments",
    ),
    Feed(
        "product_catalog",
        FeedKind.SNAPSHOT,
        (
            *_bigint_fields("product_id"),
            *_string_fields("product_name", "category", "brand", "vendor_id"),
            *_money_fields("mrp", "selling_price"),
            Field("is_active", "boolean"),
        ),
    ),
    Feed(
        "inventory_snapshot",
        FeedKind.SNAPSHOT,
        (
            *_string_fields("inventory_id"),
            *_bigint_fields("product_id"),
            *_string_fields("warehouse_location"),
            Field("stock_quantity", "int"),
            Field("reorder_level", "int"),
            *_string_fields("last_updated"),
        ),
    ),
    Feed(
        "vendor_master",
        FeedKind.SNAPSHOT,
        (
            *_string_fields("vendor_id", "vendor_name", "vendor_city", "vendor_state"),
            *_string_fields("vendor_contact_email"),
            Field("is_active", "boolean"),
        ),
    ),
    Feed(
        "clickstream_logs",
        FeedKind.LOG,
        (
            *_bigint_fields("user_id"),
            *_string_fields("session_id"),
            Field("event_name", sent_as="event"),
            *_bigint_fields("product_id"),
            *_string_fields("page", "device"),
        ),
    ),
    Feed(
        "app_events_logs",
        FeedKind.LOG,
        (
            *_string_fields("service"),
            Field("event_name", sent_as="event"),
            *_bigint_fields("order_id", "customer_id", "payment_id"),
            *_money_fields("amount"),
            *_string_fields("transaction_id"),
            *_bigint_fields("product_id", "stock_quantity", "reorder_level"),
            *_string_fields("carrier", "tracking_id", "status"),
        ),
    ),
    Feed(
        "payment_gateway_logs",
        FeedKind.LOG,
        (
            *_string_fields("gateway"),
            Field("event_name", sent_as="event"),
            *_bigint_fields("order_id", "payment_id"),
            *_money_fields("amount"),
            *_string_fields("status", "failure_reason", "transaction_id", "refund_id"),
        ),
    ),
    Feed(
        "customer_feedback",
        FeedKind.RECORDS,
        (
            *_string_fields("feedback_id"),
            *_bigint_fields("customer_id", "order_id", "rating"),
            *_string_fields("feedback_text", "feedback_channel"),
            *_date_fields("feedback_date"),
        ),
    ),
    Feed(
        "marketing_campaigns",
        FeedKind.RECORDS,
        (
            *_string_fields("campaign_id", "campaign_name", "channel"),
            *_date_fields("start_date", "end_date"),
            *_bigint_fields("budget"),
            Field("target_city", sent_as="target_segment.city"),
            Field("target_customer_type", sent_as="target_segment.customer_type"),
        ),
    ),
    Feed(
        "return_requests",
        FeedKind.RECORDS,
        (
            *_string_fields("return_id"),
            *_bigint_fields("order_id", "product_id", "customer_id"),
            *_string_fields("return_reason", "return_status"),
            *_money_fields("refund_amount"),
            *_date_fields("return_date"),
        ),
    ),
    Feed(
        "shipments_api",
        FeedKind.RECORDS,
        (
            *_string_fields("shipment_id"),
            *_bigint_fields("order_id"),
            *_string_fields("carrier", "tracking_id", "shipment_status"),
            *_date_fields("shipped_date", "delivered_date"),
        ),
    ),
    Feed(
        "product_reviews_api",
        FeedKind.RECORDS,
        (
            *_string_fields("review_id"),
            *_bigint_fields("product_id", "customer_id", "rating"),
            *_string_fields("review_text"),
            *_date_fields("review_date"),
        ),
    ),
    Feed(
        "support_tickets_api",
        FeedKind.RECORDS,
        (
            *_string_fields("ticket_id"),
            *_bigint_fields("customer_id", "order_id"),
            *_string_fields("issue_type", "priority", "status"),
            *_date_fields("created_date"),
        ),
    ),
)

FEEDS = {feed.name: feed for feed in _ALL_FEEDS}

CDC_FEEDS = tuple(feed.name for feed in _ALL_FEEDS if feed.kind is FeedKind.CHANGES)
SNAPSHOT_FEEDS = tuple(
    feed.name for feed in _ALL_FEEDS if feed.kind is FeedKind.SNAPSHOT
)
LOG_FEEDS = tuple(feed.name for feed in _ALL_FEEDS if feed.kind is FeedKind.LOG)
RECORD_FEEDS = tuple(feed.name for feed in _ALL_FEEDS if feed.kind is FeedKind.RECORDS)

# Feeds with built-in quality rules, and feeds the daily run promotes to silver. Logs have no rules.
QUALITY_CHECKED_FEEDS = CDC_FEEDS + SNAPSHOT_FEEDS
SILVER_FEEDS = QUALITY_CHECKED_FEEDS + LOG_FEEDS

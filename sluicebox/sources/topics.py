"""Read, classify and parse Kafka messages containing CDC envelopes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.feeds import CDC_FEEDS, FEEDS, Feed
from sluicebox.functions.json_text import is_single_json_object
from sluicebox.functions.times import utc_date
from sluicebox.sources.json_files import (
    explode_feed_records,
    explode_records,
    quarantine_unreadable_inputs,
)
from sluicebox.sources.warehouse import Warehouse

MESSAGE_SCHEMA = """
    topic string, topic_partition int, message_offset bigint, message_time timestamp,
    message_key string, message_value binary
"""
MESSAGE_KEY_COLUMNS = ("topic", "topic_partition", "message_offset")
CHANGE_KEY_COLUMNS = ("source_name", "record_id", "lsn", "op")


def build_topic_routes(feeds: Iterable[Feed] = FEEDS.values()) -> dict[str, str]:
    """Map topics to feed names, skipping feeds without a topic."""
    return {feed.topic: feed.name for feed in feeds if feed.topic}


def normalize_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return records.selectExpr(
        "topic",
        "partition AS topic_partition",
        "offset AS message_offset",
        "timestamp AS message_time",
        "string(key) AS message_key",
        "value AS message_value",
    )


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topics: Iterable[str]
) -> DataFrame:
    """Stream topics from their earliest offsets. Needs Spark's Kafka connector on the classpath."""
    return normalize_kafka_records(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
        .load()
    )


def classify_messages(messages: DataFrame, routes: Mapping[str, str]) -> DataFrame:
    """Add `source_name`, `outcome` and `source_file_name` (topic/partition/offset) to each message.

    The outcome is `unmapped` if the topic has no route, `tombstone` for the null value that follows
    a delete, `landed` if the value is a single UTF-8 JSON object, and `malformed` otherwise.
    """
    route_map = F.create_map(
        *(F.lit(text) for route in routes.items() for text in route)
    )
    source_name = F.try_element_at(route_map.cast("map<string, string>"), "topic")
    text = F.col("message_value").cast("string")
    outcome = (
        F.when(source_name.isNull(), "unmapped")
        .when(text.isNull(), "tombstone")
        .when(F.is_valid_utf8(text) & is_single_json_object(text), "landed")
        .otherwise("malformed")
    )
    message_id = F.concat_ws("/", *MESSAGE_KEY_COLUMNS)
    return messages.withColumns(
        {"source_name": source_name, "outcome": outcome, "source_file_name": message_id}
    )


def extract_envelopes(classified: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's valid messages into its bronze schema, plus the Kafka partition and offset."""
    valid_messages = classified.filter(
        (F.col("source_name") == feed.name) & (F.col("outcome") == "landed")
    )
    documents = valid_messages.selectExpr(
        "string(message_value) AS text",
        "topic_partition",
        "message_offset",
        "source_file_name",
        "message_time AS ingestion_timestamp",
        "source_name AS source_system",
    )
    return explode_feed_records(documents, feed).withColumn(
        "load_date", utc_date("ingestion_timestamp")
    )


def identify_changes(messages: DataFrame) -> DataFrame:
    """Return CDC messages with their `CHANGE_KEY_COLUMNS` and raw `envelope` text.

    Messages without an integer record ID or log sequence number (LSN) are dropped.
    """
    feeds = [FEEDS[name] for name in CDC_FEEDS]
    key_schema = "struct<{}>".format(", ".join(f"{feed.key} bigint" for feed in feeds))
    schema = f"payload struct<before {key_schema}, after {key_schema}, op string, source struct<lsn bigint>>"
    row_image = F.expr("if(payload.op <=> 'd', payload.before, payload.after)")
    record_id_exprs = (
        F.when(F.col("source_name") == feed.name, row_image[feed.key]) for feed in feeds
    )

    valid_messages = classify_messages(messages, build_topic_routes(feeds)).filter(
        "outcome = 'landed'"
    )
    documents = valid_messages.selectExpr(
        "source_name", *MESSAGE_KEY_COLUMNS, "string(message_value) AS envelope"
    )
    return (
        explode_records(documents.withColumn("text", F.col("envelope")), schema)
        .withColumn("record_id", F.coalesce(*record_id_exprs))
        .select("record_id", "payload.source.lsn", "payload.op", *documents.columns)
        .dropna(subset=["record_id", "lsn"])
    )


def quarantine_malformed_messages(
    warehouse: Warehouse, classified: DataFrame, load_id: str
) -> None:
    """Store the raw bytes of a batch's malformed messages for inspection."""
    malformed = classified.filter("outcome = 'malformed'")
    quarantine_unreadable_inputs(
        warehouse, malformed.withColumnRenamed("message_value", "content"), load_id
    )

"""Kafka click records: subscribe, decode, and publish.

Records have the Kafka source shape: ``topic, partition, offset,
timestamp, key, value`` with ``value`` the UTF-8 JSON text of one event.
Decoding reuses the lenient line parser, after checking the bytes are
valid UTF-8.  The connector itself (``format("kafka")``) needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources.json_lines import parse_event_text, rows_where, with_events

_FIELDS = ["ip", "unix_time", "type", "category_id"]


def subscribe(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "latest", **options) -> DataFrame:
    """Streaming read of a comma-separated topic list.

    Consumed offsets live in the query's checkpoint, so a restarted query
    resumes exactly where it stopped; ``starting_offsets`` only matters for
    a new checkpoint, where :class:`botwatch.streaming.offsets.RecordStore`
    can say how far each partition was read.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def decoded_value(value: Column | str = "value") -> Column:
    """Event struct of a record value, or null for a tombstone, bad UTF-8 or no event."""
    v = F.col(value) if isinstance(value, str) else value
    text = v.cast("string")
    ok = v.isNotNull() & F.coalesce(F.is_valid_utf8(text), F.lit(False))
    return F.when(ok, parse_event_text(text))


def decode_records(records: DataFrame) -> DataFrame:
    """One row per record: topic, partition, offset, timestamp and the four fields (null when undecodable)."""
    keep = ["topic", "partition", "offset", "timestamp"]
    text = records.select(*keep, F.col("value").cast("string").alias("_text"))
    ok_utf8 = F.col("_text").isNotNull() & F.coalesce(F.is_valid_utf8("_text"), F.lit(False))
    text = text.select(*keep, F.when(ok_utf8, F.col("_text")).alias("_text"))
    out = with_events(text, F.col("_text"), keep)
    return out.select(*keep, *_FIELDS, F.col("parsed").alias("_ok"))


def read_events(records: DataFrame) -> DataFrame:
    """Records that hold an event, with their position and arrival time."""
    return rows_where(decode_records(records), F.col("_ok")).drop("_ok")


def event_records(events: DataFrame) -> DataFrame:
    """Typed events as record ``key`` (null) and ``value`` (UTF-8 JSON bytes)."""
    payload = F.to_json(F.struct(*[F.col(f) for f in _FIELDS]))
    return events.select(F.lit(None).cast("binary").alias("key"), payload.cast("binary").alias("value"))


def line_records(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines as records: the line's UTF-8 bytes unchanged, null key."""
    return lines.select(
        *[c for c in lines.columns if c != value],
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(value), "UTF-8").alias(value),
    )


def publish(records: DataFrame, bootstrap_servers: str, topic: str, order_by: list[str] | None = None) -> None:
    """Write ``key``/``value`` records to a topic.

    With ``order_by`` (say ``["file_name", "line_no"]``) the rows of one
    ``order_by[0]`` go through one task in order, so a file's lines are
    produced in line order.
    """
    out = records
    if order_by:
        out = out.repartition(order_by[0]).sortWithinPartitions(*order_by)
    (
        out.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )

"""Queries that turn landed lines and Kafka records into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.sources import json_lines as J
from botwatch.sources import kafka as K
from botwatch.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_lines").select("file_name", "line_no", "value")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "kafka_records")


def scan_json_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines that hold an event: file_name, line_no, ip, unix_time, type, category_id."""
    return J.scan_lines(_lines(spark, root))


def parse_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line with a ``parsed`` flag and its event fields (null when none)."""
    return J.parse_lines(_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines holding no event, as written, with reason ``empty`` or ``malformed``."""
    return J.quarantine(_lines(spark, root))


def read_topics(spark: SparkSession, root: str) -> DataFrame:
    """Records of both topics that hold an event, with position and arrival time."""
    return K.read_events(_records(spark, root))


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every record with its event fields, all null when the value holds none."""
    return K.decode_records(_records(spark, root)).drop("timestamp", "_ok")


def publish_lines_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line as the record published for it: file_name, line_no, value bytes.

    :func:`botwatch.sources.kafka.publish` sends these records, one task
    per file in line order; this query returns the records themselves.
    """
    return K.line_records(_lines(spark, root)).drop("key")

"""Per-event and per-address queries over click_events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.config import STRUCTURED
from botwatch.functions.text import event_line
from botwatch.functions.timecols import epoch_to_timestamp
from botwatch.operators import profile as P
from botwatch.sources.kafka import event_records
from botwatch.sources.tables import click_events

EVENTS = ["ip", "unix_time", "type", "category_id"]


def format_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event as its one-line log text."""
    return click_events(spark, root).select(event_line().alias("line"))


def kafka_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every event as a Kafka record: null key, JSON value bytes."""
    return event_records(click_events(spark, root).select(*EVENTS))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every event with ``tstamp``, the instant of its epoch seconds (null when invalid)."""
    ev = click_events(spark, root).select(*EVENTS)
    return ev.withColumn("tstamp", epoch_to_timestamp("unix_time"))


def ip_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per address over the whole log: volume, ratio, categories, span and latest event."""
    return P.ip_profile(click_events(spark, root).select(*EVENTS), STRUCTURED)


def latest_event(spark: SparkSession, root: str) -> DataFrame:
    """Latest event of every address with a known time, ties broken by type then category."""
    return P.latest_event(click_events(spark, root).select(*EVENTS))

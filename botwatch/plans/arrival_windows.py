"""Queries over windows of arrival time (the windowed Kafka jobs' clock).

Every row counts, whatever its ``unix_time``; the arrival preset flags
``cnt > 58``, ``uniqCnt > 15`` and ``ratio > 2.5`` with NaN failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.config import DSTREAM, RuleProfile
from botwatch.operators.arrival import ARRIVAL_COLUMNS, arrival_features_of, flat_arrival, snapshot_from_features
from botwatch.operators.rules import bot_rule
from botwatch.sources.tables import click_events


def arrival_features(spark: SparkSession, root: str, profile: RuleProfile = DSTREAM) -> DataFrame:
    """Unfiltered per (arrival window, ip) features."""
    return flat_arrival(arrival_features_of(click_events(spark, root), profile)).select(*ARRIVAL_COLUMNS)


def arrival_bots(spark: SparkSession, root: str, profile: RuleProfile = DSTREAM) -> DataFrame:
    """Flagged (arrival window, ip) groups under the arrival preset."""
    f = arrival_features_of(click_events(spark, root), profile)
    return flat_arrival(f.where(bot_rule(profile))).select(*ARRIVAL_COLUMNS)


def snapshot_bots(spark: SparkSession, root: str, profile: RuleProfile = DSTREAM) -> DataFrame:
    """Flagged groups of each arrival window with the window's volume, its end as text and a rank."""
    return snapshot_from_features(arrival_features_of(click_events(spark, root), profile), profile)

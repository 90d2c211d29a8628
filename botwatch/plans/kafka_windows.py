"""Arrival-window analysis of the Kafka click topics.

Windows follow the record timestamp (the broker's arrival clock), 120 s
sliding by 60 s; the arrival preset flags ``cnt > 58``, ``uniqCnt > 15``
and ``ratio > 2.5`` with NaN failing.  On a live stream
:func:`botwatch.streaming.jobs.arrival_job` runs the same analysis in
append mode, once per window after it closes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.config import DSTREAM, RuleProfile
from botwatch.operators.arrival import ARRIVAL_COLUMNS, arrival_features_of, ranked_arrival_bots, snapshot_from_features
from botwatch.sources.kafka import read_events
from botwatch.sources.tables import read_table


def _record_features(spark: SparkSession, root: str, profile: RuleProfile) -> DataFrame:
    events = read_events(read_table(spark, root, "kafka_records"))
    return arrival_features_of(events, profile, "timestamp")


def dstream_window_job(spark: SparkSession, root: str, profile: RuleProfile = DSTREAM) -> DataFrame:
    """Flagged addresses per arrival window over both topics, ranked per window."""
    return ranked_arrival_bots(_record_features(spark, root, profile), profile)


def rdd_window_job(spark: SparkSession, root: str, profile: RuleProfile = DSTREAM) -> DataFrame:
    """Per arrival window: its volume, then flagged addresses ranked by count, with the window end as text."""
    out = snapshot_from_features(_record_features(spark, root, profile), profile)
    return out.select(*ARRIVAL_COLUMNS, "rank", "total_events", "batch_time")

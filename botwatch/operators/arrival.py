"""Arrival-time windows: features, per-window batch analysis and ranking.

The windowed Kafka jobs window the arrival clock (when the collector or
broker received a request) instead of the event time, so every row counts
whatever its ``unix_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.config import DSTREAM, RuleProfile
from botwatch.functions.timecols import utc_text
from botwatch.operators.ranking import rank_within
from botwatch.operators.rules import bot_rule
from botwatch.operators.windows import flatten_window, window_features

ARRIVAL_COLUMNS = ["window_start", "window_end", "ip", "cnt", "uniqCnt", "ratio", "first_time", "last_time"]
SPAN = {"first_time": ("min", "unix_time"), "last_time": ("max", "unix_time")}


def _by_count():
    return [F.col("cnt").desc(), F.col("ip").asc_nulls_last()]


def arrival_features_of(events: DataFrame, profile: RuleProfile = DSTREAM, arrival_col: str = "arrival_ts") -> DataFrame:
    """Per (arrival window, ip): cnt, uniqCnt, ratio, first_time, last_time, plus the window struct."""
    return window_features(events, profile.with_(time_basis="arrival"), SPAN, arrival_col)


def flat_arrival(f: DataFrame) -> DataFrame:
    """Window struct replaced by ``window_start`` and ``window_end``."""
    return flatten_window(f, "window_start", "window_end")


def ranked_arrival_bots(features: DataFrame, profile: RuleProfile = DSTREAM) -> DataFrame:
    """Flagged groups of arrival features, ranked in their window by cnt desc, then ip (null last)."""
    flat = flat_arrival(features.where(bot_rule(profile))).select(*ARRIVAL_COLUMNS)
    return rank_within(flat, ["window_start"], _by_count())


def snapshot_from_features(features: DataFrame, profile: RuleProfile = DSTREAM) -> DataFrame:
    """Per-window batch analysis of arrival features: window volume, rules, rank by cnt.

    The window total is taken before the rules as a grouped sum, which
    combines before its shuffle; only flagged groups are then joined and ranked.
    """
    totals = features.groupBy("window").agg(F.sum("cnt").alias("total_events"))
    flagged = flat_arrival(features.where(bot_rule(profile)).join(totals, "window"))
    ranked = rank_within(flagged, ["window_start"], _by_count())
    return ranked.select(*ARRIVAL_COLUMNS, "total_events", utc_text("window_end").alias("batch_time"), "rank")

"""The bot detector: windowed features, the three rules, flat output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.operators.rules import bot_rule, category_rule, rate_rule, ratio_rule
from botwatch.operators.windows import flatten_window, window_features, with_epoch_bounds

DETECTION_COLUMNS = ["start", "end", "ip", "uniqCnt", "cnt", "ratio", "utime_start", "utime_end"]


def detections_from_features(features: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Keep flagged groups of :func:`window_features` output and flatten them.

    Columns: start, end, ip, uniqCnt, cnt, ratio, utime_start, utime_end.
    """
    flagged = features.where(bot_rule(profile))
    return with_epoch_bounds(flatten_window(flagged)).select(*DETECTION_COLUMNS)


def detect_bots(events: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Flag every (window, ip) whose requests break all three rules.

    Works on a batch or a streaming DataFrame of click events.  The rules
    are applied after the aggregate (Catalyst cannot push them below it);
    no sort is done, since a blocklist needs no order and a global sort is
    one more shuffle.
    """
    return detections_from_features(window_features(events, profile), profile)


def features_flat(events: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Unfiltered features with flat bounds: start, end, ip, cnt, clicks, views, uniqCnt, ratio."""
    f = flatten_window(window_features(events, profile))
    return f.select("start", "end", "ip", "cnt", "clicks", "views", "uniqCnt", "ratio")


def rule_columns(df: DataFrame, profile: RuleProfile) -> DataFrame:
    """Add boolean columns ``pass_rate``, ``pass_categories`` and ``pass_ratio``."""
    return df.select(
        "*",
        rate_rule(profile).alias("pass_rate"),
        category_rule(profile).alias("pass_categories"),
        ratio_rule(profile).alias("pass_ratio"),
    )


def is_infinite(c: str = "ratio"):
    """True for a ratio of clicks without views."""
    return F.col(c) == F.lit(float("inf"))


def sessions_of(detections: DataFrame) -> DataFrame:
    """Merge each address's overlapping or touching flagged windows into sessions.

    Gaps and islands with window functions partitioned by address: a
    detection opens a new session when it starts after every earlier
    window of the address has ended.  Columns: ip, session_start,
    session_end (epoch seconds), windows, peak_cnt, peak_uniqCnt.
    """
    by_ip = Window.partitionBy("ip").orderBy("utime_start", "utime_end")
    before = by_ip.rowsBetween(Window.unboundedPreceding, -1)
    opened = F.coalesce(F.col("utime_start") > F.max("utime_end").over(before), F.lit(True))
    marked = detections.withColumn("_new", opened.cast("int"))
    marked = marked.withColumn("_session", F.sum("_new").over(by_ip.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy("ip", "_session").agg(
        F.min("utime_start").alias("session_start"),
        F.max("utime_end").alias("session_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("cnt").alias("peak_cnt"),
        F.max("uniqCnt").alias("peak_uniqCnt"),
    ).drop("_session")

"""Queries over sliding event-time windows of the click log.

Windows are 120 s long and slide by 60 s over ``unix_time`` unless a
profile says otherwise.  Every query here reads ``click_events`` once and
shuffles once on (window, ip) for the features; ranking and per-window
rollups add one more shuffle on a much smaller input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.functions.ratio import array_distinct_count, array_label_ratio, register_sql_functions
from botwatch.functions.text import alert_line
from botwatch.functions.timecols import utc_text
from botwatch.operators import detect as D
from botwatch.operators.ranking import global_rank, rank_within, top_k_within
from botwatch.operators.share import bot_share_by_category as share_by_category
from botwatch.operators.rules import bot_rule, category_rule, rate_rule, ratio_rule
from botwatch.operators.windows import flatten_window, window_features, windowed
from botwatch.sources.tables import click_events

EVENTS = ["ip", "unix_time", "type", "category_id"]


def _events(spark: SparkSession, root: str) -> DataFrame:
    return click_events(spark, root).select(*EVENTS)


def detect_bots(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Flagged (window, ip) groups: start, end, ip, uniqCnt, cnt, ratio, utime_start, utime_end."""
    return D.detect_bots(_events(spark, root), profile)


def window_features_query(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Unfiltered features of every (window, ip) group."""
    return D.features_flat(_events(spark, root), profile)


def tumbling_features(spark: SparkSession, root: str, window_s: int = 120) -> DataFrame:
    """Features over tumbling windows: the slide equals the length."""
    return D.features_flat(_events(spark, root), STRUCTURED.with_(window_s=window_s, slide_s=window_s))


def collected_lists(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Per (window, ip): the non-null types and categories, one element per row.

    This is the list form of the features; it keeps every element, so its
    state grows with the traffic of a group.  The detector itself uses
    counters and a set instead.
    """
    g = windowed(_events(spark, root), profile).groupBy("window", "ip")
    out = g.agg(F.collect_list("type").alias("types"), F.collect_list("category_id").alias("categories"))
    return flatten_window(out).select("start", "end", "ip", "types", "categories")


def click_view_ratio(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """The ratio function applied to each group's collected types."""
    lists = collected_lists(spark, root, profile)
    return lists.select("start", "end", "ip", array_label_ratio("types", profile.click_label, profile.view_label).alias("ratio"))


def distinct_category_count(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """The exact distinct-count function applied to each group's collected categories."""
    lists = collected_lists(spark, root, profile)
    return lists.select("start", "end", "ip", array_distinct_count("categories").alias("uniqCnt"))


# The window features written in SQL against the two registered functions.
WINDOW_FEATURES_SQL = """
SELECT window.start AS start, window.end AS end, ip,
       count(*) AS cnt,
       getUniqCount(collect_list(category_id)) AS uniqCnt,
       getDevided(collect_list(type)) AS ratio
FROM (
  SELECT ip, type, category_id,
         window(timestamp_seconds(unix_time), '120 seconds', '60 seconds') AS window
  FROM click_events_view
  WHERE unix_time BETWEEN 0 AND 253402300799
)
GROUP BY window, ip
"""


def sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the ratio and distinct-count functions and compute the features in SQL."""
    register_sql_functions(spark)
    _events(spark, root).createOrReplaceTempView("click_events_view")
    return spark.sql(WINDOW_FEATURES_SQL)


def _flags(spark: SparkSession, root: str, profile: RuleProfile) -> DataFrame:
    return D.rule_columns(D.features_flat(_events(spark, root), profile), profile)


def rule_rate(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Groups with more requests than the threshold, whatever the other rules say."""
    f = D.features_flat(_events(spark, root), profile)
    return f.where(rate_rule(profile)).select("start", "end", "ip", "cnt")


def rule_categories(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Groups touching more distinct categories than the threshold."""
    f = D.features_flat(_events(spark, root), profile)
    return f.where(category_rule(profile)).select("start", "end", "ip", "uniqCnt")


def rule_ratio(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Groups whose click-to-view ratio is above the threshold (Infinity passes; NaN per profile)."""
    f = D.features_flat(_events(spark, root), profile)
    return f.where(ratio_rule(profile)).select("start", "end", "ip", "ratio")


def format_alerts(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Each detection as the alert text the blocklist sink receives."""
    det = detect_bots(spark, root, profile)
    return det.select("utime_start", "ip", alert_line(profile.separator).alias("alert"))


def activity_span(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """First and last event time of each address inside each window."""
    extra = {"first_time": ("min", "unix_time"), "last_time": ("max", "unix_time")}
    f = flatten_window(window_features(_events(spark, root), profile, extra))
    return f.select("start", "end", "ip", "cnt", "first_time", "last_time")


def window_volume(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Total events per window and the window end as UTC text."""
    g = windowed(_events(spark, root).select("unix_time"), profile).groupBy("window")
    out = flatten_window(g.agg(F.count(F.lit(1)).alias("events")))
    return out.select("start", "end", "events", utc_text("end").alias("batch_time"))


def ranked_bots(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """All detections numbered in one order: cnt desc, end desc, ip asc (null last)."""
    det = detect_bots(spark, root, profile)
    order = [F.col("cnt").desc(), F.col("end").desc(), F.col("ip").asc_nulls_last()]
    return global_rank(det, order)


def _within():
    return [F.col("cnt").desc(), F.col("ip").asc_nulls_last()]


def rank_within_window(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Detections numbered inside their window by cnt desc, then ip."""
    return rank_within(detect_bots(spark, root, profile), ["start"], _within())


def top_bots_per_window(spark: SparkSession, root: str, k: int = 10, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """The ``k`` busiest detections of each window, with their rank."""
    return top_k_within(detect_bots(spark, root, profile), ["start"], _within(), k)


def rule_ablation_counts(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """One row: groups, detections, Infinity / NaN detections, flagged ips,
    and detections with each rule left out.

    Counted in two steps, per ip first and then overall, so the distinct-ip
    count never needs a set of all addresses in one task.
    """
    f = _flags(spark, root, profile)
    r, c, q = F.col("pass_rate"), F.col("pass_categories"), F.col("pass_ratio")
    det = r & c & q
    per_ip = f.groupBy("ip").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(det).alias("detections"),
        F.count_if(det & D.is_infinite()).alias("infinite"),
        F.count_if(det & F.isnan("ratio")).alias("nan"),
        F.count_if(c & q).alias("without_rate"),
        F.count_if(r & q).alias("without_categories"),
        F.count_if(r & c).alias("without_ratio"),
    )
    sums = ["groups", "detections", "infinite", "nan"]
    return per_ip.agg(
        *[F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(x) for x in sums],
        F.count_if(F.col("detections") > 0).alias("flagged_ips"),
        *[F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(x) for x in ("without_rate", "without_categories", "without_ratio")],
    )


def near_miss_groups(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Groups passing exactly two rules, with the name of the one they miss."""
    f = _flags(spark, root, profile)
    passed = F.col("pass_rate").cast("int") + F.col("pass_categories").cast("int") + F.col("pass_ratio").cast("int")
    failed = (
        F.when(~F.col("pass_rate"), F.lit("rate"))
        .when(~F.col("pass_categories"), F.lit("categories"))
        .otherwise(F.lit("ratio"))
    )
    return f.where(passed == 2).select("start", "end", "ip", "cnt", "uniqCnt", "ratio", failed.alias("failed"))


def bot_ip_summary(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Per flagged address: windows flagged, first start, last end, peak and total counts."""
    det = detect_bots(spark, root, profile)
    return det.groupBy("ip").agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("utime_start").alias("first_start"),
        F.max("utime_end").alias("last_end"),
        F.max("cnt").alias("max_cnt"),
        F.max("uniqCnt").alias("max_uniqCnt"),
        F.sum("cnt").alias("total_cnt"),
    )


def bots_per_window(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Per window: all its events and the number of flagged addresses.

    Both come from the one (window, ip) aggregate: a window's events are the
    sum of its groups' counts, so no join with a separate volume query is needed.
    """
    f = D.features_flat(_events(spark, root), profile)
    return f.groupBy("start", "end").agg(
        F.sum("cnt").cast("long").alias("events"),
        F.count_if(bot_rule(profile)).alias("bots"),
    )


def bot_share_by_category(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Per page category and hour: requests, requests from flagged (window, ip) groups, and the share."""
    events = _events(spark, root)
    return share_by_category(events, D.detect_bots(events, profile), profile)


def bot_sessions(spark: SparkSession, root: str, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Attacks rather than windows: each address's overlapping flagged windows merged into sessions."""
    return D.sessions_of(detect_bots(spark, root, profile))

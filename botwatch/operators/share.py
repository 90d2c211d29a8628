"""How much of each page category's traffic comes from flagged groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.functions.timecols import valid_epoch


def bot_share_by_category(events: DataFrame, detections: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Per category and UTC hour of event time: requests, requests from flagged groups, and their share.

    A request is bot traffic when any event-time window holding it is
    flagged for its address.  Windows slide by ``slide_s``, so the
    requests of one address in one slide-long pane all share the same
    windows: requests are first counted per (ip, pane, category, hour), each
    detection marks the panes its window covers, and the two meet in one
    join on (ip, pane).  No raw request is joined or shuffled twice.
    Null addresses and null categories are groups of their own.
    """
    slide = profile.slide_s
    per_window = profile.window_s // slide
    if per_window * slide != profile.window_s:
        raise ValueError("window_s must be a multiple of slide_s")
    t = F.col("unix_time")
    counted = (
        events.where(valid_epoch("unix_time"))
        .select(
            "ip",
            "category_id",
            F.floor(t / slide).alias("pane"),
            (F.floor(t / 3600) * 3600).alias("hour_s"),
        )
        .groupBy("ip", "pane", "category_id", "hour_s")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    first_pane = F.floor(F.col("utime_start") / slide)
    flagged = (
        detections.select("ip", F.explode(F.sequence(first_pane, first_pane + (per_window - 1))).alias("pane"))
        .distinct()
        .withColumn("flagged", F.lit(True))
    )
    on = [counted["ip"].eqNullSafe(flagged["ip"]), counted["pane"] == flagged["pane"]]
    marked = counted.join(flagged, on, "left").select(
        "category_id", "hour_s", "requests", F.coalesce("flagged", F.lit(False)).alias("flagged")
    )
    out = marked.groupBy("category_id", "hour_s").agg(
        F.sum("requests").alias("requests"),
        F.coalesce(F.sum(F.when(F.col("flagged"), F.col("requests"))), F.lit(0)).cast("long").alias("bot_requests"),
    )
    return out.select(
        F.timestamp_seconds("hour_s").alias("hour"),
        "category_id",
        F.col("requests").cast("long").alias("requests"),
        "bot_requests",
        (F.col("bot_requests") / F.col("requests")).alias("bot_share"),
    )

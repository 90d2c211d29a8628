"""Per-address profile over a bounded set of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.operators.windows import grouped_features


def _latest_key():
    """(unix_time, type, category_id) of rows with a time, null otherwise.

    Struct order compares field by field with null least, so its maximum is
    the fixed tie-break: latest time, then greatest type, then greatest category.
    """
    return F.when(F.col("unix_time").isNotNull(), F.struct("unix_time", "type", "category_id"))


def _latest():
    return F.max(_latest_key())


def latest_event(events: DataFrame) -> DataFrame:
    """Per ip with a known time: its latest event (ip, unix_time, type, category_id)."""
    g = events.where(F.col("unix_time").isNotNull()).groupBy("ip").agg(_latest().alias("e"))
    return g.select("ip", "e.unix_time", "e.type", "e.category_id")


def ip_profile(events: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """One row per ip: volume, clicks, views, ratio, distinct categories, time span, latest event.

    Every column merges partially before each shuffle, so a hot address
    costs one partial row per task and category, not one per request.
    """
    extra = {"first_time": ("min", "unix_time"), "last_time": ("max", "unix_time"), "latest": ("max", _latest_key())}
    g = grouped_features(events, ["ip"], profile, extra)
    return g.select(
        "ip", "cnt", "clicks", "views", "ratio", "uniqCnt", "first_time", "last_time",
        F.col("latest.type").alias("latest_type"),
        F.col("latest.category_id").alias("latest_category"),
    )

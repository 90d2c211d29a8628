"""Run the detector once per stored rule profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.operators.rules import bot_rule
from botwatch.operators.windows import flatten_window, window_features
from botwatch.sources.tables import click_events, read_table


def load_profiles(spark: SparkSession, root: str) -> list[RuleProfile]:
    """Rule profiles stored in the ``rule_profiles`` table."""
    table = read_table(spark, root, "rule_profiles")
    out = []
    for r in table.collect():
        out.append(
            RuleProfile(
                name=r["profile"],
                time_basis=r["time_basis"],
                threshold_count=r["threshold_count"],
                threshold_categories=r["threshold_categories"],
                threshold_ratio=r["threshold_ratio"],
                window_s=r["window_s"],
                slide_s=r["slide_s"],
                watermark_s=r["watermark_s"],
                trigger_s=r["trigger_s"],
                ttl_s=r["ttl_s"],
                nan_passes=r["nan_passes"],
                click_label=r["click_label"],
                view_label=r["view_label"],
            )
        )
    return out


def detections_for(events: DataFrame, profile: RuleProfile) -> DataFrame:
    """Flagged groups of one profile: profile, window_start, window_end, ip, cnt, uniqCnt, ratio."""
    f = window_features(events, profile).where(bot_rule(profile))
    flat = flatten_window(f, "window_start", "window_end")
    return flat.select(F.lit(profile.name).alias("profile"), "window_start", "window_end", "ip", "cnt", "uniqCnt", "ratio")


def _feature_key(p: RuleProfile) -> tuple:
    """Profiles with equal keys share one feature aggregate; only their rules differ."""
    return (p.time_basis, p.window_s, p.slide_s, p.click_label.lower(), p.view_label.lower())


def detect_bots_by_profile(spark: SparkSession, root: str) -> DataFrame:
    """Detections of every stored profile, each with its own clock, thresholds, window and NaN rule.

    Profiles that window the same clock the same way with the same labels
    share one aggregate over the log and differ only in the rule filter, so
    the log is aggregated once per distinct window setup, not per profile.
    Without profiles there are no rows.
    """
    events = click_events(spark, root).select("ip", "unix_time", "type", "category_id", "arrival_ts")
    groups: dict[tuple, list[RuleProfile]] = {}
    for p in load_profiles(spark, root):
        groups.setdefault(_feature_key(p), []).append(p)
    parts = []
    for profiles in groups.values():
        feats = flatten_window(window_features(events, profiles[0]), "window_start", "window_end")
        # one row per profile whose rules the group breaks
        passing = F.filter(F.array(*[F.when(bot_rule(p), F.lit(p.name)) for p in profiles]), lambda x: x.isNotNull())
        parts.append(feats.select(F.explode(passing).alias("profile"), "window_start", "window_end", "ip", "cnt", "uniqCnt", "ratio"))
    if not parts:
        return detections_for(events, STRUCTURED).limit(0)
    return reduce(DataFrame.unionByName, parts)

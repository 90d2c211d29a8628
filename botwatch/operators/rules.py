"""The three bot rules and their combination."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from botwatch.config import RuleProfile


def rate_rule(profile: RuleProfile, cnt: str = "cnt") -> Column:
    """Too many requests: ``cnt > threshold_count``."""
    return F.col(cnt) > F.lit(profile.threshold_count)


def category_rule(profile: RuleProfile, uniq: str = "uniqCnt") -> Column:
    """Too many distinct categories: ``uniqCnt > threshold_categories``."""
    return F.col(uniq) > F.lit(profile.threshold_categories)


def ratio_rule(profile: RuleProfile, ratio: str = "ratio") -> Column:
    """Click heavy: ``ratio > threshold_ratio``.

    Infinity (clicks, no views) passes.  NaN (neither) passes only when the
    profile says so; it is tested explicitly rather than relying on NaN
    sorting above every number.
    """
    r = F.col(ratio)
    finite_pass = (~F.isnan(r)) & (r > F.lit(float(profile.threshold_ratio)))
    if profile.nan_passes:
        return F.coalesce(finite_pass | F.isnan(r), F.lit(False))
    return F.coalesce(finite_pass, F.lit(False))


def bot_rule(profile: RuleProfile) -> Column:
    """All three rules hold."""
    return rate_rule(profile) & category_rule(profile) & ratio_rule(profile)

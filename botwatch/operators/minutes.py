"""The detector minute by minute: what each minute adds, alerts, closes and drops.

A stream that triggers every minute sees the rows that arrived in it.  The
watermark of a minute is the greatest valid event time of earlier minutes less
the allowed delay; a row counts for a window only when the window ends after the
watermark of the row's minute.  :func:`advance` applies this rule to any number
of minutes at once and continues from the counts that earlier calls left open,
so the result does not depend on how the minutes are dealt over calls.

Rows are dealt out once, by address and block of windows, and everything is
counted there.  Only totals that can matter are kept: those of groups with enough
requests to be flagged, and of late rows.  Counts per category are kept only for
windows that may still grow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.functions.ratio import is_label
from botwatch.functions.timecols import valid_epoch
from botwatch.operators.detect import DETECTION_COLUMNS
from botwatch.operators.rules import bot_rule
from botwatch.operators.windows import dealt_windows, window_starts, with_epoch_bounds, with_ratio

COUNTS = ["cnt", "clicks", "views"]
#: Counts of windows that may still grow.
OPEN_SCHEMA = "start timestamp, ip string, category_id int, cnt long, clicks long, views long"


@dataclass
class Progress:
    """What some minutes of the stream lead to; all tables hold ``start``, ``end`` and ``ip`` of a window's group."""

    alerts: DataFrame  # with minute: flagged groups that gained rows in the minute, by all rows counted so far
    closed: DataFrame  # groups of windows that can't grow any more, flagged by all rows they counted
    dropped: DataFrame  # how many rows came too late for the group


def minute_of(arrival: str, profile: RuleProfile) -> Column:
    """Number of the trigger interval in which a row arrived."""
    return F.floor(F.unix_micros(arrival) / F.lit((profile.trigger_s or 60) * 1_000_000)).cast("long")


def minute_maxima(events: DataFrame) -> DataFrame:
    """Per minute: ``latest``, its greatest valid event time, null when it has none, and ``rows``, how many came."""
    latest = F.max(F.when(valid_epoch("unix_time"), F.col("unix_time")))
    return events.groupBy("minute").agg(latest.alias("latest"), F.count(F.lit(1)).alias("rows"))


def _closing(latest: int | None, profile: RuleProfile) -> int:
    """Windows that start at this second or before can't grow any more once ``latest`` was seen."""
    return -profile.window_s - 1 if latest is None else latest - (profile.watermark_s or 0) - profile.window_s


def _category_counts(events: DataFrame, maxima: DataFrame, open_counts: DataFrame, earlier: int | None, profile: RuleProfile, count: int = 0) -> DataFrame:
    """Counts per window, address, minute and category, and whether they come in time (``counts``)."""
    before = F.max("latest").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))  # one row per minute
    seen = F.greatest(before, F.lit(earlier).cast("long"))
    watermarks = maxima.select("minute", (seen - F.lit(profile.watermark_s or 0)).alias("watermark"))
    bounds = ["_first", "_last", "ip", "minute", "category_id"]
    ones = window_starts(events, profile).select(
        *bounds,
        F.lit(1).cast("long").alias("cnt"),
        *(is_label("type", label).cast("long").alias(c) for c, label in (("clicks", profile.click_label), ("views", profile.view_label))),
    )
    start = F.unix_seconds("start")
    carried = open_counts.select(start.alias("_first"), start.alias("_last"), "ip", F.lit(-1).cast("long").alias("minute"), "category_id", *COUNTS)
    every = dealt_windows(ones.union(carried), profile, count)
    counts = every.groupBy("_block", "_start", "ip", "minute", "category_id").agg(*(F.sum(c).alias(c) for c in COUNTS))
    late = F.col("_start") + profile.window_s <= F.col("watermark")
    return counts.join(F.broadcast(watermarks), "minute", "left").withColumn("counts", ~F.coalesce(late, F.lit(False))).drop("watermark")


def count_minutes(
    events: DataFrame, maxima: DataFrame, open_counts: DataFrame, earlier: int | None, latest: int | None, profile: RuleProfile, count: int = 0
) -> DataFrame:
    """Per window, address and minute: cnt, clicks, views and uniqCnt of all rows of the group up to then.

    Rows that come too late are added up apart from the others (``counts`` is
    false).  ``last`` marks the group's last minute, and ``closed`` a window that
    can't grow any more.  The open counts of earlier minutes are among them, as
    minute -1.  Groups with too few requests to be flagged are left out unless
    their rows came late.  ``earlier`` is the greatest event time of all minutes
    before these, ``latest`` that of all minutes so far, these included, and
    ``count`` the number of events if known.
    """
    # The hash comes first because whole numbers sort much faster than addresses.
    group = ["_group", "_start", "ip", "_block", "counts"]
    counts = _category_counts(events, maxima, open_counts, earlier, profile, count).withColumn("_group", F.xxhash64("_start", "ip"))
    # A category adds to the distinct count in the minute where the group first saw it.
    first = F.row_number().over(Window.partitionBy(*group, "category_id").orderBy("minute")) == 1
    counts = counts.withColumn("first", first & F.col("category_id").isNotNull()).withColumn("all", F.sum("cnt").over(Window.partitionBy(*group)))
    steps = counts.where((F.col("all") > profile.threshold_count) | ~F.col("counts")).groupBy(*group, "minute")
    steps = steps.agg(*(F.sum(c).alias(c) for c in COUNTS), F.count_if("first").alias("uniqCnt"))
    by_minute = Window.partitionBy(*group).orderBy("minute")
    so_far = by_minute.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        F.timestamp_seconds("_start").alias("start"),
        F.timestamp_seconds(F.col("_start") + profile.window_s).alias("end"),
        "ip",
        "minute",
        "counts",
        *(F.sum(c).over(so_far).alias(c) for c in COUNTS),
        F.sum("uniqCnt").over(so_far).cast("int").alias("uniqCnt"),
        F.lead("minute").over(by_minute).isNull().alias("last"),
        (F.col("_start") <= _closing(latest, profile)).alias("closed"),
    )


def count_open(
    events: DataFrame, maxima: DataFrame, open_counts: DataFrame, earlier: int | None, latest: int | None, profile: RuleProfile
) -> DataFrame:
    """Counts per category, as in ``OPEN_SCHEMA``, of the windows that may still grow; arguments as in :func:`count_minutes`."""
    closing = _closing(latest, profile)
    recent = events.where(F.col("unix_time") > closing)
    counts = _category_counts(recent, maxima, open_counts, earlier, profile).where(F.col("counts") & (F.col("_start") > closing))
    sums = counts.groupBy("_block", "_start", "ip", "category_id").agg(*(F.sum(c).alias(c) for c in COUNTS))
    return sums.select(F.timestamp_seconds("_start").alias("start"), "ip", "category_id", *COUNTS)


def advance(counts: DataFrame, profile: RuleProfile = STRUCTURED) -> Progress:
    """What the totals of :func:`count_minutes` lead to."""
    flagged = with_ratio(counts.where("counts")).where(bot_rule(profile))
    return Progress(
        alerts=flagged.where("minute >= 0").select("start", "end", "ip", "minute", *COUNTS, "uniqCnt", "ratio"),
        closed=flagged.where("closed AND last").select("start", "end", "ip", *COUNTS, "uniqCnt", "ratio"),
        dropped=counts.where("last AND NOT counts").select("start", "end", "ip", F.col("cnt").alias("dropped")),
    )


def of_log(events: DataFrame, profile: RuleProfile = STRUCTURED, arrival: str = "arrival_ts") -> Progress:
    """What all minutes of a stored log lead to, taken at once."""
    rows = events.withColumn("minute", minute_of(arrival, profile))
    maxima = minute_maxima(rows)
    latest = maxima.agg(F.max("latest")).first()[0]
    nothing = events.sparkSession.createDataFrame([], OPEN_SCHEMA)
    return advance(count_minutes(rows, maxima, nothing, None, latest, profile), profile)


def changed_groups(progress: Progress) -> DataFrame:
    """The table that update mode leaves: every group as its last alert wrote it."""
    figures = F.struct("minute", "cnt", "uniqCnt", "ratio")
    last = progress.alerts.groupBy("start", "end", "ip").agg(F.max(figures).alias("last"))
    return with_epoch_bounds(last.select("start", "end", "ip", "last.*")).select(*DETECTION_COLUMNS)


def closed_groups(progress: Progress) -> DataFrame:
    """The table that append mode leaves: the detections of every closed window."""
    return with_epoch_bounds(progress.closed).select(*DETECTION_COLUMNS)


def late_rows(progress: Progress) -> DataFrame:
    """Per window and address, how many rows came too late: start, end, ip, dropped."""
    return progress.dropped.groupBy("start", "end", "ip").agg(F.sum("dropped").alias("dropped"))

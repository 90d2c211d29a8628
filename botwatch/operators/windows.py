"""Sliding windows and per-(window, ip) features.

A window is ``[start, start + window_s)`` with ``start`` a multiple of
``slide_s`` (epoch aligned), so each row joins ``window_s / slide_s``
windows.  In batch plans rows are dealt out once, by address and a block of
neighbouring windows, and only expanded to windows where they arrive.  Every
count is made there too: most addresses send few requests per window, so partial
counts before the shuffle would cost memory and save nothing.  A hot address is
split by block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.config import RuleProfile
from botwatch.functions.ratio import is_label, safe_ratio
from botwatch.functions.timecols import epoch_to_timestamp, plus_seconds, valid_epoch

#: Windows that start in one block, for each window that a request lies in.
BLOCK_WINDOWS = 8
#: Requests that one task counts without running out of memory.
TASK_ROWS = 500_000


def add_event_time(df: DataFrame, seconds_col: str = "unix_time", out: str = "tstamp") -> DataFrame:
    """Add ``out``, the instant of epoch seconds ``seconds_col`` (null when invalid)."""
    return df.withColumn(out, epoch_to_timestamp(seconds_col))


def add_window(df: DataFrame, time_col: str, window_s: int, slide_s: int, name: str = "window") -> DataFrame:
    """One row per (row, window holding its time); rows with a null time join none.

    With a slide longer than the window, rows between two windows join none either.
    """
    if slide_s > window_s:
        start = F.window(time_col, f"{slide_s} seconds")["start"]
        end = plus_seconds(start, window_s)
        return df.withColumn(name, F.struct(start.alias("start"), end.alias("end"))).where(F.col(time_col) < F.col(f"{name}.end"))
    return df.withColumn(name, F.window(time_col, f"{window_s} seconds", f"{slide_s} seconds"))


def timed_events(df: DataFrame, profile: RuleProfile, arrival_col: str = "arrival_ts", watermark_s: int | None = None) -> DataFrame:
    """Add ``_t``, the time on the profile's clock; see :func:`windowed`."""
    if profile.time_basis == "event":
        # a plain range predicate reaches the Parquet scan (row-group skipping)
        timed = add_event_time(df.where(valid_epoch("unix_time")), "unix_time", "_t")
    else:
        timed = df.withColumn("_t", F.col(arrival_col))
    return timed if watermark_s is None else timed.withWatermark("_t", f"{watermark_s} seconds")


def windowed(
    df: DataFrame, profile: RuleProfile, arrival_col: str = "arrival_ts", watermark_s: int | None = None
) -> DataFrame:
    """Assign windows on the profile's clock.

    ``event``: windows over ``unix_time`` seconds; rows whose time is null or
    out of range are left out.  ``arrival``: windows over ``arrival_col``;
    every row counts whatever its ``unix_time``.  With ``watermark_s`` the
    time column carries a watermark (for streaming state eviction).
    """
    timed = timed_events(df, profile, arrival_col, watermark_s)
    return add_window(timed, "_t", profile.window_s, profile.slide_s).drop("_t")


def feature_aggs(profile: RuleProfile) -> dict[str, Column]:
    """Aggregates behind the three rules in one pass (the streaming form).

    Distinct categories use ``collect_set``: it is exact and accepted by
    streaming aggregation, unlike ``count(DISTINCT ...)``.
    """
    return {
        "cnt": F.count(F.lit(1)),
        "clicks": F.count_if(is_label("type", profile.click_label)),
        "views": F.count_if(is_label("type", profile.view_label)),
        "uniqCnt": F.size(F.collect_set("category_id")).cast("int"),
    }


def with_ratio(df: DataFrame) -> DataFrame:
    """Add ``ratio``, clicks over views (Infinity without views, NaN without either)."""
    return df.withColumn("ratio", safe_ratio("clicks", "views"))


# Extra aggregates are (kind, column) pairs; each kind merges across the two
# levels of the batch plan: first level, then the second-level merge.
_FIRST = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.count}
_MERGE = {"min": F.min, "max": F.max, "sum": F.sum, "count": F.sum}


def grouped_features(
    df: DataFrame, keys: list, profile: RuleProfile, extra: dict[str, tuple[str, Column | str]] | None = None
) -> DataFrame:
    """Per ``keys``: cnt, clicks, views, uniqCnt, ratio and the ``extra`` aggregates.

    On a batch DataFrame this is two hash aggregates: first per (keys,
    category), then per keys, where uniqCnt is the number of non-null
    categories.  Both keep to code-generated hash aggregation (``collect_set``
    falls back to sorting once a task holds many groups).  Rows already dealt
    out by keys stay where they are; others are combined before each shuffle,
    and a hot key is split by category.
    A streaming DataFrame gets the one-pass form of :func:`feature_aggs`.
    """
    extra = extra or {}
    click = is_label("type", profile.click_label)
    view = is_label("type", profile.view_label)
    if df.isStreaming:
        aggs = {**feature_aggs(profile), **{n: _FIRST[k](c) for n, (k, c) in extra.items()}}
        return with_ratio(df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()]))
    first = df.groupBy(*keys, "category_id").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(click).alias("clicks"),
        F.count_if(view).alias("views"),
        *[_FIRST[k](c).alias(n) for n, (k, c) in extra.items()],
    )
    second = first.groupBy(*keys).agg(
        F.sum("cnt").alias("cnt"),
        F.sum("clicks").alias("clicks"),
        F.sum("views").alias("views"),
        F.count("category_id").cast("int").alias("uniqCnt"),
        *[_MERGE[k](n).alias(n) for n, (k, _c) in extra.items()],
    )
    return with_ratio(second)


def deal(rows: DataFrame, *keys: str, count: int = 0) -> DataFrame:
    """Rows dealt out by keys over all shuffle partitions, or over more when there are ``count`` rows.

    Click rows take few bytes in a shuffle and many more in an aggregate, so
    partitions must not be merged by their size in bytes.
    """
    return rows.repartition(max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // TASK_ROWS), *keys)


def window_starts(df: DataFrame, profile: RuleProfile, arrival_col: str = "arrival_ts") -> DataFrame:
    """Add ``_first`` and ``_last``, the starts in epoch seconds of the windows that hold a row; rows in none are left out.

    The profile's clock decides as in :func:`windowed`.
    """
    if profile.time_basis == "event":
        df, at = df.where(valid_epoch("unix_time")), F.col("unix_time")
    else:
        df, at = df.where(F.col(arrival_col).isNotNull()), F.unix_seconds(arrival_col)
    too_early = at - profile.window_s
    first = too_early - F.pmod(too_early, F.lit(profile.slide_s)) + profile.slide_s
    placed = df.withColumns({"_first": first, "_last": at - F.pmod(at, F.lit(profile.slide_s))})
    return placed.where("_first <= _last") if profile.slide_s > profile.window_s else placed


def dealt_windows(rows: DataFrame, profile: RuleProfile, count: int = 0) -> DataFrame:
    """One row per window of :func:`window_starts`, all of a window and address in one task, after a single shuffle.

    Adds ``_start`` in epoch seconds and ``_block``.  Aggregates and window
    functions whose keys hold ``_block`` and ``ip`` need no other shuffle.
    A row is sent once for every block that its windows lie in, mostly one.
    """
    block_s = profile.slide_s * BLOCK_WINDOWS * math.ceil(profile.window_s / profile.slide_s)
    first, last = (F.col(c) - F.pmod(F.col(c), F.lit(block_s)) for c in ("_first", "_last"))
    blocks = F.when(first == last, F.array(first)).otherwise(F.sequence(first, last, F.lit(block_s).cast("long")))
    dealt = deal(rows.withColumn("_block", F.explode(blocks)), "_block", "ip", count=count)
    here = F.greatest("_first", "_block"), F.least("_last", F.col("_block") + (block_s - profile.slide_s))
    return dealt.withColumn("_start", F.explode(F.sequence(*here, F.lit(profile.slide_s).cast("long")))).drop("_first", "_last")


def window_features(
    events: DataFrame,
    profile: RuleProfile,
    extra: dict[str, tuple[str, Column | str]] | None = None,
    arrival_col: str = "arrival_ts",
    watermark_s: int | None = None,
) -> DataFrame:
    """Per (window, ip): window struct, ip, cnt, clicks, views, uniqCnt, ratio, plus ``extra`` aggregates.

    ``ip`` is grouped as exact text; a null ip is a group of its own.
    """
    if events.isStreaming:
        return grouped_features(windowed(events, profile, arrival_col, watermark_s), ["window", "ip"], profile, extra)
    features = grouped_features(dealt_windows(window_starts(events, profile, arrival_col), profile), ["_block", "_start", "ip"], profile, extra)
    window = F.struct(F.timestamp_seconds("_start").alias("start"), F.timestamp_seconds(F.col("_start") + profile.window_s).alias("end"))
    return features.select(window.alias("window"), *(c for c in features.columns if c not in ("_block", "_start")))


def paned_features(events: DataFrame, profile: RuleProfile, arrival_col: str = "arrival_ts", watermark_s: int | None = None) -> DataFrame:
    """The features of :func:`window_features`, counted by pane first.

    Panes are the longest stretches that no window cuts.  Requests are counted
    per (pane, ip, category), these counts are added up per window, and then
    per (window, ip).  So a request is kept once, however many windows hold
    it, and no task keeps all categories of a hot address.  On a stream the
    three aggregates are chained, which only append mode allows.  The slide
    must not be longer than the window.
    """
    if profile.slide_s > profile.window_s:
        raise ValueError("the slide must not be longer than the window")
    pane = F.window("_t", f"{math.gcd(profile.window_s, profile.slide_s)} seconds")
    counts = timed_events(events, profile, arrival_col, watermark_s).groupBy(pane.alias("pane"), "ip", "category_id").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_if(is_label("type", profile.click_label)).alias("clicks"),
        F.count_if(is_label("type", profile.view_label)).alias("views"),
    )
    window = F.window(F.window_time("pane"), f"{profile.window_s} seconds", f"{profile.slide_s} seconds")
    sums = [F.sum(c).alias(c) for c in ("cnt", "clicks", "views")]
    by_category = counts.groupBy(window.alias("window"), "ip", "category_id").agg(*sums)
    return with_ratio(by_category.groupBy("window", "ip").agg(*sums, F.count("category_id").cast("int").alias("uniqCnt")))


def flatten_window(df: DataFrame, start: str = "start", end: str = "end", window: str = "window") -> DataFrame:
    """Replace the window struct with ``start`` and ``end`` columns."""
    cols = [F.col(f"{window}.start").alias(start), F.col(f"{window}.end").alias(end)]
    return df.select(*cols, *[c for c in df.columns if c != window])


def with_epoch_bounds(df: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Add ``utime_start`` and ``utime_end``, the window bounds in epoch seconds."""
    return df.withColumn("utime_start", F.unix_seconds(start)).withColumn("utime_end", F.unix_seconds(end))

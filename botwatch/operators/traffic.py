"""What detections mean for the traffic: blocked requests, human requests, shared gateways, corrections.

Windows, micro-batches and blocklist lifetimes are whole multiples of a common
step.  Cut into steps, "inside this window" and "while blocked" become equality
joins on (address, step), which also split a busy address over many tasks.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, RuleProfile
from botwatch.functions.ratio import is_label, safe_ratio
from botwatch.functions.text import trim_ws
from botwatch.functions.timecols import valid_epoch
from botwatch.operators.blocklist import entry_timeline
from botwatch.operators.windows import deal

HOUR_S = 3600


def _step(micros: Column, step_s: int) -> Column:
    return F.floor(micros / F.lit(step_s * 1_000_000)).cast("long")


def minute_blocks(alerts: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Every blocklist entry made when the alerts of the minute-by-minute detector are applied after each minute.

    The clock is the end of the minute.  Alerts without an address are skipped.
    Columns as in :func:`entry_timeline`.
    """
    trigger_us = (profile.trigger_s or 60) * 1_000_000
    alerts = alerts.select(
        trim_ws("ip").alias("ip"), ((F.col("minute") + 1) * trigger_us).alias("clock_us"), F.unix_seconds("end").alias("end")
    )
    writes = alerts.where(F.length("ip") > 0).groupBy("ip", "clock_us").agg(F.max("end").alias("end"))
    return entry_timeline(writes.select("ip", "clock_us", F.lit("").alias("detector_id"), F.col("clock_us").alias("batch_id"), "end"), profile.ttl_s or 90)


def _blocked_steps(entries: DataFrame, step_s: int) -> DataFrame:
    """``address, step`` for every step in which an address is blocked."""
    first, last = _step(F.unix_micros("created_at"), step_s), _step(F.unix_micros("expires_at"), step_s) - 1
    return entries.select(F.col("ip").alias("address"), F.explode(F.sequence(first, last)).alias("step"))


def _arrivals(events: DataFrame, step_s: int) -> DataFrame:
    return events.withColumn("address", trim_ws("ip")).withColumn("step", _step(F.unix_micros("arrival_ts"), step_s))


def passed_requests(events: DataFrame, entries: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """The requests that arrive while their address is not blocked, as they came."""
    step_s = gcd(profile.trigger_s or 60, profile.ttl_s or 90)
    return _arrivals(events, step_s).join(_blocked_steps(entries, step_s), ["address", "step"], "left_anti").select(events.columns)


def block_report(events: DataFrame, entries: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Per blocked address: ip, blocks, first_blocked, and its requests before, stopped and passed."""
    step_s = gcd(profile.trigger_s or 60, profile.ttl_s or 90)
    ever = entries.groupBy(F.col("ip").alias("address")).agg(F.count(F.lit(1)).alias("blocks"), F.min("created_at").alias("first_blocked"))
    theirs = _arrivals(events, step_s).join(ever.select("address"), "address", "left_semi")  # most addresses are never blocked
    requests = theirs.groupBy("address", "step").agg(F.count(F.lit(1)).alias("n"))
    blocked = _blocked_steps(entries, step_s).withColumn("blocked", F.lit(True))
    early = F.col("step") < _step(F.unix_micros("first_blocked"), step_s)
    stopped = F.col("blocked").isNotNull()
    joined = requests.join(ever, "address").join(blocked, ["address", "step"], "left")

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("n")).otherwise(0))

    return joined.groupBy(F.col("address").alias("ip"), "blocks", "first_blocked").agg(
        total(early).alias("before"), total(stopped).alias("stopped"), total(~early & ~stopped).alias("passed")
    )


def human_requests(events: DataFrame, detections: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Distinct datable requests outside their address's flagged windows, with ``event_date`` (UTC).

    Rows equal in every column are one delivery.  A row without an address is never a bot's.
    """
    step_s = gcd(profile.window_s, profile.slide_s)
    steps = F.sequence(F.floor(F.col("utime_start") / step_s), F.floor(F.col("utime_end") / step_s) - 1)
    flagged = detections.select(trim_ws("ip").alias("address"), F.explode(steps).alias("step")).where(F.length("address") > 0).distinct()
    placed = events.where(valid_epoch("unix_time")).withColumn("address", trim_ws("ip")).withColumn("step", F.floor(F.col("unix_time") / step_s))
    placed = deal(placed, "address", "step").distinct()  # equal rows and the join meet in the same shuffle
    day = F.date_from_unix_date(F.floor(F.col("unix_time") / 86400).cast("int"))
    return placed.join(flagged, ["address", "step"], "left_anti").select(*events.columns, day.alias("event_date"))


def gateways(events: DataFrame, profile: RuleProfile = STRUCTURED) -> DataFrame:
    """Addresses that are steady and view-heavy in every hour of the log: ip, cnt, peak_cnt, ratio.

    Hours count when they lie between the first and the last arrival and any
    request falls in them.  In each of them a gateway has views and at most
    ``threshold_ratio`` clicks a view; its busiest hour is at most twice its
    mean, and it has more views than clicks overall.
    """
    hour = F.floor(F.col("unix_time") / HOUR_S)
    first, last = (events.agg(f(F.unix_micros("arrival_ts"))).scalar() for f in (F.min, F.max))
    covered = (hour * HOUR_S * 1_000_000 >= first) & ((hour + 1) * HOUR_S * 1_000_000 <= last)
    timed = events.where(valid_epoch("unix_time")).where(covered).withColumn("hour", hour)
    hours = timed.select("hour").distinct().agg(F.count(F.lit(1))).scalar()
    hourly = timed.where(F.col("ip").isNotNull()).groupBy("ip", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_label("type", profile.click_label)).alias("clicks"),
        F.count_if(is_label("type", profile.view_label)).alias("views"),
    )
    calm = (F.col("views") > 0) & (F.col("clicks") <= F.col("views") * F.lit(float(profile.threshold_ratio)))
    per_ip = hourly.groupBy("ip").agg(
        F.sum("n").alias("cnt"), F.max("n").alias("peak_cnt"), F.sum("clicks").alias("clicks"), F.sum("views").alias("views"),
        F.count_if(calm).alias("calm_hours"),
    )
    steady = (F.col("calm_hours") == hours) & (F.col("peak_cnt") * hours <= 2 * F.col("cnt")) & (F.col("views") > F.col("clicks"))
    return per_ip.where(steady).select("ip", "cnt", "peak_cnt", safe_ratio("clicks", "views").alias("ratio"))


def corrections(streamed: DataFrame, true: DataFrame) -> DataFrame:
    """What turns the ``streamed`` detections into the ``true`` ones, one row per difference.

    ``correction`` is ``add``, ``withdraw`` or ``change``; the figures are the
    true ones, ``streamed_cnt`` is what the stream wrote.  Both inputs have
    one row per window and address, and a null address matches a null one.
    """
    figures = F.struct("cnt", "uniqCnt", "ratio")
    nothing = F.lit(None).cast("struct<cnt:bigint,uniqCnt:int,ratio:double>")
    sides = true.select("start", "end", "ip", figures.alias("new"), nothing.alias("old")).union(
        streamed.select("start", "end", "ip", nothing.alias("new"), figures.alias("old"))
    )
    both = sides.groupBy("start", "end", "ip").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    kind = F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "withdraw").otherwise("change")
    return both.where(~F.col("new").eqNullSafe(F.col("old"))).select(
        "start", "end", "ip", kind.alias("correction"), "new.cnt", "new.uniqCnt", "new.ratio", F.col("old.cnt").alias("streamed_cnt")
    )

"""Jobs that act on detections: guard the stream, correct its output, publish human traffic, find gateways.

Each job writes its tables into new folders below ``out_dir``, by default a
fresh folder below the shared work folder, and returns its report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED
from botwatch.functions.timecols import valid_epoch
from botwatch.operators import traffic as T
from botwatch.operators.detect import detect_bots
from botwatch.operators.minutes import closed_groups
from botwatch.plans.replay import minutes_of_log
from botwatch.session import fresh_dir
from botwatch.sources.tables import click_events


def _events(spark: SparkSession, root: str) -> DataFrame:
    return click_events(spark, root).select("ip", "unix_time", "type", "category_id", "arrival_ts")


def block_bots_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Block detected bots minute by minute and report per address what was stopped and what got through.

    Streams the stored log through the minute-by-minute detector.  Writes every
    blocklist entry to ``blocklist`` and the requests not stopped to ``passed``.
    """
    out = out_dir or fresh_dir(spark, "guard")
    events = _events(spark, root)
    T.minute_blocks(minutes_of_log(spark, root).alerts).write.parquet(f"{out}/blocklist")
    entries = spark.read.parquet(f"{out}/blocklist")
    T.passed_requests(events, entries).write.parquet(f"{out}/passed")
    return T.block_report(events, entries)


def correct_detections_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Differences between what the stream wrote and the truth once late rows are in.

    Covers the windows the stream has closed.  Writes their true detections to ``detections``.
    """
    path = f"{out_dir or fresh_dir(spark, 'corrected')}/detections"
    events = _events(spark, root)
    latest = events.where(valid_epoch("unix_time")).agg(F.max("unix_time")).scalar()
    closed = F.col("utime_end") <= latest - F.lit(STRUCTURED.watermark_s or 0)
    detect_bots(events).where(closed).write.parquet(path)
    return T.corrections(closed_groups(minutes_of_log(spark, root)), spark.read.parquet(path))


def human_click_log(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The click log without bots' requests and repeated deliveries, for analytics by day.

    Writes one folder per ``event_date`` to ``clicks``, and the rows whose time
    is missing or out of range to ``undatable``.
    """
    out = out_dir or fresh_dir(spark, "human")
    events = _events(spark, root)
    human = T.human_requests(events, detect_bots(events))
    # A range keeps a day's rows together and still splits a busy day.
    human.repartitionByRange("event_date", "unix_time", "ip").write.partitionBy("event_date").parquet(f"{out}/clicks")
    events.where(~F.coalesce(valid_epoch("unix_time"), F.lit(False))).distinct().write.parquet(f"{out}/undatable")
    return spark.read.schema(human.schema).parquet(f"{out}/clicks")


def gateway_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Addresses with steady, view-heavy traffic in every hour, to keep apart when tuning the rules."""
    return T.gateways(_events(spark, root))

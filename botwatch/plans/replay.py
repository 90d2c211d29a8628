"""What the minute-by-minute stream writes over the stored click log.

Each query runs the streaming job over the log to its end.  A row belongs to the
minute of its ``arrival_ts``, so the result is that of a live stream with a 60 s
trigger, however much of the log one micro-batch takes in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch.config import STRUCTURED
from botwatch.operators.late import late_events
from botwatch.operators.minutes import Progress, changed_groups, closed_groups, late_rows
from botwatch.session import fresh_dir
from botwatch.sources.tables import click_events, stream_table
from botwatch.streaming.detector import run_to_end
from botwatch.streaming.minutes import start_minutes


def minutes_of_log(spark: SparkSession, root: str) -> Progress:
    """Stream the stored click log through the minute-by-minute detector and return all it wrote."""
    query, detector = start_minutes(stream_table(spark, root, "click_events"), fresh_dir(spark, "minutes"), STRUCTURED, run_once=True)
    run_to_end(query)
    return detector.results(spark)


def stream_update(spark: SparkSession, root: str) -> DataFrame:
    """Table left by the detector in update mode after the last micro-batch."""
    return changed_groups(minutes_of_log(spark, root))


def stream_append(spark: SparkSession, root: str) -> DataFrame:
    """Detections the detector appends in append mode, one per closed window and address."""
    return closed_groups(minutes_of_log(spark, root))


def late_rows_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Per (window, ip): rows the watermarked detector ignores because they came too late."""
    return late_rows(minutes_of_log(spark, root))


def late_arrivals(spark: SparkSession, root: str, delay_s: int = 300) -> DataFrame:
    """Events that arrived more than ``delay_s`` behind the event time already seen."""
    return late_events(click_events(spark, root), delay_s)

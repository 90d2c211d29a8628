"""How often plans shuffle the click log; the requests are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED
from botwatch.operators.detect import detect_bots, features_flat
from botwatch.operators.late import late_events
from botwatch.operators.minutes import OPEN_SCHEMA, advance, count_minutes, minute_maxima, minute_of
from botwatch.operators.traffic import human_requests
from botwatch.operators.windows import dealt_windows, window_starts


@pytest.fixture(scope="module")
def clicks(spark):
    rows = spark.range(600).select(
        F.format_string("192.0.2.%d", F.col("id") % 5).alias("ip"),
        (1_772_841_600 + F.col("id")).alias("unix_time"),
        F.lit("click").alias("type"),
        (F.col("id") % 30).cast("int").alias("category_id"),
        F.timestamp_seconds(1_772_841_601 + F.col("id")).alias("arrival_ts"),
    )
    return rows.localCheckpoint()


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df):
    return plan(df).count("Exchange hashpartitioning")


def test_window_features_shuffle_requests_once(clicks):
    assert shuffles(features_flat(clicks)) == 1


def test_requests_are_expanded_to_windows_after_the_shuffle(clicks):
    assert "Expand" not in plan(features_flat(clicks))
    sent = dealt_windows(window_starts(clicks, STRUCTURED), STRUCTURED)
    assert sent.count() == 2 * clicks.count()
    assert sent.groupBy("_start", "ip").agg(F.countDistinct("_block").alias("blocks")).where("blocks > 1").count() == 0


def test_minute_counts_shuffle_requests_once(spark, clicks):
    rows = clicks.withColumn("minute", minute_of("arrival_ts", STRUCTURED))
    maxima = minute_maxima(rows).localCheckpoint()
    counts = count_minutes(rows, maxima, spark.createDataFrame([], OPEN_SCHEMA), None, 1_772_843_600, STRUCTURED)
    assert shuffles(counts) == 1
    progress = advance(counts)
    assert [shuffles(t) for t in (progress.alerts, progress.closed, progress.dropped)] == [1, 1, 1]
    quiet = clicks.where("unix_time < 1772841620").withColumn("minute", minute_of("arrival_ts", STRUCTURED))
    assert count_minutes(quiet, maxima, spark.createDataFrame([], OPEN_SCHEMA), None, 1_772_843_600, STRUCTURED).count() == 0


def test_late_events_shuffle_only_likely_rows(clicks):
    assert "SortMergeJoin [_minute" not in plan(late_events(clicks))


def test_human_requests_meet_equal_rows_and_detections_in_one_shuffle(spark, clicks):
    detections = detect_bots(clicks).localCheckpoint()
    assert shuffles(human_requests(clicks, detections)) <= 2

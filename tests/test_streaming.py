"""Streaming jobs: complete mode equals the batch detector; restarts lose and repeat nothing."""

import tempfile

from pyspark.sql import functions as F

from botwatch.config import STRUCTURED
from botwatch.operators.detect import detect_bots
from botwatch.sources.json_lines import scan_lines
from botwatch.sources.landing import land_events, land_lines, read_landed_events, read_landed_lines
from botwatch.streaming import jobs as J
from botwatch.streaming.detector import run_to_end, start


def test_complete_mode_with_restart_equals_batch(spark, tiny):
    events = spark.read.parquet(f"{tiny}/click_events.parquet").select("ip", "unix_time", "type", "category_id", "arrival_ts")
    work = tempfile.mkdtemp(prefix="run-")
    paths = J.JobPaths(f"{work}/job")
    cut = F.col("arrival_ts") < F.lit("2026-03-08 12:01:00").cast("timestamp")
    for part in (events.where(cut), events.where(~cut)):
        land_events(part, f"{work}/landing")
        q, sinks = J.start_detector(read_landed_events(spark, f"{work}/landing", events.schema), paths, STRUCTURED, "complete", True, "t_complete")
        run_to_end(q)
    got = J.read_results(spark, paths)
    want = detect_bots(events, STRUCTURED)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.table("t_complete").count() == want.count()
    blocked = sinks.blocklist.entries(spark)
    flagged = want.where("ip is not null").select(F.trim("ip").alias("ip")).distinct()
    assert blocked.select("ip").exceptAll(flagged).count() == 0


def same_rows(got, want):
    return got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lines_of_a_file_read_in_parts_are_numbered(spark, scratch):
    lines = spark.range(1, 3001).selectExpr("'big' AS file_name", "id AS line_no", "repeat(cast(id AS string), cast(id % 40 AS int)) AS value")
    land_lines(lines, scratch)
    land_lines(spark.createDataFrame([("small", 1, ""), ("small", 2, "one\rtwo")], lines.schema), scratch)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        got = read_landed_lines(spark, scratch)
        assert got.rdd.getNumPartitions() > 1
        assert {(r.file_name, r.line_no, r.value) for r in got.collect()} == {
            *((r.file_name, r.line_no, r.value) for r in lines.collect()), ("small", 1, ""), ("small", 2, "one\rtwo"),
        }
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

"""The streaming arrival-window job against the batch analysis of the same records."""

import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from botwatch.sources.kafka import read_events
from botwatch.sources.landing import land_events
from botwatch.streaming import jobs as J
from botwatch.streaming.detector import run_to_end


def test_flagged_addresses_are_blocked(spark, scratch):
    """Made-up clicks: two busy addresses over two minutes, one of them padded and busy for longer, and a quiet one."""
    start = datetime(2026, 3, 7, 12, 0, tzinfo=timezone.utc)
    events = [(ip, 1772884800 + s, "click", s % 20, start + timedelta(seconds=s)) for ip, last in ((" 10.0.0.7", 180), ("10.0.0.8", 60)) for s in range(last)]
    events += [("10.0.0.9", 1772884800, "view", 1, start)]
    typed = spark.createDataFrame(events, "ip string, unix_time long, type string, category_id int, timestamp timestamp")
    value = F.to_json(F.struct("ip", "unix_time", "type", "category_id")).cast("binary")
    clicks = typed.select(F.lit("clicks.web").alias("topic"), F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "timestamp", value.alias("value"))
    closing = clicks.limit(1).withColumns({"timestamp": F.lit(start + timedelta(hours=1)), "value": F.lit(None).cast("binary")})
    paths = J.JobPaths(f"{scratch}/job")
    clock = start + timedelta(minutes=9)
    for part in (clicks, closing):
        land_events(part, f"{scratch}/landing")
        q, sinks = J.arrival_job(spark.readStream.schema(clicks.schema).parquet(f"{scratch}/landing"), paths, run_once=True, clock=lambda _batch: clock)
        run_to_end(q)
    seconds = lambda column: F.unix_seconds(column).alias(column)
    found = sinks.blocklist.entries(spark).select("ip", "utime_end", seconds("created_at"), seconds("expires_at")).collect()
    noon, now = 1772884800, 1772884800 + 540
    assert sorted(map(tuple, found)) == [("10.0.0.7", noon + 240, now, now + 90), ("10.0.0.8", noon + 120, now, now + 90)]

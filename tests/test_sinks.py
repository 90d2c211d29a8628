"""Sinks: key-value puts per partition, console output, batch folders."""

import glob
import os
import tempfile

from botwatch.streaming.sinks import KeyValueSink
from tests.kv_client import FileClient


def test_key_value_sink_writes_every_row(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    sink = KeyValueSink(lambda: FileClient(folder))
    batch = spark.createDataFrame([(f"10.0.0.{i}", 1000 + i) for i in range(50)], "ip string, utime_end long").repartition(4)
    sink(batch, 0)
    lines = [ln.rstrip("\n").split("\t") for p in glob.glob(os.path.join(folder, "*.tsv")) for ln in open(p)]
    assert sorted((k, int(v)) for k, v in lines) == [(f"10.0.0.{i}", 1000 + i) for i in sorted(range(50), key=lambda i: f"10.0.0.{i}")]


def test_console_preview_prints_detections(spark, capfd):
    from botwatch.config import STRUCTURED
    from botwatch.sources.landing import land_events, read_landed_events
    from botwatch.streaming.detector import run_to_end
    from botwatch.streaming.jobs import preview_to_console

    work = tempfile.mkdtemp(prefix="run-")
    rows = [("10.0.0.1", 1000020 + i, "click", i % 20) for i in range(70)]
    df = spark.createDataFrame(rows, "ip string, unix_time long, type string, category_id int")
    land_events(df, f"{work}/landing")
    q = preview_to_console(read_landed_events(spark, f"{work}/landing"), f"{work}/ck", STRUCTURED, run_once=True)
    run_to_end(q)
    assert q.lastProgress is not None
    assert "10.0.0.1" in capfd.readouterr().out

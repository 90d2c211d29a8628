"""The console preview shows whole micro-batches."""

import datetime

from pyspark.sql import functions as F

from botwatch.streaming.jobs import ConsolePreview


def test_every_detection_is_printed(spark, capsys):
    end = datetime.datetime(2026, 3, 7, 0, 2)
    rows = [(end, f"10.0.0.{i}", 60 + i) for i in range(25)]
    ConsolePreview()(spark.createDataFrame(rows, "end timestamp, ip string, cnt long"), 3)
    printed = capsys.readouterr().out.splitlines()
    assert [line.split(" | ")[1] for line in printed[1:]] == [f"10.0.0.{i}" for i in reversed(range(25))]


def test_a_micro_batch_is_counted_once(spark, capsys):
    seen = spark.sparkContext.accumulator(0)

    def count(i):
        seen.add(1)
        return i

    batch = spark.range(40, numPartitions=4).select(F.udf(count, "long")("id").alias("cnt"), F.lit("10.0.0.1").alias("ip"), F.current_timestamp().alias("end"))
    ConsolePreview()(batch, 1)
    assert len(capsys.readouterr().out.splitlines()) == 41
    assert seen.value == 40

"""Consumed records: the ledger leaves no gap and no repeat, with and without the old checkpoint."""

import json

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from botwatch.sources.kafka import read_events
from botwatch.sources.landing import land_events
from botwatch.streaming.detector import run_to_end
from botwatch.streaming.jobs import consume_records
from botwatch.streaming.offsets import RecordStore


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restarts_read_on_from_the_ledger(spark, tiny, scratch):
    records = spark.read.parquet(f"{tiny}/kafka_records.parquet")
    part = F.ntile(3).over(Window.orderBy("timestamp", "topic", "partition", "offset"))
    parts = records.withColumn("part", part).cache()
    for number, checkpoint in [(1, "a"), (2, "a"), (3, "b")]:  # the last run has lost its checkpoint and sees everything again
        land_events(parts.where(F.col("part") == number).drop("part"), f"{scratch}/landing")
        query, store = consume_records(spark.readStream.schema(records.schema).parquet(f"{scratch}/landing"), f"{scratch}/store", f"{scratch}/{checkpoint}")
        run_to_end(query)
        same(store.events(spark), read_events(parts.where(F.col("part") <= number).drop("part")))
    ends = records.groupBy("topic", "partition").agg(F.max("offset").alias("last")).collect()
    found = json.loads(store.starting_offsets(spark))
    assert {(t, int(p)): n for t, row in found.items() for p, n in row.items()} == {(r.topic, r.partition): r.last + 1 for r in ends}


def test_a_batch_that_fails_half_way_is_read_again(spark, tiny, scratch, monkeypatch):
    records = spark.read.parquet(f"{tiny}/kafka_records.parquet")
    store = RecordStore(scratch)
    assert store.starting_offsets(spark) == "earliest" and store.events(spark) is None
    write = store.tables._write

    def fails_at_offsets(rows, name, what):
        if name == "offsets":
            raise OSError("the executor is gone")
        return write(rows, name, what)

    monkeypatch.setattr(store.tables, "_write", fails_at_offsets)
    with pytest.raises(OSError):
        store(records, 0)
    assert store.events(spark) is None and store.starting_offsets(spark) == "earliest"
    monkeypatch.undo()
    for _ in range(2):
        store(records, 0)
        same(store.events(spark), read_events(records))

"""Records consumed from topics, with a ledger of how far each partition was read."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources.kafka import read_events
from botwatch.streaming.store import BatchTables


class RecordStore:
    """``foreachBatch`` function that stores the events of records and the offsets read, in one commit.

    ``offsets`` holds, per topic and partition, the ``next`` offset to read.
    Records below it were stored before and are left out, so neither a repeated
    micro-batch nor a restart without the old checkpoint stores a record twice.
    Since events and offsets appear together, none is skipped either.
    """

    def __init__(self, root: str) -> None:
        self.tables = BatchTables(root)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        newest = self.tables.newest(spark)  # batch ids begin anew with a new checkpoint, commits go on
        known = self.tables.read(spark, "offsets")
        if known is None:
            known = spark.createDataFrame([], "topic string, partition int, next long")
        fresh = records.join(known, ["topic", "partition"], "left").where(F.col("next").isNull() | (F.col("offset") >= F.col("next")))
        read = fresh.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))
        offsets = known.union(read).groupBy("topic", "partition").agg(F.max("next").alias("next"))
        self.tables.commit(spark, 0 if newest is None else newest + 1, {"events": read_events(fresh)}, {"offsets": offsets})

    def events(self, spark: SparkSession) -> DataFrame | None:
        """Every event stored so far, with its record's position."""
        return self.tables.read(spark, "events")

    def starting_offsets(self, spark: SparkSession) -> str:
        """Where a new subscription goes on, as its ``starting_offsets``; ``earliest`` before the first batch."""
        known = self.tables.read(spark, "offsets")
        if known is None:
            return "earliest"
        topics: dict[str, dict[str, int]] = {}
        for row in known.orderBy("topic", "partition").collect():  # one row per partition of the topics
            topics.setdefault(row["topic"], {})[str(row["partition"])] = row["next"]
        return json.dumps(topics)

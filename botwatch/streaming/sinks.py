"""``foreachBatch`` sinks: idempotent per batch id, distributed writes only.

Nothing here collects rows to the driver; each call writes one Parquet
folder with an ordinary distributed write.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch.operators.blocklist import ENTRY_COLUMNS, batch_writes, continue_entries, delivered_once, merge_detections
from botwatch.functions.timecols import instant
from botwatch.streaming.store import BatchFolders

ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("utime_end", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("expires_at", T.TimestampType()),
    ]
)


def wall_clock(_batch_id: int) -> datetime:
    """The current UTC time, used as a batch clock."""
    return datetime.now(timezone.utc)


class DeliverOnce:
    """Append sink that stores each micro-batch once, replays included."""

    def __init__(self, root: str):
        self.folders = BatchFolders(root)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.folders.write_once(batch, batch_id)


class CompleteTable:
    """Keeps the latest complete-mode result and exposes it as a temp view.

    Each micro-batch of a complete-mode query carries the whole result; it
    is written once under its batch id and the view is pointed at it, so
    the current result is queryable in SQL by ``name``.
    """

    def __init__(self, root: str, name: str, session=None):
        self.folders = BatchFolders(root, snapshots=True)
        self.name = name
        # foreachBatch hands over a clone of the session; the view belongs in the caller's
        self.session = session

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.folders.write_once(batch, batch_id)
        self.refresh(self.session or batch.sparkSession)

    def refresh(self, spark) -> DataFrame | None:
        """Point the view at the newest committed result and return it."""
        df = self.folders.latest(spark)
        if df is not None:
            df.createOrReplaceTempView(self.name)
        return df


class UpsertTable:
    """Update-mode sink: rows replace earlier rows with the same key.

    Each micro-batch's changed rows are stored once under the batch id;
    reading keeps, per key, the row of the newest batch, and so does the merging
    of stored batches.
    """

    def __init__(self, root: str, keys: list[str]):
        self.folders = BatchFolders(root, merged=self._newest)
        self.keys = keys

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = F.max("_batch").over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(F.col("_batch") == F.col("_newest")).drop("_newest")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.folders.write_once(batch.withColumn("_batch", F.lit(batch_id).cast("long")), batch_id)

    def current(self, spark) -> DataFrame | None:
        """Per key, the row of the newest batch that wrote it."""
        df = self.folders.read_all(spark)
        return None if df is None else self._newest(df).drop("_batch")


class BlocklistSink:
    """Merges each micro-batch of detections into the blocklist, once per batch id.

    The blocklist is a series of snapshots, one per batch id, each computed
    from the previous snapshot's entries still live at the batch clock.
    A replayed batch finds its snapshot committed and does nothing.
    Input rows need ``ip`` and ``utime_end``.
    """

    def __init__(self, root: str, ttl_s: int = 90, clock: Callable[[int], datetime] = wall_clock):
        self.folders = BatchFolders(root, snapshots=True)
        self.ttl_s = ttl_s
        self.clock = clock

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.folders.is_committed(spark, batch_id):
            return
        t = instant(self.clock(batch_id))
        prev = self.folders.latest(spark, before=batch_id)
        if prev is None:
            prev = spark.createDataFrame([], ENTRY_SCHEMA)
        live = prev.where(F.col("expires_at").isNull() | (t < F.col("expires_at")))
        merged = merge_detections(live, batch.select("ip", "utime_end"), t, self.ttl_s)
        self.folders.write_once(merged.select(*ENTRY_COLUMNS), batch_id)

    def entries(self, spark) -> DataFrame | None:
        """The newest snapshot."""
        return self.folders.latest(spark)


class KeyValueSink:
    """Puts ``key -> value`` pairs of each micro-batch into an external key-value store.

    ``client_factory()`` is called once per partition on the executors and
    must return an object with ``put(key, value)`` and ``close()``.  Rows
    are written where they are, partition by partition; nothing passes
    through the driver.  Puts of a replayed batch repeat the same values
    (keys are overwritten), so the store ends up the same.
    """

    def __init__(self, client_factory: Callable[[], object], key: str = "ip", value: str = "utime_end"):
        self.client_factory = client_factory
        self.key = key
        self.value = value

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        factory = self.client_factory

        def write(rows):
            """Put one partition's rows through its own client."""
            client = factory()
            try:
                for r in rows:
                    client.put(r[0], r[1])
            finally:
                client.close()

        batch.select(self.key, self.value).foreachPartition(write)


class AlertFeedSink:
    """Applies a stream of alert lines to the blocklist, each alert batch once.

    Input rows: detector_id, batch_id, written_at, alert.  One micro-batch
    may carry many alert batches and replays of them.  Per micro-batch the
    sink

    1. drops alert batches whose (detector_id, batch_id) an earlier
       micro-batch delivered, and keeps the first delivery of the rest;
    2. stores those rows and records their batch keys;
    3. unless ``blocklist`` is off, applies them in clock order to the
       entries live in the previous snapshot (creation-based expiry,
       updates never extend an entry) and writes the entries still live
       after its last clock as a new snapshot.

    Every output is written once per micro-batch id, and a retried
    micro-batch reads only what earlier ids committed, so it repeats its
    own result exactly.
    """

    def __init__(self, root: str, ttl_s: int = 90, blocklist: bool = True):
        self.rows = BatchFolders(f"{root}/rows")
        self.keys = BatchFolders(f"{root}/delivered")
        self.snapshots = BatchFolders(f"{root}/blocklist", snapshots=True)
        self.ttl_s = ttl_s
        self.blocklist = blocklist

    def __call__(self, feed: DataFrame, batch_id: int) -> None:
        spark = feed.sparkSession
        done = self.snapshots if self.blocklist else self.keys
        if done.is_committed(spark, batch_id):
            return
        fresh = feed.select("detector_id", "batch_id", "written_at", "alert")
        seen = self.keys.read_before(spark, batch_id)
        if seen is not None:
            fresh = fresh.join(seen, ["detector_id", "batch_id"], "left_anti")
        fresh = delivered_once(fresh).persist()
        try:
            self.rows.write_once(fresh, batch_id)
            self.keys.write_once(fresh.select("detector_id", "batch_id").distinct(), batch_id)
            if not self.blocklist:
                return
            prev = self.snapshots.latest(spark, before=batch_id)
            if prev is None:
                prev = spark.createDataFrame([], ENTRY_SCHEMA)
            last = fresh.agg(F.max("written_at")).scalar()
            entries = continue_entries(prev, batch_writes(fresh), self.ttl_s)
            # a micro-batch of replays only has no clock: its entries carry over unchanged
            live = entries.where(F.col("expires_at").isNull() | last.isNull() | (F.col("expires_at") > last))
            self.snapshots.write_once(live, batch_id)
        finally:
            fresh.unpersist()

    def delivered(self, spark) -> DataFrame | None:
        """Every alert row delivered so far."""
        return self.rows.read_all(spark)

    def entries(self, spark) -> DataFrame | None:
        """The newest blocklist snapshot."""
        return self.snapshots.latest(spark)

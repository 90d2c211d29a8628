"""End-to-end streaming jobs: source -> parse -> detect -> sinks.

Each job writes, per micro-batch and at most once per batch id, the
current detections, the alert lines and a new blocklist snapshot.  State,
source progress (files seen, Kafka offsets) and batch ids live in the
checkpoint, so a stopped job resumes where it stopped and a replayed batch
changes nothing downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botwatch.config import DSTREAM, STRUCTURED, RuleProfile
from botwatch.functions.text import alert_line
from botwatch.operators.arrival import arrival_features_of, snapshot_from_features
from botwatch.sources import kafka as K
from botwatch.sources.json_lines import scan_lines
from botwatch.sources.landing import number_lines, read_landed_parts, read_landed_text
from botwatch.streaming import detector as SD
from botwatch.streaming.offsets import RecordStore
from botwatch.streaming.sinks import AlertFeedSink, BlocklistSink, CompleteTable, DeliverOnce, UpsertTable
from botwatch.streaming.store import BatchFolders


@dataclass
class JobPaths:
    """Folders of one job: checkpoint, results, alerts and blocklist snapshots."""

    root: str

    @property
    def checkpoint(self) -> str:
        """Query checkpoint: source progress, state and batch ids."""
        return f"{self.root}/checkpoint"

    @property
    def results(self) -> str:
        """Detections, one folder per micro-batch."""
        return f"{self.root}/results"

    @property
    def alerts(self) -> str:
        """Alert lines, one folder per micro-batch."""
        return f"{self.root}/alerts"

    @property
    def blocklist(self) -> str:
        """Blocklist snapshots, one per micro-batch."""
        return f"{self.root}/blocklist"


class DetectionSinks:
    """One ``foreachBatch`` function feeding the result table, the alert log and the blocklist.

    The micro-batch is persisted because three writes read it.
    """

    def __init__(self, paths: JobPaths, profile: RuleProfile, mode: str, name: str, clock=None, session=None):
        self.profile = profile
        if mode == "complete":
            self.result = CompleteTable(paths.results, name, session)
        elif mode == "update":
            self.result = UpsertTable(paths.results, ["utime_start", "ip"])
        else:
            self.result = DeliverOnce(paths.results)
        self.alerts = DeliverOnce(paths.alerts)
        kwargs = {"clock": clock} if clock is not None else {}
        self.blocklist = BlocklistSink(paths.blocklist, profile.ttl_s or 90, **kwargs)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            self.result(batch, batch_id)
            self.alerts(batch.select("utime_start", "ip", alert_line(self.profile.separator).alias("alert")), batch_id)
            self.blocklist(batch, batch_id)
        finally:
            batch.unpersist()


def start_detector(
    events: DataFrame,
    paths: JobPaths,
    profile: RuleProfile = STRUCTURED,
    mode: str = "complete",
    run_once: bool = False,
    name: str = "detections",
    clock=None,
) -> tuple[StreamingQuery, DetectionSinks]:
    """Run the detector over a streaming event DataFrame into :class:`DetectionSinks`."""
    sinks = DetectionSinks(paths, profile, mode, name, clock, events.sparkSession)
    q = SD.start(SD.detections_stream(events, profile, mode=mode), sinks, paths.checkpoint, mode, SD.trigger_of(profile, run_once), name)
    return q, sinks


def file_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Streaming events of landed JSON click files; lines holding no event are skipped."""
    return scan_lines(read_landed_text(spark, landing_dir, stream=True))


def file_job(spark: SparkSession, landing_dir: str, paths: JobPaths, run_once: bool = False, clock=None, mode: str = "update"):
    """Landed JSON files -> detector (structured profile) -> sinks.

    In update mode closed windows leave the state, and only bots that are still
    active are blocked again; complete mode keeps and writes every window.
    """
    return start_detector(file_events(spark, landing_dir), paths, STRUCTURED, mode, run_once, "file_detections", clock)


def kafka_job(records: DataFrame, paths: JobPaths, run_once: bool = False, clock=None, mode: str = "update"):
    """Kafka records (from :func:`botwatch.sources.kafka.subscribe`) -> detector -> sinks, as :func:`file_job`."""
    return start_detector(K.read_events(records), paths, STRUCTURED, mode, run_once, "kafka_detections", clock)


def ingest_files(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Turn newly landed files into typed events, each file exactly once.

    The file source records every file it has taken in the checkpoint, and a
    batch is stored once, so a restart reads only new files and never
    duplicates output.  ``BatchFolders(out_dir).read_all`` reads the events.
    """
    store = DeliverOnce(out_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store(scan_lines(number_lines(batch)), batch_id)

    return SD.start(read_landed_parts(spark, landing_dir), sink, checkpoint, "append")


def consume_records(records: DataFrame, root: str, checkpoint: str) -> tuple[StreamingQuery, RecordStore]:
    """Decode click records into typed events with their position, each record once.

    Events and consumed offsets are stored together below ``root``.  A reader
    restarted with its checkpoint resumes there; one with a new checkpoint
    resumes from :meth:`RecordStore.starting_offsets`.
    """
    store = RecordStore(root)
    w = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    return w.trigger(availableNow=True).start(), store


class ConsolePreview:
    """Prints every row of each micro-batch's detections, sorted, without truncating values.

    Rows come to the driver one partition at a time.  They are kept while they
    are sorted and read, so that the windows are counted only once.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        print(f"-- batch {batch_id}: {' | '.join(batch.columns)}")
        order = [F.col("cnt").desc(), F.col("end").desc(), F.col("ip").asc_nulls_last()]
        # The counts are already planned; with this the few detections are sorted in few partitions.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        batch.persist()
        try:
            for row in batch.orderBy(*order).toLocalIterator():
                print(" | ".join(str(value) for value in row))
        finally:
            batch.unpersist()


def preview_to_console(events: DataFrame, checkpoint: str, profile: RuleProfile = STRUCTURED, run_once: bool = False):
    """Detector into :class:`ConsolePreview`, complete mode."""
    return SD.start(SD.detections_stream(events, profile), ConsolePreview(), checkpoint, "complete", SD.trigger_of(profile, run_once), "console_preview")


def read_results(spark: SparkSession, paths: JobPaths, mode: str = "complete") -> DataFrame | None:
    """The job's current result: latest complete batch, merged update table, or all appended rows."""
    folders = BatchFolders(paths.results)
    if mode == "complete":
        return folders.latest(spark)
    if mode == "update":
        return UpsertTable(paths.results, ["utime_start", "ip"]).current(spark)
    return folders.read_all(spark)


class ArrivalWindowSinks:
    """Per micro-batch of closed arrival windows: volume, rules, rank, then the sinks.

    In append mode every (window, ip) group of a closed window arrives in
    the same micro-batch, so the window total and the rank inside the
    window are exact when computed on the batch.
    """

    def __init__(self, paths: JobPaths, profile: RuleProfile, clock=None):
        self.profile = profile
        self.result = DeliverOnce(paths.results)
        self.alerts = DeliverOnce(paths.alerts)
        kwargs = {"clock": clock} if clock is not None else {}
        self.blocklist = BlocklistSink(paths.blocklist, profile.ttl_s or 90, **kwargs)

    def __call__(self, features: DataFrame, batch_id: int) -> None:
        features.persist()  # read for the totals and for the rules
        ranked = snapshot_from_features(features, self.profile).persist()
        try:
            self.result(ranked, batch_id)
            alerts = ranked.select(
                F.unix_seconds("window_start").alias("utime_start"),
                F.unix_seconds("window_end").alias("utime_end"),
                "ip", "cnt", "uniqCnt", "ratio",
            )
            self.alerts(alerts.select("utime_start", "ip", alert_line(self.profile.separator).alias("alert")), batch_id)
            self.blocklist(alerts, batch_id)
        finally:
            ranked.unpersist()
            features.unpersist()


def arrival_job(
    records: DataFrame,
    paths: JobPaths,
    profile: RuleProfile = DSTREAM,
    run_once: bool = False,
    lateness_s: int = 60,
    clock=None,
):
    """Kafka records -> arrival-time windows over the record timestamp -> ranked bots -> sinks.

    Each window is analysed once, after the watermark on the record
    timestamp (allowing ``lateness_s`` of disorder between partitions)
    passes its end.  Append mode keeps only open windows in state.  Every
    record moves the watermark, also one that holds no event.
    """
    timed = K.read_events(records.withWatermark("timestamp", f"{lateness_s} seconds"))
    feats = arrival_features_of(timed, profile, "timestamp")
    sinks = ArrivalWindowSinks(paths, profile, clock)
    q = SD.start(feats, sinks, paths.checkpoint, "append", SD.trigger_of(profile, run_once), "arrival_windows")
    return q, sinks


def alert_sink_job(feed: DataFrame, root: str, checkpoint: str, ttl_s: int = 90, run_once: bool = False, blocklist: bool = True):
    """Stream of alert lines -> :class:`AlertFeedSink` (delivered rows, batch keys, blocklist snapshots)."""
    sink = AlertFeedSink(root, ttl_s, blocklist)
    trigger = {"availableNow": True} if run_once else {"processingTime": "60 seconds"}
    q = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(**trigger).start()
    return q, sink

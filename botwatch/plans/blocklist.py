"""Blocklist queries: live view, merge, alert parsing, delivery and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED
from botwatch.operators import blocklist as B
from botwatch.operators.detect import detect_bots
from botwatch.session import fresh_dir
from botwatch.sources.tables import click_events, read_table
from botwatch.streaming.store import BatchFolders


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blocklist_entries")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_feed").select("detector_id", "batch_id", "written_at", "alert")


def latest_write(entries: DataFrame):
    """The newest ``created_at`` of stored entries, as a scalar subquery column."""
    return entries.agg(F.max("created_at")).scalar()


def show_blocklist(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Entries live at ``as_of`` (default: the newest stored creation time), one per address."""
    e = _entries(spark, root)
    return B.live_entries(e, latest_write(e) if as_of is None else as_of)


def blocklist_upsert(spark: SparkSession, root: str, clock=None, out_dir: str | None = None) -> DataFrame:
    """Merge the detector's flags into the stored blocklist at ``clock`` and write a new snapshot.

    ``clock`` defaults to the newest stored creation time.  The merged
    entries are written under ``out_dir`` (a fresh folder below the shared
    checkpoint folder by default) and read back from there.
    """
    e = _entries(spark, root)
    t = latest_write(e) if clock is None else clock
    stored = B.live_entries(e, t)
    det = detect_bots(click_events(spark, root).select("ip", "unix_time", "type", "category_id"), STRUCTURED)
    merged = B.merge_detections(stored, det, t, STRUCTURED.ttl_s or 90)
    folders = BatchFolders(out_dir or fresh_dir(spark, "blocklist"), snapshots=True)
    newest = folders.tables.newest(spark)
    snapshot_id = 0 if newest is None else newest + 1
    folders.write_once(merged, snapshot_id)
    return folders.read(spark, snapshot_id)


def alert_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every valid alert line as typed fields, repeats kept."""
    return B.alert_rows(_feed(spark, root))


def idempotent_sink(spark: SparkSession, root: str) -> DataFrame:
    """Alert batches as delivered by a sink that stores each batch id once."""
    return B.delivered_once(_feed(spark, root))


def blocklist_timeline(spark: SparkSession, root: str, ttl_s: int = 90) -> DataFrame:
    """Every entry the alert feed creates: ip, created_at, expires_at, utime_end, writes."""
    return B.entry_timeline(B.batch_writes(_feed(spark, root)), ttl_s)


def blocklist_sink_job(spark: SparkSession, root: str, ttl_s: int = 90) -> DataFrame:
    """Entries still live after the feed's last batch, replaying every batch once in order."""
    feed = _feed(spark, root)
    last_clock = feed.agg(F.max("written_at")).scalar()
    return B.final_live(B.entry_timeline(B.batch_writes(feed), ttl_s), last_clock)


def blocklist_hits(spark: SparkSession, root: str, ttl_s: int = 90) -> DataFrame:
    """Traffic each blocklist entry covered: requests (and clicks) its address sent while blocked.

    Entries come from replaying the alert feed (:func:`blocklist_timeline`);
    requests are click_events rows matched on trimmed address and arrival
    time.  It measures how much traffic the blocklist actually stopped.
    """
    entries = B.entry_timeline(B.batch_writes(_feed(spark, root)), ttl_s)
    events = click_events(spark, root).select("ip", "type", "arrival_ts")
    return B.traffic_while_blocked(events, entries)


def repeat_offenders(spark: SparkSession, root: str, within_s: int = 600, ttl_s: int = 90) -> DataFrame:
    """Addresses blocked again within ``within_s`` seconds of their entry expiring, with the gap.

    Built on the replayed alert feed (:func:`blocklist_timeline`); many short
    gaps suggest the entry lifetime is too short for the traffic.
    """
    return B.reblocks(B.entry_timeline(B.batch_writes(_feed(spark, root)), ttl_s), within_s)

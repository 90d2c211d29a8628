"""Expiring blocklist: live view, merge of new detections, and alert replay.

An entry maps an address to the end of the window that flagged it.  It
lives ``ttl`` seconds from its **creation**; updates raise ``utime_end``
but never extend its life, and a write after expiry creates a new entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.text import parse_alert, trim_ws
from botwatch.functions.timecols import instant, plus_seconds
from botwatch.session import written

ENTRY_COLUMNS = ["ip", "utime_end", "created_at", "expires_at"]


def live_entries(entries: DataFrame, as_of) -> DataFrame:
    """Entries live at ``as_of``, one per trimmed address.

    Live means ``created_at <= as_of`` and ``as_of < expires_at`` (a null
    expiry never expires).  Among an address's live entries the one with the
    greatest ``utime_end`` wins, then the latest ``created_at``, then the
    latest ``expires_at`` with null counting as latest.  Entries with a null
    end or an empty address are ignored; repeated rows change nothing.
    """
    t = instant(as_of)
    e = entries.select(trim_ws("ip").alias("ip"), "utime_end", "created_at", "expires_at")
    e = e.where(F.col("utime_end").isNotNull() & (F.length("ip") > 0))
    live = e.where((F.col("created_at") <= t) & (F.col("expires_at").isNull() | (t < F.col("expires_at"))))
    best = F.max(F.struct("utime_end", "created_at", F.col("expires_at").isNull().alias("no_expiry"), "expires_at"))
    g = live.groupBy("ip").agg(best.alias("b"))
    return g.select("ip", "b.utime_end", "b.created_at", "b.expires_at")


def newest_ends(detections: DataFrame) -> DataFrame:
    """Per trimmed, non-null address: ``new_end``, its greatest flagged window end."""
    d = detections.where(F.col("ip").isNotNull()).select(trim_ws("ip").alias("ip"), "utime_end")
    return d.groupBy("ip").agg(F.max("utime_end").alias("new_end"))


def merge_detections(stored: DataFrame, detections: DataFrame, clock, ttl_s: int = 90) -> DataFrame:
    """Blocklist after merging ``detections`` into the ``stored`` live entries at ``clock``.

    One full outer join on the address: a stored entry keeps its creation
    and expiry and takes the greater end; a new address gets an entry
    created at ``clock`` that expires ``ttl_s`` later; stored entries
    without detections stay as they are.
    """
    t = instant(clock)
    s = stored.select(
        "ip",
        F.col("utime_end").alias("_old"),
        F.col("created_at").alias("_created"),
        F.col("expires_at").alias("_expires"),
    )
    j = s.join(newest_ends(detections), "ip", "full_outer")
    had = F.col("_created").isNotNull()
    return j.select(
        "ip",
        F.greatest("_old", "new_end").alias("utime_end"),
        F.when(had, F.col("_created")).otherwise(t).alias("created_at"),
        F.when(had, F.col("_expires")).otherwise(plus_seconds(t, ttl_s)).alias("expires_at"),
    )


def alert_rows(feed: DataFrame) -> DataFrame:
    """Valid alert lines as typed rows, repeats kept.

    Columns: detector_id, batch_id, written_at, ip, utime_start, utime_end,
    cnt, uniqCnt, ratio.
    """
    a = parse_alert("alert")
    rows = feed.select("detector_id", "batch_id", "written_at", a.alias("a")).where(F.col("a").isNotNull())
    return rows.select("detector_id", "batch_id", "written_at", "a.*")


def delivered_once(feed: DataFrame) -> DataFrame:
    """Alert rows as an idempotent sink stores them: each (detector_id, batch_id) once.

    A replay repeats a whole batch; only the first delivery of a batch is
    kept, and identical rows collapse to one.
    """
    first = F.min("written_at").over(Window.partitionBy("detector_id", "batch_id"))
    kept = feed.withColumn("_first", first).where(F.col("written_at") == F.col("_first")).drop("_first")
    return kept.select("detector_id", "batch_id", "written_at", "alert").dropDuplicates()


def batch_writes(feed: DataFrame) -> DataFrame:
    """One row per (batch, address) the sink writes.

    Batches are (detector_id, batch_id), applied once at the clock of their
    first delivery.  Each trimmed, non-empty address takes the greatest end
    among its valid alerts in the batch.  Columns: ip, clock_us (epoch
    microseconds), detector_id, batch_id, end.
    """
    rows = alert_rows(feed).withColumn("ip", trim_ws("ip")).where(F.length("ip") > 0)
    clock = F.min("written_at").over(Window.partitionBy("detector_id", "batch_id"))
    rows = rows.withColumn("_clock", clock)
    g = rows.groupBy("ip", "detector_id", "batch_id").agg(
        F.min("_clock").alias("_clock"), F.max("utime_end").alias("end")
    )
    return g.select("ip", F.unix_micros("_clock").alias("clock_us"), "detector_id", "batch_id", "end")


def _successors(writes: DataFrame, ttl_us: int) -> DataFrame:
    """``ip, clock_us, next_us, starts`` for every clock at which an address was written.

    ``next_us`` is the write that makes the next entry if this one makes one:
    the first that comes ``ttl_us`` later or more.  It is null when the address
    pauses for that long, and the write after such a pause ``starts`` a chain of
    its own.  All of this lies within two spans of ``ttl_us`` around the write,
    so the work is split by address and span, however busy an address is.
    """
    placed = writes.select("ip", "clock_us").distinct().withColumn("span", F.floor(F.col("clock_us") / ttl_us))
    probes = placed.select("ip", "clock_us", (F.col("span") + 1).alias("span"), (F.col("clock_us") + ttl_us).alias("at"))
    both = probes.unionByName(placed.select("ip", "span", F.col("clock_us").alias("at"), F.col("clock_us").alias("write")), allowMissingColumns=True)
    later = F.min("write").over(Window.partitionBy("ip", "span").orderBy(F.col("at").desc()))  # writes at the same time or later
    found = both.withColumn("next_us", later).where(F.col("clock_us").isNotNull()).select("ip", "clock_us", F.col("span") - 1, "next_us")
    found = found.toDF("ip", "clock_us", "span", "next_us")
    ends = placed.groupBy("ip", "span").agg(F.min("clock_us").alias("first_us"), F.max("clock_us").alias("last_us"))
    after = ends.select("ip", (F.col("span") - 2).alias("span"), F.col("first_us").alias("after_us"))
    before = ends.select("ip", (F.col("span") + 1).alias("span"), F.col("last_us").alias("before_us"))
    joined = found.join(ends, ["ip", "span"]).join(after, ["ip", "span"], "left").join(before, ["ip", "span"], "left")
    paused = F.coalesce(F.col("before_us") <= F.col("clock_us") - ttl_us, F.lit(True))
    return joined.select(
        "ip", "clock_us", F.coalesce("next_us", "after_us").alias("next_us"), ((F.col("clock_us") == F.col("first_us")) & paused).alias("starts")
    )


def _creations(writes: DataFrame, ttl_us: int) -> DataFrame:
    """``ip, created_us``: the writes that make an entry.

    They are those that the links of :func:`_successors` reach from the start of
    a chain.  Links are doubled each round, so a chain of a thousand entries
    takes ten rounds.
    """
    links = written(_successors(writes, ttl_us), "successors")
    made = links.where("starts").select("ip", "clock_us")
    jumps = links.where("next_us is not null").select("ip", "clock_us", "next_us")
    while not jumps.isEmpty():
        reached = made.join(jumps, ["ip", "clock_us"]).select("ip", F.col("next_us").alias("clock_us"))
        made = written(made.union(reached), "creations")
        onward = jumps.select("ip", F.col("clock_us").alias("next_us"), F.col("next_us").alias("far_us"))
        jumps = written(jumps.join(onward, ["ip", "next_us"]).select("ip", "clock_us", F.col("far_us").alias("next_us")), "jumps")
    return made.select("ip", F.col("clock_us").alias("created_us"))


def entry_timeline(writes: DataFrame, ttl_s: int = 90) -> DataFrame:
    """Every blocklist entry a sequence of batch writes creates.

    Columns: ip, created_at, expires_at, utime_end (greatest end written to
    the entry while it lived), writes (number of batches that wrote it).

    Which write creates an entry depends on when the previous entry was
    created.  :func:`_creations` follows these chains; every write then belongs
    to the last entry created by its time, in its span of ``ttl_s`` or the one before.
    """
    ttl_us = ttl_s * 1_000_000
    span = lambda clock: F.floor(F.col(clock) / ttl_us).alias("span")
    made = _creations(writes, ttl_us).select("ip", "created_us", span("created_us"))
    earlier = made.groupBy("ip", (F.col("span") + 1).alias("span")).agg(F.max("created_us").alias("earlier_us"))
    placed = writes.select("ip", "clock_us", "end", span("clock_us"))
    both = placed.unionByName(made.withColumn("clock_us", F.col("created_us")), allowMissingColumns=True)
    here = F.max("created_us").over(Window.partitionBy("ip", "span").orderBy("clock_us"))
    owned = both.withColumn("here_us", here).where(F.col("created_us").isNull()).join(earlier, ["ip", "span"], "left")
    entries = owned.groupBy("ip", F.coalesce("here_us", "earlier_us").alias("created_us")).agg(
        F.max("end").alias("utime_end"), F.count(F.lit(1)).alias("writes")
    )
    return entries.select(
        "ip",
        F.timestamp_micros("created_us").alias("created_at"),
        F.timestamp_micros(F.col("created_us") + ttl_us).alias("expires_at"),
        "utime_end",
        "writes",
    )


def final_live(timeline: DataFrame, last_clock: Column) -> DataFrame:
    """Entries of a timeline still live after the last batch: ``expires_at > last_clock``."""
    return timeline.where(F.col("expires_at") > last_clock).select(*ENTRY_COLUMNS)


def traffic_while_blocked(events: DataFrame, entries: DataFrame, bucket_s: int = 60) -> DataFrame:
    """Requests each blocklist entry covered: rows of its address arriving in [created_at, expires_at).

    A range join written as an equi-join: each entry is listed once per
    ``bucket_s`` arrival bucket it overlaps (a 90 s entry touches at most
    three one-minute buckets), events join on (trimmed ip, bucket), and
    the exact range is checked after.  Entries of one address never
    overlap, so each event meets at most a couple of candidates; nothing
    pairs all of an address's events with all of its entries.

    Columns: ip, created_at, expires_at, hits, clicks (0 when none).
    """
    us = bucket_s * 1_000_000
    first = F.floor(F.unix_micros("created_at") / us)
    last = F.floor((F.unix_micros("expires_at") - 1) / us)
    spans = entries.where(F.col("expires_at").isNotNull()).select(
        "ip", "created_at", "expires_at", F.explode(F.sequence(first, last)).alias("_bucket")
    )
    ev = events.where(F.col("ip").isNotNull()).select(
        trim_ws("ip").alias("ip"),
        "arrival_ts",
        F.coalesce(F.lower("type") == "click", F.lit(False)).alias("_click"),
        F.floor(F.unix_micros("arrival_ts") / us).alias("_bucket"),
    )
    inside = (F.col("arrival_ts") >= F.col("created_at")) & (F.col("arrival_ts") < F.col("expires_at"))
    hits = ev.join(spans, ["ip", "_bucket"]).where(inside).groupBy("ip", "created_at").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if("_click").alias("clicks")
    )
    out = entries.select("ip", "created_at", "expires_at").join(hits, ["ip", "created_at"], "left")
    return out.select(
        "ip", "created_at", "expires_at",
        F.coalesce("hits", F.lit(0)).alias("hits"),
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
    )


def reblocks(timeline: DataFrame, within_s: int = 600) -> DataFrame:
    """Entries created again for an address at most ``within_s`` seconds after its previous entry expired.

    Columns: ip, expired_at, reblocked_at, gap_s (seconds between the two,
    with fractions), previous_end and utime_end.  A short gap means the
    lifetime ended while the address was still misbehaving.  Partitioned by
    address; an address's entries never overlap, so each has one predecessor.
    """
    by_ip = Window.partitionBy("ip").orderBy("created_at")
    t = timeline.select(
        "ip", "created_at", "utime_end",
        F.lag("expires_at").over(by_ip).alias("expired_at"),
        F.lag("utime_end").over(by_ip).alias("previous_end"),
    )
    gap = (F.unix_micros("created_at") - F.unix_micros("expired_at")) / F.lit(1_000_000.0)
    t = t.withColumn("gap_s", gap).where(F.col("expired_at").isNotNull() & (F.col("gap_s") <= within_s))
    return t.select("ip", "expired_at", F.col("created_at").alias("reblocked_at"), "gap_s", "previous_end", "utime_end")


def continue_entries(live: DataFrame, writes: DataFrame, ttl_s: int = 90) -> DataFrame:
    """Blocklist entries after applying ``writes`` (see :func:`batch_writes`) to the ``live`` entries.

    Each live entry joins the chain as a write at its creation time: an
    entry is always created by the first write of its chain, so replaying
    it that way and then the new writes gives exactly the entries a
    batch-by-batch sink would hold.  Returns every entry the writes touch
    or create, plus the untouched live ones (ip, utime_end, created_at,
    expires_at); callers drop those expired at their clock.
    """
    seeds = live.select(
        "ip",
        F.unix_micros("created_at").alias("clock_us"),
        F.lit("").alias("detector_id"),
        F.lit(-1).cast("long").alias("batch_id"),
        F.col("utime_end").alias("end"),
    )
    return entry_timeline(seeds.unionByName(writes.select("ip", "clock_us", "detector_id", "batch_id", "end")), ttl_s).select(*ENTRY_COLUMNS)

"""Blocklist: live view, merge, creation-based expiry and alert replay."""

from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from botwatch.operators import blocklist as B
from botwatch.plans import blocklist as BL
from botwatch.streaming.sinks import BlocklistSink

UTC = timezone.utc
T0 = datetime(2026, 3, 7, tzinfo=UTC)
ENTRY = "ip string, utime_end long, created_at timestamp, expires_at timestamp"
FEED = "detector_id string, batch_id long, written_at timestamp, alert string"


def at(s):
    return T0 + timedelta(seconds=s)


def test_expiry_from_creation(spark, scratch):
    """One address written at clocks 0, 60 and 120 with ends 100, 160, 220; lifetime 90 s."""
    sink = BlocklistSink(scratch, 90, clock=lambda b: at(60 * b))
    for b, end in enumerate([100, 160, 220]):
        sink(spark.createDataFrame([("1.2.3.4", end)], "ip string, utime_end long"), b)
        if b == 1:
            snap = sink.entries(spark).collect()[0]
            assert (snap.utime_end, snap.expires_at.replace(tzinfo=None)) == (160, at(90).replace(tzinfo=None))
    final = sink.entries(spark).collect()[0]
    assert final.utime_end == 220 and final.created_at.replace(tzinfo=None) == at(120).replace(tzinfo=None)
    # a replayed batch id changes nothing
    sink(spark.createDataFrame([("1.2.3.4", 999)], "ip string, utime_end long"), 2)
    assert sink.entries(spark).collect()[0].utime_end == 220


def test_live_entries_rules(spark):
    rows = [
        (" 10.0.0.1", 100, at(0), at(90)),
        ("10.0.0.1", 120, at(10), at(100)),
        ("10.0.0.1", 120, at(10), None),
        ("10.0.0.2", None, at(0), at(90)),
        ("  ", 50, at(0), at(90)),
        ("10.0.0.3", 70, at(0), at(30)),
        ("10.0.0.4", 70, at(60), at(150)),
    ]
    got = {r.ip: (r.utime_end, r.expires_at) for r in B.live_entries(spark.createDataFrame(rows, ENTRY), at(50)).collect()}
    assert set(got) == {"10.0.0.1"}
    assert got["10.0.0.1"] == (120, None)


def test_merge(spark):
    stored = spark.createDataFrame([("a", 100, at(0), at(90)), ("b", 300, at(0), None)], ENTRY)
    det = spark.createDataFrame([(" a", 200), ("a", 150), ("c", 400), (None, 500)], "ip string, utime_end long")
    got = {r.ip: r for r in B.merge_detections(stored, det, at(30), 90).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"].utime_end == 200 and got["a"].expires_at.replace(tzinfo=None) == at(90).replace(tzinfo=None)
    assert got["b"].utime_end == 300 and got["b"].expires_at is None
    assert got["c"].created_at.replace(tzinfo=None) == at(30).replace(tzinfo=None)
    assert got["c"].expires_at.replace(tzinfo=None) == at(120).replace(tzinfo=None)


def py_timeline(feed: pd.DataFrame, ttl=90):
    """Apply batches one by one, in order, each once: the plain reading of the sink."""
    parsed = []
    for r in feed.itertuples():
        parts = (r.alert or "").split(",")
        if len(parts) != 6:
            continue
        f = [p.strip() for p in parts]
        try:
            start, end, cnt, uniq = int(f[0]), int(f[1]), int(f[3]), int(f[4])
        except ValueError:
            continue
        if not f[2] or not (f[5] in ("Infinity", "NaN") or pd.notna(pd.to_numeric(f[5], errors="coerce"))):
            continue
        if not (-(2**31) <= uniq < 2**31):
            continue
        parsed.append((r.detector_id, r.batch_id, r.written_at, f[2], end))
    p = pd.DataFrame(parsed, columns=["d", "b", "w", "ip", "end"])
    first = feed.groupby(["detector_id", "batch_id"])["written_at"].min()
    entries, live = [], {}
    for (d, b), w in sorted(first.items(), key=lambda kv: (kv[1], kv[0][0], kv[0][1])):
        part = p[(p.d == d) & (p.b == b)]
        for ip, end in part.groupby("ip")["end"].max().items():
            e = live.get(ip)
            if e is not None and w < e["expires_at"]:
                e["utime_end"] = max(e["utime_end"], end)
                e["writes"] += 1
            else:
                e = {"ip": ip, "created_at": w, "expires_at": w + pd.Timedelta(seconds=ttl), "utime_end": end, "writes": 1}
                live[ip] = e
                entries.append(e)
    return pd.DataFrame(entries), max(first)


def test_timeline_and_final_entries_match_sequential_replay(spark, sf001):
    import os

    for root in (sf001, f"{os.environ['TEST_DATA_DIR']}/odd"):
        feed = pd.read_parquet(f"{root}/alert_feed.parquet")
        want, last = py_timeline(feed)
        got = BL.blocklist_timeline(spark, root).toPandas()
        key = lambda df: sorted((r.ip, pd.Timestamp(r.created_at).tz_localize(None) if pd.Timestamp(r.created_at).tzinfo is None else pd.Timestamp(r.created_at).tz_convert(None), int(r.utime_end), int(r.writes)) for r in df.itertuples())
        assert key(got) == key(want)
        final = BL.blocklist_sink_job(spark, root).toPandas()
        assert sorted(final.ip) == sorted(want[want.expires_at > last].ip)


def test_sink_applied_batch_by_batch_equals_replay(spark, scratch):
    # made-up alert batches for the test, including a replayed batch and a cut-off line
    rows = [
        ("d-a", 1, at(0), "0, 120, 10.0.0.1, 70, 20, 3.000000"),
        ("d-a", 2, at(60), "60, 180, 10.0.0.1, 71, 20, Infinity"),
        ("d-a", 2, at(60), "60, 180, 10.0.0.1, 71, 20, Infinity"),
        ("d-b", 7, at(60), "60,180, 10.0.0.2,80,30,NaN"),
        ("d-a", 3, at(120), "120, 240, 10.0.0.1, 75, 21, 4.1"),
        ("d-a", 3, at(120), "120, 240, 10.0.0.2, 7"),
        ("d-a", 4, at(200), "200, 320, 10.0.0.2, 80, 30, 2.9"),
    ]
    feed = spark.createDataFrame(rows, FEED)
    writes = B.batch_writes(feed).toPandas()
    order = writes[["detector_id", "batch_id", "clock_us"]].drop_duplicates().sort_values(["clock_us", "detector_id", "batch_id"])
    sink = BlocklistSink(scratch, 90)
    for i, r in enumerate(order.itertuples()):
        part = writes[(writes.detector_id == r.detector_id) & (writes.batch_id == r.batch_id)]
        clock = datetime.fromtimestamp(r.clock_us / 1e6, UTC)
        sink.clock = lambda _b, c=clock: c
        sink(spark.createDataFrame([(x.ip, int(x.end)) for x in part.itertuples()], "ip string, utime_end long"), i)
    incremental = {(r.ip, r.utime_end, r.created_at) for r in sink.entries(spark).where(f"expires_at > timestamp_micros({int(order.clock_us.max())})").collect()}
    last = feed.agg({"written_at": "max"}).collect()[0][0]
    replay = B.final_live(B.entry_timeline(B.batch_writes(feed)), F.lit(last))
    assert incremental == {(r.ip, r.utime_end, r.created_at) for r in replay.collect()}
    assert len(writes) == 5


def test_idempotent_sink_and_upsert(spark, sf001, scratch):
    got = BL.idempotent_sink(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/alert_feed.parquet")
    assert got.count() == feed.distinct().count()
    merged = BL.blocklist_upsert(spark, sf001, out_dir=scratch)
    assert merged.count() == merged.select("ip").distinct().count()
    again = BL.blocklist_upsert(spark, sf001, out_dir=scratch)
    assert again.exceptAll(merged).count() == 0


def test_blocklist_hits_against_duckdb(spark, sf001):
    import duckdb

    from botwatch.plans.sql import statement

    got = BL.blocklist_hits(spark, sf001).toPandas()
    timeline = BL.blocklist_timeline(spark, sf001).select("ip", "created_at", "expires_at").toPandas()
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.register("tl", timeline)
    con.sql("CREATE VIEW blocklist_timeline AS SELECT ip, CAST(created_at AS TIMESTAMPTZ) AS created_at, CAST(expires_at AS TIMESTAMPTZ) AS expires_at FROM tl")
    con.sql(f"CREATE VIEW click_events AS SELECT * FROM read_parquet('{sf001}/click_events.parquet')")
    want = con.sql(statement("blocklist_hits")).df()
    from tests.compare import assert_same

    assert_same(got, want)
    assert got.hits.sum() > 0


def test_repeat_offenders(spark, sf001):
    tl = BL.blocklist_timeline(spark, sf001).toPandas().sort_values(["ip", "created_at"])
    want = []
    for ip, g in tl.groupby("ip"):
        rows = list(g.itertuples())
        for a, b in zip(rows, rows[1:]):
            gap = (pd.Timestamp(b.created_at) - pd.Timestamp(a.expires_at)).total_seconds()
            if gap <= 600:
                want.append((ip, round(gap, 6), int(a.utime_end), int(b.utime_end)))
    got = BL.repeat_offenders(spark, sf001).toPandas()
    have = [(r.ip, round(r.gap_s, 6), int(r.previous_end), int(r.utime_end)) for r in got.itertuples()]
    assert sorted(have) == sorted(want) and len(want) > 0
    assert (got.gap_s >= 0).all()


def test_alert_stream_snapshots_match_replay(spark, sf001):
    """Every blocklist snapshot of the streaming alert sink equals the replay cut at its last clock."""
    import tempfile

    from botwatch.sources.landing import land_events
    from botwatch.streaming import jobs as J
    from botwatch.streaming.detector import run_to_end

    feed = spark.read.parquet(f"{sf001}/alert_feed.parquet").select("detector_id", "batch_id", "written_at", "alert")
    work = tempfile.mkdtemp(prefix="run-")
    phase = F.floor(F.unix_seconds("written_at") / (12 * 3600))
    phases = [r[0] for r in feed.select(phase.alias("p")).distinct().orderBy("p").collect()]
    sink = None
    for p in phases:
        land_events(feed.where(phase == p), f"{work}/landing")
        q, sink = J.alert_sink_job(spark.readStream.schema(feed.schema).parquet(f"{work}/landing"), f"{work}/sink", f"{work}/ck", run_once=True)
        run_to_end(q)
    ids = sink.snapshots.committed(spark)
    assert len(ids) >= 3
    checked = 0
    for i in ids:
        upto = sink.rows.read_before(spark, i + 1)
        last = upto.agg(F.max("written_at")).collect()[0][0]
        want = B.final_live(B.entry_timeline(B.batch_writes(upto)), F.lit(last))
        got = sink.snapshots.read(spark, i)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
        checked += want.count()
    assert checked > 0
    assert sink.delivered(spark).count() == BL.idempotent_sink(spark, sf001).count()


def test_alert_sink_replay_only_batch_keeps_entries(spark, scratch):
    from botwatch.streaming.sinks import AlertFeedSink

    # made-up alert batches for the test
    first = spark.createDataFrame([("d-a", 1, at(0), "0, 120, 10.0.0.1, 70, 20, 3.0")], FEED)
    sink = AlertFeedSink(scratch, 90)
    sink(first, 0)
    sink(first, 1)  # the same alert batch delivered again in a later micro-batch
    got = [(r.ip, r.utime_end) for r in sink.entries(spark).collect()]
    assert got == [("10.0.0.1", 120)]
    assert sink.delivered(spark).count() == 1


def test_timeline_of_long_and_crowded_chains(spark):
    """Made-up writes: an address written without a pause for hours, one at the edges of an entry's life, one in bursts."""
    import random

    rng, rows = random.Random(2), []
    clocks = {
        "steady": sorted({rng.randrange(0, 4 * 3600 * 10**6) for _ in range(1500)}),
        "edges": [k * 90 * 10**6 + d for k in range(0, 40, 2) for d in (-1, 0, 0, 1)][1:],
        "bursts": [b * 10**8 + s for b in (1, 2, 5, 6, 40) for s in range(0, 9 * 10**7, 7 * 10**6)],
    }
    for ip, times in clocks.items():
        rows += [(ip, at, "d", n, rng.choice([None, n, n % 17])) for n, at in enumerate(times)]
    want = []
    for ip in clocks:
        entry = None
        for _, at, _, _, end in sorted((r for r in rows if r[0] == ip), key=lambda r: r[1]):
            if entry is None or at >= entry[1] + 90 * 10**6:
                entry = [ip, at, None, 0]
                want.append(entry)
            entry[2] = end if entry[2] is None else max(entry[2], end if end is not None else entry[2])
            entry[3] += 1
    writes = spark.createDataFrame(rows, "ip string, clock_us long, detector_id string, batch_id long, end long")
    got = B.entry_timeline(writes).select("ip", F.unix_micros("created_at"), "utime_end", "writes").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want)) and len(want) > 130
    assert B.entry_timeline(writes.limit(0)).count() == 0

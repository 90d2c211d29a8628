"""The minute rule against plain Python, Spark's own watermark and any cut of the stream into micro-batches."""

import math
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED
from botwatch.operators.minutes import changed_groups, closed_groups, late_rows, of_log
from botwatch.operators.windows import window_features
from botwatch.sources.landing import land_events, read_landed_events
from botwatch.streaming.detector import detections_stream, run_to_end, start
from botwatch.streaming.minutes import start_minutes

P = STRUCTURED
SCHEMA = "ip string, unix_time long, type string, category_id int, arrival_ts timestamp"


def py_replay(ev: pd.DataFrame):
    """Batch-by-batch reading of the watermark rule; returns (update table, append rows, dropped)."""
    ev = ev.copy()
    ts = ev["arrival_ts"]
    if ts.dt.tz is not None:
        ts = ts.dt.tz_convert(None)
    ev["batch"] = ts.astype("datetime64[ns]").astype("int64") // 60_000_000_000
    valid = ev["unix_time"].between(0, 253402300799)
    bmax = ev[valid].groupby("batch")["unix_time"].max()
    batches = sorted(ev["batch"].unique())
    wm, run = {}, None
    for b in batches:
        wm[b] = None if run is None else run - 300
        m = bmax.get(b)
        if m is not None and not pd.isna(m):
            run = m if run is None else max(run, m)
    state, table, dropped = {}, {}, {}
    v = ev[valid]
    for b in batches:
        part = v[v.batch == b]
        touched = set()
        for r in part.itertuples():
            s1 = (r.unix_time // 60) * 60
            for ws in (s1 - 60, s1):
                key = (ws, r.ip)
                if wm[b] is not None and ws + 120 <= wm[b]:
                    dropped[key] = dropped.get(key, 0) + 1
                    continue
                st = state.setdefault(key, [0, 0, 0, set()])
                st[0] += 1
                t = r.type.lower() if isinstance(r.type, str) else None
                st[1] += t == "click"
                st[2] += t == "view"
                if not pd.isna(r.category_id):
                    st[3].add(int(r.category_id))
                touched.add(key)
        for key in touched:
            cnt, c, vw, cats = state[key]
            ratio = c / vw if vw else (math.inf if c else math.nan)
            if cnt > 59 and len(cats) > 15 and (math.isnan(ratio) or ratio > 2.5):
                table[key] = (cnt, len(cats), ratio)
    final_wm = run - 300
    append = {}
    for key, (cnt, c, vw, cats) in state.items():
        ratio = c / vw if vw else (math.inf if c else math.nan)
        if key[0] + 120 <= final_wm and cnt > 59 and len(cats) > 15 and (math.isnan(ratio) or ratio > 2.5):
            append[key] = (cnt, len(cats), ratio)
    return table, append, dropped


def as_map(df, value_cols):
    out = {}
    for r in df.collect():
        out[(int(r.start.replace(tzinfo=timezone.utc).timestamp()), r.ip)] = tuple(getattr(r, c) for c in value_cols)
    return out


def same_map(a, b):
    assert set(a) == set(b)
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert (isinstance(x, float) and math.isnan(x) and math.isnan(y)) or x == y, (k, a[k], b[k])


def test_replay_matches_python(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/click_events.parquet").select("ip", "unix_time", "type", "category_id", "arrival_ts")
    table, append, dropped = py_replay(ev.toPandas())
    log = of_log(ev, P)
    same_map(as_map(changed_groups(log), ["cnt", "uniqCnt", "ratio"]), table)
    same_map(as_map(closed_groups(log), ["cnt", "uniqCnt", "ratio"]), append)
    same_map(as_map(late_rows(log), ["dropped"]), {k: (v,) for k, v in dropped.items()})


def small_stream():
    """A bot burst spread over four arrival minutes, with a late straggler in the last one."""
    base = 1_000_020
    rows = []
    for m in range(4):
        arrive = datetime.fromtimestamp(base + 600 + 60 * m, timezone.utc).replace(second=5)
        for i in range(40):
            t = base + 60 * m + i
            rows.append(("10.9.9.9", t, "view" if i % 7 == 0 else "click", 1 + i % 20, arrive + timedelta(seconds=i % 50)))
            rows.append(("10.1.1.1", t, "view", 5, arrive))
    late_arrive = datetime.fromtimestamp(base + 600 + 180, timezone.utc).replace(second=50)
    rows += [("10.9.9.9", base + 5, "click", 40, late_arrive)] * 3
    rows += [("10.9.9.9", base + 2000, "click", 41, late_arrive)]
    return rows


def test_minutes_cut_anywhere_give_the_same(spark, scratch, tiny):
    """Micro-batches that end inside a minute, hold many minutes or none, and a restart after each."""
    ev = spark.read.parquet(f"{tiny}/click_events.parquet").select("ip", "unix_time", "type", "category_id", "arrival_ts")
    cuts = ["2026-03-07 09:30:21", "2026-03-07 09:30:48", "2026-03-08 18:00:00", "2026-03-09 07:11:13"]
    after = F.size(F.filter(F.array(*(F.lit(c).cast("timestamp") for c in cuts)), lambda c: c <= F.col("arrival_ts")))
    for part in [*range(len(cuts) + 1), 99]:
        if part == 99:
            land_events(ev.limit(0), f"{scratch}/landing")
        else:
            land_events(ev.where(after == part), f"{scratch}/landing")
        query, detector = start_minutes(read_landed_events(spark, f"{scratch}/landing", ev.schema), f"{scratch}/job", P, run_once=True)
        run_to_end(query)
    assert len(detector.tables.ids(spark)) > len(cuts)
    table, append, dropped = py_replay(ev.toPandas())
    got = detector.results(spark)
    same_map(as_map(changed_groups(got), ["cnt", "uniqCnt", "ratio"]), table)
    same_map(as_map(closed_groups(got), ["cnt", "uniqCnt", "ratio"]), append)
    same_map(as_map(late_rows(got), ["dropped"]), {k: (v,) for k, v in dropped.items()})
    assert got.closed.count() == len(append) > 0 and dropped  # every closed window was written once
    assert detector.tables.read(spark, "open").count() < 0.1 * window_features(ev, P).count()  # closed windows leave the state

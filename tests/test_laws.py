"""Laws between queries, and text forms against plain Python."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, TEST
from botwatch.operators.detect import detect_bots
from botwatch.plans import arrival_windows as AW
from botwatch.plans import blocklist as BL
from botwatch.plans import event_windows as E
from botwatch.plans import profiles as PR


def _same_double(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_array_functions_equal_direct_features(spark, sf001):
    f = E.window_features_query(spark, sf001).select("start", "ip", "cnt", "uniqCnt", "ratio")
    r = E.click_view_ratio(spark, sf001).select("start", "ip", F.col("ratio").alias("r2"))
    d = E.distinct_category_count(spark, sf001).select("start", "ip", F.col("uniqCnt").alias("u2"))
    s = E.sql_functions(spark, sf001).select("start", "ip", F.col("cnt").alias("c3"), F.col("uniqCnt").alias("u3"), F.col("ratio").alias("r3"))
    key = [f["start"] == r["start"], f["ip"].eqNullSafe(r["ip"])]
    j = f.join(r, key).drop(r["start"]).drop(r["ip"])
    j = j.join(d, [j["start"] == d["start"], j["ip"].eqNullSafe(d["ip"])]).drop(d["start"]).drop(d["ip"])
    j = j.join(s, [j["start"] == s["start"], j["ip"].eqNullSafe(s["ip"])]).drop(s["start"]).drop(s["ip"])
    rows = j.collect()
    assert len(rows) == f.count()
    for x in rows:
        assert _same_double(x.ratio, x.r2) and _same_double(x.ratio, x.r3)
        assert x.uniqCnt == x.u2 == x.u3 and x.cnt == x.c3


def test_single_rules(spark, sf001):
    f = E.window_features_query(spark, sf001).toPandas()
    assert len(E.rule_rate(spark, sf001).toPandas()) == (f.cnt > 59).sum()
    assert len(E.rule_categories(spark, sf001).toPandas()) == (f.uniqCnt > 15).sum()
    ratio_pass = f.ratio.isna() | (f.ratio > 2.5)
    assert len(E.rule_ratio(spark, sf001).toPandas()) == ratio_pass.sum()
    assert len(E.rule_ratio(spark, sf001, STRUCTURED.with_(nan_passes=False)).toPandas()) == (f.ratio > 2.5).sum()


def java_fixed6(x):
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return str(Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))


def test_alert_text(spark, sf001):
    det = E.detect_bots(spark, sf001).toPandas()
    got = E.format_alerts(spark, sf001).toPandas()
    want = {
        (r.utime_start, r.ip): f"{r.utime_start}, {r.utime_end}, {r.ip if r.ip is not None else 'null'}, {r.cnt}, {r.uniqCnt}, {java_fixed6(r.ratio)}"
        for r in det.itertuples()
    }
    assert {(r.utime_start, r.ip): r.alert for r in got.itertuples()} == want
    assert java_fixed6(0.0078125) == "0.007813"


def test_alert_entries_parse(spark, sf001):
    feed = pd.read_parquet(f"{sf001}/alert_feed.parquet")
    want = []
    for r in feed.itertuples():
        f = [p.strip() for p in (r.alert or "").split(",")]
        if len(f) != 6 or not f[2]:
            continue
        try:
            ints = [int(f[0]), int(f[1]), int(f[3]), int(f[4])]
            ratio = float(f[5]) if f[5] in ("Infinity", "NaN") else float(Decimal(f[5]))
        except Exception:
            continue
        want.append((r.detector_id, r.batch_id, f[2], ints[0], ints[1], ints[2], ints[3], repr(ratio)))
    got = BL.alert_entries(spark, sf001).toPandas()
    have = [(r.detector_id, r.batch_id, r.ip, r.utime_start, r.utime_end, r.cnt, r.uniqCnt, repr(r.ratio)) for r in got.itertuples()]
    assert sorted(have) == sorted(want)


def test_profiles_equal_presets(spark, sf001):
    got = PR.detect_bots_by_profile(spark, sf001)
    ev = spark.read.parquet(f"{sf001}/click_events.parquet")
    parts = {
        "structured": detect_bots(ev, STRUCTURED).select(F.col("start").alias("window_start"), "ip", "cnt"),
        "test": detect_bots(ev, TEST).select(F.col("start").alias("window_start"), "ip", "cnt"),
        "dstream": AW.arrival_bots(spark, sf001).select("window_start", "ip", "cnt"),
    }
    for name, want in parts.items():
        have = got.where(F.col("profile") == name).select("window_start", "ip", "cnt")
        assert have.exceptAll(want).count() == 0 and want.exceptAll(have).count() == 0


def test_snapshot_bots(spark, sf001):
    f = AW.arrival_features(spark, sf001).toPandas()
    totals = f.groupby("window_start")["cnt"].sum()
    flagged = f[(f.cnt > 58) & (f.uniqCnt > 15) & (f.ratio > 2.5)].copy()
    flagged["ipkey"] = flagged.ip.fillna("\U0010ffff")
    flagged = flagged.sort_values(["window_start", "cnt", "ipkey"], ascending=[True, False, True])
    flagged["rank"] = flagged.groupby("window_start").cumcount() + 1
    got = AW.snapshot_bots(spark, sf001).toPandas()
    assert len(got) == len(flagged)
    g = {(r.window_start, r.ip): (r.rank, r.total_events) for r in got.itertuples()}
    for r in flagged.itertuples():
        assert g[(r.window_start, r.ip)] == (r.rank, totals[r.window_start])
    assert set(got.batch_time.str.len()) <= {23}
    assert AW.arrival_bots(spark, sf001).count() == len(flagged)


def test_bot_share_by_category(spark, sf001):
    ev = pd.read_parquet(f"{sf001}/click_events.parquet")
    ev = ev[ev.unix_time.between(0, 253402300799)].copy()
    det = E.detect_bots(spark, sf001).toPandas()
    flagged = {(r.ip, r.utime_start) for r in det.itertuples()}
    s1 = (ev.unix_time // 60) * 60
    ev["bot"] = [((ip, a) in flagged) or ((ip, a - 60) in flagged) for ip, a in zip(ev.ip.where(ev.ip.notna(), None), s1)]
    ev["hour"] = (ev.unix_time // 3600) * 3600
    ev["cat"] = ev.category_id.astype("float").fillna(-1)
    want = ev.groupby(["cat", "hour"]).agg(requests=("bot", "size"), bot=("bot", "sum"))
    got = E.bot_share_by_category(spark, sf001).toPandas()
    assert len(got) == len(want)
    got["cat"] = got.category_id.astype("float").fillna(-1)
    got["h"] = [int(pd.Timestamp(h).tz_localize("UTC").timestamp()) if pd.Timestamp(h).tzinfo is None else int(pd.Timestamp(h).timestamp()) for h in got.hour]
    for r in got.itertuples():
        w = want.loc[(r.cat, r.h)]
        assert (r.requests, r.bot_requests) == (w.requests, w.bot)
        assert abs(r.bot_share - w.bot / w.requests) < 1e-12
    assert got.bot_requests.sum() > 0


def test_bot_sessions(spark, sf001):
    det = E.detect_bots(spark, sf001).toPandas().sort_values(["ip", "utime_start", "utime_end"], na_position="last")
    want = []
    for ip, g in det.groupby(det.ip.fillna("\x00null"), sort=False):
        cur = None
        for r in g.itertuples():
            if cur is None or r.utime_start > cur[1]:
                if cur:
                    want.append(cur)
                cur = [r.utime_start, r.utime_end, 1, r.cnt, r.uniqCnt, ip]
            else:
                cur = [cur[0], max(cur[1], r.utime_end), cur[2] + 1, max(cur[3], r.cnt), max(cur[4], r.uniqCnt), ip]
        want.append(cur)
    got = E.bot_sessions(spark, sf001).toPandas()
    have = sorted((r.ip if r.ip is not None else "\x00null", r.session_start, r.session_end, r.windows, r.peak_cnt, r.peak_uniqCnt) for r in got.itertuples())
    assert have == sorted((w[5], w[0], w[1], w[2], w[3], w[4]) for w in want)
    assert len(have) < len(det)

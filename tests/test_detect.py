"""Detector, window features and rules against DuckDB and hand-built cases."""

import math

import pytest
from pyspark.sql import functions as F

from botwatch.config import STRUCTURED, TEST
from botwatch.operators.detect import detect_bots, features_flat
from botwatch.plans import event_windows as E

EV = "ip string, unix_time long, type string, category_id int"


def burst_events():
    """240 made-up events: two addresses, four minutes, 30 events a minute
    every two seconds, with per-minute view counts and category spreads
    chosen so six (window, address) groups pass the rules."""
    views = {"172.20.0.0": [7, 6, 7, 5], "172.20.0.1": [6, 9, 10, 6]}
    cats = {"172.20.0.0": [20, 19, 19, 19], "172.20.0.1": [19, 19, 19, 19]}
    rows = []
    for ip in views:
        for m in range(4):
            for i in range(30):
                t = 1543579920 + 60 * m + 2 * i
                rows.append((ip, t, "view" if i < views[ip][m] else "click", 1000 + i % cats[ip][m]))
    return rows


def test_two_address_burst(spark):
    got = detect_bots(spark.createDataFrame(burst_events(), EV), TEST)
    got = {tuple(r) for r in got.select("utime_start", "utime_end", "ip", "uniqCnt", "cnt", "ratio").collect()}
    assert got == {
        (1543580040, 1543580160, "172.20.0.1", 19, 60, 2.75),
        (1543580040, 1543580160, "172.20.0.0", 19, 60, 4.0),
        (1543579980, 1543580100, "172.20.0.0", 19, 60, 3.6153846153846154),
        (1543579980, 1543580100, "172.20.0.1", 19, 60, 2.1578947368421053),
        (1543579920, 1543580040, "172.20.0.1", 19, 60, 3.0),
        (1543579920, 1543580040, "172.20.0.0", 20, 60, 3.6153846153846154),
    }
    # With the production ratio rule of 2.5 the 41/19 row drops out.
    prod = detect_bots(spark.createDataFrame(burst_events(), EV), STRUCTURED)
    assert prod.count() == 5


def burst(ip, n, clicks, views, cats, t0=1000020, other=None):
    """``n`` events inside one minute: ``clicks`` clicks, ``views`` views, the
    rest ``other`` (or clicks), spread over ``cats`` categories."""
    rows = []
    for i in range(n):
        if i < clicks:
            t = "click"
        elif i < clicks + views:
            t = "view"
        else:
            t = other or "click"
        rows.append((ip, t0 + i % 30, t, 1 + i % cats))
    return rows


def flagged(spark, rows, profile=STRUCTURED):
    return {r.ip for r in detect_bots(spark.createDataFrame(rows, EV), profile).collect()}


def test_rule_boundaries(spark):
    rows = (
        burst("c59", 59, 50, 9, 16)
        + burst("c60", 60, 51, 9, 16)
        + burst("k15", 60, 51, 9, 15)
        + burst("k16", 60, 51, 9, 16)
        + burst("r50", 70, 50, 20, 16)
        + burst("r51", 71, 51, 20, 16)
    )
    assert flagged(spark, rows) == {"c60", "k16", "r51"}


def test_infinity_and_nan(spark):
    rows = burst("noview", 60, 60, 0, 16) + burst("neither", 60, 0, 0, 16, other="purchase")
    assert flagged(spark, rows) == {"noview", "neither"}
    assert flagged(spark, rows, STRUCTURED.with_(nan_passes=False)) == {"noview"}
    f = {r.ip: r.ratio for r in features_flat(spark.createDataFrame(rows, EV), STRUCTURED).collect()}
    assert f["noview"] == math.inf and math.isnan(f["neither"])


def test_case_nulls_and_window_edges(spark):
    rows = [
        ("m", 600, "CLICK", 1),
        ("m", 601, "Click", None),
        ("m", 602, "view", 2),
        ("m", 603, "other", 2),
        ("m", 604, " click", 3),
        ("m", 605, None, 3),
        (None, 606, "click", 1),
        ("m", None, "click", 1),
        ("m", 600000000000000, "click", 1),
    ]
    f = features_flat(spark.createDataFrame(rows, EV), STRUCTURED)
    got = {(r.ip, r.start.timestamp()): (r.cnt, r.clicks, r.views, r.uniqCnt, r.ratio) for r in f.collect()}
    # rows at 600..605 join the windows starting at 540 and 600
    assert got[("m", 600.0)] == (6, 2, 1, 3, 2.0)
    assert got[("m", 540.0)] == (6, 2, 1, 3, 2.0)
    assert got[(None, 600.0)] == (1, 1, 0, 1, math.inf)
    assert len(got) == 4


def test_result_ignores_order_and_partitioning(spark, sf001):
    a = E.window_features_query(spark, sf001)
    ev = spark.read.parquet(f"{sf001}/click_events.parquet").select("ip", "unix_time", "type", "category_id")
    b = features_flat(ev.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3)), STRUCTURED)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

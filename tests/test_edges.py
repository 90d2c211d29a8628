"""Edge cases: array functions, time zones, window edges, exact profiles, late data."""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from botwatch.config import STRUCTURED
from botwatch.functions.ratio import array_distinct_count, array_label_ratio, register_sql_functions
from botwatch.operators.detect import features_flat
from botwatch.operators.minutes import changed_groups, closed_groups, late_rows, of_log
from botwatch.operators.profile import ip_profile
from botwatch.operators.windows import add_event_time

EV = "ip string, unix_time long, type string, category_id int"


def test_array_functions(spark):
    df = spark.createDataFrame(
        [(["CLICK", "Click", "view", "other", None], [1, None, 1]), (None, None), ([], []), (["click"], [7])],
        "t array<string>, c array<int>",
    )
    got = df.select(array_label_ratio("t").alias("r"), array_distinct_count("c").alias("n")).collect()
    assert got[0].r == 2.0 and got[0].n == 2
    assert got[1].r == -1.0 and got[1].n == 0
    assert math.isnan(got[2].r) and got[2].n == 0
    assert got[3].r == math.inf and got[3].n == 1
    register_sql_functions(spark, "ratio_fn", "distinct_fn")
    sql = df.selectExpr("ratio_fn(t) AS r", "distinct_fn(c) AS n").collect()
    assert [(x.r, x.n) for x in sql][:2] == [(2.0, 2), (-1.0, 0)]


def test_event_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 1541313000 falls in the repeated hour of the 2018 switch back to standard time
        df = add_event_time(spark.createDataFrame([(1541313000,), (None,), (600000000000000,)], "unix_time long"))
        got = df.select(F.unix_seconds("tstamp").alias("s")).collect()
        assert [r.s for r in got] == [1541313000, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_window_edge(spark):
    f = features_flat(spark.createDataFrame([("a", 1543580040, "click", 1)], EV), STRUCTURED)
    starts = sorted(int(r.start.replace(tzinfo=timezone.utc).timestamp()) for r in f.collect())
    assert starts == [1543579980, 1543580040]


def test_profile_is_exact(spark):
    rows = [("a", 10, "view", 1), ("a", 12, "click", 2), ("a", 14, "click", 3), ("a", 14, "click", 1), ("a", None, "purchase", 9)]
    r = ip_profile(spark.createDataFrame(rows, EV), STRUCTURED).collect()[0]
    assert (r.cnt, r.clicks, r.views, r.ratio, r.uniqCnt, r.first_time, r.last_time) == (5, 3, 1, 3.0, 4, 10, 14)
    assert (r.latest_type, r.latest_category) == ("click", 3)


def burst_with_late_click():
    """The 240-event burst, then an event far ahead, then a late click for 172.20.0.0."""
    views = {"172.20.0.0": [7, 6, 7, 5], "172.20.0.1": [6, 9, 10, 6]}
    cats = {"172.20.0.0": [20, 19, 19, 19], "172.20.0.1": [19, 19, 19, 19]}
    rows = []
    arrive = lambda minute, s=0: datetime.fromtimestamp(1543579920 + 60 * minute + s, timezone.utc)
    for ip in views:
        for m in range(4):
            for i in range(30):
                t = 1543579920 + 60 * m + 2 * i
                rows.append((ip, t, "view" if i < views[ip][m] else "click", 1000 + i % cats[ip][m], arrive(m, 2 * i)))
    rows.append(("172.20.0.9", 1543581000, "view", 1, arrive(5)))
    rows.append(("172.20.0.9", 1543581001, "view", 1, arrive(6)))
    rows.append(("172.20.0.0", 1543579990, "click", 1000, arrive(7)))
    return rows


def test_late_click(spark):
    df = spark.createDataFrame(burst_with_late_click(), EV + ", arrival_ts timestamp")
    test = STRUCTURED.with_(threshold_ratio=2.0)
    complete = {(int(r.start.replace(tzinfo=timezone.utc).timestamp()), r.ip): r.cnt for r in features_flat(df, test).collect()}
    assert complete[(1543579920, "172.20.0.0")] == 61 and complete[(1543579980, "172.20.0.0")] == 61
    log = of_log(df, test)
    dropped = {(int(r.start.replace(tzinfo=timezone.utc).timestamp()), r.ip): r.dropped for r in late_rows(log).collect()}
    assert dropped == {(1543579920, "172.20.0.0"): 1, (1543579980, "172.20.0.0"): 1}
    for out in (changed_groups(log), closed_groups(log)):
        cnts = {(r.utime_start, r.ip): r.cnt for r in out.collect()}
        assert cnts.get((1543579920, "172.20.0.0")) == 60

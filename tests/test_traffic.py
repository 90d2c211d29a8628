"""Jobs built on detections, against plain-Python restatements and small logs made up for the tests."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from botwatch.operators import traffic as T
from botwatch.operators.minutes import of_log
from botwatch.operators.windows import add_window
from botwatch.plans import event_windows, replay, traffic
from botwatch.plans.traffic import _events

SCHEMA = "ip string, unix_time long, type string, category_id int, arrival_ts timestamp"
ZERO = datetime(1970, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf001):
    return sf001.replace("sf0.01", request.param)


def micros(moment):
    return (moment.astimezone(timezone.utc) - ZERO) // timedelta(microseconds=1)


def address(ip):
    return ip.strip() if ip and ip.strip() else None


def test_blocks_follow_the_alerts_of_every_minute(spark, root, scratch):
    events = _events(spark, root)
    alerts = defaultdict(set)
    for row in of_log(events).alerts.select("ip", "minute").collect():
        if address(row.ip):
            alerts[row.minute].add(address(row.ip))
    entries = defaultdict(list)
    for batch in sorted(alerts):
        clock = (batch + 1) * 60_000_000
        for ip in alerts[batch]:
            if not entries[ip] or clock >= entries[ip][-1] + 90_000_000:
                entries[ip].append(clock)
    wanted, passed = {ip: [len(made), made[0], 0, 0, 0] for ip, made in entries.items()}, Counter()
    for row in events.collect():
        at, made = micros(row.arrival_ts), entries.get(address(row.ip), [])
        stopped = any(t <= at < t + 90_000_000 for t in made)
        if made:
            wanted[address(row.ip)][2 if at < made[0] else 3 if stopped else 4] += 1
        if not stopped:
            passed[row] += 1
    report = traffic.block_bots_job(spark, root, f"{scratch}/guard").collect()
    assert {r.ip: [r.blocks, micros(r.first_blocked), r.before, r.stopped, r.passed] for r in report} == wanted
    assert Counter(spark.read.parquet(f"{scratch}/guard/passed").collect()) == passed


def test_corrections_turn_the_streamed_rows_into_the_true_ones(spark, root, scratch):
    key = lambda r: (r.start, r.ip)
    figures = lambda r: (r.cnt, r.uniqCnt, str(r.ratio))
    table = {key(r): figures(r) for r in replay.stream_append(spark, root).collect()}
    for r in traffic.correct_detections_job(spark, root, f"{scratch}/fix").collect():
        if r.correction == "add":
            assert key(r) not in table and r.streamed_cnt is None
        else:
            assert table[key(r)] != figures(r) and table[key(r)][0] == r.streamed_cnt
        if r.correction == "withdraw":
            del table[key(r)]
        else:
            table[key(r)] = figures(r)
    last = max(r.unix_time for r in _events(spark, root).collect() if r.unix_time is not None and 0 <= r.unix_time <= 253402300799)
    assert table == {key(r): figures(r) for r in event_windows.detect_bots(spark, root).collect() if r.utime_end <= last - 300}


def test_every_kind_of_correction(spark):
    schema = "start timestamp, end timestamp, ip string, cnt long, uniqCnt int, ratio double"
    row = lambda ip, cnt, ratio=3.0: (ZERO, ZERO + timedelta(minutes=2), ip, cnt, 16, ratio)
    streamed = spark.createDataFrame([row("same", 60, float("nan")), row(None, 60), row("gone", 61)], schema)
    true = spark.createDataFrame([row("same", 60, float("nan")), row(None, 70), row("new", 80)], schema)
    found = {r.ip: (r.correction, r.cnt, r.streamed_cnt) for r in T.corrections(streamed, true).collect()}
    assert found == {None: ("change", 70, 60), "gone": ("withdraw", None, 61), "new": ("add", 80, None)}


def test_human_log_leaves_out_bots_repeats_and_undatable_rows(spark, root, scratch):
    flags = defaultdict(list)
    for r in event_windows.detect_bots(spark, root).collect():
        flags[address(r.ip)].append((r.utime_start, r.utime_end))
    wanted, undatable = set(), set()
    for r in set(_events(spark, root).collect()):
        if r.unix_time is None or not 0 <= r.unix_time <= 253402300799:
            undatable.add(r)
        elif not address(r.ip) or not any(a <= r.unix_time < b for a, b in flags[address(r.ip)]):
            wanted.add((*r, (ZERO + timedelta(seconds=r.unix_time)).date()))
    found = [tuple(r) for r in traffic.human_click_log(spark, root, f"{scratch}/human").collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    assert Counter(spark.read.parquet(f"{scratch}/human/undatable").collect()) == Counter(undatable)


def test_gateways_are_steady_and_view_heavy(spark):
    rows = []
    for hour in range(5):
        for ip, views, clicks in [
            ("gateway", 6, 2), (None, 6, 2), ("clicker", 2, 6), ("burst", 60 if hour == 2 else 3, 0), ("absent", 6 * (hour != 2), 0)
        ]:
            for i, kind in enumerate(["View"] * views + ["click"] * clicks):
                at = hour * 3600 + i * 30
                rows.append((ip, at, kind, i, ZERO + timedelta(seconds=at + 1)))
    found = T.gateways(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("gateway", 24, 8, 2 / 6)]  # hours 1 to 3 are whole
    assert T.gateways(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_slide_longer_than_the_window_leaves_gaps(spark):
    times = spark.createDataFrame([(ZERO + timedelta(seconds=s),) for s in (0, 59, 60, 119, 120)] + [(None,)], "at timestamp")
    found = [(micros(r.at) // 10**6, micros(r.window.start) // 10**6, micros(r.window.end) // 10**6) for r in add_window(times, "at", 60, 120).collect()]
    assert sorted(found) == [(0, 0, 60), (59, 0, 60), (120, 120, 180)]

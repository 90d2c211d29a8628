"""Line, record and CSV parsers against plain-Python versions of the same rules."""

import json
import re

import pandas as pd
import pytest

from botwatch.plans import parsing as PA
from botwatch.plans import events as EV
from botwatch.sources.csv_events import parse_csv_lines
from botwatch.sources.json_lines import parse_lines, quarantine
from botwatch.sources.kafka import decode_records

WS = " \t\n\x0b\f\r"


def py_event(text):
    """Plain-Python reading of one line: framing stripped, one JSON object, typed fields."""
    if text is None:
        return None
    s = text[1:] if text.startswith("\ufeff") else text
    s = s.strip(WS)
    if s.startswith("["):
        s = s[1:]
    if s.endswith(",") or s.endswith("]"):
        s = s[:-1]
    s = s.strip(WS)
    if not (s.startswith("{") and s.endswith("}")):
        return None
    try:
        obj = json.loads(s)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return v if isinstance(v, str) else json.dumps(v)

    def int_of(v, bits):
        if isinstance(v, bool) or v is None:
            return None
        t = v if isinstance(v, str) else (str(v) if isinstance(v, int) else None)
        if t is None or not re.fullmatch(r"-?[0-9]+", t):
            return None
        n = int(t)
        return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None

    return (text_of(obj.get("ip")), int_of(obj.get("unix_time"), 64), text_of(obj.get("type")), int_of(obj.get("category_id"), 32))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_match_python(spark, folder):
    import os

    root = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    got = PA.parse_log_lines(spark, root).toPandas()
    src = pd.read_parquet(f"{root}/click_lines.parquet")
    want = {(r.file_name, r.line_no): py_event(r.value) for r in src.itertuples()}
    assert len(got) == len(src)
    for r in got.itertuples():
        w = want[(r.file_name, r.line_no)]
        if w is None:
            assert not r.parsed, (r.file_name, r.line_no)
        else:
            vals = tuple(None if pd.isna(x) else x for x in (r.ip, r.unix_time, r.type, r.category_id))
            assert r.parsed and vals == w, (r.file_name, r.line_no, vals, w)


def test_scan_and_quarantine_partition_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/click_lines.parquet")
    ok = PA.scan_json_files(spark, sf001).select("file_name", "line_no")
    bad = PA.quarantine_bad_lines(spark, sf001)
    assert ok.count() + bad.count() == lines.count()
    assert ok.join(bad, ["file_name", "line_no"]).count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {"empty", "malformed"}


def test_dirty_lines(spark):
    # made-up lines for the test: framing, quoted digits, junk, a byte-order mark
    rows = [
        ('[{"ip": "10.0.0.1", "unix_time": 1543579862, "type": "click", "category_id": 1006},',),
        ('\ufeff{"category_id": "7", "type": "View", "unix_time": "12", "ip": " 10.0.0.2"}]',),
        ('{"ip": "2001:db8::1", "unix_time": 1.5, "type": null}',),
        ("",),
        ("   ",),
        ("null",),
        ("<html>502</html>",),
        ('{"ip": "10.0.0.3", "unix_ti',),
        ("{}",),
    ]
    got = parse_lines(spark.createDataFrame(rows, "value string")).collect()
    assert [tuple(r) for r in got] == [
        (True, "10.0.0.1", 1543579862, "click", 1006),
        (True, " 10.0.0.2", 12, "View", 7),
        (True, "2001:db8::1", None, None, None),
        (False, None, None, None, None),
        (False, None, None, None, None),
        (False, None, None, None, None),
        (False, None, None, None, None),
        (False, None, None, None, None),
        (True, None, None, None, None),
    ]


def test_records_decode(spark, sf001):
    rec = pd.read_parquet(f"{sf001}/kafka_records.parquet")
    got = PA.decode_payloads(spark, sf001).toPandas().set_index(["topic", "partition", "offset"])
    for r in rec.itertuples():
        v = r.value
        try:
            text = None if v is None else bytes(v).decode("utf-8")
        except UnicodeDecodeError:
            text = None
        w = py_event(text) or (None, None, None, None)
        g = got.loc[(r.topic, r.partition, r.offset)]
        vals = tuple(None if pd.isna(x) else x for x in (g.ip, g.unix_time, g.type, g.category_id))
        assert vals == w
    topics = PA.read_topics(spark, sf001)
    assert topics.count() == int(got.notna().any(axis=1).sum())


def test_payload_round_trip(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/click_events.parquet").select("ip", "unix_time", "type", "category_id")
    rec = EV.kafka_payloads(spark, sf001).selectExpr("'t' as topic", "0 as partition", "monotonically_increasing_id() as offset", "current_timestamp() as timestamp", "key", "value")
    back = decode_records(rec).select("ip", "unix_time", "type", "category_id")
    assert back.exceptAll(ev).count() == 0 and ev.exceptAll(back).count() == 0


def test_csv_parse(spark):
    rows = [("1543579862,1006,172.10.1.138,click,",), (",,,,",), ("5,x, a ,",), ("7,3,ip,",)]
    got = [tuple(r) for r in parse_csv_lines(spark.createDataFrame(rows, "value string")).collect()]
    assert got == [(1543579862, 1006, "172.10.1.138", "click"), (None, None, None, None), (5, None, " a ", None), (7, 3, "ip", None)]


def test_published_lines_decode_back(spark, sf001):
    rec = PA.publish_lines_to_topic(spark, sf001).selectExpr("file_name", "line_no", "decode(value, 'UTF-8') as value")
    lines = spark.read.parquet(f"{sf001}/click_lines.parquet")
    assert rec.exceptAll(lines).count() == 0 and lines.exceptAll(rec).count() == 0


def test_framed_json_line_equals_its_csv_form(spark):
    from botwatch.sources.csv_events import parse_csv_text
    from botwatch.sources.json_lines import parse_event_text

    df = spark.createDataFrame(
        [('[{"ip": "172.10.1.138", "unix_time": 1543579862, "type": "click", "category_id": 1006},', "1543579862,1006,172.10.1.138,click")],
        "j string, c string",
    )
    j, c = df.select(parse_event_text("j").alias("j"), parse_csv_text("c").alias("c")).collect()[0]
    assert (j.ip, j.unix_time, j.type, j.category_id) == (c.ip, c.unix_time, c.type, c.category_id) == ("172.10.1.138", 1543579862, "click", 1006)


def test_only_one_json_object_is_an_event(spark):
    texts = ['{"ip":"a"}', '{"ip":"a"} junk {x}', '{"ip":"a"} {"ip":"b"}', '{"ip":"a"},{"ip":"b"}', "{'ip':'a'}", '{"ip":"a"}], junk {x}', '{"unix_time":NaN}']
    lines = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r.value for r in quarantine(lines).collect()] == texts[1:]


def test_a_line_that_ends_its_array_is_no_event(spark):
    # corrupted on purpose: the first object is whole, but more follows it
    lines = ['{"ip":"a"},{"ip":"b"}] {}', '{"ip":"a"}] {"ip":"b"}', '{"ip":"a"},{"ip":"b"}', '{"ip":"a"},{}']
    rows = parse_lines(spark.createDataFrame([(line,) for line in [*lines, '{"ip":"a"},']], "value string")).collect()
    assert [r.parsed for r in rows] == [False] * 4 + [True] and rows[-1].ip == "a"

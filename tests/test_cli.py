"""The command-line runner writes a query's result as Parquet."""

import tempfile

import pytest

from botwatch.__main__ import find_query, main
from botwatch.plans import event_windows


def test_runs_a_query(spark, tiny):
    out = f"{tempfile.mkdtemp(prefix='run-')}/bots"
    main(["detect_bots", tiny, out], spark)
    got = spark.read.parquet(out)
    want = event_windows.detect_bots(spark, tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lookup():
    assert find_query("window_features") is event_windows.window_features_query
    with pytest.raises(SystemExit):
        find_query("no_such_query")

"""Batch tables: written once, committed together, found and read at a bounded cost."""

import pytest
from botwatch.streaming.sinks import UpsertTable


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n long").coalesce(1)


def values(df):
    return sorted(r.n for r in df.collect())


def test_merging_keeps_the_newest_row_of_a_key(spark, scratch):
    table = UpsertTable(scratch, ["n"])
    for batch_id in range(12):
        rows = spark.createDataFrame([(batch_id % 3, batch_id)], "n long, v long").coalesce(1)
        table(rows, batch_id)
    assert sorted(map(tuple, table.current(spark).collect())) == [(0, 9), (1, 10), (2, 11)]
    first = table.folders.tables._commit(spark, 11)["tables"]["rows"]["parts"][0][1]
    assert spark.read.parquet(f"{scratch}/{first}").count() == 3

"""Shared steps of the corpus operators: stored intermediate tables and batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from botwatch.session import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and read it back.

    Later steps then survive lost executors without repeating what came
    before, and the planner knows the table's true size.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so work arrays stay small whatever the batch size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``keys``; a group may span batches.

    Every table holds all rows of the groups in it.  Only the last, still
    open group is carried over to the next batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1].as_py() for k in keys]
        at = batch.num_rows - 1
        columns = [batch.column(k) for k in keys]
        while at > 0 and all(c[at - 1].as_py() == v for c, v in zip(columns, last)):
            at -= 1
        if at:
            yield pa.Table.from_batches([*held, batch.slice(0, at)])
            held = [batch.slice(at)]
        elif held and any(held[-1].column(k)[held[-1].num_rows - 1].as_py() != v for k, v in zip(keys, last)):
            yield pa.Table.from_batches(held)
            held = [batch]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)

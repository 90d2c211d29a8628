"""Vectors of an Arrow column as numpy matrices, and exact sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import slices

#: Tasks whose sums the driver adds up.
_LAST = 4


def widest(vectors: DataFrame) -> int:
    """The length of the longest vector of a one-column table, 0 without any."""
    return vectors.agg(F.max(F.size(vectors.columns[0]))).first()[0] or 0


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of doubles, and which of them take part.

    A vector takes part when neither it nor any of its entries is null or not
    finite.  Shorter vectors end in zeros.
    """
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(column)), lengths)
    out = np.zeros((len(column), width))
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out, column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(out).all(axis=1)


def total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], like: np.ndarray) -> np.ndarray:
    """Sum over all batches of what ``measure`` takes from one, shaped like ``like``.

    Every task sends one array, a few tasks add these up, and the driver adds
    up theirs.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = np.zeros_like(like)
        for batch in slices(batches, 4096):
            here += measure(batch)
        yield pa.RecordBatch.from_arrays([pa.array([here.tobytes()], pa.binary())], ["part"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = np.zeros_like(like)
        for batch in batches:
            for part in batch.column("part"):
                here += np.frombuffer(part.as_py(), dtype=like.dtype).reshape(like.shape)
        yield pa.RecordBatch.from_arrays([pa.array([here.tobytes()], pa.binary())], ["part"])

    parts = rows.mapInArrow(tally, "part binary").repartition(_LAST).mapInArrow(added, "part binary").collect()
    return sum((np.frombuffer(bytes(r["part"]), dtype=like.dtype).reshape(like.shape) for r in parts), np.zeros_like(like))

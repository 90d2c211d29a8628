"""Bloom filters over a whole table, built in tasks and small enough to broadcast."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from botwatch.llm.hashing import mix

PROBES = 3
SEGMENT_BITS = 1 << 15
#: Keys that a task gathers before it sends their positions, so that a segment's come together.
GATHERED = 1 << 20
#: Keys whose positions a task works out at once; they pass through several arrays of 24 bytes a key.
_CHUNK = 1 << 15
#: The largest filter: 128 MB.  Beyond about 300 million keys it lets more keys through, never fewer.
MOST_BITS = 1 << 30


def filter_bits(keys: int) -> int:
    """Filter size for so many keys: eight bits each or more, within the bound."""
    return min(MOST_BITS, max(SEGMENT_BITS, 1 << (8 * max(keys, 1) - 1).bit_length()))


def probes(keys: np.ndarray, bits: int) -> np.ndarray:
    """The filter positions of every key, one row per probe."""
    seeds = np.arange(1, PROBES + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    return (mix(keys.view(np.uint64)[None, :] + seeds) & np.uint64(bits - 1)).astype(np.int64)


def touched_positions(keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """Per segment of the filter, the positions in it that the keys touch, and those they touch again.

    Many tasks share a machine's memory, so positions are kept in four bytes each.
    """
    at = np.empty(PROBES * len(keys), dtype=np.uint32)
    for begin in range(0, len(keys), _CHUNK):
        found = probes(keys[begin : begin + _CHUNK], bits)
        at[PROBES * begin : PROBES * begin + found.size] = found.ravel()
    at.sort()
    first = np.r_[True, at[1:] != at[:-1]]
    again = ~np.r_[first[1:], True][first]
    at = at[first]
    low = (at % SEGMENT_BITS).astype(np.uint16)
    at //= SEGMENT_BITS
    start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    spans = list(zip(start, [*start[1:], len(at)]))
    return pa.RecordBatch.from_pydict(
        {
            "segment": pa.array(at[start].astype(np.int64)),
            "once": pa.array([low[a:b].tobytes() for a, b in spans], pa.binary()),
            "again": pa.array([low[a:b][again[a:b]].tobytes() for a, b in spans], pa.binary()),
        }
    )


def build_filter(keys: DataFrame, bits: int, repeated: bool = False) -> np.ndarray:
    """The bits that the keys of a one-column table of longs touch, or those touched at least twice.

    With ``repeated``, every key that occurs more than once anywhere has all
    its bits set, so a key that misses one is certainly unique.  Tasks send
    their touched positions by segment, two bytes each; the driver receives
    the finished filter only, which is at most 128 MB.
    """

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            size += batch.num_rows
            if size >= GATHERED:
                yield touched_positions(np.concatenate(held), bits)
                held, size = [], 0
        if size:
            yield touched_positions(np.concatenate(held), bits)

    def merged(pieces: pd.DataFrame) -> pd.DataFrame:
        times = np.zeros(SEGMENT_BITS, dtype=np.int64)
        for column in ("once", "again"):
            times += np.bincount(np.frombuffer(b"".join(pieces[column]), dtype=np.uint16), minlength=SEGMENT_BITS)
        bitmap = np.packbits(times > int(repeated), bitorder="little").tobytes()
        return pd.DataFrame({"segment": [pieces["segment"].iloc[0]], "bitmap": [bitmap]})

    rows = (
        keys.mapInArrow(touched, "segment long, once binary, again binary")
        .groupBy("segment")
        .applyInPandas(merged, "segment long, bitmap binary")
        .collect()
    )
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    size = SEGMENT_BITS // 8
    for segment, piece in rows:
        bitmap[segment * size : (segment + 1) * size] = np.frombuffer(piece, dtype=np.uint8)
    return bitmap


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether all bits of a key are set; false means the key is certainly not in the filter."""
    at = probes(keys, len(bitmap) * 8)
    return ((bitmap[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)

"""Vectorised hashing of text inside tasks: words and word shingles of a whole Arrow batch.

Texts are handled as UTF-8 bytes.  A word is a run of bytes outside
``0x20`` and ``0x09-0x0D``; multi-byte characters never contain those bytes,
so bytes and characters give the same words.  Every hash is a polynomial over
random byte values modulo 2**64, taken from prefix sums, so the cost does not
depend on word or window length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at once; work arrays hold eight bytes for each.
BLOCK = 1 << 15

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

EXACT_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = EXACT_VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = EXACT_VALUES[ord("a") : ord("z") + 1]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Tables:
    """Powers of the base and of its inverse, grown when a longer block comes."""

    up = _powers(_BASE, BLOCK + 4096)
    down = _powers(_INVERSE, BLOCK + 4096)

    @classmethod
    def reach(cls, count: int) -> None:
        if count > len(cls.up):
            cls.up, cls.down = _powers(_BASE, count), _powers(_INVERSE, count)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(block: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any span of the block."""
    _Tables.reach(len(block) + 1)
    sums = np.zeros(len(block) + 1, dtype=np.uint64)
    np.cumsum(values[block] * _Tables.up[: len(block)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start, stop) -> np.ndarray:
    """Hash of ``block[start:stop]``, the same wherever the span lies."""
    down = _Tables.down[: len(sums)]
    return mix((sums[stop] - sums[start]) * down[start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]] if len(offsets) else data[:0], offsets - offsets[0]


@dataclass
class Words:
    """Words of some texts in order."""

    hashes: np.ndarray
    first: np.ndarray  # text i has the words first[i]:first[i + 1]
    start: np.ndarray  # byte span of each word in the column's data
    stop: np.ndarray
    stems: np.ndarray | None = None


def words(column: pa.Array, stem_bytes: int = 0) -> Words:
    """Hashes of all words of a string column, letters A-Z lower-cased.

    With ``stem_bytes``, also the hash of each word's first bytes.
    """
    data, offsets = text_bytes(column)
    cut = np.zeros(len(data) + 1, dtype=bool)  # a text begins or ends here
    cut[offsets] = True
    hashes, stems, starts, stops = [], [], [], []
    at = 0
    while at < len(data):
        stop = _word_border(data, cut, at + BLOCK)
        block = data[at:stop]
        inside = ~SPACE[block]
        edge = cut[at:stop]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        first = np.flatnonzero(inside & (edge | ~before))
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        ends_text = np.empty_like(edge)
        ends_text[-1], ends_text[:-1] = True, edge[1:]
        last = np.flatnonzero(inside & (ends_text | ~after)) + 1
        sums = prefix_sums(block, FOLDED_VALUES)
        hashes.append(span_hash(sums, first, last))
        if stem_bytes:
            stems.append(span_hash(sums, first, np.minimum(last, first + stem_bytes)))
        starts.append(first + at)
        stops.append(last + at)
        at = stop
    none = np.zeros(0, dtype=np.uint64)
    nowhere = np.zeros(0, dtype=np.int64)
    where = np.concatenate(starts) if starts else nowhere
    return Words(
        np.concatenate(hashes) if hashes else none,
        np.searchsorted(where, offsets),
        where,
        np.concatenate(stops) if stops else nowhere,
        (np.concatenate(stems) if stems else none) if stem_bytes else None,
    )


def _word_border(data: np.ndarray, cut: np.ndarray, at: int) -> int:
    """The first place from ``at`` on where no word is cut."""
    while at < len(data):
        found = np.flatnonzero(SPACE[data[at : at + 4096]] | cut[at : at + 4096][: len(data) - at])
        if len(found):
            return at + int(found[0])
        at += 4096
    return len(data)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words gives one hash of its whole word sequence; one
    without words gives none.
    """
    found = words(column)
    powers = _powers(_BASE, max(size, 2))
    n = max(0, len(found.hashes) - size + 1)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        runs += found.hashes[k : k + n] * powers[k]
    runs = mix(runs)
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            short = found.hashes[a:b] * powers[: b - a]
            yield mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a))
        else:
            yield runs[:0]

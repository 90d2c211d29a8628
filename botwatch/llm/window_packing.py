"""Pack documents into short training windows by best-fit decreasing.

Documents longer than a window are first cut into full windows; what is left of
them, and all shorter ones, are pieces to place.  Pieces are taken by falling
length, and each goes into the open window with the least room that still holds
it.  A segment tree over the possible amounts of room finds that window in a
few steps, however many are open.

A window's length never exceeds a fixed number, so any large enough share of
the pieces packs as tightly as all of them: pieces are dealt into groups of
bounded size, and each group is packed in a task of its own.
"""

from __future__ import annotations

import base64
import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import slices, stored

#: How byte-level vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that one task packs.
GROUP = 200_000

_open: dict[str, object] = {}


def encoding(ranks: str, specials: dict[str, int]):
    """The byte-level tokenizer of a rank file, opened once in every worker process."""
    if ranks not in _open:
        import tiktoken

        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _open[ranks] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=specials)
    return _open[ranks]


def token_pieces(
    docs: DataFrame, ranks: str, specials: dict[str, int], length: int, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, in pieces of at most ``length``.

    Returns ``row, key, start, length, ids_crc32, doc_tokens, ids``; ``ids``
    holds little-endian unsigned 32-bit numbers.  ``ranks`` is a file that every
    executor can read.  A null text is empty and gives one piece with the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks, specials).encode
        for batch in slices(batches):
            source, start, sizes, total, ids = [], [], [], [], []
            for i, value in enumerate(batch.column("text").to_pylist()):
                found = np.array([*encode(value or "", allowed_special="all"), end_id], dtype="<u4")
                for at in range(0, len(found), length):
                    piece = found[at : at + length]
                    source.append(i)
                    start.append(at)
                    sizes.append(len(piece))
                    total.append(len(found))
                    ids.append(piece.tobytes())
            take = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(take),
                    batch.column("key").take(take),
                    pa.array(start, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.array(total, pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["row", "key", "start", "length", "ids_crc32", "doc_tokens", "ids"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text")
    ).mapInArrow(cut, f"row long, key {kind}, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


class RoomTree:
    """Open windows by the room that is left in them, under a segment tree of counts."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, room: int, window: int) -> None:
        """Keep a window open with so much room."""
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Room and number of the tightest open window that holds ``need``; it is open no longer."""
        node = self.leaves + need
        if not self.below[node]:
            while node & 1 or not self.below[node + 1]:  # climb until there is something to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node *= 2
                node += not self.below[node]
        room = node - self.leaves
        self._count(room, -1)
        return room, self.windows[room].pop()


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Window and offset of every piece; the lengths must fall and none exceed ``capacity``."""
    tree, opened = RoomTree(capacity), 0
    windows, offsets = [], []
    for length in lengths:
        found = tree.take(length) if length < capacity else None
        if found is None:
            found = capacity, opened
            opened += 1
        room, window = found
        windows.append(window)
        offsets.append(capacity - room)
        if room > length:
            tree.add(room - length, window)
    return windows, offsets


def placements(pieces: DataFrame, length: int, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces, which needs ``row, start, length``.

    Groups come from a hash of a piece's place, so a document of any length is
    spread over them and a repeated attempt packs the same way.
    """
    groups = math.ceil(pieces.count() / group) or 1

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row", "ascending"), ("start", "ascending")])
        windows, offsets = best_fit(table.column("length").to_pylist(), length)
        first = table.column("group")[0].as_py()
        table = table.append_column("sequence_id", pa.array([first + groups * w for w in windows], pa.int64()))
        return table.append_column("offset", pa.array(offsets, pa.int64())).drop_columns(["group"])

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("row", "start"), F.lit(groups)))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.groupBy("group").applyInArrow(packed, f"{fields}, sequence_id long, offset long")


def pack(
    docs: DataFrame,
    ranks: str,
    specials: dict[str, int],
    length: int = 1024,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Place all documents in windows; returns the placements and the stored token pieces.

    Placements have ``row, <key>, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``; with ``row`` and ``start`` they join the pieces where
    the ids themselves are needed.  A null text is empty and takes one place for
    the end id.  Rows that repeat a key are packed each, long texts are encoded
    whole, other columns are never read, and an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, ranks, specials, length, end_id, key, text), "window-pieces")
    return placements(pieces.drop("ids"), length).withColumnRenamed("key", key), pieces

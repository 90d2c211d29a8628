"""Pack tokenised documents into fixed-length sequences, planned on length counts."""

from __future__ import annotations

import math
import os
import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tables import slices, stored

#: The pieces that a word vocabulary's tokenizer merges bytes in.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Ends a piece; the vocabulary writes ``</w>`` for it.
_END = "\x7f"
#: Texts with special tokens, the end sign itself, or characters that libraries lower-case or split differently.
_UNUSUAL = re.compile("<\\||[\x1c-\x1f\x7f\u0130\u03a3]")


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it can be seen, else one from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in seen)
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(hidden)}


class WordTokenizer:
    """Token ids under a vocabulary of lower-case words, such as ``word_bpe_49k.json``.

    The file's own tokenizer spends most of its time per piece.  Here one
    expression marks the end of every piece of a text, and a byte-pair encoder
    that knows the same merges takes the text as a whole.  Texts with unusual
    characters go through the file's own tokenizer.
    """

    _open: dict[str, WordTokenizer] = {}

    def __init__(self, path: str) -> None:
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        alphabet, merges = _byte_alphabet(), {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if not token.startswith("<|"):
                word = token.removesuffix("</w>") or token
                merges[bytes(alphabet[c] for c in word) + (_END.encode() if word != token else b"")] = rank
        self.pieces = regex.compile(PIECE)
        self.encoder = tiktoken.Encoding("words", pat_str=rf"[^{_END}\s]+{_END}", mergeable_ranks=merges, special_tokens={})

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        """The tokenizer of this worker process."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def ids(self, text: str) -> list[int]:
        """Token ids of one text."""
        if _UNUSUAL.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        plain = unicodedata.normalize("NFC", text).lower()
        return self.encoder.encode_ordinary(self.pieces.sub(rf"\g<0>{_END}", plain))

    def encode(self, column: pa.Array) -> list[bytes]:
        """For every text its ids as little-endian unsigned 32-bit numbers."""
        return [np.array(self.ids(text or ""), dtype="<u4").tobytes() for text in column.to_pylist()]


def token_pieces(docs: DataFrame, tokenizer: str, length: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's token ids with ``end_id`` after them, cut only where longer than ``length``.

    Returns ``row, key, piece, start, length, ids_crc32, ids``; ``ids`` holds
    little-endian unsigned 32-bit numbers.  ``tokenizer`` is a file that every
    executor can read.  A null text is empty and gives one piece with the end id.
    """
    ending = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer.of(tokenizer)
        for batch in slices(batches, 1024):
            source, piece, start, ids = [], [], [], []
            for i, found in enumerate(encoder.encode(batch.column("text"))):
                found += ending
                for n, at in enumerate(range(0, len(found), 4 * length)):
                    source.append(i)
                    piece.append(n)
                    start.append(at // 4)
                    ids.append(found[at : at + 4 * length])
            take = pa.array(source, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").take(take),
                    batch.column("key").take(take),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["row", "key", "piece", "start", "length", "ids_crc32", "ids"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).alias("text")
    ).mapInArrow(cut, f"row long, key {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts of equal lengths.

    Returns runs ``(length, first rank, pieces, first sequence, pieces per
    sequence, offset)``: the pieces of that length with these ranks fill
    neighbouring sequences from that offset on.  A group of equally full
    sequences at least halves its free space whenever it is used, so there
    are at most a few dozen runs per length, however many documents there are.
    """
    runs, free, groups, sequences = [], [], {}, 0

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in groups:
                insort(free, room)
                groups[room] = []
            groups[room].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, length)
            if at < len(free):
                room = free[at]
                first, count = groups[room].pop()
                if not groups[room]:
                    del groups[room], free[at]
            else:
                room, first, count = capacity, sequences, math.ceil(left / (capacity // length))
                sequences += count
            each = room // length
            full = min(count, left // each)
            rest = min(left - full * each, each - 1) if full < count else 0
            if full:
                runs.append((length, rank, full * each, first, each, capacity - room))
                leave(room - each * length, first, full)
            if rest:
                runs.append((length, rank + full * each, rest, first + full, rest, capacity - room))
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + (rest > 0), count - full - (rest > 0))
            rank += full * each + rest
            left -= full * each + rest
    return runs


def placements(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces.

    Each piece takes the planned slot of its rank among the pieces of its
    length.  Ranks come from counts per bucket of rows plus a rank inside the
    bucket, so a very common length is not one task.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `length` rows
    schema = "length long, first long, pieces long, first_sequence long, each long, at long"
    runs = spark.createDataFrame(plan(counts, length), schema)
    buckets = math.ceil(sum(counts.values()) / 50_000) or 1
    placed = pieces.withColumn("bucket", F.pmod(F.xxhash64("row", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("length", "bucket").orderBy("row", "piece")
    ranked = placed.withColumn("rank", F.row_number().over(inside) - 1).join(starts, ["length", "bucket"])
    rank = F.col("rank") + F.col("before")
    nth = rank - F.col("first")
    return (
        ranked.join(F.broadcast(runs), "length")
        .where((nth >= 0) & (nth < F.col("pieces")))
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("each")))
        .withColumn("offset", F.col("at") + nth % F.col("each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack(
    docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Place all documents; returns the placements and the stored token pieces.

    Placements have ``<key>, piece, start, length, ids_crc32, sequence_id,
    offset`` and a ``row`` that tells repeated keys apart; :func:`sequences`
    joins them with the pieces where the ids themselves are needed.  Rows that
    repeat a key are packed each; an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, length, end_id, key, text), "token-pieces")
    return placements(pieces.drop("ids"), length).withColumnRenamed("key", key), pieces


def sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed training sequences."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return (
        placed.select("row", "piece", "sequence_id", "offset")
        .join(pieces.select("row", "piece", "ids"), ["row", "piece"])
        .groupBy("sequence_id")
        .agg(joined.alias("ids"))
    )

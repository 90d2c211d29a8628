"""Web archives: write pages as WARC records in bounded pieces and read them back.

A payload larger than one piece becomes a segmented record: a first segment
and ``continuation`` records that carry the record's name and their number.
Reading gives one row per piece, so neither side ever builds a whole record;
digests are carried on from piece to piece.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
#: Payload bytes in one record at most.
PIECE = 1 << 20
_BASE32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in base32, from four groups of ten hexadecimal digits."""
    digest = F.sha1(payload)
    groups = (F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.concat(*groups), *_BASE32)


def pieces(payload: memoryview, size: int = PIECE) -> Iterator[memoryview]:
    """Cut a payload between characters, and never leave a record border in the file inside it.

    A version line that follows an end of record, be it in the text or that of
    the headers before the piece, is cut after its first letter, so the reader
    can split files at such borders.
    """
    at = 0
    while True:
        stop = min(at + size, len(payload))
        while at < stop < len(payload) and payload[stop] & 0xC0 == 0x80:
            stop -= 1
        border = (END + bytes(payload[at : stop + len(VERSION)])).find(END + VERSION)
        if border >= 0:
            stop = min(stop, at + border + 1)
        yield payload[at:stop]
        at = stop
        if at >= len(payload):
            return


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = (f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return VERSION + "".join(lines).encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block


def records(page: dict, size: int = PIECE) -> Iterator[bytes]:
    """The WARC records of one page, without the end of record."""
    payload = memoryview(page["payload"])
    name, revisit = f"<urn:page:{page['id']}>", page["first"] != page["id"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if revisit:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(headers | {"WARC-Refers-To": f"<urn:page:{page['first']}>", "WARC-Profile": profile}, http)
        return
    parts = pieces(payload, size)
    part, n = next(parts), 1
    for following in parts:
        yield _segment(headers, name, n, http, part)
        part, n = following, n + 1
    if n == 1:
        yield _record(headers, http + part)
    else:
        yield _segment(headers | {"WARC-Segment-Total-Length": len(http) + len(payload)}, name, n, http, part)


def _segment(headers: dict, name: str, n: int, http: bytes, part: memoryview) -> bytes:
    if n == 1:
        return _record(headers | {"WARC-Segment-Number": 1}, http + part)
    total = headers.get("WARC-Segment-Total-Length")
    own = {
        "WARC-Type": "continuation",
        "WARC-Record-ID": f"{name[:-1]}:{n}>",
        "WARC-Date": headers["WARC-Date"],
        "WARC-Segment-Origin-ID": name,
        "WARC-Segment-Number": n,
        "WARC-Segment-Total-Length": total,
    }
    return _record(own, bytes(part))


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, key: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Write one record per page into gzip-compressed WARC files below ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the least key is stored; the others become revisit records that name it.  A
    null body is an empty payload, a null address is ``about:blank``.  Keys are
    whole numbers and distinct.  An empty table gives an archive without records.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    described = pages.select(
        F.col(key).cast("long").alias("id"), F.col(url).alias("url"), payload.alias("payload"), base32_sha1(payload).alias("digest")
    )
    sized = described.select("id", "digest", F.length("payload").alias("bytes")).where(F.col("bytes") >= least_bytes)
    repeated = sized.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = sized.join(repeated, "digest").where("id > first").select("id", "first")

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for i in range(batch.num_rows):
                for record in records(batch.slice(i, 1).to_pylist()[0]):
                    held.append(record)
                    size += len(record)
                    if size > 8 * PIECE:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                        held, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    (
        described.join(revisits, "id", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .mapInArrow(archived, "record binary")
        .select(F.col("record").cast("string"))
        .write.option("lineSep", END.decode())
        .option("compression", "gzip")
        .text(path)
    )


def _read_record(text: bytes) -> dict:
    """Headers and payload of one record, as split off by the text reader."""
    head, _, block = text.removeprefix(VERSION).partition(END)
    headers = dict(line.split(b": ", 1) for line in head.split(b"\r\n"))
    block = block[: int(headers[b"Content-Length"])]
    kind = headers[b"WARC-Type"].decode()
    length = None
    if kind != "continuation":
        http, _, block = block.partition(END)
        length = int(http.rpartition(b"Content-Length: ")[2])
    owner = headers.get(b"WARC-Segment-Origin-ID", headers[b"WARC-Record-ID"])
    refers = headers.get(b"WARC-Refers-To")
    return {
        "id": int(owner[10:-1]),
        "piece": int(headers.get(b"WARC-Segment-Number", 0)),
        "record_type": kind,
        "refers_to": int(refers[10:-1]) if refers else None,
        "stated_bytes": length,
        "stated_digest": headers.get(b"WARC-Payload-Digest", b"").decode().removeprefix("sha1:") or None,
        "payload": block,
    }


_FIELDS = {
    "id": pa.int64(),
    "piece": pa.int32(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "stated_bytes": pa.int64(),
    "stated_digest": pa.string(),
    "payload": pa.binary(),
}
_PIECES = "id long, piece int, record_type string, refers_to long, stated_bytes long, stated_digest string, payload binary"


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in _FIELDS.items()], list(_FIELDS))


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored record or segment: ``id, piece, record_type, refers_to, stated_bytes, stated_digest, payload``.

    ``piece`` is 0 for a record in one piece and counts segments from 1.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([_read_record(t) for t in batch.column("value").to_pylist() if t.strip()])

    lines = spark.read.option("lineSep", (END + VERSION).decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parsed, _PIECES)


def _digest(state) -> str:
    return base64.b32encode(state.digest()).decode()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``id, payload_bytes, payload_digest, record_type, refers_to`` of every archived page.

    Size and digest of a stored payload are computed from what was read; a
    revisit has those that its record states.  Only the pieces of segmented
    records travel: they meet in order in one task, which carries their digest
    on and keeps no payload.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for r in rows:
                if r["record_type"] == "response" and not r["piece"]:
                    r |= {"stated_bytes": len(r["payload"]), "stated_digest": _digest(hashlib.sha1(r["payload"]))}
                if not r["piece"]:
                    r["payload"] = None
            yield _batch(rows)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = hashlib.sha1(), None
        for batch in batches:
            done = []
            for r in batch.to_pylist():
                if r["piece"] < 2 and current:
                    done.append(current | {"stated_digest": _digest(state)})
                    current = None
                if not r["piece"]:
                    done.append(r)
                    continue
                if r["piece"] == 1:
                    state, current = hashlib.sha1(), r | {"stated_bytes": 0, "payload": None}
                state.update(r["payload"])
                current["stated_bytes"] += len(r["payload"])
            yield _batch(done)
        if current:
            yield _batch([current | {"stated_digest": _digest(state)}])

    return (
        read_pieces(spark, path)
        .mapInArrow(whole, _PIECES)
        .repartition("id")
        .sortWithinPartitions("id", "piece")
        .mapInArrow(joined, _PIECES)
        .select("id", F.col("stated_bytes").alias("payload_bytes"), F.col("stated_digest").alias("payload_digest"), "record_type", "refers_to")
    )

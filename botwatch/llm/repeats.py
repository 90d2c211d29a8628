"""Long passages that occur more than once anywhere, found by sorting sampled suffixes digit by digit.

The order of suffixes matters only up to the length of a passage, so suffixes
are grouped by most-significant-digit passes that stop at that depth:

1. Each window of the passage length picks one *anchor*: the least hash among
   its inner strings of half that length.  Equal windows pick equal anchors, so
   only the anchors' suffixes need grouping, about one in a hundred.
2. The first digit of an anchor is its inner string.  The second is the text
   around all windows that picked it.  A group that is equal in both is repeated
   as a whole.
3. Only where the first digit repeats but the second does not, the windows are
   grouped one by one.  A Bloom filter first drops those that are surely unique.

Groups are counted with partial sums, so a passage in every third text is no
task of its own.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.bloom import build_filter, filter_bits, passes
from botwatch.llm.hashing import EXACT_VALUES, prefix_sums, span_hash, text_bytes
from botwatch.llm.tables import slices, stored

#: Window starts handled at once.
BLOCK = 1 << 15
_PLACE = np.uint64((1 << 20) - 1)


@dataclass
class Anchors:
    """Neighbouring windows that picked one anchor, as byte positions in a column's data."""

    inner: np.ndarray  # hash of the anchor's inner string
    around: np.ndarray  # hash of the text that the windows cover together
    first: np.ndarray  # first window
    last: np.ndarray  # last window


def _least_in_reach(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring keys, by doubling the reach."""
    reach = 1
    while 2 * reach <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :])


def anchors(column: pa.Array, length: int) -> Iterator[tuple[np.ndarray, int, Anchors]]:
    """Anchors of all windows of ``length`` bytes, block by block, with prefix sums and the block's place."""
    data, offsets = text_bytes(column)
    inner = length // 2
    for at in range(0, len(data) - length + 1, BLOCK):
        block = data[at : at + BLOCK + length - 1]
        count = len(block) - length + 1
        inside = np.ones(count, dtype=bool)
        for end in offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, at + count + length)]:
            inside[max(0, end - at - length + 1) : max(0, end - at)] = False
        if not inside.any():
            continue
        sums = prefix_sums(block, EXACT_VALUES)
        places = np.arange(len(block) - inner + 1)
        hashes = span_hash(sums, slice(0, len(places)), slice(inner, None))
        picked = (_least_in_reach((hashes & ~_PLACE) | places.astype(np.uint64), length - inner + 1) & _PLACE).astype(np.int64)
        starts = np.flatnonzero(inside)
        picked = picked[starts]
        new = np.flatnonzero(np.r_[True, (picked[1:] != picked[:-1]) | (starts[1:] != starts[:-1] + 1)])
        first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
        yield sums, at, Anchors(hashes[picked[new]], span_hash(sums, first, last + length), first, last)


def _units(docs: DataFrame, length: int) -> DataFrame:
    """Anchored runs of windows: ``id, first, last, inner, around`` with window starts as byte places in the text."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch.column("id").to_numpy()
            offsets = text_bytes(batch.column("text"))[1]
            for _, at, run in anchors(batch.column("text"), length):
                text = np.searchsorted(offsets, run.first + at, "right") - 1
                shift = at - offsets[text]
                columns = [ids[text], run.first + shift, run.last + shift, run.inner.view(np.int64), run.around.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "first", "last", "inner", "around"])

    return docs.mapInArrow(found, "id long, first long, last long, inner long, around long")


def _split(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents whose ``id`` may be among the wanted, and those whose surely isn't, which need no shuffle."""
    bitmap = docs.sparkSession.sparkContext.broadcast(build_filter(wanted.select("id"), filter_bits(wanted.count())))

    def part(likely: bool) -> DataFrame:
        def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(passes(bitmap.value, batch.column("id").to_numpy()) == likely))

        return docs.mapInArrow(some, docs.schema)

    return part(True), part(False)


def _contexts(docs: DataFrame, units: DataFrame, length: int) -> DataFrame:
    """The text around some units: ``id, first, copies, context``."""
    wanted = stored(units.groupBy("id").agg(F.collect_list(F.struct("first", "last", "copies")).alias("units")), "context-places")
    texts = _split(docs, wanted)[0].select("id", F.col("text").cast("binary").alias("text"))
    each = texts.join(wanted, "id").select("id", "text", F.explode("units").alias("unit"))
    context = F.substring("text", F.col("unit.first").cast("int") + 1, (F.col("unit.last") - F.col("unit.first")).cast("int") + length)
    return each.select("id", "unit.first", "unit.copies", context.alias("context"))


def _window_hashes(contexts: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every window in a batch of contexts, its context and its place in there."""
    data, offsets = text_bytes(contexts.column("context"))
    sums = prefix_sums(data, EXACT_VALUES)
    counts = np.diff(offsets) - length + 1
    context = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(context)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[context] + place
    return span_hash(sums, start, start + length).view(np.int64), context, place


def _repeated_windows(contexts: DataFrame, length: int) -> DataFrame:
    """``id, first, last`` of single windows in the contexts that are repeated."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, context, _ = _window_hashes(batch, length)
            again = batch.column("copies").to_numpy()[context] > 1
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([hashes, hashes[again]]))], ["hash"])

    hashes = contexts.mapInArrow(keys, "hash long")
    windows = contexts.agg(F.sum(F.length("context") - length + 1)).first()[0] or 0
    repeated = contexts.sparkSession.sparkContext.broadcast(build_filter(hashes, filter_bits(windows), repeated=True))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, context, place = _window_hashes(batch, length)
            kept = passes(repeated.value, hashes)
            ids, first, copies = (batch.column(c).to_numpy()[context[kept]] for c in ("id", "first", "copies"))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, first + place[kept], copies, hashes[kept])], ["id", "first", "copies", "hash"])

    found = contexts.mapInArrow(likely, "id long, first long, copies long, hash long")
    often = found.groupBy("hash").agg(F.sum("copies").alias("total")).where("total > 1").select("hash")
    return found.where("copies = 1").join(often, "hash").select("id", "first", F.col("first").alias("last"))


def _likely_repeated(units: DataFrame) -> DataFrame:
    """The units whose inner string may occur elsewhere; most others drop out before any shuffle."""
    bitmap = build_filter(units.select("inner"), filter_bits(units.count()), repeated=True)
    repeated = units.sparkSession.sparkContext.broadcast(bitmap)

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(repeated.value, batch.column("inner").to_numpy())))

    return units.mapInArrow(checked, units.schema)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``id, spans``: per text with repeats, the (first, last) starts of repeated windows in no order."""
    units = _likely_repeated(stored(_units(docs, length), "anchors"))
    groups = stored(
        units.groupBy("inner", "around").agg(F.count("*").alias("copies"), F.min(F.struct("id", "first", "last")).alias("one")), "anchor-groups"
    )
    whole = units.join(groups.where("copies > 1").select("inner", "around"), ["inner", "around"]).select("id", "first", "last")
    mixed = groups.groupBy("inner").agg(F.count("*").alias("kinds")).where("kinds > 1").select("inner")
    unsettled = groups.join(mixed, "inner").select("one.*", "copies")
    contexts = stored(_contexts(docs, unsettled, length), "contexts")
    spans = whole.union(_repeated_windows(contexts, length))
    return spans.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def without_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the bytes that lie in a string of ``length`` bytes which also starts anywhere else.

    Returns ``<key>, n_bytes, n_removed, n_spans, kept``, the last as binary
    since a cut may fall inside a character.  Texts are UTF-8 bytes; a null
    text is empty.  Occurrences may overlap and may lie in one text; all are
    judged on the input, and every one is removed.  Keys are whole numbers and
    distinct.  An empty table gives no rows, and other columns are never read.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for row in batch.to_pylist():
                whole, kept, removed, runs, at = row["text"].encode(), [], 0, 0, 0
                end = -1
                for span in sorted((s["first"], s["last"]) for s in row["spans"] or ()):
                    first, stop = span[0], span[1] + length
                    if first > end:
                        runs += 1
                        kept.append(whole[at:first])
                        removed += stop - first
                    elif stop > end:
                        removed += stop - end
                    end = at = max(end, stop)
                kept.append(whole[at:])
                rows.append((row["id"], len(whole), removed, runs, b"".join(kept)))
            types = [pa.int64()] * 4 + [pa.binary()]
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    spans = stored(repeated_spans(source, length), "repeated-spans")
    likely, untouched = _split(source, spans)
    nothing = F.lit(None).cast(spans.schema["spans"].dataType).alias("spans")
    return (
        likely.join(spans, "id", "left")
        .union(untouched.select("id", "text", nothing))
        .mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", key)
    )

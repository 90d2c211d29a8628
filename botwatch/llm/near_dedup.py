"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, components.

Texts are compared as sets of five-word shingles.  Documents with equal sets
first become one; then three stages narrow the work down:

1. A signature's bands put similar sets into common buckets.
2. Buckets are compared by signature inside tasks.  Each pair counts in its
   first common band only, and only the members of promising pairs go on.
3. Those members meet again with their full sets, and exact intersections
   decide.  A task returns a spanning forest of its links, never all pairs.

Large buckets are cut into blocks and every two blocks meet in a task of
their own, so no task holds an unbounded bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.bloom import build_filter, filter_bits, passes
from botwatch.llm.graph import components
from botwatch.llm.hashing import shingle_sets
from botwatch.llm.superminhash import signatures
from botwatch.llm.tables import slices, sorted_groups, stored

SLOTS = 128
#: Slots in a band.  32 bands of 4 miss a pair at a similarity of 0.75 once in 190,000 times.
ROWS = 4
#: Members of a block of a large bucket.
BLOCK = 512
_TASK = ["band", "bucket", "low", "high"]


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, hash of the set, and the signature's low 16 bits per slot."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch.column("text"), words))
            slots = signatures(sets, SLOTS).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in slots], pa.binary()),
                ],
                ["id", "n_shingles", "set_hash", "sketch"],
            )

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_hash long, sketch binary")


def _buckets(sketches: DataFrame) -> DataFrame:
    """``band, bucket, id``: every set once per band."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = SLOTS // ROWS
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.tile(np.arange(bands, dtype=np.int32), batch.num_rows)),
                    pa.array(keys),
                    pa.array(np.repeat(batch.column("id").to_numpy(), bands)),
                ],
                ["band", "bucket", "id"],
            )

    return sketches.select("id", "sketch").mapInArrow(spread, "band int, bucket long, id long")


def _tasks(buckets: DataFrame) -> DataFrame:
    """Members of buckets with company, once for every pair of blocks that they must take part in."""
    shared = buckets.groupBy("band", "bucket").agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK)
    return (
        buckets.join(shared, ["band", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .select("band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id")
    )


def _by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition(*_TASK).sortWithinPartitions(*_TASK)


def _task_spans(table: pa.Table) -> list[tuple[int, int]]:
    """Where each task's rows begin and end in a table of whole groups."""
    keys = np.stack([table.column(k).to_numpy().astype(np.int64) for k in _TASK])
    first = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    return [(a, b) for a, b in zip(first, [*first[1:], table.num_rows]) if b - a > 1]


def _promising(members: DataFrame, threshold: float) -> DataFrame:
    """Those members of each task that have a partner whose signature comes near the threshold."""
    least = threshold - 5 * (threshold * (1 - threshold) / SLOTS) ** 0.5

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, _TASK):
            slots = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint16).reshape(-1, SLOTS)
            bands = slots.view(np.int64)
            sizes, band, block = (table.column(c).to_numpy() for c in ("n_shingles", "band", "block"))
            near = np.zeros(table.num_rows, dtype=bool)
            for a, b in _task_spans(table):
                split = block[a:b].min() != block[a:b].max()
                for i in range(a, b - 1):
                    rest = slice(i + 1, b)
                    fits = np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i])
                    fits &= (slots[rest] == slots[i]).mean(axis=1) >= least
                    if band[a]:
                        fits &= ~(bands[rest, : band[a]] == bands[i, : band[a]]).any(axis=1)
                    if split:
                        fits &= block[rest] != block[i]
                    if fits.any():
                        near[i] = True
                        near[rest] |= fits
            yield from table.select([*_TASK, "block", "id"]).filter(pa.array(near)).to_batches()

    return _by_task(members).mapInArrow(compare, "band int, bucket long, low int, high int, block int, id long")


def _full_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``id, shingles`` of the wanted documents; a Bloom filter skips the others before any shuffle."""
    bitmap = docs.sparkSession.sparkContext.broadcast(build_filter(wanted, filter_bits(wanted.count())))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pa.array(passes(bitmap.value, batch.column("id").to_numpy())))
            if batch.num_rows:
                sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.mapInArrow(full, "id long, shingles binary")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of all sets of one task."""
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float64)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[row[a:b], column[a:b] - at] = 1
        counts += present @ present.T
    return counts


def _links(members: DataFrame, percent: int) -> DataFrame:
    """A spanning forest of the exact links within every task."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, _TASK):
            ids = table.column("id").to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
            left, right = [], []
            for a, b in _task_spans(table):
                sizes = np.array([len(s) for s in sets[a:b]])
                both = common_counts(sets[a:b]) if b - a > 2 else np.full((2, 2), len(np.intersect1d(sets[a], sets[a + 1], assume_unique=True)))
                linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
                waiting = np.ones(b - a, dtype=bool)
                for root in range(b - a):
                    reached = [root] if waiting[root] else []
                    waiting[root] = False
                    while reached:
                        i = reached.pop()
                        new = np.flatnonzero(linked[i] & waiting)
                        waiting[new] = False
                        reached.extend(new)
                        left.extend([ids[a + i]] * len(new))
                        right.extend(ids[a + new])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["left", "right"])

    return _by_task(members).mapInArrow(verify, "left long, right long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """For every document: its number of distinct shingles and its group of near-duplicates.

    Returns ``<key>, n_shingles, component_id, kept``.  Two documents are
    linked when their shingle sets share at least ``percent`` of their union;
    a group is everything reachable by links, named by its least key, which is
    the document that stays.  A text of fewer words is one shingle; a null
    text or one without words has none, is linked with nothing and stays.
    Keys are whole numbers and distinct; rows that repeat a key share a group.
    An empty table gives no rows, and other columns are never read.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(source, words), "sketches")
    filled = sketches.where("n_shingles > 0")
    twins = filled.groupBy("set_hash", "n_shingles").agg(F.min("id").alias("twin"))
    classes = stored(
        filled.select("id", "set_hash", "n_shingles").join(twins, ["set_hash", "n_shingles"]).select("id", "twin"), "twins"
    )
    firsts = filled.join(classes.where("id = twin").select("id").distinct(), "id", "left_semi")
    members = _tasks(stored(_buckets(firsts), "buckets")).join(firsts.select("id", "n_shingles", "sketch"), "id")
    promising = stored(_promising(members, percent / 100), "promising")
    sets = _full_sets(source, promising.select("id").distinct(), words)
    links = _links(promising.join(sets, "id"), percent)
    found = components(links, "left", "right")
    return (
        sketches.select("id", "n_shingles")
        .join(classes.join(found, classes.twin == found.node, "left").select("id", F.coalesce("component", "twin").alias("component")), "id", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )

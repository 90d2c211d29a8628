"""Hard negatives: rows of another label that score nearly as high as an anchor's true matches.

Scores are inner products of whole-number vectors.  Most pairs are settled
without one:

* Every row is rotated at random and kept as the signs of its coordinates, one
  bit each, with the *alignment*: how much of the row lies along that sign
  vector.  What is left over is coded the same way again, a few times.
* Anchors are rotated alike and rounded to a few bits per coordinate, so the
  estimate of a score is made of bit counts.
* The part of a row that its codes don't cover has a known length.  By the
  Cauchy-Schwarz inequality it changes the score by at most that length times
  the anchor's, which gives every score a certain interval.

Only pairs whose interval reaches the wanted range are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.llm.tables import slices, stored
from botwatch.llm.vectors import matrix, widest
from botwatch.session import fresh_dir

#: Codes per row; each covers about two thirds of the length that the ones before left.
LEVELS = 3
#: Bits per coordinate of an anchor.
PLANES = 6
#: Bytes of anchor vectors that are sent to the tasks at once.
SENT = 1 << 25
#: Pairs estimated at once, few enough to stay in the processor's cache.
_PAIRS = 1 << 16
#: Once so small a share of the pairs is left, scoring them is cheaper than a better estimate.
_FEW = 0.02


def rotations(size: int) -> np.ndarray:
    """One random rotation per level, always the same ones."""
    draws = np.random.default_rng(7).standard_normal((LEVELS, size, size))
    return np.stack([np.linalg.qr(d)[0] for d in draws])


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)


@dataclass
class Codes:
    """Sign codes of some rows: per level the bits, and the alignment with them; and the length left after each level."""

    bits: np.ndarray  # row, level, word
    aligned: np.ndarray  # row, level
    left: np.ndarray  # row, level

    @classmethod
    def of(cls, x: np.ndarray, turns: np.ndarray) -> Codes:
        """Codes of whole vectors."""
        rest, bits, aligned, left = x.astype(float), [], [], []
        slack = 1e-12 * np.linalg.norm(rest, axis=1)  # far above what rounding may add up to
        for turn in turns:
            turned = rest @ turn
            bits.append(_words(turned > 0))
            aligned.append(np.abs(turned).mean(axis=1))
            rest = (turned - np.where(turned > 0, 1, -1) * aligned[-1][:, None]) @ turn.T
            left.append(np.linalg.norm(rest, axis=1) + slack)
        return cls(np.stack(bits, axis=1), np.stack(aligned, axis=1), np.stack(left, axis=1))


class Anchors:
    """Anchors with their rounded coordinates as bit planes, and the ranges in which scores are wanted.

    ``low`` and ``high`` have a column for every wanted list of an anchor.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.ids, self.labels, self.x, self.low, self.high = ids, labels, x, low, high
        self.length = np.linalg.norm(x.astype(float), axis=1)
        turned = np.einsum("ad,kde->kae", x.astype(float), rotations(x.shape[1]))
        self.least = turned.min(axis=2, initial=0)
        self.step = np.maximum((turned.max(axis=2, initial=0) - self.least) / (2**PLANES - 1), 1e-300)
        steps = np.rint((turned - self.least[..., None]) / self.step[..., None]).astype(np.int64)
        rounded = self.least[..., None] + self.step[..., None] * steps
        self.sum = rounded.sum(axis=2)
        self.lost = np.linalg.norm(turned - rounded, axis=2) * x.shape[1] ** 0.5  # a sign vector has that length
        self.planes = np.stack([_words(steps >> b & 1 == 1) for b in range(PLANES)], axis=1)  # level, plane, anchor, word

    def of_labels(self, wanted: np.ndarray) -> Anchors:
        """Some of the anchors."""
        some = object.__new__(Anchors)
        for name in ("ids", "labels", "x", "low", "high", "length"):
            setattr(some, name, getattr(self, name)[wanted])
        for name in ("least", "step", "sum", "lost"):
            setattr(some, name, getattr(self, name)[:, wanted])
        some.planes = self.planes[:, :, wanted]
        return some

    def _counts(self, bits: np.ndarray, level: int) -> np.ndarray:
        """Sum of each anchor's rounded steps over the coordinates where a row's bit is set."""
        shape = len(bits), len(self.ids)
        both, count = np.empty(shape, dtype=np.uint64), np.empty(shape, dtype=np.uint8)
        total = np.zeros(shape, dtype=np.uint16 if self.x.shape[1] <= 1024 else np.uint32)
        for plane in self.planes[level, ::-1]:
            total <<= 1
            for word in range(bits.shape[1]):
                np.bitwise_and(bits[:, word, None], plane[:, word], out=both)
                total += np.bitwise_count(both, out=count)
        return total

    def reached_by(self, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
        """Row and anchor of every pair whose score may lie in a wanted range."""
        low, high = self.low.min(axis=1), self.high.max(axis=1)
        estimate = np.zeros((len(codes.bits), len(self.ids)))
        unsure = np.zeros_like(estimate)
        for level in range(LEVELS):
            bits, aligned = codes.bits[:, level], codes.aligned[:, level, None]
            ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)[:, None]
            estimate += aligned * (2 * self.step[level] * self._counts(bits, level) + (2 * self.least[level] * ones - self.sum[level]))
            unsure += aligned * self.lost[level]
            apart = unsure + codes.left[:, level, None] * self.length
            near = (estimate + apart >= low) & (estimate - apart <= high)
            if np.count_nonzero(near) <= _FEW * near.size:
                break
        return np.nonzero(near)


def _best(lists: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` entries of every list, by falling score and then by id."""
    order = np.lexsort((ids, -scores, lists))
    lists = lists[order]
    first = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]]) if len(lists) else np.zeros(0, dtype=np.int64)
    rank = np.arange(len(lists)) - np.repeat(first, np.diff(np.r_[first, len(lists)]))
    return order[rank < most]


class _Search:
    """The best rows that one task has seen for every wanted list of every anchor."""

    def __init__(self, anchors: Anchors, same: bool, most: int) -> None:
        self.anchors, self.same, self.most = anchors, same, most
        self.low = anchors.low.copy()
        self.found = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))  # list, score, id

    def see(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, codes: Codes) -> None:
        """Compare all anchors with some rows, of equal labels or of different ones."""
        if self.same:
            for label in np.unique(labels):
                self._compare(np.flatnonzero(labels == label), np.flatnonzero(self.anchors.labels == label), ids, labels, x, codes)
        else:
            self._compare(np.arange(len(ids)), np.arange(len(self.anchors.ids)), ids, labels, x, codes)

    def _compare(self, rows: np.ndarray, wanted: np.ndarray, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, codes: Codes) -> None:
        if not len(wanted):
            return
        anchors, lists = self.anchors.of_labels(wanted), self.low.shape[1]
        step = max(1, _PAIRS // len(wanted))
        new = [self.found]
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            anchors.low = self.low[wanted]
            row, anchor = anchors.reached_by(Codes(codes.bits[some], codes.aligned[some], codes.left[some]))
            row = some[row]
            other = ids[row] != anchors.ids[anchor] if self.same else labels[row] != anchors.labels[anchor]
            row, anchor = row[other], anchor[other]
            score = np.einsum("ij,ij->i", x[row], anchors.x[anchor])
            fits, which = np.nonzero((score[:, None] >= anchors.low[anchor]) & (score[:, None] <= anchors.high[anchor]))
            new.append((wanted[anchor[fits]] * lists + which, score[fits], ids[row[fits]]))
            if sum(len(n[0]) for n in new[1:]) > 4 * self.most * self.low.size or at + step >= len(rows):
                self._keep(new)
                new = [self.found]

    def _keep(self, new: list) -> None:
        """Keep the best of every list; a full list wants no lower score than its last."""
        every = tuple(np.concatenate(column) for column in zip(*new))
        best = _best(*every, self.most)
        self.found = tuple(column[best] for column in every)
        lists, last, size = np.unique(self.found[0][::-1], return_index=True, return_counts=True)
        full = size == self.most
        self.low.ravel()[lists[full]] = self.found[1][::-1][last[full]]


def coded(rows: DataFrame, resolution: int) -> DataFrame:
    """``id, label, anchor, x, bits, aligned, left``: whole-number vectors of the rows that take part, with their codes."""
    size = -(-max(widest(rows.select("vector")), 1) // 64) * 64

    def coding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = rotations(size)
        for batch in slices(batches, 4096):
            found, whole = matrix(batch.column("vector"), size)
            x = np.floor(found[whole] * resolution).astype(np.int64)
            codes = Codes.of(x, turns)
            kept = batch.filter(pa.array(whole))
            packed = [pa.array([row.tobytes() for row in part], pa.binary()) for part in (x, codes.bits, codes.aligned, codes.left)]
            yield pa.RecordBatch.from_arrays([*(kept.column(c) for c in ("id", "label", "anchor")), *packed], schema.split())

    schema = "id label anchor x bits aligned left"
    return rows.mapInArrow(coding, "id long, label long, anchor boolean, x binary, bits binary, aligned binary, left binary")


def _unpacked(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, Codes]:
    """Ids, labels, vectors and codes of some coded rows."""

    def part(name: str, kind: type, *shape: int) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind).reshape(batch.num_rows, *shape)

    size = len(batch.column("x")[0].as_py()) // 8
    codes = Codes(part("bits", np.uint64, LEVELS, size // 64), part("aligned", float, LEVELS), part("left", float, LEVELS))
    return batch.column("id").to_numpy(), batch.column("label").to_numpy(), part("x", np.int64, size), codes


def _search(rows: DataFrame, anchors: Anchors, same: bool, most: int) -> DataFrame:
    """``anchor_id, list, rank, id, score``: the best rows for every list, tasks sending only their own best."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(sent.value, same, most)
        for batch in slices(batches, 4096):
            search.see(*_unpacked(batch))
        lists, score, ids = search.found
        width = search.low.shape[1]
        columns = [sent.value.ids[lists // width], lists % width, ids, score]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "list", "id", "score"])

    found = rows.drop("anchor").mapInArrow(seen, "anchor_id long, list long, id long, score long")
    order = Window.partitionBy("anchor_id", "list").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    resolution: int = 256,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For every anchor and each of its best matches, the hardest rows of other labels.

    Entries are rounded down to multiples of ``1 / resolution`` and counted in
    that unit; a score is the inner product of two such vectors.  Higher scores
    come first, ties by the smaller key.  An anchor's positives are the first
    ``positives`` other rows of its label.  The negatives of a positive are the
    first rows of other labels whose score lies between ``least_percent`` of the
    positive's and the positive's itself.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows take no part when their label or vector is null or
    an entry is null or not finite.  Shorter vectors count as ending in zeros.
    Keys are whole numbers and distinct; scores must fit into a long.  Other
    columns are never read, and an empty table gives no rows.

    All anchors meet all rows, as many anchors at a time as fit into a fixed
    number of bytes; every task returns only its own best rows.
    """
    spark = rows.sparkSession
    source = rows.where(F.col(label).isNotNull()).select(
        F.col(key).cast("long").alias("id"),
        F.xxhash64(label).alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
        F.col(vector).alias("vector"),
    )
    table = stored(coded(source, resolution), "coded-vectors")
    asking = table.where("anchor")
    size = asking.agg(F.sum(F.length("x"))).first()[0] or 0
    parts, path = size // SENT + 1, fresh_dir(spark, "hard-negatives")
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(f"{path}/part=0")
    for part in range(parts):
        sent = asking.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()  # about SENT bytes
        if not sent.num_rows:
            continue
        ids, labels, x, _ = _unpacked(sent)
        anywhere = np.full((len(ids), 1), np.iinfo(np.int64).max)
        matches = _search(table, Anchors(ids, labels, x, -anywhere, anywhere), True, positives).toArrow()  # `positives` rows for each anchor sent
        place = np.argsort(ids)[np.searchsorted(np.sort(ids), matches.column("anchor_id").to_numpy())]
        rank = matches.column("rank").to_numpy() - 1
        high = np.full((len(ids), positives), -1, dtype=np.int64)
        high[place, rank] = matches.column("score").to_numpy()
        low = np.where(high < 0, anywhere, -(-least_percent * high // 100))  # nothing lies between a share of a negative score and itself
        found = _search(table, Anchors(ids, labels, x, low, high), False, negatives)
        pairs = spark.createDataFrame(matches.select(["anchor_id", "rank", "id", "score"]).rename_columns(["anchor_id", "list", "positive_id", "positive_score"]))
        found.join(F.broadcast(pairs.withColumn("list", F.col("list") - 1)), ["anchor_id", "list"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{path}/part={part + 1}")
    return spark.read.schema(columns).parquet(path).drop("part")

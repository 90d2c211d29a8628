"""Toxicity scores from a sparse logistic regression, trained with FTRL-proximal."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.hashing import mix, words
from botwatch.llm.tables import slices

FEATURES = 1 << 20
STEM_BYTES = 5


@dataclass(frozen=True)
class Training:
    """FTRL-proximal settings.

    ``rows`` bounds the labelled rows that the model learns from; features in
    fewer than ``least_texts`` of them are left out.
    """

    rows: int = 20_000
    least_texts: int = 3
    passes: int = 4
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, with the text that each belongs to.

    Words, word stems, pairs of neighbouring words and pairs that skip one word.
    """
    found = words(column, STEM_BYTES)
    text = np.repeat(np.arange(len(column)), np.diff(found.first))
    seen, owner = [mix(found.hashes), mix(found.stems + np.uint64(1))], [text, text]
    for gap in (1, 2):
        if len(text) > gap:
            same = text[gap:] == text[:-gap]
            pairs = found.hashes[:-gap] * np.uint64(0x9E3779B97F4A7C15) + found.hashes[gap:] + np.uint64(gap + 1)
            seen.append(mix(pairs[same]))
            owner.append(text[gap:][same])
    return (np.concatenate(seen) & np.uint64(FEATURES - 1)).astype(np.int64), np.concatenate(owner)


def train(examples: list[tuple[np.ndarray, int]], settings: Training) -> np.ndarray:
    """Weights from (distinct features, label) pairs; each coordinate has its own learning rate."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)

    def weights(i):
        free = np.sign(z[i]) * settings.l1 - z[i]
        return np.where(np.abs(z[i]) <= settings.l1, 0, free / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2))

    order = np.random.default_rng(7)
    for _ in range(settings.passes):
        for k in order.permutation(len(examples)):
            i, label = examples[k]
            w = weights(i)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[i] + error * error
            z[i] += error - (np.sqrt(grown) - np.sqrt(n[i])) / settings.alpha * w
            n[i] = grown
    return weights(slice(None))


def fit(labelled: DataFrame, settings: Training = Training()) -> np.ndarray:
    """Weights learnt from ``id, text, label`` rows.

    Beyond ``settings.rows`` rows, a sample by the ids' hash is used.  The
    features are made in parallel; one task then runs the training passes over
    them and returns the weights that are not zero.  Without rows, or with one
    label only, all weights but the common one are near zero.
    """
    rows = labelled.where("label is not null")
    share = min(1.0, settings.rows / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30)))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            features, text = _features(batch.column("text"))
            each = np.unique(text * FEATURES + features)
            border = np.searchsorted(each, np.arange(batch.num_rows + 1) * FEATURES)
            sets = [np.append(each[a:b] % FEATURES, 0).astype(np.int32).tobytes() for a, b in zip(border[:-1], border[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(sets, pa.binary())], ["id", "label", "features"]
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            sets = [np.unique(np.frombuffer(s, dtype=np.int32)) for s in batch.column("features").to_pylist()]
            examples += zip(sets, batch.column("label").to_pylist())
        texts = np.zeros(FEATURES, dtype=np.int64)
        for features, _ in examples:
            texts[features] += 1
        texts[0] = settings.least_texts
        learnt = train([(f[texts[f] >= settings.least_texts], label) for f, label in examples], settings)
        kept = np.flatnonzero(learnt)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(learnt[kept])], ["feature", "weight"])

    table = (
        chosen.select(F.col("id").cast("long"), "text", F.col("label").cast("int"))
        .mapInArrow(featured, "id long, label int, features binary")
        .repartition(1)
        .sortWithinPartitions("id", "label", "features")
        .mapInArrow(learn, "feature long, weight double")
        .toArrow()
    )
    learnt = np.zeros(FEATURES, dtype=np.float32)
    learnt[table.column("feature").to_numpy()] = table.column("weight").to_numpy()
    return learnt


def score(docs: DataFrame, weights: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, score`` for every row: the probability that its text is toxic.

    Null and empty texts get the score of a text without features.  The
    weights are broadcast; their size is fixed at 4 MB.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = sent.value
        for batch in slices(batches):
            features, text_of = _features(batch.column("text"))
            used = np.flatnonzero(learnt[features])
            each = np.unique(text_of[used] * FEATURES + features[used])
            each = each[each % FEATURES != 0]
            sums = learnt[0] + np.bincount(each // FEATURES, learnt[each % FEATURES], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))], ["id", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (
        docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
        .mapInArrow(scored, f"id {kind}, score double")
        .withColumnRenamed("id", key)
    )

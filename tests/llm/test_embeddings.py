"""Whitening and hard negatives against direct computations on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from botwatch.llm import hard_negatives, whitening
from botwatch.llm.spectrum import leading

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, label string, n int"


def vectors():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((3, 70))
    rows = []
    for i in range(400):
        x = centres[i % 3] * (i % 5) / 4 + rng.standard_normal(70)
        rows.append((i, (x / np.linalg.norm(x)).astype(float).tolist(), "abc"[(i // 2) % 3], 1))
    same = rows[9][1]
    rows += [(400 + i, same, "ab"[i % 2], 1) for i in range(60)]  # one vector many times, under two labels
    rows += [
        (500, None, "a", 1),
        (501, [0.5, None, 0.1], "a", 1),
        (502, [0.5, NAN], "b", 1),
        (503, [INF], "b", 1),
        (504, rows[0][1], None, 1),
        (510, [], "a", 1),
        (520, [0.25, -0.5], "b", 1),
    ]
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), SCHEMA).repartition(5).cache()


def whole(rows):
    """Vectors that take part, padded with zeros."""
    kept = [r for r in rows if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])]
    return kept, np.array([np.pad(np.array(r[1], dtype=np.float32).astype(float), (0, 70 - len(r[1]))) for r in kept])


def test_whitening(table):
    kept, found = whole(vectors())
    x = np.floor(64 * found)
    n, centred = len(x), x - x.mean(axis=0)
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ basis[:, ::-1][:, :32] / np.sqrt(values[::-1][:32])
    rows = whitening.whiten(table).collect()
    assert len(rows) == 32 * n and {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-10
    place = {r[0]: i for i, r in enumerate(kept)}
    out = np.zeros((n, 32))
    total = x.sum(axis=0).astype(int).tolist()
    for r in rows:
        out[place[r.vec_id], r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[::-1][r.component - 1] / values.sum())
        if r.component == 1:
            assert r.deviation == sum((n * int(a) - b) ** 2 for a, b in zip(x[place[r.vec_id]], total))
    assert np.abs(out * np.sign((out * expected).sum(axis=0)) - expected).max() < 1e-8


def test_whitening_of_little(spark, table):
    assert whitening.whiten(table.where("vec_id < 0")).count() == 0
    assert whitening.whiten(table.where("vec_id between 500 and 503")).count() == 0
    alone = whitening.whiten(table.where("vec_id = 3")).collect()
    assert len(alone) == 32 and {(r.deviation, r.whitened, r.explained) for r in alone} == {(0, None, 0.0)}
    far = spark.createDataFrame([(1, [1e9]), (2, [-1e9]), (2, [0.0])], "k long, v array<double>")
    assert [r.deviation for r in whitening.whiten(far, key="k", vector="v").orderBy("k").collect()] == [None, None, 0]


@pytest.mark.parametrize("spectrum", [[5, 5, 5, 1, 1, 0], [1e9, 1, 1 - 1e-9, 1e-7], [0, 0, 0], [3], [2, -7, 1, -1, 0.5]])
def test_leading_eigenpairs(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    values, found = leading((matrix + matrix.T) / 2, 4)
    scale = max(map(abs, spectrum)) or 1
    assert np.allclose(values, sorted(spectrum, reverse=True)[:4], atol=1e-13 * scale, rtol=0)
    assert np.allclose(found @ found.T, np.eye(len(found)), atol=1e-13)
    assert np.abs(matrix @ found.T - values * found.T).max() <= 1e-12 * scale


def expected_negatives(rows, positives=5, negatives=5):
    kept, found = whole([r for r in rows if r[2] is not None])
    x = np.floor(256 * found).astype(int)
    ids, labels = np.array([r[0] for r in kept]), np.array([r[2] for r in kept])
    out = set()
    for i in np.flatnonzero(ids % 10 == 0):
        score = x @ x[i]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out |= {(ids[i], ids[p], k + 1, ids[j], score[p], score[j]) for k, j in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("sent", [1 << 25, 4096])
def test_hard_negatives(table, monkeypatch, sent):
    monkeypatch.setattr(hard_negatives, "SENT", sent)
    rows = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = expected_negatives(vectors())
    assert len(rows) == len(expected) > 300 and {tuple(r) for r in rows} == expected


def test_hard_negatives_of_nothing(table):
    assert hard_negatives.hard_negatives(table.where("vec_id < 0"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives.hard_negatives(table.where("label = 'a'"), F.lit(True)).count() == 0


def test_intervals_hold_every_score():
    rng = np.random.default_rng(2)
    x = np.floor(rng.standard_normal((300, 128)) * rng.choice([1, 40, 3000], (300, 1))).astype(np.int64)
    codes = hard_negatives.Codes.of(x, hard_negatives.rotations(128))
    scores = x @ x[:40].T
    for margin in (0, 1):  # a range that begins at the score itself must be reached, and so must one that ends there
        for row in range(0, 300, 7):
            exact = scores[row][:, None]
            low, high = (exact, exact + 10**12) if margin else (exact - 10**12, exact)
            anchors = hard_negatives.Anchors(np.arange(40), np.zeros(40), x[:40], low, high)
            one = hard_negatives.Codes(codes.bits[[row]], codes.aligned[[row]], codes.left[[row]])
            assert len(anchors.reached_by(one)[0]) == 40

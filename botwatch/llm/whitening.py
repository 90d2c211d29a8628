"""Whiten embeddings: leading components of their covariance, each scaled to a variance of one."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.spectrum import leading
from botwatch.llm.tables import slices
from botwatch.llm.vectors import matrix, total, widest

_LONG = 2.0**63


def whiten(
    rows: DataFrame, components: int = 32, resolution: int = 64, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Every vector in whitened coordinates, one row per vector and component.

    Entries are first rounded down to multiples of ``1 / resolution`` and
    counted in that unit.  Sums of whole numbers are exact, so the result does
    not depend on how the rows are dealt over tasks.

    Returns ``<key>, component, n, deviation, whitened, explained,
    identity_error``: the number from 1 by falling variance; the number of
    vectors; the squared distance to the mean times ``n`` squared, null where a
    long can't hold it; the coordinate, null for a component without variance;
    the component's share of the total variance; and, the same everywhere, the
    greatest entry by which the whitened covariance differs from the identity.

    Vectors that are null or hold a null or an entry that is not finite are left
    out.  Shorter vectors count as ending in zeros, rows that repeat a key take
    part each, other columns are never read, and an empty table gives no rows.
    """
    source = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    vectors = source.select("vector")
    width = widest(vectors)

    def counted(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found, whole = matrix(column, width)
        return np.floor(found[whole] * resolution), whole

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x, _ = counted(batch.column("vector"))
        return np.append(x.sum(axis=0), len(x))

    *sum_x, n = total(vectors, sums, np.zeros(width + 1))
    centre = np.round(np.array(sum_x) / max(n, 1))  # the nearest whole numbers, so what is left stays exact
    rest = np.array(sum_x) - n * centre

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x, _ = counted(batch.column("vector"))
        return (x - centre).T @ (x - centre)

    covariance = (total(vectors, products, np.zeros((width, width))) - np.outer(rest, rest) / max(n, 1)) / max(n, 1)
    values, basis = leading(covariance, components)
    varied = values > np.finfo(float).eps * width * values.max(initial=0)
    explained = values / (np.trace(covariance) or 1)
    scaled = basis.T / np.sqrt(np.where(varied, values, np.nan))

    def coordinates(x: np.ndarray) -> np.ndarray:
        return (x - centre - rest / max(n, 1)) @ scaled

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        w = coordinates(counted(batch.column("vector"))[0])[:, varied]
        return np.vstack([w.T @ w, w.sum(axis=0)])

    *square, sum_w = total(vectors, spread, np.zeros((varied.sum() + 1, varied.sum()))) / max(n, 1)
    error = np.abs(np.array(square) - np.outer(sum_w, sum_w) - np.eye(len(sum_w))).max(initial=0) if varied.any() else 0.0

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in slices(batches, 2048):
            x, whole = counted(batch.column("vector"))
            apart = n * (x - centre) - rest
            fits = (apart**2).sum(axis=1) < _LONG * (1 - 1e-12)
            exact = (np.where(fits[:, None], apart, 0).astype(np.int64) ** 2).sum(axis=1)
            each = len(x) * count
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(np.repeat(np.flatnonzero(whole), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(each, int(n))),
                    pa.array(np.repeat(exact, count), mask=np.repeat(~fits, count)),
                    pa.array(coordinates(x).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(each, error)),
                ],
                ["key", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = source.schema["key"].dataType.simpleString()
    columns = f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return source.mapInArrow(placed, columns).withColumnRenamed("key", key)

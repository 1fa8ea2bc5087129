"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have no correlation and equal variance in every component, so
distances treat all directions alike.  The components are those of the centred
vectors' QR decomposition: Spark sums the Gram matrix of all rows, the driver
factors it (a matrix of the vectors' length squared), and the tasks solve their
rows against the triangular factor.  The first factor has a small shift, so that
it exists for nearly dependent columns, too; further passes make the rows
orthogonal to double precision.  The product of the factors is R, and its
singular vectors and values are the components and their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir

PASSES = 3
#: Components whose deviation is smaller than this share of the largest are rounding errors.
LEAST_SHARE = 1e-11


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums``, and ``axes`` (one column each) with variances ``values``."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    values: np.ndarray
    total: float = 0.0
    identity_error: float = 0.0


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    column = batch.column(name)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; whole numbers near the mean are subtracted first, exactly."""
    near = sums // n
    return (x - near).astype(float) - (sums - n * near) / n


def _solved(x: np.ndarray, r: np.ndarray) -> np.ndarray:
    """x times the inverse of the upper triangular ``r``, column by column."""
    q = np.empty_like(x)
    for j in range(x.shape[1]):
        q[:, j] = (x[:, j] - q[:, :j] @ r[:j, j]) / r[j, j]
    return q


def _summed(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all tasks of what ``of`` gives for batches of ``vectors``; one row per entry reaches the driver."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = of(_matrix(batch, "vector"))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["place", "value"])

    rows = vectors.mapInArrow(partial, f"place int, value {kind}").groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(map(tuple, rows))])


def learn_whitening(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Up to ``most`` components of the distinct ``vectors`` (vector: array<long>), the widest first.

    All vectors have one length and no nulls.  Directions in which they don't
    differ are no components.  None if there are no vectors.
    """
    checkpoint_dir(vectors.sparkSession)
    fit = vectors.select("vector").distinct().checkpoint()
    n = fit.count()
    if not n:
        return None
    sums = _summed(fit, lambda x: x.sum(0), "long")
    size, factors = len(sums), []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        q = _centred(x, n, sums)
        for r in factors:
            q = _solved(q, r)
        return q

    gram = lambda of: _summed(fit, lambda x: (lambda q: q.T @ q)(of(x)), "double").reshape(-1, size)
    found = gram(orthogonal)
    total = float(np.trace(found)) / n
    if not total:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0))
    for _ in range(PASSES):
        shift = 11 * size * (n + size + 1) * np.finfo(float).eps * np.linalg.norm(found, 2)
        step = shift if not factors or np.linalg.eigvalsh(found)[0] <= shift else 0.0
        factors.append(np.linalg.cholesky(found + step * np.eye(size)).T)
        found = gram(orthogonal)
    # What the rows still lack in orthogonality goes into R; without it, dependent columns would gain a direction.
    left, turn = np.linalg.eigh(found)
    r = np.sqrt(left.clip(0))[:, None] * turn.T
    for factor in reversed(factors):
        r = r @ factor
    _, deviations, axes = np.linalg.svd(r)
    used = np.flatnonzero(deviations > LEAST_SHARE * deviations[0])[:most]
    model = Whitening(n, sums, axes[used].T, deviations[used] ** 2 / n, total)
    size = len(used)
    spread = gram(lambda x: _centred(x, n, sums) @ model.axes / np.sqrt(model.values)) / n
    model.identity_error = float(np.abs(spread - np.eye(size)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, component, deviation, whitened, explained) for each row of ``vectors`` (vec_id, vector) and component.

    ``deviation`` is the squared distance from the mean times the square of the
    number of fitted vectors, a whole number; null where a long can't hold it.
    ``explained`` is the component's share of the variance.
    """
    schema = "vec_id long, component int, deviation long, whitened double, explained double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, near = len(model.values), model.sums // model.n
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = _matrix(batch, "vector")
            apart = model.n * (x - near) - (model.sums - model.n * near)
            deviation = pa.array((apart * apart).sum(1), mask=(apart.astype(float) ** 2).sum(1) >= 2.0 ** 63)
            whitened = _centred(x, model.n, model.sums) @ model.axes / np.sqrt(model.values)
            row = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 deviation.take(row), pa.array(whitened.ravel()), pa.array(np.tile(model.values / model.total, len(x)))],
                ["vec_id", "component", "deviation", "whitened", "explained"])

    return vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(project, schema)

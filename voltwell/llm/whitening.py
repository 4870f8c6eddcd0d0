"""Whitening of embeddings: principal components with unit variance.

Spark counts the different vectors and adds up their scatter around the mean; only matrices of columns by columns reach
the driver.  There a Cholesky factorisation with pivoting gives a triangular factor of the scatter, and Jacobi rotations
make the columns of that factor orthogonal.  Their squared lengths are then the variances, and their directions the
components.  This keeps small variances accurate, which a decomposition of the scatter itself does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwell.llm.shared import stored
from voltwell.llm.vectors import matrix, on_grid
from voltwell.session import ship_package

#: Added to every integer component.
SHIFT = 1_000_000


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter``: the largest remaining diagonal entry comes first.

    With its rows in the order of the pivots the factor is lower triangular.  It has as many columns as the scatter has
    independent ones.
    """
    left, columns = scatter.astype(float), []
    least = np.finfo(float).eps * len(left) * max(left.diagonal(), default=0.0)
    free = np.ones(len(left), bool)
    while free.any():
        pivot = int(np.where(free, left.diagonal(), -np.inf).argmax())
        if left[pivot, pivot] <= least:
            break
        column = np.where(free, left[:, pivot], 0.0) / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        free[pivot] = False
        columns.append(column)
    return np.array(columns).T if columns else np.zeros((len(left), 0))


def _pairings(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` columns once, as rounds of pairs that share no column."""
    seats = np.arange(n + n % 2)
    for _ in range(len(seats) - 1):
        a, b = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
        real = (a < n) & (b < n)
        yield a[real], b[real]
        seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])


def rotate_apart(factor: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths (falling) and directions of the columns of ``factor``, after rotations that make them orthogonal."""
    columns = factor.copy()
    for _ in range(sweeps):
        worst = 0.0
        for a, b in _pairings(columns.shape[1]):
            a, b = np.minimum(a, b), np.maximum(a, b)
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            worst = max([worst, *np.abs(xy) / np.sqrt(xx * yy)])
            angle = 0.5 * np.arctan2(2 * xy, xx - yy)  # the longer column of a pair comes out first
            c, s = np.cos(angle), np.sin(angle)
            columns[:, a], columns[:, b] = c * x + s * y, c * y - s * x
        if worst < 1e-15 * max(8, len(columns)):
            break
    lengths = np.sqrt((columns * columns).sum(0))
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, columns[:, order] / lengths[order]


def _summed(fit: DataFrame, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``of`` the vectors of each batch, a matrix of fixed size, added up over all batches in a tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(matrix(b.column("x"))) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str]), pa.array([len(total)])],
                                             ["cells", "kind", "rows"])

    parts = fit.mapInArrow(run, "cells binary, kind string, rows long").rdd
    return parts.map(lambda r: np.frombuffer(r["cells"], r["kind"]).reshape(r["rows"], -1)).treeReduce(np.add)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[Decimal]:
    """The sum of (n*x - sums)^2 over each row, exact: near the mean all products of columns fit 64 bits."""
    middle = sums // n
    near, rest = x - middle, sums - n * middle
    low, high, fixed = rest & 0xFFFFF, rest >> 20, sum(r * r for r in rest.tolist())
    terms = zip((near * near).sum(1).tolist(), (near @ low).tolist(), (near @ high).tolist(), strict=True)
    return [Decimal(n * n * square - 2 * n * (a + (b << 20)) + fixed) for square, a, b in terms]


def _whitened(n: int, sums: np.ndarray, weights: np.ndarray, explained: np.ndarray, error: float):
    """Each vector as one row per component."""
    count = weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                x = matrix(part.column("x"))
                rows = len(x)
                at = pa.array(np.repeat(np.arange(rows), count))
                deviation = pa.array(_deviations(x, n, sums), pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(at), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                     pa.array(np.full(rows * count, n)), deviation.take(at), pa.array((_centred(x, n, sums) @ weights).ravel()),
                     pa.array(np.tile(explained, rows)), pa.array(np.full(rows * count, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; whole parts are taken off first, so that nothing is lost to rounding."""
    return (x - sums // n) - (sums % n) / n


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Vectors that are null or hold anything but finite numbers are left out.  Each component becomes the integer
    floor(64 * component) + SHIFT.  Mean and scatter are those of the ``n`` different vectors; repeated ones count
    once but all get results.  ``deviation`` is the exact sum of (n * x - sums)^2, ``whitened`` the place along the
    component in standard deviations, ``explained`` the component's share of all variance.  ``identity_error`` is how
    far the covariance of the whitened vectors is from the identity at most, measured over all different vectors.

    There are as many components as there are independent directions, up to ``components``: none for an empty table or
    equal vectors, which give no rows.  If lengths differ, only vectors of the most frequent length take part.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    grid = on_grid(vectors, id_col, vector_col)
    grid = grid.withColumn("x", F.transform("x", lambda c: c + SHIFT))
    fit = stored(grid.select("x").distinct(), "different-vectors")
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    lengths = fit.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).where("length > 0")
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None or usual["n"] < 2:
        return spark.createDataFrame([], schema)
    n = usual["n"]
    fit, grid = (df.where(F.size("x") == usual["length"]) for df in (fit, grid))
    sums = _summed(fit, lambda x: x.sum(axis=0, keepdims=True))[0]

    def scatter(x: np.ndarray) -> np.ndarray:
        near = _centred(x, n, sums)
        return near.T @ near

    covariance = _summed(fit, scatter) / n
    variances, directions = rotate_apart(pivoted_cholesky(covariance))
    count = min(components, len(variances))
    weights = directions[:, :count] / np.sqrt(variances[:count])

    def check(x: np.ndarray) -> np.ndarray:  # the mean of the whitened vectors is 0
        white = _centred(x, n, sums) @ weights
        return white.T @ white

    error = float(np.abs(_summed(fit, check) / n - np.eye(count)).max())
    return grid.mapInArrow(_whitened(n, sums, weights, variances[:count] / np.trace(covariance), error), schema)

"""Embedding vectors on an integer grid, so that sums and distances over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest integer component: squared distances over 64 such components still fit 64-bit integers.
LARGEST = 2**27


def is_usable(vector: Column) -> Column:
    """True where a vector is there and each of its components is a finite number."""
    bad = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def on_grid(df: DataFrame, id_col: str, vector_col: str, size: int | None = None) -> DataFrame:
    """``id`` and ``x`` = floor(64 * component) of the usable vectors, of those with ``size`` components if it is given.

    A component beyond LARGEST stops the job, as results over it would no longer be exact.
    """
    vector = F.col(vector_col)
    cell = lambda c: F.floor(c.cast("double") * 64)
    kept = df.where(is_usable(vector) & (F.lit(True) if size is None else F.size(vector) == size))
    fits = F.forall(vector, lambda c: F.abs(c.cast("double") * 64) < LARGEST)
    checked = F.when(fits, F.transform(vector, cell)).otherwise(
        F.raise_error(F.lit(f"a component beyond {LARGEST // 64} has no exact distances")))
    return kept.select(F.col(id_col).cast("long").alias("id"), checked.alias("x"))


def matrix(column: pa.ListArray) -> np.ndarray:
    """A column of vectors of one length as rows of a matrix."""
    cells = column.flatten().to_numpy(zero_copy_only=False)
    return cells.reshape(len(column), -1) if len(column) else cells.reshape(0, 0)

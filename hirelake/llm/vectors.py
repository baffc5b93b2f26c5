"""Helpers for tables of embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows that a rotation is fitted on, at most. It decides speed only, never results.
ROTATION_SAMPLE = 4096


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite components; false for null and empty ones."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sound & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long lists as a matrix of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def rotation(vectors: DataFrame, vector: str) -> np.ndarray:
    """The right singular vectors of a bounded sample, strongest direction first, as columns."""
    rows = vectors.select(vector).orderBy(F.xxhash64(vector)).limit(ROTATION_SAMPLE).toArrow()
    if not rows.num_rows:
        return np.eye(1)
    values, axes = np.linalg.eigh((m := matrix(rows.column(0))).T @ m)
    return axes[:, np.argsort(-values)]

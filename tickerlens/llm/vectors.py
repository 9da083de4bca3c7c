"""Clean vectors, and blocks of them to compare."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that have a direction.

    Left out are vectors that are null, zero or hold a null or a non-finite
    component.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select("vec_id", x.alias("embedding")).where(finite & F.exists(x, lambda v: v != 0))


def lengths(good: DataFrame) -> list[int]:
    """Numbers of components that vectors have; each is a space of its own.  0 if there are no vectors."""
    found = good.select(F.size("embedding").alias("n")).distinct().collect()
    return sorted(r["n"] for r in found) or [0]


def directions(x: np.ndarray) -> np.ndarray:
    """Rows of ``x``, none of them zero, at length 1.

    Their largest components are taken out first, so that squares of very small
    or very large ones stay in range.
    """
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.empty((0, 0))

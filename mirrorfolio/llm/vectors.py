"""Vectors as whole numbers, so that sums and products are the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
LARGEST = 1 << 26  # scaled components are held within this, which keeps inner products in 64 bits


def integer_vectors(table: DataFrame, *others: str | Column, scale: int = SCALE) -> DataFrame:
    """``x``, the components of ``embedding`` times ``scale``, rounded down, with the columns ``others``.

    Rows whose vector is null or holds null or non-finite components are left out.
    """
    sound = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    whole = F.transform("vector", lambda c: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(c * scale))).cast("int"))
    vector = F.col("embedding").cast("array<double>").alias("vector")
    names = [c if isinstance(c, str) else table.select(c).columns[0] for c in others]
    return table.select(vector, *others).where(sound).select(*names, whole.alias("x"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of ``width`` numbers each as the rows of a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), width)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers without rounding, by the quickest arithmetic that holds the result."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(1, a.shape[-1])
    if most < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    kind = np.int64 if most < 1 << 63 else object
    return a.astype(kind) @ b.astype(kind)

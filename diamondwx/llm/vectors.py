"""Vectors in Spark columns: which of them can be compared, samples of them, and numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Vectors that are neither null nor hold null, NaN or infinite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~odd


def matrix(column: pa.Array | pa.ChunkedArray, width: int, kind: type = np.float64) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(kind, copy=False).reshape(len(column), width)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    ends = np.arange(len(rows) + 1) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))


def ranked(found: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first k rows of each query_id, with their rank from 1."""
    first = Window.partitionBy("query_id").orderBy(*order)
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)

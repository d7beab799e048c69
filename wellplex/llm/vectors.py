"""Columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellplex.llm.arrays import ranges


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in double precision, shorter ones with zeros at the end, and whether each is whole: not null, without null or non-finite components."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    whole = np.asarray(column.is_valid()).astype(bool)
    if len(column) and (lengths == width).all():
        rows = values.reshape(-1, width)
    else:
        rows = np.zeros((len(column), width))
        rows[np.repeat(np.arange(len(column)), lengths), ranges(np.zeros(len(column), np.int64), lengths)] = values
    whole &= np.isfinite(rows).all(axis=1)
    return np.where(whole[:, None], rows, 0), whole


def width_of(rows: DataFrame, vector: str) -> int:
    """The length of the longest vector, at least 1."""
    return max(1, rows.agg(F.max(F.size(vector))).first()[0] or 1)

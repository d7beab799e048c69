"""Cut the batches that Spark hands to Python into parts, so that results of large images never pile up."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pandas as pd

PART = 4_000_000
"""Bytes of a file, or values of a stack, that one part holds; a larger one makes a part of its own."""

Rows = TypeVar("Rows", pd.Series, pd.DataFrame)


def parts(rows: Rows, images: pd.Series, limit: int = PART) -> Iterator[Rows]:
    """The rows in order, in parts whose ``images`` hold about ``limit`` values."""
    sizes = np.array([0 if x is None else len(x) for x in images], dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = (np.flatnonzero(np.diff(part)) + 1).tolist()
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        yield rows.iloc[start:end]

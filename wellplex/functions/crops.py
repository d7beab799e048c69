"""Expressions and Arrow-batched functions over cell crops.

A crop is ``struct<shape: array<int>, dtype: string, data: binary>`` holding
a float32 array in row-major order: planes NucleusMask, CellMask, DNA, AGP,
ER, Mito, RNA. Checks on the layout are native expressions; decoding pixels
is done by NumPy inside vectorised pandas functions, one Arrow batch at a
time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wellplex.functions.keys import col_or_name
from wellplex.functions.regions import largest_region_area


def n_values(crop: Column | str = "crop") -> Column:
    """Product of the crop shape; null when the shape is null."""
    shape = col_or_name(crop).getField("shape")
    return F.aggregate(shape, F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))


def is_valid(crop: Column | str = "crop") -> Column:
    """No field null, dtype float32 and exactly 4 bytes per value."""
    c = col_or_name(crop)
    ok = (
        c.isNotNull()
        & c.getField("shape").isNotNull()
        & c.getField("dtype").isNotNull()
        & c.getField("data").isNotNull()
        & (c.getField("dtype") == F.lit("float32"))
        & (F.octet_length(c.getField("data")).cast("long") == F.lit(4) * n_values(c))
    )
    return F.coalesce(ok, F.lit(False))


def _planes(data: bytes, shape) -> np.ndarray | None:
    shape = [int(s) for s in shape]
    if not shape:
        return None
    arr = np.frombuffer(data, dtype="<f4")
    return arr.reshape(shape[0], math.prod(shape[1:])) if shape[0] > 0 else None


@F.pandas_udf(T.ArrayType(T.FloatType()))
def _plane(data: pd.Series, shape: pd.Series, index: pd.Series) -> pd.Series:
    out = []
    for d, s, i in zip(data, shape, index):
        if d is None or s is None or i is None or pd.isna(i):
            out.append(None)
            continue
        planes = _planes(d, s)
        i = int(i)
        if planes is None or i < 0 or i >= planes.shape[0]:
            out.append(None)
        else:
            out.append(planes[i].astype(np.float32))
    return pd.Series(out, dtype=object)


def plane(crop: Column | str, index: Column | int) -> Column:
    """Values of plane ``index`` in row-major order; null for an invalid
    crop or a missing plane."""
    c = col_or_name(crop)
    i = F.lit(index) if isinstance(index, int) else index
    data = F.when(is_valid(c), c.getField("data"))  # the function sees every row, so an invalid crop must reach it as null
    return _plane(data, c.getField("shape"), i)


AREAS = T.StructType(
    [T.StructField("nucleus_area", T.LongType()), T.StructField("cell_area", T.LongType())]
)


@F.pandas_udf(AREAS)
def _mask_areas(data: pd.Series, shape: pd.Series) -> pd.DataFrame:
    nuc, cell = [], []
    for d, s in zip(data, shape):
        if d is None or s is None or len(s) < 2 or s[0] < 2:
            nuc.append(None)
            cell.append(None)
            continue
        masks = np.frombuffer(d, dtype="<f4").reshape(2, int(s[1]), math.prod(int(n) for n in s[2:]))
        nuc.append(largest_region_area(masks[0] > 0))
        cell.append(largest_region_area(masks[1] > 0))
    return pd.DataFrame({"nucleus_area": pd.array(nuc, dtype="Int64"), "cell_area": pd.array(cell, dtype="Int64")})


def mask_areas(crop: Column | str = "crop") -> Column:
    """Areas of the largest 8-connected region of the nucleus mask (plane 0)
    and the cell mask (plane 1); null for an invalid crop or one with fewer
    than two planes. Only the two masks of a crop go to Python."""
    c = col_or_name(crop)
    data, shape = c.getField("data"), c.getField("shape")
    n_plane = F.aggregate(F.filter(shape, lambda _, i: i > 0), F.lit(1).cast("long"), lambda acc, x: acc * x.cast("long"))
    masks = F.substring(data, F.lit(1), F.least(F.lit(8) * n_plane, F.octet_length(data).cast("long")).cast("int"))
    return F.when(is_valid(c), _mask_areas(F.when(is_valid(c), masks), shape))


CHANNEL_MEANS = ["dna", "agp", "er", "mito", "rna"]


@F.pandas_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in CHANNEL_MEANS]))
def _channel_means(data: pd.Series, shape: pd.Series) -> pd.DataFrame:
    rows = np.full((len(data), len(CHANNEL_MEANS)), np.nan)
    for k, (d, s) in enumerate(zip(data, shape)):
        planes = None if d is None or s is None else _planes(d, s)
        if planes is not None and planes.shape[0] == 7 and (inside := planes[1] > 0).any():
            rows[k] = planes[2:, inside].mean(axis=1, dtype=np.float64)
    return pd.DataFrame({c: pd.array(x, dtype="Float64") for c, x in zip(CHANNEL_MEANS, rows.T)})


def channel_means(crop: Column | str = "crop") -> Column:
    """Mean of each channel over the pixels of the cell mask; null where the mask has none, or the crop isn't valid or of seven planes."""
    c = col_or_name(crop)
    return _channel_means(F.when(is_valid(c), c.getField("data")), c.getField("shape"))

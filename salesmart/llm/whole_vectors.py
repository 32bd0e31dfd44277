"""Vectors on a grid of whole numbers, on which sums and distances are exact."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Grid steps for a difference of 1.
STEPS = 1024


def on_grid(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a column, ``width`` components a row, each rounded down to the grid."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * values).astype(np.int64).reshape(-1, width)


def measurable(vectors: DataFrame, width: int) -> DataFrame:
    """The rows whose ``embedding`` has ``width`` components, none of them null or not
    finite, or so large (for 64 components, from 185,000 on) that the square of a
    distance could exceed a 64-bit number."""
    limit = isqrt(2 ** 61 // max(1, width)) // STEPS
    return vectors.where(
        (F.size("embedding") == width)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < limit, F.lit(False))))


def as_list(column: pa.Array) -> pa.Array:
    """A column of one row that holds all values of ``column``."""
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)

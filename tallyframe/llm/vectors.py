"""Vector columns: which rows can be compared, and how tasks read them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """True where a vector is there and none of its components is null, NaN or infinite."""
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(good, F.lit(False))


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """The vectors of a list column as rows of doubles; missing last components are 0."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.asarray(column.value_lengths())
    if len(values) == len(column) * dims:
        return values.reshape(-1, dims)
    out = np.zeros((len(column), dims))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out

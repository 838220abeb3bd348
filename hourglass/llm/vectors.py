"""Vectors in array columns: which rows can be used, and their matrix inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """True for an array without NULL, NaN or infinite entries; an empty array is finite, a NULL one is not."""
    return F.coalesce(F.forall(vector, lambda x: (x > float("-inf")) & (x < float("inf"))), F.lit(False))


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row for each vector, as wide as the longest; a shorter vector is filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out

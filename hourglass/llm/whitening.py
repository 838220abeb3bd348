"""Whitening of embeddings with an exact covariance."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from hourglass.llm.vectors import is_finite, matrix
from hourglass.session import materialize

#: Rows whose bits are compared at a time.
ROWS = 8192
#: Components whose variance is a smaller share of the whole than this have none but for rounding.
LEAST_SHARE = 1e-12


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of an integer matrix, exactly, as an array of Python integers.

    Each column is shifted to start at 0 and cut into its bits, and each bit's values over all rows are packed into
    words.  The product of two columns is then the number of rows in which both bits are set, for each pair of
    bits, times the weight of the pair.  The shifts are undone at the end.
    """
    dims, low = x.shape[1], x.min(axis=0)
    raised = (x - low).T
    bits = max(1, int(raised.max()).bit_length())
    planes = np.packbits(raised[:, None] >> np.arange(bits)[:, None] & 1, axis=2)
    planes = np.pad(planes.reshape(dims * bits, -1), ((0, 0), (0, -planes.shape[2] % 8)))
    planes = np.ascontiguousarray(planes).view(np.uint64)
    both = np.zeros((dims * bits,) * 2, np.int64)
    for k, plane in enumerate(planes):
        both[k, k:] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    both = np.triu(both, 1).T + both
    both = both.reshape(dims, bits, dims, bits)
    total = sum(both[:, i, :, j].astype(object) << (i + j) for i in range(bits) for j in range(bits))
    low, sums = low.astype(object), raised.sum(axis=1).astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + len(x) * np.outer(low, low)


def moments(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and cross-products of the integer vectors in ``vector``, as exact integers.

    Each task sends one row for each pair of dimensions, whatever the number of its vectors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                x = matrix(batch.column(0).slice(at, ROWS))
                # A column of ones makes the sums and the number of rows products too.
                part = cross_products(np.column_stack([np.ones(len(x), np.int64), x]))
                if len(part) > len(total):
                    total, part = part, total
                total[:len(part), :len(part)] += part
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_arrays([i, j, pa.array(map(Decimal, total[i, j]), pa.decimal128(38))], ["i", "j", "value"])

    sums = rows.select("vector").mapInArrow(count, "i long, j long, value decimal(38,0)").groupBy("i", "j").agg(F.sum("value").alias("value"))
    found = sums.collect()
    table = np.zeros((max((r.j for r in found), default=0) + 1,) * 2, object)
    for i, j, value in found:
        table[i, j] = table[j, i] = int(value)
    return table[0, 0], table[0, 1:], table[1:, 1:]


def axes(n: int, sums: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Variances, from the largest, and unit vectors (columns) of the principal components.

    The products are centred as integers, so no digit is lost when the mean is far from 0."""
    centred = n * products - np.outer(sums, sums)
    values, vectors = np.linalg.eigh((centred / n / n).astype(float) if n and len(sums) else np.zeros((0, 0)))
    return values[::-1], vectors[:, ::-1]


def whiten(rows: DataFrame, vector_col: str = "vector", components: int = 8) -> DataFrame:
    """``rows`` with usable vectors, projected on the principal components and scaled to variance 1.

    ``vector_col`` holds arrays of integers (scale and round real ones first).  The covariance (divisor n) is worked
    out exactly.  Only it, one number for each pair of dimensions, reaches the driver; the components go back to the
    rows with the task's code.

    Adds ``n`` (vectors used), ``deviation`` (decimal: the sum over the dimensions of (n * x - sum) squared, exact),
    ``whitened`` (an array of doubles, the component of largest variance first), ``explained`` (an array: each
    component's share of the variance) and ``identity_error``, the largest entry by which the covariance of the
    result differs from the identity.  They replace columns of these names.

    Rows whose vector is NULL or has a NULL entry are left out; repeated rows count each time.  Shorter vectors
    count as filled up with zeros.  There are fewer components where the vectors vary in fewer directions, none if
    all are equal; ``identity_error`` is then NULL.  An empty table stays empty.
    """
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    used = rows.where(is_finite(F.col(vector_col)))
    n, sums, products = moments(used.select(F.col(vector_col).cast("array<long>").alias("vector")))
    variances, vectors = axes(n, sums, products)
    share = variances / max(variances.sum(), np.finfo(float).tiny)
    count = int((share[:components] > LEAST_SHARE).sum())
    scaled = vectors[:, :count] / np.sqrt(variances[:count])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["_vector"])
            far = n * np.pad(x, ((0, 0), (0, len(sums) - x.shape[1]))) - sums.astype(np.int64)
            exact = far if (far.astype(float) ** 2).sum(axis=1).max(initial=0) < 2 ** 62 else far.astype(object)
            deviation = pa.array(map(Decimal, (exact * exact).sum(axis=1).tolist()), pa.decimal128(38))
            whitened = pa.FixedSizeListArray.from_arrays((far / n @ scaled).ravel(), count).cast(pa.list_(pa.float64())) if count else pa.array(
                [[]] * len(x), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["_row"], deviation, whitened], ["_row", "deviation", "whitened"])

    kept = [c for c in rows.columns if c not in added]
    packed = used.select(F.struct(*kept).alias("_row"), F.col(vector_col).cast("array<long>").alias("_vector"))
    schema = StructType([packed.schema["_row"], StructField("deviation", DecimalType(38, 0)), StructField("whitened", ArrayType(DoubleType()))])
    found = materialize(packed.mapInArrow(project, schema), "whitened")
    w = [F.element_at("whitened", k + 1) for k in range(count)]
    entries = [F.abs(F.covar_pop(w[i], w[j]) - int(i == j)) for i in range(count) for j in range(i, count)]
    error = found.agg(F.array_max(F.array(*entries))).first()[0] if entries else None
    return found.select("_row.*", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        F.lit(share[:count].tolist()).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"))

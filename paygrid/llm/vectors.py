"""Reading embedding vectors: which rows take part, and vectors as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBERS_AT_ONCE = 1_000_000


def is_finite(vector: str) -> Column:
    """The vector is there and so is every entry, none of them NaN or infinite."""
    inside = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(F.col(vector).isNotNull() & inside, F.lit(False))


def as_integers(vector: str, scale: int) -> Column:
    """Every entry, read as a double, times ``scale`` and rounded down to a long."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(scale)))


def longest(vectors: DataFrame, vector: str) -> int:
    """Entries of the longest vector; 0 for an empty table."""
    return vectors.agg(F.max(F.size(vector))).first()[0] or 0


def pieces(batches: Iterable[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a million entries at most, whatever the vectors' length."""
    rows = max(1, NUMBERS_AT_ONCE // max(dims, 1))
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def matrix(vectors: pa.Array, dims: int, dtype: type = np.float64) -> np.ndarray:
    """One row per vector; a vector shorter than ``dims`` ends in zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    if (sizes == dims).all():
        return flat.reshape(-1, dims)
    out = np.zeros((len(sizes), dims), dtype)
    out[np.arange(dims) < sizes[:, None]] = flat
    return out


def as_lists(rows: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    offsets = np.arange(0, rows.size + 1, max(rows.shape[1], 1), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(rows).ravel()))


def one_per_id(vectors: DataFrame, *columns: str) -> DataFrame:
    """One row for each ``vec_id``: of several, the one with the largest named columns, in their order."""
    best = F.max(F.struct(*columns)).alias("best")
    return vectors.groupBy("vec_id").agg(best).select("vec_id", *[F.col(f"best.{c}") for c in columns])

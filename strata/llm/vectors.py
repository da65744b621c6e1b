"""Vectors of integers as compact blocks that many passes can read."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.store import materialize

#: A block holds about this many numbers.
BLOCK_NUMBERS = 1 << 18


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, and none of its entries is NULL, NaN or infinite."""
    ordinary = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & ordinary, F.lit(False))


def length_of(vectors: DataFrame, column: str) -> int:
    """The length that all vectors share; 0 without vectors."""
    low, high = vectors.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if low != high:
        raise ValueError(f"the vectors have between {low} and {high} entries; all must have equally many")
    return low or 0


def rows_of(column: pa.Array, length: int) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length)


def blocks(vectors: DataFrame, column: str, length: int) -> DataFrame:
    """The vectors of a column of ``array<long>`` as stored blocks of 64-bit integers, in ``block``."""
    step = max(1, BLOCK_NUMBERS // max(1, length))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = rows_of(batch.column(0), length)
            for start in range(0, len(rows), step):
                yield pa.RecordBatch.from_arrays([pa.array([rows[start:start + step].tobytes()])], ["block"])

    return materialize(vectors.select(column).mapInArrow(pack, "block binary"))

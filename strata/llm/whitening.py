"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The covariance matrix V is never built.  All that is computed over the vectors is
its product with a narrow matrix Q: every task adds up XᵀXQ over its own centred
vectors.  A block of directions, a few more than asked for, is passed through a
Chebyshev polynomial of V, which is small over the unwanted part of the spectrum
and grows fast above it.  Then the block is made orthonormal, and the best
approximations inside it (Rayleigh-Ritz) are taken.  This is repeated until the
residuals of all wanted components prove them exact to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.vectors import blocks, length_of, rows_of

#: Directions beyond those asked for, which speed up convergence.
EXTRA = 8
#: Passes of one polynomial, and of the estimate of the smallest eigenvalue.
DEGREE, BOUND_STEPS = 10, 12
#: Residuals may be this large against the greatest eigenvalue.
TOLERANCE = 1e-13
MOST_ROUNDS = 200


@dataclass(frozen=True)
class Vectors:
    """Stored blocks of ``n`` integer vectors with the given sums."""

    stored: DataFrame
    length: int
    n: int
    sums: list[int]

    @classmethod
    def of(cls, vectors: DataFrame, column: str) -> Vectors:
        length = length_of(vectors, column)
        stored = blocks(vectors, column, length)
        ones = _total(stored, length, lambda x: np.vstack([np.full(1, len(x)), x.sum(axis=0)[:, None]]), 1, "long")
        n, *sums = ones.ravel().tolist() if length else [0]
        return cls(stored, length, n, sums)

    def centred(self) -> Callable[[np.ndarray], np.ndarray]:
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return lambda x: (x - whole) - rest

    def total(self, part: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
        """The sum of ``part`` over all blocks of centred vectors, divided by ``n``."""
        centred = self.centred()
        return _total(self.stored, self.length, lambda x: part(centred(x)), width, "double") / self.n

    def times(self, q: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``q``."""
        return self.total(lambda x: x.T @ (x @ q), q.shape[1])

    @cached_property
    def variance(self) -> float:
        """The trace of the covariance matrix."""
        return float(self.total(lambda x: np.square(x).sum().reshape(1, 1), 1)[0, 0])


def _total(stored: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum over all blocks of a matrix with ``width`` columns.  Each task sends one, and Spark adds them up by row."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for block in batch.column(0):
                one = part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, length))
                out = one if out is None else out + one
        if out is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(out)), pa.int32()), *map(pa.array, out.T.copy())],
                                             ["row", *(f"c{j}" for j in range(width))])

    columns = [f"c{j}" for j in range(width)]
    sums = (stored.mapInArrow(partial, ", ".join(["row int", *(f"{c} {kind}" for c in columns)]))
            .groupBy("row").agg(*[F.sum(c) for c in columns]).collect())
    return np.array([row[1:] for row in sorted(sums)]).reshape(-1, width)


def least_eigenvalue(vectors: Vectors, random: np.random.Generator) -> float:
    """A lower estimate of V's smallest eigenvalue, by the Lanczos process."""
    steps = min(BOUND_STEPS, vectors.length)
    q = np.zeros((vectors.length, steps))
    diagonal, beside, new = [], [], random.standard_normal(vectors.length)
    for j in range(steps):
        q[:, j] = new / np.linalg.norm(new)
        new = vectors.times(q[:, j:j + 1])[:, 0]
        diagonal.append(q[:, j] @ new)
        for _ in range(2):
            new = new - q[:, :j + 1] @ (q[:, :j + 1].T @ new)
        beside.append(np.linalg.norm(new))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
    k = len(diagonal)
    values, ways = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:k - 1], 1) + np.diag(beside[:k - 1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(ways[-1, 0])))


def damped(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, vq: np.ndarray, low: float, high: float,
           top: float) -> np.ndarray:
    """``q`` after a Chebyshev polynomial of V that is least between ``low`` and ``high``
    and about 1 at ``top``; ``vq`` is V times ``q``."""
    half, middle = (high - low) / 2, (high + low) / 2
    first = scale = half / (top - middle)
    before, now = q, (vq - middle * q) * scale / half
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (times(now) - middle * now) * 2 * following / half - scale * following * before
        scale = following
    return now


def leading_components(vectors: Vectors, count: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of V, falling, and their unit eigenvectors as columns.

    There are ``count``, or as many as the vectors have entries.  The sign of a
    column is such that its largest entry is positive.
    """
    count = min(count, vectors.length)
    random = np.random.default_rng(seed)
    q = np.linalg.qr(random.standard_normal((vectors.length, min(vectors.length, count + EXTRA))))[0]
    low = None
    for _ in range(MOST_ROUNDS):
        vq = vectors.times(q)
        inner = q.T @ vq
        values, ways = np.linalg.eigh((inner + inner.T) / 2)
        values, ways = values[::-1], ways[:, ::-1]
        q, vq = q @ ways, vq @ ways
        residual = np.linalg.norm(vq - q * values, axis=0)[:count].max()
        if residual <= TOLERANCE * values[0]:
            q = q[:, :count]
            return values[:count], q * np.sign(q[np.abs(q).argmax(axis=0), np.arange(count)])
        if low is None:
            low = least_eigenvalue(vectors, random)
        high = max(values[-1], low + 1e-6 * values[0])
        q = np.linalg.qr(damped(vectors.times, q, vq, low, high, values[0]))[0]
    raise ArithmeticError(f"a residual of {residual} is left after {MOST_ROUNDS} rounds")


@dataclass(frozen=True)
class Whitening:
    """``axes`` turns centred vectors into whitened ones; ``explained`` is each component's share of the variance."""

    n: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]
    identity_error: float

    def apply(self, vector: Column) -> Column:
        """A struct of ``whitened``, the components in turn, and ``deviation``: the squared
        distance from the mean, times ``n`` squared (NULL if it doesn't fit a long)."""
        n, sums, axes = self.n, np.array(self.sums, np.int64), self.axes

        @F.arrow_udf(T.StructType([T.StructField("deviation", T.LongType()),
                                   T.StructField("whitened", T.ArrayType(T.DoubleType()))]))
        def whiten(vector: pa.Array) -> pa.Array:
            away = n * rows_of(vector, len(sums)) - sums
            white = (away / n) @ axes
            fits = np.square(away.astype(float)).sum(axis=1) < 2.0**63
            ends = pa.array(np.arange(len(vector) + 1) * axes.shape[1], pa.int32())
            return pa.StructArray.from_arrays(
                [pa.array(np.square(away).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(ends, pa.array(white.ravel()))],
                ["deviation", "whitened"])

        return whiten(vector)


def fit(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """Learn the whitening of a column of ``array<long>`` from all its vectors.

    None may be NULL or hold NULL, and all must be equally long.  Directions in
    which the vectors don't vary can't be whitened, so there may be fewer
    components than asked for; there are none for an empty table.
    """
    every = Vectors.of(vectors, column)
    if not every.n or not every.variance:
        return Whitening(every.n, every.sums, np.zeros((every.length, 0)), [], 0.0)
    values, axes = leading_components(every, components)
    varies = values > 1e-12 * values[0]
    values, axes = values[varies], axes[:, varies]
    axes = axes / np.sqrt(values)
    covariance = every.total(lambda x: (x @ axes).T @ (x @ axes), len(values))
    return Whitening(every.n, every.sums, axes, (values / every.variance).tolist(),
                     float(np.abs(covariance - np.eye(len(values))).max()))

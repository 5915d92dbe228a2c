"""Whitening of embeddings: projection on their leading principal components, scaled to unit variance.

Vectors are first rounded down to multiples of a fixed step and held as whole numbers, so sums over any
number of them are exact. Every distinct vector counts once, whatever the number of its copies.

The covariance matrix is never formed, since squaring would cost half the digits. Each task reduces
the centred rows of its part to a triangular factor by QR; factors are stacked and reduced again, a few
at a time, until one is left. Its singular values and directions (:mod:`varlake.llm.bidiagonal`) are the
standard deviations and the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varlake.llm.bidiagonal import leading_directions
from varlake.sources.scratch import materialize

STEPS = 256
"""Steps per unit that entries are rounded down to."""
FACTORS = 16
"""Triangular factors that one task stacks."""
LARGEST = 2**62
"""Whole numbers from which on 64 bits might not do."""


@dataclass(frozen=True)
class Whitening:
    """What a fit found: ``n`` distinct vectors, their ``sums`` per dimension, the components as columns
    of ``directions``, the ``variances`` along them and the variance in ``total``, all in steps."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``, exactly: in 64 bits if they hold it, else as Python's numbers."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums.tolist()), default=0)
        return self.n * (x if largest < LARGEST else x.astype(object)) - self.sums

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """One row per row of ``x``, one column per component."""
        return (self.deviations(x).astype(float) / self.n) @ (self.directions / np.sqrt(self.variances))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def whole_vectors(vectors: DataFrame, key: str, vector: str, steps: int = STEPS) -> DataFrame:
    """``key`` and ``x``, the vector in whole steps, for every usable row.

    Rows without a vector, or with NULL, NaN, infinite or (beyond 64 bits) too large entries, are left out.
    """
    scaled = F.transform(F.col(vector), lambda c: c.cast("double") * steps)
    fits = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < float(LARGEST), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & fits).select(key, F.transform(scaled, lambda c: F.floor(c)).alias("x"))


def _sums(fit: DataFrame, size: int) -> np.ndarray:
    """Exact sums per dimension. Upper and lower halves of the numbers are added apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros((2, size), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            high += (x >> 32).sum(axis=0)
            low += (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(high), pa.array(low)], names=["at", "high", "low"])

    halves = fit.select("x").mapInArrow(run, "at int, high bigint, low bigint").groupBy("at")
    rows = halves.agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]).orderBy("at").collect()
    sums = [(int(r.high) << 32) + int(r.low) for r in rows]
    return np.array(sums, np.int64 if max(map(abs, sums), default=0) < LARGEST else object)


def _triangle(fit: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of all centred rows of ``fit``."""
    size = len(sums)
    centre = Whitening(n, sums, np.empty((size, 0)), np.empty(0), 0.0)

    def reduced(blocks: Iterator[np.ndarray]) -> np.ndarray:
        factor = np.zeros((0, size))
        for block in blocks:
            factor = np.linalg.qr(np.vstack([factor, block]), mode="r")
        return factor

    def rows_of(factor: np.ndarray, task: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([task], pa.int64()), pa.array([factor.ravel().tolist()], pa.list_(pa.float64()))], names=["task", "factor"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centred = (centre.deviations(_matrix(b.column(0), size)).astype(float) / n for b in batches if b.num_rows)
        yield rows_of(reduced(centred), TaskContext.get().partitionId())

    def stack(factors: pa.Table) -> pa.Table:
        task = factors["task"][0].as_py() // FACTORS
        blocks = (np.array(f.as_py()).reshape(-1, size) for f in factors["factor"])
        return pa.Table.from_batches([rows_of(reduced(blocks), task)])

    schema = "task bigint, factor array<double>"
    factors = materialize(fit.sparkSession, fit.select("x").mapInArrow(run, schema), "factors")
    tasks = factors.agg(F.max("task")).first()[0] + 1
    while tasks > 1:
        factors = factors.groupBy(F.floor(F.col("task") / FACTORS)).applyInArrow(stack, schema)
        tasks = -(-tasks // FACTORS)
    found = np.array(factors.first().factor).reshape(-1, size)
    return np.vstack([found, np.zeros((size - len(found), size))])


def fit_whitening(fit: DataFrame, components: int) -> Whitening | None:
    """Fits on the distinct vectors ``x`` of ``fit``, all of one length; None without any."""
    n = fit.count()
    if not n:
        return None
    sums = _sums(fit, len(fit.first().x))
    factor = _triangle(fit, n, sums)
    squares, directions = leading_directions(factor, components)
    return Whitening(n, sums, directions, squares / n, float(np.sum(factor**2)) / n)


def identity_error(fit: DataFrame, whitening: Whitening) -> float:
    """The largest entry, sign aside, of the whitened vectors' covariance less the identity."""
    size, count = whitening.directions.shape
    if not count:
        return 0.0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((count + 1, count + 1))
        for batch in batches:
            y = whitening.whitened(_matrix(batch.column(0), size))
            y = np.column_stack([y, np.ones(len(y))])
            products += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(range(products.size), pa.int32()), pa.array(products.ravel())], names=["at", "product"])

    rows = fit.select("x").mapInArrow(run, "at int, product double").groupBy("at").agg(F.sum("product")).orderBy("at").collect()
    products = np.array([r[1] for r in rows]).reshape(count + 1, count + 1) / whitening.n
    means = products[:count, count]
    return float(np.abs(products[:count, :count] - np.outer(means, means) - np.eye(count)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4, steps: int = STEPS) -> DataFrame:
    """Per usable row and component: ``key``, ``component`` (from 1, by falling variance), ``n`` (distinct
    vectors), ``deviation`` (squared distance from the mean, times n squared, in steps), ``whitened``,
    ``explained`` (the component's share of all variance) and ``identity_error``, the same for all rows.

    Rows that :func:`whole_vectors` leaves out, and vectors of another length than most, get no rows.
    Repeated rows get rows each. Components without variance are left out: a table whose vectors are all
    the same gives no rows, as an empty one does. A ``deviation`` beyond 64 bits is NULL.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, key, vector, steps)
    fit = materialize(spark, rows.select("x").distinct(), "distinct-vectors")
    length = fit.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    found = fit_whitening(fit.where(F.size("x") == length.length), components) if length and length.length else None
    schema = T.StructType([vectors.schema[key], *[T.StructField(c, t) for c, t in (
        ("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType()),
        ("whitened", T.DoubleType()), ("explained", T.DoubleType()), ("identity_error", T.DoubleType()))]])
    if found is None or not len(found.variances):
        return spark.createDataFrame([], schema)
    size, count = found.directions.shape
    error = identity_error(fit.where(F.size("x") == size), found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            apart = found.deviations(x)
            if size * int(np.abs(apart).max(initial=0)) ** 2 < LARGEST:
                deviation = pa.array((apart**2).sum(axis=1).astype(np.int64))
            else:
                exact = (apart.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([d if d < 2**63 else None for d in exact], pa.int64())
            at = np.repeat(np.arange(len(x)), count)
            component = np.tile(np.arange(count), len(x))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at)), pa.array(component + 1, pa.int32()), pa.array(np.full(len(at), found.n)), deviation.take(pa.array(at)),
                pa.array(found.whitened(x).ravel()), pa.array((found.variances / found.total)[component]), pa.array(np.full(len(at), error)),
            ], names=schema.names)

    return rows.where(F.size("x") == size).mapInArrow(run, schema)

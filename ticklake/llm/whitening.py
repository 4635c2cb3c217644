"""Whiten embeddings: project them on principal components, each with variance 1.

Covariances come from variances alone: half of var(a + b) - var(a) - var(b) is the covariance
of a and b. Tasks add up exact integer squares, for every dimension and every sum of two, and
only these totals, a few thousand numbers at any data size, reach the driver for the
eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.components import stored
from ticklake.llm.text import read_table
from ticklake.llm.workers import map_batches
from ticklake.session import job_dir

STEPS = 256  # entries are rounded down to whole steps of 1 / 256
LARGEST = float(1 << 32)
COMPONENTS = 4
ROWS_AT_ONCE = 4096

_RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
           "explained double, identity_error double")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sum over all vectors of what ``measure`` gives for a matrix of them, number by number."""
    as_arrow = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in _slices(batches):
            part = measure(_matrix(batch.column(0)))
            part = part if kind == "double" else part.astype(object)  # whole numbers without bound
            total = part if total is None else total + part
        if total is not None:
            values = total.tolist() if kind == "double" else [Decimal(v) for v in total]
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "total": pa.array(values, as_arrow)})

    sums = map_batches(vectors.select("x"), partial, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [row.total for row in sorted(sums.collect())]


def _pair_squares(centre: np.ndarray, wide: bool) -> Callable[[np.ndarray], np.ndarray]:
    """Squares of each centred dimension, then of the sum of each two, added over the rows."""

    def measure(x: np.ndarray) -> np.ndarray:
        z = (x - centre).T
        z = np.ascontiguousarray(z.astype(object) if wide else z)
        squares = [(z * z).sum(axis=1)]
        squares += [((z[i + 1:] + z[i]) ** 2).sum(axis=1) for i in range(len(z) - 1)]
        return np.concatenate(squares)

    return measure


def covariance(n: int, sums: list[int], centre: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix from exact totals, each entry rounded once."""
    width = len(sums)
    off = [s - n * c for s, c in zip(sums, centre)]  # what the whole-number centre leaves over
    own, both, result = squares[:width], iter(squares[width:]), np.empty((width, width))
    variance = lambda total, rest: n * total - rest * rest  # times n squared
    for i in range(width):
        result[i, i] = variance(own[i], off[i]) / (n * n)
        for j in range(i + 1, width):
            twice = variance(next(both), off[i] + off[j]) - variance(own[i], off[i]) - variance(own[j], off[j])
            result[i, j] = result[j, i] = twice / (2 * n * n)
    return result


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``, one row per
    usable embedding row and component.

    Each distinct vector, in whole steps of 1 / 256, counts once in the fit: ``n`` of them.
    ``deviation`` is the exact squared distance to their mean, times n squared (null from
    10^38), ``whitened`` the value on the component, ``explained`` the component's share of
    all variance, and ``identity_error`` how far the measured covariance of the fitted
    ``whitened`` values is from the identity. Rows are left out if their vector is null or
    empty, holds a null, NaN, infinite or enormous entry (``LARGEST``), or has not the
    commonest length. Components without variance are left out too, so a table with one
    distinct vector, or none, gives no rows. Repeated and null ids are passed through.
    """
    spark = embeddings.sparkSession
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))  # NaN is above all numbers
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    vectors = embeddings.where(F.size("embedding") > 0).where(usable).select("vec_id", steps.alias("x"))
    fit = stored(vectors.select("x").distinct(), f"{job_dir(spark, 'whitening')}/distinct")
    lengths = fit.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if lengths is None:
        return spark.createDataFrame([], _RESULT)
    width, n = lengths
    fit, vectors = fit.where(F.size("x") == width), vectors.where(F.size("x") == width)

    sums = [int(v) for v in _totals(fit, lambda x: x.sum(axis=0), "decimal(38,0)")]
    largest = int(fit.agg(F.max(F.greatest(F.array_max("x"), -F.array_min("x")))).first()[0])
    centre = [round(s / n) for s in sums]
    wide = (4 * largest) ** 2 * ROWS_AT_ONCE >= 1 << 63  # more than 64-bit sums hold
    squares = _totals(fit, _pair_squares(np.array(centre), wide), "decimal(38,0)")
    spread = covariance(n, sums, centre, [int(v) for v in squares])
    values, axes = np.linalg.eigh(spread)
    falling = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * np.trace(spread)]
    if not falling:
        return spark.createDataFrame([], _RESULT)
    scaled, explained = axes[:, falling] / np.sqrt(values[falling]), values[falling] / np.trace(spread)
    held = np.array(sums, object if n * largest >= 1 << 62 else np.int64)

    def from_mean(x: np.ndarray) -> np.ndarray:
        """n times the distance to the mean, exact."""
        return x.astype(held.dtype) * n - held

    def whitened(x: np.ndarray) -> np.ndarray:
        return (from_mean(x).astype(float) / n) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        w = whitened(x)
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    measured = np.array(_totals(fit, moments, "double")) / n
    k = len(falling)
    mean, products = measured[:k], measured[k:].reshape(k, k)
    error = float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            x = _matrix(batch.column("x"))
            y = from_mean(x)
            safe = y.dtype != object and len(y) and float(np.abs(y).max()) ** 2 * width < 1 << 62
            exact = (y * y if safe else y.astype(object) ** 2).sum(axis=1)
            deviation = pa.array([Decimal(v) if v < 10 ** 38 else None for v in exact.tolist()], pa.decimal128(38, 0))
            rows = pa.array(np.repeat(np.arange(len(x)), k))
            tiled = lambda value: pa.array(np.tile(value, len(x)))
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").take(rows), "component": tiled(np.arange(1, k + 1, dtype=np.int32)),
                "n": tiled(np.full(k, n, np.int64)), "deviation": deviation.take(rows), "whitened": pa.array(whitened(x).ravel()),
                "explained": tiled(explained), "identity_error": tiled(np.full(k, error))})

    return map_batches(vectors, project, _RESULT)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of ``folder`` on their first components. Deviations beyond 64 bits are null."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))

"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have components that are uncorrelated and vary equally. The
directions come from the triangular factor R of the centred vectors, whose
singular vectors are the principal components. R is found without ever holding
the vectors in one place: each pass sums their Gram matrix over all tasks,
factors it, and solves for more nearly orthogonal rows, which the next pass
starts from. A shift keeps the first factorization from failing where vectors
hardly vary in some direction; the later passes remove its error. The product
of the passes' factors is R.

Vectors are scaled to whole numbers first, so that sums are exact and equal
vectors are recognised; each distinct vector counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.sources import read_input, written

#: Vectors are rounded down to multiples of 1 / SCALE.
SCALE = 256
COMPONENTS = 4
#: Passes that orthogonalise the rows. Three reach double precision.
PASSES = 3
#: Tasks whose partial sums go to the driver, as one matrix each.
SUMS = 16


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed(rows: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], wide: int) -> np.ndarray:
    """The sum over all rows ``x`` of ``rows`` of a square matrix of ``wide`` columns.

    Every task reduces its rows to one matrix; those meet in a fixed number
    of tasks, so the driver gets no more of them on larger inputs.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((wide, wide))
        for batch in batches:
            if len(batch):
                total += of_rows(_matrix(batch.column(0)))
        yield pa.record_batch([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["total"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(wide * wide)
        for batch in batches:
            if len(batch):
                total += _matrix(batch.column(0)).sum(axis=0)
        yield pa.record_batch([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["total"])

    schema = "total array<double>"
    parts = rows.select("x").mapInArrow(partial, schema).repartition(SUMS).mapInArrow(together, schema).collect()
    return np.sum([p.total for p in parts], axis=0).reshape(wide, wide)


def triangular_factor(rows: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """A matrix R with the centred rows' Gram matrix as ``R.T @ R``, for their singular values."""
    wide = len(mean)
    factor = np.eye(wide)
    for k in range(PASSES):

        def gram(x: np.ndarray, so_far: np.ndarray = factor) -> np.ndarray:
            q = np.linalg.solve(so_far.T, (x - mean).T)
            return q @ q.T

        total = _summed(rows, gram, wide)
        if k < PASSES - 1:
            # Above the rounding error of the sum, for factors that always exist.
            shift = 11 * (n * wide + wide * (wide + 1)) * np.finfo(float).eps / 2 * np.trace(total)
            step = np.linalg.cholesky(total + (shift or 1.0) * np.eye(wide)).T
        else:
            # No shift in the last factor, which may be singular: directions without variance.
            values, vectors = np.linalg.eigh(total)
            step = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
        factor = step @ factor
    return factor


def principal_components(rows: DataFrame, mean: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Variances, from the largest on, and unit vectors (one a row) of all directions."""
    _, singular, directions = np.linalg.svd(triangular_factor(rows, mean, n))
    return singular**2 / n, directions


def whitened(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every embedding on the first principal components, scaled to variance 1.

    Takes ``vec_id`` and ``embedding`` (an array of numbers); other columns
    are ignored. Returns one row per vector and component: ``vec_id``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors that
    the components were fitted to), ``deviation`` (the vector's squared
    distance from the mean, times ``n`` squared, exact), ``whitened``,
    ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the
    identity, at most, in any entry).

    Vectors that are null, empty or hold null or non-finite numbers are left
    out, as are those that don't have the most frequent length. Repeated rows
    give repeated results. Directions without variance can't be scaled and
    have no component, so equal vectors, or a single one, give no rows. A
    deviation beyond the range of a bigint is an error.
    """
    usable = "size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    scaled = embeddings.filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("x")
    )
    wide = scaled.groupBy(F.size("x").alias("wide")).count().orderBy(F.desc("count"), F.desc("wide")).first()
    schema = (
        "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    )
    if wide is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    wide = wide.wide
    scaled = written(scaled.filter(F.size("x") == wide), "scaled-vectors")
    distinct = written(scaled.select("x").distinct(), "distinct-vectors")

    sums = distinct.select(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(wide)]).first()
    n, sums = sums[0], np.array(sums[1:], np.int64)
    mean = sums / n
    variance, directions = principal_components(distinct, mean, n)
    total = variance.sum()
    # Rounding leaves about this much of a variance that is zero.
    found = min(components, int((variance > total * wide * np.finfo(float).eps).sum()))
    if not found:
        return embeddings.sparkSession.createDataFrame([], schema)
    scaling = directions[:found].T / np.sqrt(variance[:found])

    def white_gram(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaling
        return y.T @ y

    error = float(np.abs(_summed(distinct, white_gram, found) / n - np.eye(found)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            if (((float(n) * x - sums) ** 2).sum(axis=1) >= 2.0**63).any():
                raise OverflowError("a deviation exceeds the range of a bigint")
            deviation = ((n * x - sums) ** 2).sum(axis=1)
            rows = len(x)
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), found))),
                    "component": np.tile(np.arange(1, found + 1, dtype=np.int32), rows),
                    "n": np.full(rows * found, n),
                    "deviation": np.repeat(deviation, found),
                    "whitened": ((x - mean) @ scaling).ravel(),
                    "explained": np.tile(variance[:found] / total, rows),
                    "identity_error": np.full(rows * found, error),
                }
            )

    return scaled.select(F.col("vec_id").cast("bigint").alias("vec_id"), "x").mapInArrow(project, schema)


def run_whitened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all ``embeddings``."""
    return whitened(read_input(spark, data_dir, "embeddings"))

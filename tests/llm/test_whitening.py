"""Whitened embeddings against the eigenvectors of the exact covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tierline.llm.whitening import whitened
from tierline.sources import read_input


def plain(vectors: np.ndarray):
    """Mean, variances and components of the distinct scaled vectors."""
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variance, directions = np.linalg.eigh(centred.T @ centred / n)
    return x, n, sums, variance[::-1], directions[:, ::-1]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_eigenvectors(spark, folder):
    given = read_input(spark, data_dir(folder), "embeddings")
    rows = [r for r in given.select("vec_id", "embedding").collect()
            if r.embedding and all(v is not None and np.isfinite(v) for v in r.embedding)]
    x, n, sums, variance, directions = plain(np.array([r.embedding for r in rows]))
    got = whitened(given).toPandas()
    assert len(got) == 4 * len(rows) and (got.n == n).all() and got.identity_error.max() < 1e-9
    deviation = {r.vec_id: int(((n * v - sums) ** 2).sum()) for r, v in zip(rows, x)}
    assert (got.deviation == got.vec_id.map(deviation)).all()
    for k, part in got.groupby("component"):
        expected = dict(zip([r.vec_id for r in rows], (x - sums / n) @ directions[:, k - 1] / np.sqrt(variance[k - 1])))
        expected = part.vec_id.map(expected)
        sign = np.sign((expected * part.whitened).sum())
        assert np.abs(sign * part.whitened - expected).max() < 1e-8
        assert abs(part.explained.iloc[0] - variance[k - 1] / variance.sum()) < 1e-12


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    flat = [(i, [0.01 * i, 1.0, -0.02 * i, 0.5 * (i % 3)]) for i in range(20)]
    odd = [(100, None), (101, []), (102, [1.0, None, 1.0, 1.0]), (103, [1.0, nan, 1.0, 1.0]), (104, [inf, 1.0, 1.0, 1.0]),
           (105, [1.0, 2.0]), (None, [0.3, 1.0, 0.4, 0.5]), (3, flat[3][1])]
    vectors = spark.createDataFrame(flat + odd, "vec_id bigint, embedding array<double>").withColumn("n", F.lit("x"))
    got = whitened(vectors).toPandas()
    # The second number never changes, so there are three components.
    assert sorted(got.component.unique()) == [1, 2, 3] and len(got) == 3 * 22
    assert got.identity_error.max() < 1e-9 and abs(got.drop_duplicates("component").explained.sum() - 1) < 1e-12
    assert whitened(vectors.filter("vec_id = 5")).collect() == []
    assert whitened(vectors.limit(0)).collect() == []


def test_nearly_dependent_columns(spark):
    source = np.random.default_rng(5)
    x = source.normal(size=(500, 6)) * 100
    x[:, 5] = x[:, 0] + source.normal(size=500) * 0.01
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>")
    got = whitened(vectors, 6).toPandas()
    _, _, _, variance, _ = plain(x)
    assert np.allclose(got.drop_duplicates("component").explained, variance / variance.sum(), rtol=1e-6)
    assert got.identity_error.max() < 1e-6

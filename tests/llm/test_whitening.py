import math

import numpy as np
import pytest

from loglens.llm import whitening


def check(rows, vectors):
    """Compare query rows with the eigenvectors of the exact covariance of ``vectors`` by id."""
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for _, v in vectors], dtype=np.int64)
    n, sums = len(x), x.sum(axis=0)
    centred = (x * n - sums) / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    got = {}
    for r in rows:
        got.setdefault(r.vec_id, {})[r.component] = r
    assert set(got) == {i for i, _ in vectors}
    kept = max(len(found) for found in got.values())
    signs = None
    for (i, _), row, whole in zip(vectors, centred, x.tolist()):
        found = [got[i][c] for c in range(1, kept + 1)]
        assert all(r.n == n and r.identity_error < 1e-9 for r in found)
        assert found[0].deviation == sum((n * a - int(s)) ** 2 for a, s in zip(whole, sums))
        expected = row @ basis[:, :kept] / np.sqrt(values[:kept])
        white = np.array([r.whitened for r in found])
        signs = np.sign(expected * white) if signs is None else signs
        np.testing.assert_allclose(white * signs, expected, atol=1e-7)
        np.testing.assert_allclose([r.explained for r in found], values[:kept] / values.sum(), rtol=1e-9)
    return kept


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_eigenvectors_on_stored_vectors(spark, data_root, scale):
    folder = str(data_root / scale)
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    good = [
        (r.vec_id, r.embedding)
        for r in stored
        if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)
    ]
    rows = whitening.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 8 * len(good)
    assert check(rows, list(dict(good).items()) if len(dict(good)) == len(good) else good) == 8


def write(spark, work, vectors):
    schema = "vec_id long, embedding array<float>"
    spark.createDataFrame(vectors, schema).write.parquet(f"{work}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, work).collect()


def test_dependent_dimensions_and_odd_vectors(spark, work):
    pick = np.random.default_rng(4)
    base = pick.integers(-3000, 3000, (80, 3)) / 1024
    # Five dimensions of rank three; one is constant and one repeats another.
    vectors = [(i, [*map(float, v), float(v[0]), 0.5]) for i, v in enumerate(base)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0]), (102, [math.nan] * 5), (103, [math.inf] * 5), (104, [1.0]), (105, [])]
    assert check(write(spark, work, vectors + odd), vectors) == 3


def test_badly_conditioned_vectors_are_orthonormal(spark):
    pick = np.random.default_rng(5)
    wide = pick.normal(size=(500, 1)) * 1e9
    x = np.rint(wide @ np.ones((1, 6)) + pick.normal(size=(500, 6)) * 10).astype(np.int64)
    vectors = spark.createDataFrame([(v.tolist(),) for v in x], "vector array<long>")
    model = whitening.fit_whitening(vectors)
    singular = np.linalg.svd((x * 500 - x.sum(axis=0)) / 500, compute_uv=False)
    np.testing.assert_allclose(np.sqrt(model.variances * 500), singular, rtol=1e-6)
    assert whitening.identity_error(vectors, model) < 1e-4


def test_tables_without_usable_or_different_vectors(spark, work):
    assert write(spark, f"{work}/none", [(1, None)]) == []
    assert write(spark, f"{work}/same", [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []

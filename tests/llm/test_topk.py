import math

import numpy as np
import pytest

from loglens.llm import topk


def brute(vectors, k=5):
    found = {}
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(scores[:k])}
    return found


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_vectors_equal_brute_force(spark, data_root, scale):
    folder = str(data_root / scale)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows if usable(r.embedding)}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.nearest_vectors(spark, folder).collect()}
    assert got == brute(vectors)


def test_many_small_tiles_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "_TILE", 16)
    monkeypatch.setattr(topk, "_QUERIES", 3)
    monkeypatch.setattr(topk, "_SIDE", 2)
    pick = np.random.default_rng(8)
    vectors = {i: pick.integers(-50, 50, 6).tolist() for i in range(1500)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = topk.top_k(frame, frame.where("vec_id % 50 = 0")).collect()
    assert len(got) == 150
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == brute(vectors)


def test_pruning_keeps_ties_and_all_winners():
    pick = np.random.default_rng(3)
    tile = np.floor(pick.normal(size=(70, 900)) * 40 * np.linspace(3, 0, 70)[:, None])
    tile[:, 500:520] = tile[:, :20]
    ids = np.arange(900)[::-1].copy()
    for q in range(0, 900, 30):
        found, scores = topk.best_in_tile(tile[:, q], tile, ids, ids[q], 5)
        all_scores = tile[:, q] @ tile
        order = [i for i in np.lexsort((ids, -all_scores)) if i != q][:5]
        assert found.tolist() == ids[order].tolist()
        assert scores.tolist() == all_scores[order].tolist()


def test_odd_vectors(spark, work):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [0.25, -1.0])]
    rows += [(5, [0.25, -1.0]), (6, [-0.001, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{work}/embeddings.parquet")
    got = [tuple(r) for r in topk.nearest_vectors(spark, work).orderBy("rank").collect()]
    assert got == [(0, 1, 5, 256 * 64 - 128 * 256), (0, 2, 6, -256)] or got == [(0, 1, 6, -256), (0, 2, 5, 256 * 64 - 128 * 256)]
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{work}/none/embeddings.parquet")
    assert topk.nearest_vectors(spark, f"{work}/none").count() == 0

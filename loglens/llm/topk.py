"""Exact top-k search by inner product, with columnar branch-and-bound.

Vectors are packed into tiles that hold one array per dimension.  A query adds up
scores one block of dimensions at a time over all vectors still in the race.  The
mass that remains (the norms of the dimensions not yet seen) bounds what a
vector can still win or lose; vectors that cannot reach the k-th best are
compacted away before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import stored, table

K = 5
#: Every vector whose id is divisible by this is a query.
QUERY_STEP = 50

_TILE = 8192
_QUERIES = 512
_BLOCK = 16
#: Query blocks that meet the same copy of a tile, and tiles that meet the same copy of a block.
_SIDE = 8
_PACKED = "ids binary, vectors binary, dims int"


def _pack(rows: list[tuple[int, np.ndarray]]) -> dict:
    dims = max((len(v) for _, v in rows), default=0)
    matrix = np.zeros((dims, len(rows)))
    for i, (_, vector) in enumerate(rows):
        matrix[: len(vector), i] = vector
    return {"ids": np.array([i for i, _ in rows], np.int64).tobytes(), "vectors": matrix.tobytes(), "dims": dims}


def _packer(size: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[int, np.ndarray]] = []
        for batch in batches:
            held += zip(batch["vec_id"], batch["vector"])
            while len(held) >= size:
                yield pd.DataFrame([_pack(held[:size])])
                held = held[size:]
        if held:
            yield pd.DataFrame([_pack(held)])

    return pack


def best_in_tile(query: np.ndarray, tile: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors of a tile (dimensions x vectors), ties to smaller ids."""
    dims = min(len(query), len(tile))
    left = np.flatnonzero(ids != own)
    scores = np.zeros(len(left))
    # Squared norms of the dimensions from each block on.
    starts = range(0, dims, _BLOCK)
    masses = [np.einsum("ij,ij->j", tile[s : s + _BLOCK], tile[s : s + _BLOCK]) for s in starts]
    rests = np.cumsum(masses[::-1], axis=0)[::-1] if masses else []
    for number, start in enumerate(starts):
        stop = min(start + _BLOCK, dims)
        scores += query[start:stop] @ tile[start:stop, left]
        if stop < dims and len(left) > k:
            bound = np.sqrt(rests[number + 1][left]) * np.sqrt(np.dot(query[stop:dims], query[stop:dims]))
            bound = bound * (1 + 1e-9) + 1e-6
            reach = np.partition(scores - bound, len(left) - k)[len(left) - k]
            stay = scores + bound >= reach
            left, scores = left[stay], scores[stay]
    order = np.lexsort((ids[left], -scores))[:k]
    return ids[left[order]], scores[order].astype(np.int64)


def _searcher(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, np.int64)
                tile = np.frombuffer(row.vectors).reshape(row.dims, len(ids))
                queries = np.frombuffer(row.query_ids, np.int64)
                vectors = np.frombuffer(row.query_vectors).reshape(row.query_dims, len(queries)).T
                found = [(q, *best_in_tile(v, tile, ids, q, k)) for q, v in zip(queries, vectors)]
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat(queries, [len(f[1]) for f in found]),
                        "vec_id": np.concatenate([f[1] for f in found]),
                        "score": np.concatenate([f[2] for f in found]),
                    }
                )

    return search


def _dealt(parts: DataFrame, name: str, count: int) -> DataFrame:
    """Deal stored tiles or blocks to ``count`` numbers by what they hold, so that a repeated task deals alike."""
    return parts.withColumn(name, F.pmod(F.xxhash64(parts.columns[0]), F.lit(count)))


def _all(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best other vectors.

    Both frames hold vec_id and vector, an array of whole-number doubles below
    2**20 in size, so that sums are exact.  A shorter vector counts as padded
    with zeros.  Queries meet tiles in blocks, as rows of a join.
    """
    tiles = stored(vectors.select("vec_id", "vector").mapInPandas(_packer(_TILE), _PACKED), "tiles")
    blocks = queries.select("vec_id", "vector").mapInPandas(_packer(_QUERIES), _PACKED)
    blocks = blocks.select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.col("dims").alias("query_dims")
    )
    blocks = stored(blocks, "query-blocks")
    # A grid of join keys: each tile lies in one column and each block in one row, so they meet exactly once,
    # and no key ever holds more than its share of either.
    rows, columns = (max(1, -(-part.count() // _SIDE)) for part in (blocks, tiles))
    tiles = _dealt(tiles, "column", columns).withColumn("row", _all(rows))
    blocks = _dealt(blocks, "row", rows).withColumn("column", _all(columns))
    found = tiles.join(blocks, ["row", "column"]).mapInPandas(_searcher(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The best neighbours in ``embeddings`` of every 50th vector, over components scaled to whole numbers.

    Vectors that are NULL or hold a NULL, NaN or infinite component take no
    part.  Rows that repeat a vec_id count once.
    """
    rows = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("e", lambda x: F.floor(x * 256).cast("double"))
    good = rows.where("vec_id is not null").where(finite).select("vec_id", whole.alias("vector"))
    good = stored(good.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    return top_k(good, good.where(F.col("vec_id") % QUERY_STEP == 0))

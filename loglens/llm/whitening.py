"""Whitening of embeddings by shifted CholeskyQR.

The centred vectors are the rows of a tall matrix A.  Each pass sums the Gram matrix of its current
orthogonal factor Q over all tasks, adds a small shift so that it has a Cholesky factor even when A is
badly conditioned, and solves Q against that triangle.  Two or three passes make Q orthonormal to
double precision, where a single Gram matrix of A would lose half of the digits.  The triangles multiply
up to R with A = QR, so the small R has the singular values and right vectors of A: the principal
components.  Only sums of the size of R ever reach the driver, and Q is never stored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import stored, table

#: Components that are kept.
COMPONENTS = 8

#: Vectors become whole numbers: floor(SCALE * x) + OFFSET.
SCALE, OFFSET = 1024, 100_000

_EPSILON = np.finfo(float).eps
_LONG = 2.0**63


class Whitening(NamedTuple):
    """A fitted transform; ``components`` has one unit column per component, by falling variance."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less their mean; the difference is taken in whole numbers and so is exact."""
        return (vectors * self.rows - self.sums) / self.rows

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components / np.sqrt(self.variances)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of a fixed-size array that ``part`` gives for a block of them."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                block = part(np.stack(batch["vector"]))
                total = block if total is None else total + block
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.select("vector").mapInPandas(sums, f"cell int, value {kind}")
    return np.array([r.value for r in cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()])


def solve_triangle(rows: np.ndarray, triangle: np.ndarray) -> np.ndarray:
    """X with X @ triangle = rows, for an upper triangle."""
    solved = np.empty_like(rows)
    for j in range(rows.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ triangle[:j, j]) / triangle[j, j]
    return solved


def shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Upper Cholesky factor of a Gram matrix plus the smallest shift that lets it exist."""
    shift = 10 * len(gram) * _EPSILON * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on ``vector``, an array of whole numbers of one length in every row; None without rows.

    Directions in which the vectors do not differ beyond rounding give no component.
    """
    counted = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(counted):
        return None
    plain = Whitening(int(counted[-1]), counted[:-1], np.empty(0), np.empty(0), 0.0)
    dims = len(plain.sums)
    triangles: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        q = plain.centred(x)
        for triangle in triangles:
            q = solve_triangle(q, triangle)
        return q.T @ q

    composed = np.eye(dims)
    while True:
        now = _summed(vectors, gram, "double").reshape(dims, dims)
        # An orthonormal Q has the identity here; directions without any variance leave zeros in it.
        # Each triangle adds a shift to those, which only vanishes in the product of two.
        if not now.any() or (len(triangles) > 1 and np.abs(now @ now - now).max() < 1e-12 * dims):
            break
        triangles.append(shifted_cholesky(now))
        composed = triangles[-1] @ composed
    if not triangles:
        return plain._replace(components=np.empty((dims, 0)))
    _, singular, right = np.linalg.svd(composed)
    kept = min(components, int(np.count_nonzero(singular > 1e-12 * singular[0])))
    variances = singular**2 / plain.rows
    return plain._replace(components=right[:kept].T, variances=variances[:kept], total_variance=float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity."""

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack((model.apply(x), np.ones(len(x))))
        return white.T @ white

    size = model.components.shape[1]
    sums = _summed(vectors, moments, "double").reshape(size + 1, size + 1) / model.rows
    mean = sums[-1, :-1]
    return float(np.abs(sums[:-1, :-1] - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``white``, a struct of each vector's ``deviation`` and its ``whitened`` values.

    ``deviation`` is the exact sum of (rows * x - sums)^2; NULL if it does not fit into a long.
    """

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                yield pd.DataFrame({"deviation": [], "whitened": []})
                continue
            x = np.stack(batch)
            away = x * model.rows - model.sums
            fits = np.square(away.astype(float)).sum(axis=1) < _LONG * (1 - 1e-9)
            exact = np.square(away).sum(axis=1)
            deviation = pd.Series(exact).astype("Int64").where(fits)
            yield pd.DataFrame({"deviation": deviation, "whitened": list(model.apply(x))})

    # Marked as non-deterministic, so that Spark computes it once for all its uses.
    white = F.pandas_udf(apply, "deviation long, whitened array<double>").asNondeterministic()
    return vectors.withColumn("white", white("vector"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``vector``, in whole numbers, of each usable row (a stored table).

    Vectors that are NULL or hold a NULL, NaN or infinite entry are dropped, and so are those shorter than
    the longest one, which lack entries.  Repeated rows all count.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("e"))
    finite = F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("e", lambda x: F.floor(x * SCALE) + OFFSET)
    usable = stored(rows.where(finite & (F.size("e") > 0)).select("vec_id", whole.alias("vector")), "whole-vectors")
    longest = usable.agg(F.max(F.size("vector"))).first()[0]
    return usable.where(F.size("vector") == F.lit(longest))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whitened values of every usable row of ``embeddings``, one row per component, with the fit's quality."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    model = fit_whitening(vectors)
    if model is None:
        model = Whitening(0, np.zeros(0), np.empty((0, 0)), np.zeros(0), 0.0)
    share = F.lit((model.variances / (model.total_variance or 1)).tolist()).cast("array<double>")
    error = identity_error(vectors, model) if model.rows else 0.0
    rows = whiten(vectors, model).select("vec_id", "white.deviation", F.posexplode("white.whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

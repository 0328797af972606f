"""Toxicity scores from weak supervision.

1. A bounded sample of labelled training documents shows which word stems go
   with toxic texts.  These terms are dealt to lexicon voters; further voters look at
   how many of them a text has and how densely.  Pattern voters know no labels and no
   terms: they look for masked and spaced-out spellings, shouting and strings of
   exclamation marks.
2. A generative label model takes the voters' opinions alone and estimates, by
   expectation maximisation, how accurate each voter is and which voters repeat
   each other; correlated voters share their weight.
3. A linear classifier is trained on the model's posterior labels and scores every
   whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import short_batches, stored, table
from loglens.llm.neardup import shingle_hashes

#: Labelled documents used for fitting, at most.
TRAIN_ROWS = 12_000
THRESHOLD = 0.3

_VOTERS = 16
_STEMS = (4, 6)
#: Evidence a term needs: the log-likelihood gain of its toxic share over the average.
_LEAST_GAIN = 12.0
_words = re.compile(r"[^\W\d_]{3,}").findall
#: Ways of writing that often go with insults, whatever the words.
PATTERNS = {
    "masked spelling": re.compile(r"(?<![^\s\"'(])[^\W\d_]+[*#@$!]+[^\W\d_]+(?![\w.@])"),
    "spaced-out spelling": re.compile(r"(?<!\S)(?:[^\W\d_][ .*-]){3,}[^\W\d_](?!\w)"),
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){2}[A-Z]{3,}\b"),
    "exclamation": re.compile(r"!\s*!|\?!|!\?"),
}


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never used for fitting."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def terms_of(text: str | None) -> set[str]:
    """A text's words in lower case and their stems (marked by a hyphen)."""
    words = set(_words((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in _STEMS))


def patterns_of(text: str | None) -> list[bool]:
    """Which of ``PATTERNS`` a text shows."""
    return [bool(pattern.search(text or "")) for pattern in PATTERNS.values()]


def _train_terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        hashes = [shingle_hashes(t) for t in texts]
        yield pd.DataFrame(
            {
                "family": [int(h[0] >> np.uint64(1)) if len(h) else 0 for h in hashes],
                "terms": [[*terms_of(t)] for t in texts],
                "patterns": [patterns_of(t) for t in texts],
            }
        )


def _training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """toxic, terms and patterns of the sample; near copies share a family and count once."""
    short_batches(docs.sparkSession)
    labels = labels.where("toxic is not null").where(~held_out(F.col("doc_id")))
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = stored(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS), "toxic-labels")
    found = F.pandas_udf(_train_terms, "family long, terms array<string>, patterns array<boolean>")
    rows = docs.select("doc_id", "text").join(labels, "doc_id").select("doc_id", "toxic", found("text").alias("f"))
    rows = rows.select("doc_id", "toxic", "f.*")
    first = F.min(F.struct("doc_id", "toxic", "terms", "patterns")).alias("r")
    return stored(rows.groupBy("family").agg(first).select("r.toxic", "r.terms", "r.patterns"), "toxic-training")


def _lexicon(rows: DataFrame) -> list[str]:
    """Terms that go with toxic labels, strongest evidence first; their number is bounded by the sample."""
    share = (rows.agg(F.avg("toxic")).first()[0] or 0) or 1.0
    counts = rows.select("toxic", F.explode("terms").alias("term")).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(F.col("t") > 2 * share * F.col("n"))
    clean = F.col("n") - F.col("t")
    gain = F.col("t") * F.log(F.col("t") / (F.col("n") * share)) + F.when(
        clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))
    ).otherwise(0)
    strong = counts.withColumn("gain", gain).where(F.col("gain") >= _LEAST_GAIN)
    return [r.term for r in strong.orderBy(F.desc("gain"), "term").collect()]


def _votes(hits: np.ndarray, sizes: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Opinions (documents x voters, 0 or 1) from term hits (documents x terms), numbers of all terms, and patterns."""
    lexicons = [hits[:, i::_VOTERS].any(axis=1) for i in range(min(_VOTERS, hits.shape[1]))]
    count = hits.sum(axis=1)
    density = count / np.maximum(sizes, 1)
    counts = [count >= 1, count >= 2, count >= 4, density >= 0.01, density >= 0.05]
    return np.column_stack([*lexicons, *counts, patterns]).astype(float)


def fit_label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each row of votes.

    A voter has one rate of saying yes for each class.  Its weight falls with its
    correlation with other voters inside the classes, so that repeated
    opinions count about once.
    """

    def weights(rest: np.ndarray) -> np.ndarray:
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = rest.T @ rest / len(votes) / np.outer(spread, spread)
        return 1 / np.maximum((correlation**2).sum(axis=1), 1)

    # Start from the share of yes votes, with the weights of voters as they repeat each other overall.
    weight = weights(votes - votes.mean(axis=0))
    share = votes @ weight / weight.sum()
    posterior = np.clip(share / max(share.max(), 1e-9), 0.001, 0.999)
    for _ in range(rounds):
        toxic = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        clean = ((1 - posterior) @ votes + 0.01) / ((1 - posterior).sum() + 1)
        weight = weights(votes - np.outer(posterior, toxic) - np.outer(1 - posterior, clean))
        yes, no = np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))
        odds = np.log(prior / (1 - prior)) + (votes * yes + (1 - votes) * no) @ weight
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient descent."""
    x = np.column_stack([features, np.ones(len(features))]).astype(np.float64)
    step = 4 * len(x) / max(np.linalg.norm(x, 2) ** 2, 1e-9)
    w = ahead = np.zeros(x.shape[1])
    for i in range(rounds):
        error = 1 / (1 + np.exp(-(x @ ahead))) - target
        slope = x.T @ error / len(x) + 1e-5 * ahead
        new = ahead - step * slope
        ahead = new + i / (i + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


class Model:
    """Terms with weights; a text's evidence is added up and capped by the logistic curve."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        words = set(_words((text or "").lower()))
        found = words & self.weights.keys()
        for n in _STEMS:
            found |= {w[:n] + "-" for w in words} & self.weights.keys()
        return float(1 / (1 + np.exp(-(self.bias + sum(self.weights[t] for t in sorted(found))))))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most ``TRAIN_ROWS`` labelled documents; without toxic ones every score is low."""
    rows = _training_rows(docs, labels)
    lexicon = _lexicon(rows)
    if not lexicon:
        return Model({}, -5.0)
    places = {t: i for i, t in enumerate(lexicon)}

    def hits_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for terms in batches:
            yield pd.Series([[places[t] for t in row if t in places] for row in terms])

    found = F.pandas_udf(hits_of, "array<int>")("terms").alias("hits")
    sample = rows.select("toxic", "patterns", F.size("terms").alias("terms"), found).toPandas()
    hits = np.zeros((len(sample), len(lexicon)), bool)
    for i, row in enumerate(sample["hits"]):
        hits[i, row] = True
    prior = float(np.clip(sample["toxic"].mean(), 0.01, 0.5))
    votes = _votes(hits, sample["terms"].to_numpy(), np.array(sample["patterns"].tolist()))
    posterior = fit_label_model(votes, prior)
    weights, bias = fit_linear(hits, posterior)
    return Model(dict(zip(lexicon, weights.tolist())), bias)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score`` between 0 and 1; a NULL text scores as an empty one."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict for every row of ``documents``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = fit(docs, table(spark, folder, "labels").select("doc_id", "toxic"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )

"""Host-level quality rules for documents.

Each document is measured once (words, symbols, repeated lines and windows).
Rule failures are summed per host, each host's failure rate is shrunk towards
the corpus rate with a beta prior fitted to the hosts themselves, and the host
verdict is joined back: on a rejected host, one failed rule of any kind is
enough to drop a document; clean documents stay whatever their host.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import short_batches, stored, table

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A host goes when more than this share of its documents is expected to fail a rule.
MAX_HOST_RATE = 0.5

_SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\v\f\r"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list, window: int = WINDOW) -> int:
    """Words inside ``window``-word runs that occur at least twice, all occurrences counted."""
    n = len(words)
    if n <= window:
        return 0
    table_: dict = {}
    ranks = np.fromiter((table_.setdefault(w, len(table_)) for w in words), np.int64, n)
    if len(table_) == n:
        return 0
    # Name runs of 2, 4 ... words by the names of their halves, so equal names mean equal runs.
    length = 1
    while length < window:
        step = min(length, window - length)
        pairs = ranks[:-step] * np.int64(n + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        length += step
    starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _measure_text(text: str | None) -> tuple[int, ...]:
    if not text:
        return (0,) * len(_COUNTS)
    words = text.encode().split()  # bytes.split() cuts at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACES)),
        sum(map(text.count, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def _measures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([_measure_text(t) for t in texts], columns=list(_COUNTS), dtype="int64")


def with_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measure the column ``text`` and add struct column ``_m``: the counts, ``base_failed`` and ``rule_failed``.

    ``base_failed`` documents are too short or mostly repeated; ``rule_failed``
    also covers symbol-heavy texts, repeated lines and odd word lengths.
    """
    m = {c: F.col(f"_c.{c}") for c in _COUNTS}
    base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    soft = (
        (10 * m["n_symbols"] > m["n_words"])
        | (10 * m["n_dup_lines"] > 3 * m["n_lines"])
        | (m["word_chars"] < 2 * m["n_words"])
        | (m["word_chars"] > 15 * m["n_words"])
    )
    fields = [c.alias(n) for n, c in m.items()]
    short_batches(docs.sparkSession)
    # Marked as non-deterministic, so that Spark computes it once for all its uses.
    measures = F.pandas_udf(_measures, ", ".join(f"{c} long" for c in _COUNTS)).asNondeterministic()
    return (
        docs.withColumn("_c", measures(text))
        .withColumn("_m", F.struct(*fields, base.alias("base_failed"), (base | soft).alias("rule_failed")))
        .drop("_c")
    )


def host_rates(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures and the shrunken failure rate (a stored table).

    The beta prior's mean and strength are fitted by moments over all hosts.
    Hosts that do not differ share the corpus rate.
    """
    failed = F.col("_m.rule_failed").cast("long")
    hosts = stored(
        measured.groupBy(F.col(host).alias("_host")).agg(F.count("*").alias("n"), F.sum(failed).alias("failed")),
        "host-failures",
    )
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.sum(F.lit(1)).alias("hosts")).first()
    mean = (total.failed or 0) / (total.n or 1)
    rate = F.col("failed") / F.col("n")
    spread = hosts.agg((F.sum(F.col("n") * (rate - mean) ** 2) / F.sum("n")).alias("v")).first().v or 0.0
    # Part of the spread is sampling noise: mean * (1 - mean) / n per host.
    noise = mean * (1 - mean) * (total.hosts or 1) / (total.n or 1)
    real = max(spread - noise, 1e-9)
    strength = max(mean * (1 - mean) / real - 1, 1.0)
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.withColumn("host_rate", shrunk)


def judge(docs: DataFrame, measured: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Add ``kept`` to ``docs`` (a frame with ``_m``) using host rates taken from ``measured``.

    A NULL host is a host of its own.  Only rejected hosts enter the join.
    """
    bad = stored(host_rates(measured, host).where(F.col("host_rate") > max_rate).select("_host"), "bad-hosts")
    bad = bad.withColumn("_bad", F.lit(True))
    joined = docs.join(bad, docs[host].eqNullSafe(bad["_host"]), "left")
    good = ~(F.col("_m.rule_failed") & F.coalesce(F.col("_bad"), F.lit(False)))
    return joined.withColumn("kept", ~F.col("_m.base_failed") & good).drop("_host", "_bad")


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Documents that pass, with their own columns.  NULL and empty texts fail."""
    # The caller's columns travel in one struct, so none can clash with a helper's.
    measured = with_failures(docs.select(F.struct("*").alias("doc")), "doc.text")
    return judge(measured, measured, f"doc.{host}").where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``; a NULL text counts as empty."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    measured = stored(with_failures(docs).drop("text"), "quality-measures")
    return judge(measured, measured).select(
        "doc_id",
        *(f"_m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")),
        "kept",
    )

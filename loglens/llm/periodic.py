"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of words with a smallest period q, at least four periods and six words
long, that no neighbouring word extends.  A word inside a run occurs at least four times in
it.  Words that are rarer therefore split a text into segments; within a segment the
counts are lower, so more words are too rare, and splitting goes on until nothing changes.
Most texts have no segment left by then.  The others are scanned lag by lag.

The scan stays near-linear for very long segments: a run with a period from L to 2L covers
some multiple of L, so only lags from those anchors are tried, and a hash of prefixes tells at once
whether the words after an anchor repeat at that lag.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import short_batches

#: A run has at least this many periods and words.
MIN_PERIODS = 4
MIN_WORDS = 6

_RUNS = "array<struct<start:long,length:long,period:long>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _numbers(words: Sequence) -> np.ndarray:
    known: dict = {}
    return np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))


def segments(ids: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, stop) in which every word occurs often enough to be part of a run."""
    at = np.flatnonzero(np.bincount(ids)[ids] >= MIN_PERIODS) if len(ids) else ids
    while len(at):
        starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        sizes = np.diff(starts, append=len(at))
        segment = np.repeat(np.arange(len(starts)), sizes)
        keys = segment * np.int64(len(ids)) + ids[at]
        _, word, counts = np.unique(keys, return_inverse=True, return_counts=True)
        stay = (counts[word] >= MIN_PERIODS) & (sizes[segment] >= MIN_WORDS)
        if stay.all():
            return list(zip(at[starts].tolist(), (at[starts] + sizes).tolist()))
        at = at[stay]
    return []


def _likely_lags(ids: np.ndarray, low: int, covered: np.ndarray, sums: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Lags from ``low`` to below ``2 * low`` at which the words after some anchor repeat twice more."""
    n = len(ids)
    anchor, lag = np.arange(0, n, low)[:, None], np.arange(low, 2 * low)[None, :]
    # Inside a known run every such lag is a multiple of its shorter period.
    end = anchor + 3 * lag
    anchor, lag = np.nonzero((end <= n) & (end > covered[::low][:, None]))
    anchor, lag = anchor * low, lag + low
    same = ids[anchor] == ids[anchor + lag]
    anchor, lag = anchor[same], lag[same]
    first = sums[anchor + 2 * lag] - sums[anchor]
    second = sums[anchor + 3 * lag] - sums[anchor + lag]
    return np.unique(lag[first * powers[lag] == second])


def _scan(ids: np.ndarray) -> list[tuple[int, int, int]]:
    n = len(ids)
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, _BASE, np.uint64))))
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed * powers[:-1])))
    covered = np.zeros(n, np.int64)  # end of the run that reaches furthest from each word
    runs: dict[tuple[int, int], int] = {}
    low = 1
    while MIN_PERIODS * low <= n:
        for lag in _likely_lags(ids, low, covered, sums, powers).tolist():
            same = np.concatenate(([False], ids[:-lag] == ids[lag:], [False]))
            starts, stops = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
            long = stops - starts + lag >= max(MIN_WORDS, MIN_PERIODS * lag)
            for start, stop in zip(starts[long].tolist(), (stops[long] + lag).tolist()):
                # A stretch that is known already has a shorter period.
                if runs.setdefault((start, stop), lag) == lag:
                    covered[start:stop] = np.maximum(covered[start:stop], stop)
        low *= 2
    return [(start, stop - start, lag) for (start, stop), lag in runs.items()]


def periodic_runs(words: Sequence) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start, then period."""
    ids = _numbers(words)
    found = [(at + start, *run) for at, stop in segments(ids) for start, *run in _scan(ids[at:stop])]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that only repeat the first period of a run."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def _search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            words = (text or "").encode().split()  # bytes.split() cuts at ASCII white space only
            runs = periodic_runs(words)
            rows.append((runs, b" ".join(without_repeats(words, runs)).decode()))
        yield pd.DataFrame(rows, columns=["runs", "collapsed"])


def find_runs(text: Column) -> Column:
    """Struct of a text's ``runs`` and the ``collapsed`` text, each run cut down to one period.

    Words are joined by single spaces there.  NULL and texts without words have no runs and
    collapse to an empty text.
    """
    # Marked as non-deterministic, so that Spark computes it once for all its uses.
    return F.pandas_udf(_search, f"runs {_RUNS}, collapsed string").asNondeterministic()(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Documents with their own columns; texts with runs are collapsed, all others stay as they are."""
    short_batches(docs.sparkSession)
    found = docs.select(F.struct("*").alias("doc"), find_runs(docs["text"]).alias("found"))
    text = F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(F.col("doc.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): number of runs, the strongest one, and digests of runs and text.

    The strongest run has the most periods; ties go to the first start, then the shortest period.
    """
    short_batches(docs.sparkSession)
    found = docs.select("doc_id", find_runs(docs["text"]).alias("found")).select("doc_id", "found.*")

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    top = F.aggregate("runs", F.lit(None).cast(_RUNS[len("array<") : -1]), stronger)
    line = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))))
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(line, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

"""Benchmark passages in training documents, found with an FM-index per shard of documents.

A shard's words become one sequence of numbers, with a separator after each document.  Its
suffixes are sorted, and the words before them (the Burrows-Wheeler transform) go into a
wavelet tree, which tells how often a word occurs in any prefix.  Backward search then finds
all windows of the benchmark at once, word by word from the last one, and drops those that no longer
occur.  What is left is located by stepping back to the next sampled suffix position, and
overlapping occurrences are merged into spans.

The benchmark's windows are handled in blocks of bounded size, so neither the driver nor a task ever
holds more than one block, however large the benchmark is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import short_batches, stored, table, with_running_total

#: Words of a window; a benchmark text with fewer is one window.
WINDOW = 10

#: Words of a shard, unless a single document has more.
_SHARD = 1 << 20
#: Bytes of a block of windows.
_BLOCK = 8 << 20
#: Every suffix at a multiple of this keeps its position.
_SAMPLE = 8

#: Letters and digits of ASCII and everything beyond it; A-Z count as lower case.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def benchmark_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_PLAIN).split()


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; zeros close documents and never tie."""
    n = len(text)
    ends = np.flatnonzero(text == 0)
    value = text + len(ends)
    value[ends] = np.arange(len(ends))
    bits = int(value.max()).bit_length()
    known = 63 // bits  # symbols that fit into one sort key
    key = value
    for step in range(1, known):
        key = key << bits
        key[:-step] |= value[step:]
    order = np.argsort(key)
    key = key[order]
    slots = np.arange(n)
    fresh = np.concatenate(([True], key[1:] != key[:-1]))
    rank = np.empty(n, np.int64)
    while True:
        # A suffix is ranked by the first slot of its group; groups of one are done.
        suffixes = order[slots]
        rank[suffixes] = slots[np.maximum.accumulate(np.where(fresh, np.arange(len(slots)), 0))]
        slots = slots[~(fresh & np.concatenate((fresh[1:], [True])))]
        if not len(slots):
            return order
        suffixes = order[slots]
        key = rank[suffixes] * n + rank[suffixes + known]
        within = np.argsort(key)
        order[slots], key = suffixes[within], key[within]
        fresh = np.concatenate(([True], key[1:] != key[:-1]))
        known *= 2


class PhraseIndex:
    """FM-index over word numbers from 1; zeros close documents."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.before = text[order - 1]
        sampled = (order % _SAMPLE == 0) | (self.before == 0)
        self.sampled, self.positions = sampled, order[sampled]
        self.sample_number = np.cumsum(sampled) - 1
        counts = np.bincount(text)
        self.smaller = np.concatenate(([0], np.cumsum(counts)))
        # The wavelet tree: per bit of the word number, how many ones precede each place.
        self.levels = []
        symbols = self.before
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            upto = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))
            self.levels.append((bit, upto, len(text) - int(upto[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.first = np.zeros(len(counts), np.int64)
        self.first = self._descend(np.arange(len(counts)), self.first)

    def _descend(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, upto, zeros in self.levels:
            ones = upto[places]
            places = np.where(words >> bit & 1, zeros + ones, places - ones)
        return places

    def step(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where suffixes begin that put ``words`` in front of those before ``places``."""
        return self.smaller[words] + self._descend(words, places) - self.first[words]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row number in ``phrases`` (all of one length) and text position of every occurrence."""
        row = np.arange(len(phrases))
        low, high = self.smaller[phrases[:, -1]], self.smaller[phrases[:, -1] + 1]
        for word in range(phrases.shape[1] - 2, -1, -1):
            low, high = self.step(phrases[row, word], low), self.step(phrases[row, word], high)
            found = low < high
            row, low, high = row[found], low[found], high[found]
        sizes = high - low
        place = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        return np.repeat(row, sizes), self._locate(place)

    def _locate(self, place: np.ndarray) -> np.ndarray:
        position = np.zeros(len(place), np.int64)
        left, steps = np.arange(len(place)), 0
        while len(left):
            known = self.sampled[place]
            position[left[known]] = self.positions[self.sample_number[place[known]]] + steps
            left, place = left[~known], place[~known]
            place = self.step(self.before[place], place)
            steps += 1
        return position


def _windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for item, text in zip(batch["item"], batch["text"]):
            words = np.array([xxhash.xxh3_64_intdigest(w) for w in benchmark_words(text)], np.uint64)
            for start in range(max(1, len(words) - WINDOW + 1) if len(words) else 0):
                rows.append((item, words[start : start + WINDOW].tobytes()))
        yield pd.DataFrame(rows, columns=["item", "words"])


Hits = list[tuple[list[tuple[int, int]], set[str]]]


def _search_shard(documents: list[list[bytes]], items: np.ndarray, windows: list[np.ndarray]) -> Hits:
    """Merged spans and items found in each document."""
    numbers: dict[bytes, int] = {}
    starts = np.cumsum([0] + [len(words) + 1 for words in documents])
    text = np.zeros(starts[-1], np.int64)
    for at, words in zip(starts.tolist(), documents):
        text[at : at + len(words)] = [numbers.setdefault(w, len(numbers) + 1) for w in words]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
    by_hash = np.argsort(hashes)
    result: Hits = [([], set()) for _ in documents]
    if not numbers:
        return result
    index = PhraseIndex(text)
    edges = np.zeros(len(text) + 1, np.int64)
    for size in np.unique([len(w) for w in windows]).tolist():
        rows = np.array([i for i, w in enumerate(windows) if len(w) == size])
        wanted = np.stack([windows[i] for i in rows])
        at = np.minimum(np.searchsorted(hashes, wanted, sorter=by_hash), len(hashes) - 1)
        present = (hashes[by_hash[at]] == wanted).all(axis=1)
        row, position = index.find(by_hash[at[present]] + 1)
        np.add.at(edges, position, 1)
        np.add.at(edges, position + size, -1)
        document = np.searchsorted(starts, position, side="right") - 1
        pairs = np.unique(np.stack((document, rows[present][row])), axis=1)
        for i, window in pairs.T.tolist():
            if items[window] is not None:
                result[i][1].add(items[window])
    hit = np.concatenate(([False], np.cumsum(edges) > 0))
    for start, stop in np.flatnonzero(hit[1:] != hit[:-1]).reshape(-1, 2).tolist():
        i = int(np.searchsorted(starts, start, side="right")) - 1
        result[i][0].append((start - int(starts[i]), stop - int(starts[i])))
    return result


def _searcher(items: np.ndarray, windows: list[np.ndarray]) -> Callable:
    def rows(shard: list[list[bytes]]) -> list[tuple]:
        found = _search_shard(shard, items, windows)
        return [(len(words), spans, sorted(names)) for words, (spans, names) in zip(shard, found)]

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            result, shard, size = [], [], 0
            for text in texts:
                words = benchmark_words(text)
                if shard and size + len(words) > _SHARD:
                    result += rows(shard)
                    shard, size = [], 0
                shard.append(words)
                size += len(words)
            yield pd.DataFrame(result + rows(shard), columns=["n_words", "spans", "items"])

    return search


_FOUND = "n_words long, spans array<struct<start:long,stop:long>>, items array<string>"


def _merged_spans(one: Column, other: Column) -> Column:
    """Union of two lists of word spans; spans that overlap or touch become one."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        joined = F.array_append(F.slice(done, 1, F.size(done) - 1), longer)
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["stop"] >= span["start"]), joined).otherwise(
            F.array_append(done, span)
        )

    empty = F.array().cast("array<struct<start:long,stop:long>>")
    return F.aggregate(F.array_sort(F.concat(one, other)), empty, add)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``doc``, the columns of a document, and ``found``: its words, spans and items.

    ``benchmark`` holds item_id and text.  ``spans`` are word numbers from 0, end exclusive, that windows
    of any item cover; ``items`` are the sorted ids, as text, of the items with such windows.  Texts without
    words find nothing and are found nowhere.  Rows that repeat an item_id count as one item; items without
    an id mark words but are not listed.
    """
    spark = docs.sparkSession
    short_batches(spark)
    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    windows = texts.mapInPandas(_windows, "item string, words binary").distinct()
    size = F.length("words") + F.coalesce(F.length("item"), F.lit(0)) + 64
    placed = with_running_total(windows, [F.col("item"), F.col("words")], size, "before")
    placed = stored(placed.select("item", "words", F.floor(F.col("before") / _BLOCK).alias("block")), "windows")
    last = placed.agg(F.max("block")).first()[0] or 0

    result = None
    for block in range(last + 1):
        rows = placed.where(F.col("block") == block).select("item", "words").toPandas()
        search = _searcher(rows["item"].to_numpy(object), [np.frombuffer(w, np.uint64) for w in rows["words"]])
        # Marked as non-deterministic, so that Spark computes it once for all its uses.
        found = F.pandas_udf(search, _FOUND).asNondeterministic()
        if result is None:
            result = docs.select(F.struct("*").alias("doc"), found(docs["text"]).alias("found"))
            continue
        more = stored(result, "passages").select("doc", "found", found("doc.text").alias("more"))
        both = F.struct(
            "found.n_words",
            _merged_spans(F.col("found.spans"), F.col("more.spans")).alias("spans"),
            F.array_sort(F.array_union("found.items", "more.items")).alias("items"),
        )
        result = more.select("doc", both.alias("found"))
    return result


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def rest(text: str | None, found: list) -> str | None:
        if text is None:
            return None
        words = [m.start() for m in _WORD.finditer(text)] + [len(text)]
        kept, at = [], 0
        for span in found:
            kept.append(text[at : words[span["start"]]])
            at = words[span["stop"]]
        return "".join(kept) + text[at:]

    return pd.Series([rest(t, s) for t, s in zip(texts, spans)], dtype=object)


def remove_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with their own columns, without the benchmark passages in their texts."""
    found = stored(find_passages(docs, benchmark), "passages")
    marked = F.size("found.spans") > 0
    cut = F.pandas_udf(_cut, "string")(F.when(marked, F.col("doc.text")), "found.spans")
    text = F.when(marked, cut).otherwise(F.col("doc.text"))
    return found.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each row of ``documents`` that windows of ``benchmark`` cover, and the items they belong to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, folder, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.size("found.spans") > 0).alias("contaminated"),
    )

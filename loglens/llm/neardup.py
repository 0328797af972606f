"""Near-duplicate documents: MinHash signatures in a multi-index Hamming join.

Two documents are linked when their sets of five-word shingles overlap by at
least 75 % (Jaccard).  The search works on distinct shingle sets, so thousands of
exact copies count once:

1. Every set gets a signature of 16-bit minima.  The first 50 are cut into ten
   chunks of five, and each chunk is indexed five times, leaving out one
   position each.  By the pigeonhole principle every pair that differs in at
   most 19 of the 50 positions shares a key; a pair at exactly 75 % overlap,
   which differs in 12.5 positions on average, is missed about once in 20,000.
2. Members of a bucket are first paired with the first and the previous member
   only.  Confirmed pairs are contracted to components, which settles dense groups.
3. What is left are bucket members in different components.  These are compared
   inside the join, by their full signatures and by parity sketches, so only likely
   pairs leave it.  A parity sketch holds for each of 2,048 bins whether an odd number
   of shingles fell into it.  Two sketches never differ in more bins than the sets
   differ in shingles, so this test loses no link and rejects most near misses.
4. Every pair is confirmed on the full shingle sets before it links anything.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.common import WORD, short_batches, stored, table
from loglens.llm.graph import connected_components

SHINGLE = 5
#: Smallest overlap of linked documents, in percent.
OVERLAP = 75

_HASHES = 256
_CHUNK = 5
_CHUNKS = 10
#: Bits of each minimum kept for comparing signatures, and the longs that hold one of them for all minima.
_PLANES = 4
_LONGS = _HASHES // 64
#: Positions that may differ there: 3.8 deviations above the mean at 75 % overlap.
_MAX_DIFFERENT = 86
#: The same for the first 64 positions, 4.7 deviations above; it spares most pairs the full comparison.
_MAX_DIFFERENT_EARLY = 31

#: Rows of the filter that picks rows for a comparison, with 64 bits each; 3 MB in all, whatever the input.
_FILTER_ROWS = 1 << 18

#: Bins of a parity sketch, one bit each.
_BINS = 2048

_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 2**32, _HASHES, dtype=np.uint32) | np.uint32(1)
_WORD_FACTORS = _random.integers(0, 2**64, SHINGLE, dtype=np.uint64) | np.uint64(1)
_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; A-Z count as lower case."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(hashes.tobytes())], np.uint64)
    count = len(words) - SHINGLE + 1
    mixed = np.zeros(count, np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        mixed += hashes[i : i + count] * factor
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The ``_HASHES`` 16-bit minima of a shingle set."""
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 512):
        block = low[start : start + 512] * _FACTORS[:, None] + high[start : start + 512]
        np.minimum(least, block.min(axis=1), out=least)
    least ^= least >> np.uint32(16)
    return (least * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype(np.uint16)


def packed_signature(sign: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima as longs: a plane for each of ``_PLANES`` bits."""
    planes = sign >> np.arange(_PLANES, dtype=np.uint16)[:, None] & np.uint16(1)
    return np.packbits(planes.astype(np.uint8), axis=1).reshape(-1).view(np.int64)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """For each bin, whether an odd number of shingles fell into it, as longs."""
    counts = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % _BINS, minlength=_BINS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            hashes = shingle_hashes(text)
            if len(hashes):
                sign = signature(hashes)
                digest = xxhash.xxh3_128_digest(hashes.tobytes())
                minima = sign[: _CHUNK * _CHUNKS].tobytes()
                rows.append((digest, len(hashes), minima, packed_signature(sign), parity_sketch(hashes)))
            else:
                rows.append((None, 0, None, None, None))
        yield pd.DataFrame(rows, columns=["digest", "n_shingles", "minima", "sign", "parity"])


def _sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        sets = [shingle_hashes(t).tobytes() for t in texts]
        yield pd.DataFrame({"found": [xxhash.xxh3_128_digest(s) for s in sets], "hashes": sets})


def _overlap_enough(left: pd.Series, right: pd.Series) -> pd.Series:
    def enough(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
        if 100 * min(len(x), len(y)) < OVERLAP * max(len(x), len(y)):
            return False
        both = np.concatenate((x, y))
        both.sort(kind="stable")
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * common >= OVERLAP * (len(both) - common)

    return pd.Series([enough(a, b) for a, b in zip(left, right)], dtype=bool)


def _index(nodes: DataFrame) -> DataFrame:
    """``node`` and ``key`` for each chunk of a set's first minima, once without every one of its positions."""
    left_out = F.explode(F.sequence(F.lit(0), F.lit(_CHUNK * _CHUNKS - 1))).alias("left_out")
    # Minima take two bytes each; substrings count from 1.
    inside = F.col("left_out") % _CHUNK
    before = F.col("minima").substr(2 * (F.col("left_out") - inside) + 1, 2 * inside)
    after = F.col("minima").substr(2 * F.col("left_out") + 3, 2 * (_CHUNK - 1 - inside))
    return nodes.select("node", "minima", left_out).select("node", F.xxhash64("left_out", before, after).alias("key"))


def _may_overlap(a: str, b: str) -> Column:
    """Whether two sets, given by their columns under two prefixes, are worth a full comparison."""

    def different(words: range) -> Column:
        total = F.lit(0)
        for word in words:
            bits = F.lit(0).cast("long")
            for plane in range(0, _PLANES * _LONGS, _LONGS):
                x, y = F.col(f"{a}.sign")[plane + word], F.col(f"{b}.sign")[plane + word]
                bits = bits.bitwiseOR(x.bitwiseXOR(y))
            total = total + F.bit_count(bits)
        return total

    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    sizes = (100 * n >= OVERLAP * m) & (100 * m >= OVERLAP * n)
    near = sizes & (different(range(1)) <= _MAX_DIFFERENT_EARLY) & (different(range(_LONGS)) <= _MAX_DIFFERENT)
    # Sets with this overlap differ in at most (100 - OVERLAP) / (100 + OVERLAP) of their summed sizes.
    # Written out word by word, this would make the join's code too long for Java to compile.
    words = F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    odd = F.aggregate(words, F.lit(0), lambda total, word: total + word)
    return near & ((100 + OVERLAP) * odd <= (100 - OVERLAP) * (n + m))


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes whose full shingle sets overlap enough (a stored table)."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = stored(nodes.join(wanted, "node").select("node", "digest", "doc_key"), "wanted-sets")
    texts = _likely_in(wanted, "doc_key", docs.select("text", _document_key(docs).alias("doc_key")))
    texts = texts.join(wanted, "doc_key")
    # Marked as non-deterministic, so that it runs after the join and once, not on every document before it.
    as_sets = F.pandas_udf(_sets, "found binary, hashes binary").asNondeterministic()
    sets = texts.select("node", "digest", as_sets("text").alias("s")).where("digest = s.found")
    sets = stored(sets.select("node", "s.hashes").dropDuplicates(["node"]), "shingle-sets")
    left = sets.select(F.col("node").alias("a"), F.col("hashes").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("hashes").alias("y"))
    enough = F.pandas_udf(_overlap_enough, "boolean")
    return stored(pairs.join(left, "a").join(right, "b").where(enough("x", "y")).select("a", "b"), "links")


def _likely_in(wanted: DataFrame, key: str, rows: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be in ``wanted``, so that an exact join need not shuffle all of them.

    Each wanted key sets one bit of a small broadcast table.  The more keys there are, the more
    other rows pass; none that is wanted is ever lost.
    """
    hashed = F.xxhash64(key)
    place = F.pmod(hashed, F.lit(_FILTER_ROWS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(hashed, 32), F.lit(64)).cast("int"))
    bits = wanted.groupBy(place.alias("place")).agg(F.bit_or(bit).alias("bits"))
    passing = rows.join(F.broadcast(bits), place == F.col("place")).where(bit.bitwiseAND(F.col("bits")) != 0)
    return passing.drop("place", "bits")


def _document_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The features of each row of ``docs``, and ``digest``, ``root`` and ``first`` of each shingle set.

    ``root`` is the number of the set's group.  ``first`` tells the set's row with the
    smallest doc_id (a struct that sorts NULL last) by doc_id and document key.
    """
    docs = docs.select("doc_id", "text")
    short_batches(docs.sparkSession)
    kinds = "digest binary, n_shingles long, minima binary, sign array<long>, parity array<long>"
    features = F.pandas_udf(_features, kinds).asNondeterministic()
    featured = docs.select("doc_id", _document_key(docs).alias("doc_key"), features("text").alias("f"))
    featured = stored(featured.select("doc_id", "doc_key", "f.*"), "signatures")

    # A node is a distinct shingle set; its number is fixed once stored.
    sets = featured.where("digest is not null")
    leader = F.min(F.struct("doc_key", "n_shingles", "sign", "parity", "minima")).alias("s")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")).alias("first")
    nodes = sets.groupBy("digest").agg(first, leader)
    nodes = stored(nodes.select(F.monotonically_increasing_id().alias("node"), "digest", "first", "s.*"), "nodes")

    # Each member of a bucket meets the first member and the one before it.  Most buckets
    # have one member; they end here and are never stored.
    bucket = Window.partitionBy("key").orderBy("node")
    ahead = bucket.rowsBetween(Window.unboundedPreceding, -1)
    partners = F.array_distinct(F.array(F.first("node").over(ahead), F.last("node").over(ahead)))
    alone = partners[0].isNull() & F.lead("node").over(bucket).isNull()
    index = _index(nodes).select("key", "node", partners.alias("partners"), alone.alias("alone")).where("not alone")
    index = stored(index.drop("alone"), "index")
    star = index.where("partners[0] is not null").select(F.explode("partners").alias("a"), F.col("node").alias("b"))
    star = star.distinct()
    sketches = _likely_in(index, "node", nodes.select("node", "n_shingles", "sign", "parity"))
    star = star.join(sketches.alias("x"), F.col("a") == F.col("x.node"))
    star = star.join(sketches.alias("y"), F.col("b") == F.col("y.node"))
    links = _confirmed(stored(star.where(_may_overlap("x", "y")).select("a", "b"), "near-pairs"), nodes, docs)

    roots = connected_components(links)
    links = links.union(_confirmed(_across(index, nodes, roots), nodes, docs))
    roots = connected_components(links)

    root = F.coalesce("root", "node").alias("root")
    return featured, nodes.select("node", "digest", "first").join(roots, "node", "left").select("digest", "first", root)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links.  Documents
    without words are linked with nothing.  Repeated rows keep their doc_id and
    stay together; a NULL doc_id never leads a group that has another one.
    """
    featured, placed = _grouped(docs)
    leaders = placed.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    groups = stored(placed.join(leaders, "root").select("digest", "component_id"), "groups")
    result = featured.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def _across(index: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Likely pairs that share a bucket but not yet a component, each once."""
    members = index.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    members = stored(members, "bucket-members")
    mixed = members.groupBy("key").agg(F.min("root").alias("l"), F.max("root").alias("h")).where("l <> h").select("key")
    members = members.join(mixed, "key", "left_semi")
    sketches = _likely_in(members, "node", nodes.select("node", "n_shingles", "sign", "parity"))
    members = stored(members.join(sketches, "node"), "open-members")
    a, b = members.alias("a"), members.alias("b")
    pairs = a.join(
        b,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.node") < F.col("b.node"))
        & (F.col("a.root") != F.col("b.root"))
        & _may_overlap("a", "b"),
    )
    return stored(pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct(), "near-pairs")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with its own columns.

    Documents without words all stay; of rows that repeat both doc_id and text one
    stays.  Different texts never replace each other, even if they share a doc_id or have none.
    """
    featured, placed = _grouped(docs)
    first = placed.groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.doc_key")
    first = first.union(featured.where("digest is null and doc_id is not null").select("doc_id", "doc_key"))
    # Both steps go by the same two keys, so that whole documents are shuffled only once.
    keys = ["id_key", "doc_key"]
    id_key = F.xxhash64("doc_id").alias("id_key")
    rows = docs.select(id_key, _document_key(docs).alias("doc_key"), F.struct("*").alias("doc"))
    first = first.select(id_key, "doc_key")
    kept = rows.dropDuplicates(keys).join(first, keys, "left_semi").select("doc.*")
    # Without id and words, nothing tells whether two rows are the same document.
    wordless = ~F.coalesce(docs["text"].rlike(WORD), F.lit(False))
    return kept.union(docs.where(docs["doc_id"].isNull() & wordless))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group and verdict of every row of ``documents``."""
    return duplicate_groups(table(spark, folder, "documents"))

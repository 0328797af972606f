"""BPE encoding and decoding with a segment tree over adjacent pair ranks.

Reads vocabularies of lower-casing word tokenizers (``word_bpe_49k.json`` in the
tokenizer folder).  A piece's symbols are leaves of a segment tree, each holding the
merge rank of the pair it starts.  The root is the lowest rank, leftmost
first; merging updates two leaves in logarithmic time, so that even a piece of many
thousand letters is no problem.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import short_batches, table

VOCABULARY = "word_bpe_49k.json"
#: White space as Unicode defines it, for a character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Encoded words a worker remembers (about 170 MB); beyond that it forgets the older half.
_REMEMBERED = 600_000


def merge_piece(symbols: list[int], merges: dict[int, tuple[int, int]], size: int) -> list[int]:
    """Merge adjacent symbols by rank, leftmost first among equals, until no pair can be merged.

    ``merges`` maps ``left * size + right`` to the pair's rank and the merged symbol.
    """
    count = len(symbols)
    if count < 2:
        return symbols
    none = len(merges) * count
    width = 1 << (count - 1).bit_length()
    # A node holds rank * count + position, so the minimum is the leftmost lowest-rank pair.
    tree = [none] * (2 * width)
    merged = [0] * count
    find = merges.get
    for i in range(count - 1):
        if pair := find(symbols[i] * size + symbols[i + 1]):
            tree[width + i] = pair[0] * count + i
            merged[i] = pair[1]
    for i in range(width - 1, 0, -1):
        a, b = tree[2 * i], tree[2 * i + 1]
        tree[i] = a if a < b else b
    after = list(range(1, count + 1))
    before = list(range(-1, count - 1))
    while (least := tree[1]) < none:
        i = least % count
        j = after[i]
        symbols[i] = merged[i]
        symbols[j] = -1
        k = after[i] = after[j]
        if k < count:
            before[k] = i
        for leaf, right in ((j, count), (i, k), (before[i], i)):
            if leaf < 0:
                continue
            pair = find(symbols[leaf] * size + symbols[right]) if right < count else None
            node = width + leaf
            value = none
            if pair:
                value = pair[0] * count + leaf
                merged[leaf] = pair[1]
            if tree[node] == value:
                continue
            tree[node] = value
            while node > 1:
                other = tree[node ^ 1]
                if other < value:
                    value = other
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value
    return [s for s in symbols if s >= 0]


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder(dict):
    """Maps each white-space-separated word to its number of ids and the ids as text.

    Missing words are encoded on first use.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocabulary = model["vocab"]
        self.size = len(vocabulary)
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocabulary[left] * self.size + vocabulary[right]] = rank, vocabulary[left + right]
        letters = byte_letters()
        self.inner = [vocabulary[letter] for letter in letters]
        self.last = [vocabulary[letter + (model["end_of_word_suffix"] or "")] for letter in letters]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split_word = regex.compile(pattern.replace(r"\s", _SPACE)).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        self.split_text = regex.compile(f"[{_SPACE}]+").split

    def __missing__(self, word: str) -> tuple[int, str]:
        # Lower-casing goes letter by letter: a final capital sigma becomes a plain one.
        plain = word if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ")
        pieces = self.split_word(plain.lower())
        if pieces == [word]:
            content = word.encode()
            symbols = [self.inner[b] for b in content]
            symbols[-1] = self.last[content[-1]]
            ids = merge_piece(symbols, self.merges, self.size)
            found = len(ids), " ".join(map(str, ids))
        else:
            parts = [self[p] for p in pieces]
            found = sum(p[0] for p in parts), " ".join([p[1] for p in parts])
        self[word] = found
        return found

    def encode(self, text: str) -> tuple[int, str]:
        """Number of ids of a whole text, and the ids joined by a space."""
        found = []
        parts = self.split_special(text) if "<|" in text else [text]
        for part in parts:
            if part in self.special:
                found.append((1, str(self.special[part])))
            elif part.isascii() and not {*"\x1c\x1d\x1e\x1f"}.intersection(part):
                found += [self[w] for w in part.split()]
            else:
                found += [self[w] for w in self.split_text(part) if w]
        found = [f for f in found if f[0]]
        if len(self) > _REMEMBERED:
            for word in list(islice(self, _REMEMBERED // 2)):
                del self[word]
        return sum(f[0] for f in found), " ".join([f[1] for f in found])


class Decoder:
    """Turns ids back into text: their tokens, joined by a space, as these vocabularies have no rule of their own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokens = {str(i): token for token, i in spec["model"]["vocab"].items()}
        self.tokens |= {str(t["id"]): t["content"] for t in spec["added_tokens"]}

    def decode(self, ids: str) -> str:
        """The text of ids joined by a space.  An id outside the vocabulary is an error."""
        return " ".join(map(self.tokens.__getitem__, ids.split()))


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


@lru_cache(1)
def _decoder(path: str) -> Decoder:
    return Decoder(path)


def encode_column(path: str):
    """A vectorised function: text to n_tokens and ids (joined by a space)."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path)
        for texts in batches:
            yield pd.DataFrame([encoder.encode(t or "") for t in texts], columns=["n_tokens", "ids"])

    return F.pandas_udf(encode, "n_tokens long, ids string")


def decode_column(path: str):
    """A vectorised function: ids (joined by a space) to text; NULL stays NULL."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = _decoder(path)
        for ids in batches:
            yield pd.Series([None if i is None else decoder.decode(i) for i in ids], dtype=object)

    return F.pandas_udf(decode, "string")


def _digests(path: str):
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = _encoder(path), _decoder(path)
        for texts in batches:
            rows = []
            for text in texts:
                count, ids = encoder.encode(text or "")
                rows.append((count, *(hashlib.sha256(s.encode()).hexdigest() for s in (ids, decoder.decode(ids)))))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.pandas_udf(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def encode_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """doc_id, number of ids and digests of ids and decoded text; a NULL text counts as empty."""
    short_batches(docs.sparkSession)
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    digests = _digests(os.path.join(folder, VOCABULARY))
    return docs.select("doc_id", digests("text").alias("e")).select("doc_id", "e.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding digests of every row of ``documents``."""
    return encode_digests(table(spark, folder, "documents"))

"""Token-id files with Re-Pair grammar compression.

Documents are sorted by id and cut into shards.  Each shard is one row of a Parquet
table: the token ids of its documents, in which frequent adjacent pairs were
replaced by new symbols again and again, the rules behind these symbols with
their expansion lengths, and where each document starts.  A pair never spans two
documents, so any document can be decoded alone.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.bpe import byte_letters
from loglens.llm.common import short_batches, stored, table, with_running_total

VOCABULARY = "byte_bpe_50k.json"
#: Appended to every document.
END = 2

#: Characters of text in a shard; a longer document gets a shard of its own.
_SHARD_CHARS = 4_000_000
#: How often a pair must occur to get a rule, which takes the room of three codes.
_LEAST = 12
#: Passes over a shard go on while they shrink it, rules included, by at least this share.
_LEAST_SAVING = 0.01
_SCATTER = np.int64(0x9E3779B97F4A7C1)
#: Token ids of pieces that a worker remembers (about 110 MB with the pieces); beyond that it keeps those used last.
_REMEMBERED = 2_500_000
_SHARD = (
    "part int, number int, n_tokens long, doc_ids binary, nulls binary, codes binary, starts binary, "
    "end int, rules binary, lengths binary"
)

#: Kinds of characters that the tokenizer tells apart, the end of a text, and characters
#: whose kind may depend on the Unicode version.
_OTHER, _LETTER, _NUMBER, _SPACE, _EDGE, _UNSURE = range(6)
#: Follows each text: a surrogate, which no text holds.
_AFTER_TEXT = (0xD800).to_bytes(4, "little")
#: Follows each piece given to the model: a byte in no UTF-8 text, so that no token but its own holds it.
_AFTER_PIECE = 0xFF
#: Pieces given to the model in one string.
_TOGETHER = 128


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Kind of each code point; those beyond the end of the table are of the last one's."""
    characters = [chr(i) for i in range(0x20000)]
    found = []
    for version in (unicodedata.ucd_3_2_0, unicodedata):
        category = np.array(list(map(version.category, characters)))
        group = category.astype("U1")
        found.append(np.select([group == "L", group == "N", group == "Z"], [_LETTER, _NUMBER, _SPACE], _OTHER))
    # Characters not assigned yet may be so in the library's version.
    kinds = np.where((found[0] == found[1]) & (category != "Cn"), found[1], _UNSURE).astype(np.uint8)
    kinds[[*range(9, 14), 0x85]] = _SPACE
    kinds[[0x180E, 0x200B]] = _OTHER  # no longer white space
    kinds[0xD800:0xE000] = _EDGE
    kinds[-1] = _UNSURE
    return kinds


def piece_starts(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the pieces start that the tokenizer cuts texts into before merging, and where the last one ends.

    A piece is a run of one kind, with a space before it if there is one; 's, 't, 're, 've, 'm, 'll and 'd
    after other characters; or white space up to the last one before other characters.
    """
    space, edge = kinds == _SPACE, kinds == _EDGE
    starts = np.ones(len(points) + 1, bool)
    starts[1:-1] = (kinds[1:] != kinds[:-1]) & (points[:-1] != ord(" "))
    starts[1:-2] |= space[:-2] & space[1:-1] & ~(space | edge)[2:]
    starts[:-1] |= edge
    starts[1:] |= edge
    # A text's end follows every character, so two more can be looked at where the first is a letter.
    quotes = np.flatnonzero((points == ord("'")) & starts[:-1])
    quotes = quotes[kinds[quotes + 1] == _LETTER]
    first, second = points[quotes + 1], points[quotes + 2]
    for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
        fits = first == ord(ending[0])
        if ending[1:]:
            fits &= second == ord(ending[1])
        starts[quotes[fits] + 1] = False
        starts[quotes[fits] + 1 + len(ending)] = True
    return np.flatnonzero(starts)


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all runs, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


class ChunkEncoder:
    """Encodes whole texts with the tokenizers library, whose model merges each distinct piece once.

    Texts are cut into pieces all at once.  The library encodes a text as a whole if it holds
    special tokens or characters of unsure kind.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merger = Tokenizer(self.tokenizer.model)
        letters = byte_letters()
        self.letters = np.array([ord(c) for c in letters], "<u2")
        self.after_piece = self.merger.token_to_id(letters[_AFTER_PIECE])
        # Each piece's number, the place of its first id, its number of ids, and all ids.  The end of a text has none.
        self.known = {_AFTER_TEXT: 0}
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.zeros(1, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, pieces: list[bytes]) -> None:
        content = np.frombuffer(b"".join(pieces).decode("utf-32-le").encode(), np.uint8)
        characters = np.append(np.flatnonzero(content & 0xC0 != 0x80), len(content))
        ends = characters[np.cumsum([len(p) // 4 for p in pieces])]
        letters = np.insert(self.letters[content], ends, self.letters[_AFTER_PIECE]).tobytes().decode("utf-16-le")
        cuts = (ends + np.arange(1, len(ends) + 1))[_TOGETHER - 1 : -1 : _TOGETHER].tolist()
        strings = [letters[start:stop] for start, stop in pairwise([0, *cuts, len(letters)])]
        found = self.merger.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.concatenate([np.array(f.ids, np.uint32) for f in found])
        after = ids == self.after_piece
        lengths = np.diff(np.flatnonzero(after), prepend=-1) - 1
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(lengths)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids[~after]])

    def _keep(self, pieces: np.ndarray, numbers: np.ndarray) -> None:
        """Forget all other pieces."""
        self.known = dict(zip(pieces, range(len(pieces))))
        self.ids = self.ids[_runs(self.starts[numbers], self.lengths[numbers])]
        self.lengths = self.lengths[numbers]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text as 32-bit integers."""
        if not texts:
            return []
        content = b"".join([part for t in texts for part in (t.encode("utf-32-le"), _AFTER_TEXT)])
        points = np.frombuffer(content, "<u4")
        kinds = np.take(_kinds(), points, mode="clip")
        places = piece_starts(points, kinds)
        buffers = [None, pa.py_buffer(places * 4), pa.py_buffer(content)]
        cut = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, buffers).dictionary_encode()
        pieces = cut.dictionary.to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            numbers[new] = len(self.known) + np.arange(len(new))
            self._learn(pieces[new].tolist())
        each = numbers[cut.indices.to_numpy()]
        lengths = self.lengths[each]
        ids = self.ids[_runs(self.starts[each], lengths)]
        edges = np.flatnonzero(kinds == _EDGE)
        ends = np.cumsum(lengths)[np.searchsorted(places, edges)]
        result = np.split(ids, ends[:-1])
        whole = set(np.searchsorted(edges, np.flatnonzero(kinds == _UNSURE)).tolist())
        whole.update(i for i, t in enumerate(texts) if any(s in t for s in self.special))
        for i in whole:
            result[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.uint32)
        if len(self.ids) > _REMEMBERED:
            self._keep(pieces, numbers)
        return result


@lru_cache(1)
def _encoder(path: str) -> ChunkEncoder:
    return ChunkEncoder(path)


def compress(codes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes and rules (pairs of codes).  Codes above ``end`` stand for rules.

    Each pass gives a rule to every frequent pair, until new rules save no more room.
    ``end`` marks the end of a document; it is larger than any id and stays out
    of pairs.
    """
    free = end + 1
    codes = codes.astype(np.int32)
    rules = np.empty((0, 2), np.int64)
    saved = len(codes)
    # Where pairs start that may be frequent; others can only become rarer.
    live = np.ones(len(codes), bool)
    while len(codes) > 1 and saved >= _LEAST_SAVING * len(codes):
        live[-1] = False
        ends = codes == end
        live &= ~ends
        live[:-1] &= ~ends[1:]
        often = np.flatnonzero(live)
        pairs = codes[often].astype(np.int64) << 32 | codes[often + 1]
        # Count by hash first; only pairs in frequent buckets are counted exactly.
        places = (pairs * _SCATTER >> 40) & 0xFFFFF
        frequent = (np.bincount(places, minlength=1 << 20) >= _LEAST)[places]
        often = often[frequent]
        which, kinds = pd.factorize(pairs[frequent])
        counts = np.bincount(which, minlength=len(kinds))
        # Ties go by hash: in the order of a repeated passage, each pair would lose its place to the one before it.
        order = np.lexsort((kinds * _SCATTER, -counts))
        order = order[counts[order] >= _LEAST]
        none = len(order)
        if not none:
            break
        ranks = np.full(len(kinds), none, np.int32)
        ranks[order] = np.arange(none)
        rank = np.full(len(codes) + 2, none, np.int32)
        rank[often + 1] = ranks[which]
        # Of overlapping pairs the more frequent one is replaced, and every second one in a run of equals.
        here, left, right = rank[1:-1], rank[:-2], rank[2:]
        replaced = (here < left) & (here <= right)
        same = np.flatnonzero((here == left) & (here < none))
        if len(same):
            first = np.flatnonzero(np.diff(same, prepend=-2) > 1)
            start = same[first] - 1
            start += left[start] < here[start]
            odd = (same - np.repeat(start, np.diff(first, append=len(same)))) % 2 == 1
            replaced[same] = ~odd & (here[same] <= right[same])
        at = np.flatnonzero(replaced)
        # Pairs that lost too many places to others get no rule after all.
        used = np.bincount(here[at], minlength=none) >= _LEAST // 2
        at = at[used[here[at]]]
        codes[at] = free + len(rules) + (np.cumsum(used) - 1)[here[at]]
        live = here < none
        live[at] = True
        live[at[at > 0] - 1] = True
        kept = np.ones(len(codes), bool)
        kept[at + 1] = False
        codes, live = codes[kept], live[kept]
        chosen = kinds[order[used]]
        rules = np.concatenate([rules, np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1)])
        saved = len(at) - 3 * len(chosen)
    return codes, rules


def expand(codes: np.ndarray, rules: np.ndarray, free: int, lengths: np.ndarray | None = None) -> np.ndarray:
    """Undo ``compress`` for any run of codes.  ``lengths`` are those of all codes, if known."""
    if lengths is None:
        lengths = code_lengths(rules, free)
    each = lengths[codes]
    at = np.cumsum(each) - each
    ids = np.empty(each.sum(), codes.dtype)
    ids[at] = codes
    left, right = rules[:, 0], rules[:, 1]
    at = at[codes >= free]
    while len(at):
        rule = ids[at] - free
        first, second = left[rule], right[rule]
        after = at + lengths[first]
        ids[at] = first
        ids[after] = second
        at = np.concatenate([at[first >= free], after[second >= free]])
    return ids


def code_lengths(rules: np.ndarray, free: int) -> np.ndarray:
    """How many ids each code stands for."""
    lengths = [1] * free
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths, np.int64)


def _shard(part: int, number: int, doc_ids: list, encoded: list[np.ndarray]) -> dict:
    ids = np.concatenate(encoded).astype(np.int32)
    end = int(ids.max(initial=0)) + 1
    ends = np.cumsum([len(e) for e in encoded])
    codes, rules = compress(np.insert(ids, ends, end), end)
    return {
        "part": part,
        "number": number,
        "n_tokens": len(ids) + len(ends),
        "doc_ids": np.array([i or 0 for i in doc_ids], np.int64).tobytes(),
        "nulls": np.array([i is None for i in doc_ids], bool).tobytes(),
        "codes": codes.astype(np.uint32).tobytes(),
        "starts": np.concatenate([[0], np.flatnonzero(codes == end) + 1]).astype(np.uint32).tobytes(),
        "end": end,
        "rules": rules.astype(np.uint32).tobytes(),
        "lengths": code_lengths(rules, end + 1)[end + 1 :].astype(np.uint32).tobytes(),
    }


def _shard_writer(path: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(path)
        part = TaskContext.get().partitionId()
        number = 0
        doc_ids: list = []
        texts: list[str] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(text or "")
                size += len(texts[-1])
                if size >= _SHARD_CHARS:
                    yield pd.DataFrame([_shard(part, number, doc_ids, encoder.encode(texts))])
                    number += 1
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield pd.DataFrame([_shard(part, number, doc_ids, encoder.encode(texts))])

    return write


def write_token_files(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Encode documents in ascending doc_id order and store them as compressed shards.

    Returns the stored table.  A NULL text is empty; a NULL doc_id comes first,
    and rows that repeat a doc_id go by text.
    """
    short_batches(docs.sparkSession)
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInPandas(_shard_writer(path), _SHARD), "token-shards")


class Shard:
    """A stored shard, of which any part can be decoded without the rest."""

    def __init__(self, row):
        self.end = row.end
        self.rules = np.frombuffer(row.rules, np.int32).reshape(-1, 2)
        self.codes = np.frombuffer(row.codes, np.int32)
        self.lengths = np.concatenate([np.ones(row.end + 1, np.int64), np.frombuffer(row.lengths, np.uint32)])
        #: Place of each code's first token id in the shard, and the number of all ids.
        self.places = np.concatenate([[0], np.cumsum(self.lengths[self.codes])])
        #: Place of each document's first token id, and the number of all ids.
        self.starts = self.places[np.frombuffer(row.starts, np.uint32)]
        nulls = np.frombuffer(row.nulls, bool)
        self.doc_ids = [None if n else i for i, n in zip(np.frombuffer(row.doc_ids, np.int64).tolist(), nulls)]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Token ids from place ``start`` up to ``stop``; only the codes that hold them are expanded."""
        if stop <= start:
            return np.empty(0, "<u4")
        first = np.searchsorted(self.places, start, "right") - 1
        last = np.searchsorted(self.places, stop, "left")
        ids = expand(self.codes[first:last], self.rules, self.end + 1, self.lengths)
        skipped = start - self.places[first]
        ids = ids[skipped : skipped + stop - start]
        return np.where(ids == self.end, END, ids).astype("<u4")

    def document(self, number: int) -> np.ndarray:
        """Token ids of one document of the shard, with the end id."""
        return self.ids(self.starts[number], self.starts[number + 1])


def read_shard(row) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and token ids of each document of a shard."""
    shard = Shard(row)
    ids = shard.ids(0, int(shard.places[-1]))
    for doc_id, start, stop in zip(shard.doc_ids, shard.starts, shard.starts[1:]):
        yield doc_id, ids[start:stop]


def _summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            docs = [(i, len(ids), zlib.crc32(ids.tobytes())) for i, ids in read_shard(row)]
            found = pd.DataFrame(docs, columns=["doc_id", "n_tokens", "ids_crc32"]).astype({"doc_id": "Int64"})
            yield found.assign(start=row.before + found["n_tokens"].cumsum() - found["n_tokens"])


def file_summary(shards: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and checksum of every document, read from the shards."""
    order = [F.col("part"), F.col("number")]
    before = with_running_total(shards.select("part", "number", "n_tokens"), order, F.col("n_tokens"), "before")
    shards = shards.join(before.drop("n_tokens"), ["part", "number"])
    return shards.mapInPandas(_summaries, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token-id files of ``documents`` and list what they hold."""
    return file_summary(write_token_files(table(spark, folder, "documents")))

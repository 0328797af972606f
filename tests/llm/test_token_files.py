import os
import random
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import token_files as files
from tests.llm.rows import prose, write_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], files.VOCABULARY)


def test_chunks_encode_as_whole_texts_do(path):
    library = Tokenizer.from_file(path)
    encoder = files.ChunkEncoder(path)
    pick = random.Random(2)
    letters = "abc'sAB12   \n\t\x85\x1c\x0b#é\U0001f600漢 ."
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 50))) for _ in range(4000)]
    texts += ["", " ", "a  b", "a\n b", "a <|endoftext|> b<|endoftext|>", "the cat's  hat ", " the", "x" * 3000]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_each_distinct_piece_is_merged_once(path, monkeypatch):
    encoder = files.ChunkEncoder(path)
    merge = encoder.merger.encode_batch_fast
    given = []
    count = SimpleNamespace(encode_batch_fast=lambda strings, **how: given.extend(strings) or merge(strings, **how))
    monkeypatch.setattr(encoder, "merger", count)
    encoder.encode(["a hat, a hat. a hat", "a hat's"])
    assert "".join(given).split("ÿ") == ["a", "Ġhat", ",", "Ġa", ".", "'s", ""]
    encoder.encode(["a hat. a hat's, a hat"])
    assert len(given) == 1


def test_ids_stay_right_when_pieces_are_forgotten(path, monkeypatch):
    monkeypatch.setattr(files, "_REMEMBERED", 300)
    library = Tokenizer.from_file(path)
    encoder = files.ChunkEncoder(path)
    for seed in range(20):
        texts = [prose(seed + i, 30) for i in range(3)]
        found = [ids.tolist() for ids in encoder.encode(texts)]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(encoder.ids) <= 300 + sum(map(len, found))


def test_all_kinds_of_characters_are_cut_as_the_library_does(path):
    library = Tokenizer.from_file(path)
    points = [*range(0x3100), 0xA7CB, 0xFEFF, 0x1F600, 0x1E030, 0x20000, 0x10FFFF]
    texts = [f"a{c}b {c}1{c}. {c} \n{c}'s{c}'{c}" for c in map(chr, points)]
    for text, ids in zip(texts, files.ChunkEncoder(path).encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_grammar_round_trip():
    pick = np.random.default_rng(5)
    for ids in (np.empty(0, int), np.array([7]), np.zeros(999, int), pick.zipf(1.5, 50000) % 60, np.tile([1, 2, 3, 1, 2], 4000)):
        end = int(ids.max(initial=0)) + 1
        codes, rules = files.compress(np.append(ids, end), end)
        assert files.expand(codes, rules, end + 1)[:-1].tolist() == ids.tolist()
        if len(ids) > 1000:
            assert len(codes) < 0.6 * len(ids) and len(rules)


def test_grammar_grows_until_rules_stop_paying():
    pick = np.random.default_rng(6)
    passage = pick.integers(0, 5000, 3000)
    for ids, most in ((np.tile(passage, 300), 400), (np.zeros(100_000, int), 20)):
        end = int(ids.max()) + 1
        codes, rules = files.compress(np.append(ids, end), end)
        assert len(codes) < most
        assert files.expand(codes, rules, end + 1)[:-1].tolist() == ids.tolist()


def test_any_document_decodes_alone(spark, work, path, monkeypatch):
    """Documents and ranges of ids come out right while everything outside them is never expanded."""
    library = Tokenizer.from_file(path)
    phrase = prose(3, 30)
    rows = [(i, f"{prose(i, 5)} {phrase} {phrase}", "a") for i in range(60)]
    shards = [files.Shard(r) for r in files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, s string")).collect()]
    texts = {i: t for i, t, _ in rows}
    expanded = []
    expand = files.expand
    monkeypatch.setattr(files, "expand", lambda codes, *rest: expanded.append(len(codes)) or expand(codes, *rest))
    assert sorted(i for s in shards for i in s.doc_ids) == sorted(texts)
    for shard in shards:
        for number, doc_id in enumerate(shard.doc_ids):
            ids = library.encode(texts[doc_id], add_special_tokens=False).ids + [2]
            assert shard.document(number).tolist() == ids
            assert expanded.pop() <= len(ids)
            start = int(shard.starts[number])
            assert shard.ids(start + 7, start + 19).tolist() == ids[7:19]
            assert expanded.pop() <= 12
            assert shard.ids(start + 3, start + 3).tolist() == []


def test_files_hold_all_documents_in_order(spark, work, path, monkeypatch):
    library = Tokenizer.from_file(path)
    write_documents(spark, work, [(i, prose(i, 40) + " # end", "a") for i in range(-40, 40)])
    rows = spark.read.parquet(f"{work}/documents.parquet").collect()
    got = files.token_files(spark, work).orderBy("start").collect()
    assert len(got) == len(rows)
    start = 0
    for row, found in zip(sorted(rows, key=lambda r: r.doc_id), got):
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [2]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(found) == (row.doc_id, start, len(ids), crc)
        start += len(ids)


def test_empty_table_and_missing_ids(spark, work):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{work}/none/documents.parquet")
    assert files.token_files(spark, f"{work}/none").count() == 0
    spark.createDataFrame([(None, "a"), (3, "b")], "doc_id long, text string").write.parquet(f"{work}/documents.parquet")
    assert [tuple(r)[:3] for r in files.token_files(spark, work).orderBy("start").collect()] == [(None, 0, 2), (3, 2, 2)]

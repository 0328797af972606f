import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from loglens.llm import bpe
from tests.llm.rows import prose, write_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def test_words_of_any_kind_encode_as_the_library_does(library):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    encoder, decoder = bpe.WordEncoder(path), bpe.Decoder(path)
    pick = random.Random(4)
    letters = "abcdeIMS 's'll12\t\n  \x85\x1c\x1dΣİéé́ß漢字한\U0001f600_-<|>."
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|startoftext|>", "x" * 5000, "ab" * 3000, "é café", "ΟΔΟΣ", "<| endoftext|>"]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        count, joined = encoder.encode(text)
        assert (count, joined) == (len(ids), " ".join(map(str, ids))), repr(text)
        assert decoder.decode(joined) == library.decode(ids, skip_special_tokens=False)


def test_merges_are_leftmost_lowest_rank():
    a, b, aa, aaa, ba = range(5)
    merges = {a * 5 + a: (1, aa), aa * 5 + a: (0, aaa), b * 5 + a: (2, ba)}
    assert bpe.merge_piece([a, a, a, a], merges, 5) == [aaa, a]
    assert bpe.merge_piece([b, a], merges, 5) == [ba]
    assert bpe.merge_piece([a], merges, 5) == [a]


def test_documents(spark, work, library):
    write_documents(spark, work, [(1, prose(1, 200), "a")])
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{work}/documents.parquet").collect()}
    for r in bpe.encoded_documents(spark, work).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_stored_ids_decode(spark, library):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    texts = spark.createDataFrame([("The Café, isn't it?",), ("",), (None,)], "text string")
    ids = texts.select("text", bpe.encode_column(path)("text").alias("e")).select("text", "e.ids")
    for text, decoded in ids.select("text", bpe.decode_column(path)("ids")).collect():
        assert decoded == library.decode(library.encode(text or "", add_special_tokens=False).ids, skip_special_tokens=False)
    missing = spark.createDataFrame([(None,)], "ids string").select(bpe.decode_column(path)("ids"))
    assert missing.first()[0] is None

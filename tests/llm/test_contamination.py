import random
import re
from hashlib import sha256

import numpy as np
import pytest

from loglens.llm import contamination
from tests.llm.rows import documents, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_hits(texts, items):
    """Per text: words, hit words, and items with an occurring window."""
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    result = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        result.append((len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_equals_brute_force_on_stored_documents(spark, data_root, scale):
    folder = str(data_root / scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    expected = [
        (d.doc_id, n, hit, len(found), sha256(",".join(found).encode()).hexdigest(), hit > 0)
        for d, (n, hit, found) in zip(docs, brute_hits([d.text for d in docs], items))
    ]
    got = [tuple(r) for r in contamination.contamination_report(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert any(r[5] for r in got)


def test_suffixes_are_sorted():
    pick = np.random.default_rng(1)
    for highest in (1, 3, 5000):
        text = np.concatenate([np.append(pick.integers(1, highest + 1, size), 0) for size in (40, 0, 1, 40, 300)])
        text[42:82] = text[:40]  # a copy
        ends = {int(e): i for i, e in enumerate(np.flatnonzero(text == 0))}
        key = [(0, ends[i]) if i in ends else (1, int(t)) for i, t in enumerate(text)]
        assert contamination.suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: key[i:])


@pytest.mark.parametrize("block", [1 << 23, 2000])
def test_odd_rows_and_blocks_of_windows(spark, monkeypatch, block):
    monkeypatch.setattr(contamination, "_BLOCK", block)
    passage = prose(7, 25)
    items = [(1, passage), (1, prose(8, 12)), (2, passage.upper()), (3, "Lone"), (4, None), (5, " ,;"), (None, prose(9, 30))]
    rows = [(1, f"Intro: {passage}! End", "a"), (2, passage.replace(" ", " -- "), "a"), (3, prose(9, 30), "b"), (4, prose(7, 9), "b")]
    docs = documents(spark, rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc.doc_id, r.found) for r in contamination.find_passages(docs, benchmark).collect()]
    expected = brute_hits([r.text for r in docs.collect()], items)
    order = [r.doc_id for r in docs.collect()]
    got = [(i, f.n_words, sum(s.stop - s.start for s in f.spans), f.items) for i, f in found]
    assert sorted(got, key=repr) == sorted(((i, *e) for i, e in zip(order, expected)), key=repr)
    clean = contamination.remove_passages(docs, benchmark)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert (texts[1], texts[2], texts[3], texts[4]) == ("Intro: End", "", "", rows[3][1])
    assert texts[106] == "" and texts[103] == " \n\t\r " and texts[101] is None
    assert contamination.find_passages(docs.limit(0), benchmark).count() == 0
    assert contamination.find_passages(docs, benchmark.limit(0)).where("size(found.spans) > 0").count() == 0


def test_short_shards_find_the_same(monkeypatch):
    pick = random.Random(2)
    texts = [" ".join(pick.choices("abc", k=pick.randint(0, 50))) for _ in range(60)]
    items = [(i, " ".join(pick.choices("abc", k=pick.randint(1, 14)))) for i in range(40)]
    import pandas as pd

    monkeypatch.setattr(contamination, "_SHARD", 100)
    rows = next(contamination._windows(iter([pd.DataFrame(items, columns=["item", "text"]).astype({"item": str})])))
    search = contamination._searcher(rows["item"].to_numpy(object), [np.frombuffer(w, np.uint64) for w in rows["words"]])
    found = next(search(iter([pd.Series(texts)])))
    got = [(n, sum(b - a for a, b in s), i) for n, s, i in found.itertuples(index=False)]
    assert got == brute_hits(texts, items)

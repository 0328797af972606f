import random

import numpy as np
import pytest

from loglens.llm import neardup
from loglens.llm.graph import connected_components
from tests.llm.rows import documents, prose, write_documents


def brute_components(texts):
    """Smallest id reachable over links of 75 % shingle overlap, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            common = len(s & sets[j])
            if 100 * common >= 75 * (len(s) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited(words, seed, share):
    pick = random.Random(seed)
    return " ".join(w if pick.random() > share else f"new{seed}" for w in words)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_groups_equal_brute_force_on_stored_documents(spark, data_root, scale):
    folder = str(data_root / scale)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    expected = brute_components(texts)
    for r in neardup.near_duplicates(spark, folder).collect():
        assert (r.n_shingles, r.component_id) == expected[r.doc_id]
        assert r.kept == (r.doc_id == r.component_id)


def test_groups_with_chains_and_copies(spark, work):
    base = prose(5, 150).split()
    rows = [(i, edited(base, i, 0.02 + 0.0005 * (i % 60)), "a") for i in range(1000, 1200)]
    rows += [(i, " ".join(base).upper(), "b") for i in range(1300, 1340)] + [(1400, "Lone", "c")]
    write_documents(spark, work, rows)
    got = neardup.near_duplicates(spark, work).collect()
    expected = brute_components({r[0]: r[1] for r in rows} | {106: "lone", 105: "word " * 30000})
    for r in got:
        if r.doc_id in expected:
            assert (r.n_shingles, r.component_id) == expected[r.doc_id], r
        elif r.doc_id in (101, 102, 103):
            assert (r.n_shingles, r.component_id, r.kept) == (0, r.doc_id, True)
    docs = documents(spark, rows)
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.doc_id for r in got if r.kept})


def test_different_texts_stay_with_missing_or_repeated_ids(spark):
    a, b, c, d, e = (prose(seed, 80) for seed in range(20, 25))
    rows = [(None, a), (None, a), (None, b), (None, c), (7, c + " end"), (7, d), (7, d), (3, d.upper()), (7, e)]
    rows += [(None, ""), (None, ""), (None, None), (8, ""), (8, ""), (8, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in neardup.drop_near_duplicates(docs).collect()]
    expected = [(None, a), (None, b), (7, c + " end"), (3, d.upper()), (7, e)]
    expected += [(None, ""), (None, ""), (None, None), (8, ""), (8, " ")]
    assert sorted(kept, key=repr) == sorted(expected, key=repr)


def test_parity_sketches_never_differ_in_more_bins_than_the_sets_differ_in_shingles():
    for n, share in [(3, 0.3), (40, 0.1), (700, 0.05), (9000, 0.2)]:
        base = prose(n, n).split()
        a, b = (neardup.shingle_hashes(t) for t in (" ".join(base), edited(base, n, share)))
        x, y = neardup.parity_sketch(a), neardup.parity_sketch(b)
        differing = sum(int(w).bit_count() for w in (x ^ y).view("uint64"))
        assert differing <= len(set(a.tolist()) ^ set(b.tolist()))


def test_signatures_that_differ_in_19_of_50_positions_share_a_key(spark):
    pick = random.Random(3)
    base = np.array([pick.randrange(2**16) for _ in range(50)], np.uint16)
    rows = [(0, bytearray(base.tobytes()))]
    for node in range(1, 101):
        # The hardest case: two changes in each chunk of five but one, which has a single change.
        single = node % 10
        places = [5 * c + i for c in range(10) for i in pick.sample(range(5), 1 if c == single else 2)]
        changed = base.copy()
        changed[places] ^= 1
        rows.append((node, bytearray(changed.tobytes())))
    rows.append((101, bytearray((base ^ 1).tobytes())))
    keys = {}
    for r in neardup._index(spark.createDataFrame(rows, "node long, minima binary")).collect():
        keys.setdefault(r.node, []).append(r.key)
    assert all(len(set(k)) == 50 for k in keys.values())
    assert all(set(keys[0]) & set(keys[node]) for node in range(1, 101))
    assert not set(keys[0]) & set(keys[101])


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).selectExpr("(id * 7) % 201 as a", "((id + 1) * 7) % 201 as b")
    assert {(r.node, r.root) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 201)}


def test_empty_table(spark):
    assert neardup.drop_near_duplicates(documents(spark).limit(0)).count() == 0

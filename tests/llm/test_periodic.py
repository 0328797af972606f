import random
from fractions import Fraction
from hashlib import sha256

from loglens.llm import periodic
from tests.llm.rows import documents, prose


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            if stop > start and stop + q - start >= max(6, 4 * q):
                found.setdefault((start, stop + q - start), q)  # shorter periods come first
            start = stop + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    pick = random.Random(1)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, list("abababab"), list("abababa"), ["a"] * 500, list("aabaabaabaabaab" * 9)]
    for _ in range(300):
        words = pick.choices("abc", k=pick.randint(0, 60))
        for _ in range(pick.randint(0, 4)):
            period = pick.choices("abcdefgh", k=pick.randint(1, 40))
            words += (period * 9)[: pick.randint(1, 6 * len(period))] + pick.choices("abcxyz", k=pick.randint(0, 5))
        texts.append(words)
    for words in texts:
        assert periodic.periodic_runs(words) == brute_runs(words), words


def test_long_texts_take_near_linear_time():
    block = prose(3, 40).split()
    words = (block * 10 + ["stop"]) * 700 + ["a", "b"] * 200_000
    runs = periodic.periodic_runs(words)
    # Between two stops lies a run of ten blocks; all of it repeats just as often as a whole.
    assert (len(block) * 10 + 1) * 700 == runs[-1][0] and runs[-1][1:] == (400_000, 2)
    assert {q for _, _, q in runs} == {2, 40, 401}


def test_digests_and_collapsed_texts(spark):
    loop = "x y z " * 5
    rows = [(1, "start " + loop + "x end\n", "a"), (2, prose(2, 300), "a"), (3, "b " * 8 + loop, "b")]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    assert found[1][1:6] == (1, 1, 16, 3, 5333)
    assert found[1].runs_sha256 == sha256(b"1,16,3\n").hexdigest()
    assert found[1].collapsed_sha256 == sha256(b"start x y z end").hexdigest()
    assert found[3][1:6] == (2, 0, 8, 1, 8000)
    assert found[105].exponent_milli == 30_000_000
    for i in (2, 101, 102, 103, 104, 106):
        assert found[i][1:6] == (0, None, None, None, None) and found[i].runs_sha256 == sha256(b"").hexdigest()
    collapsed = periodic.collapse_runs(docs)
    assert collapsed.columns == docs.columns
    texts = {r.doc_id: r.text for r in collapsed.collect()}
    assert texts[3] == "b x y z" and texts[2] == rows[1][1] and texts[103] == " \n\t\r " and texts[101] is None
    assert periodic.run_digests(docs.limit(0)).count() == 0


def test_strongest_run_compares_exact_fractions():
    runs = periodic.periodic_runs(list("ab" * 5) + ["x"] + list("abc" * 5) + ["c", "y"])
    assert max(Fraction(n, q) for _, n, q in runs) == 5

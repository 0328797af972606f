from collections import defaultdict

from loglens.llm import mixing
from tests.llm.rows import documents, prose, write_documents


def share_out(sizes, weights, budget):
    """Reshare the excess over twice the size by weight, again and again."""
    target = dict.fromkeys(sizes, 0.0)
    open_ = set(sizes)
    while budget > 1e-6 and open_:
        total = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += budget * weights[s] / total
        budget = sum(max(0, target[s] - 2 * sizes[s]) for s in open_)
        for s in list(open_):
            if target[s] >= 2 * sizes[s]:
                target[s] = 2 * sizes[s]
                open_.discard(s)
    return target


def test_targets_and_taken_words(spark, work):
    rows = [(i, prose(i, 10 + i % 7), s) for i in range(1000, 4000) for s in ["cdefg"[min(4, i % 9)]]]
    write_documents(spark, work, rows)
    got = mixing.source_mix(spark, work).collect()
    again = mixing.source_mix(spark, work).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    source = {r[0]: r[2] for r in rows} | {101: None, 102: "a", 103: "a", 104: "b", 105: "b", 106: None}
    sizes, taken, target, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in got:
        s = source[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
        longest[s] = max(longest[s], r.size)
        assert r.taken in (0, r.size, 2 * r.size)
    names = sorted((s for s in sizes if s), key=str) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    expected = share_out(sizes, weights, 1.5 * sum(sizes.values()))
    for s in names:
        assert abs(target[s] - expected[s]) < 1e-3
        # Row 105 occurs twice, and equal rows share one decision.
        assert abs(taken[s] - target[s]) <= (2 * longest[s] if s == "b" else longest[s])


def test_mixed_rows_match_the_report(spark, work):
    rows = [(i, prose(i, 12), "pqr"[i % 3]) for i in range(1000, 1300)]
    write_documents(spark, work, rows)
    docs = spark.read.parquet(f"{work}/documents.parquet")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    for r in mixing.source_mix(spark, work).where("size > 0 and doc_id <> 105").collect():
        assert counts.get(r.doc_id, 0) * r.size == r.taken


def test_empty_table(spark):
    assert mixing.mix_documents(documents(spark).limit(0)).count() == 0

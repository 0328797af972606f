import random

import numpy as np

from loglens.llm import toxicity
from tests.llm.rows import prose, write_documents


def test_label_model_separates_good_from_repeated_voters():
    pick = np.random.default_rng(1)
    truth = pick.random(4000) < 0.2
    say = lambda hit, miss: np.where(truth, pick.random(4000) < hit, pick.random(4000) < miss)
    noisy = say(0.3, 0.2)
    votes = np.stack([say(0.8, 0.02), say(0.7, 0.03), say(0.8, 0.05), *[noisy] * 6], axis=1).astype(float)
    posterior = toxicity.fit_label_model(votes, 0.2)
    assert ((posterior > 0.5) == truth).mean() > 0.95


def test_held_out_documents_are_recognised(spark, work):
    """Invented prose; made-up slurs make a text toxic."""
    slurs = ["zarkhead", "zarknose", "plonkerish", "vexwit"]
    pick = random.Random(1)
    rows, labels = [], []
    for i in range(1000, 2000):
        toxic = i % 5 == 0
        words = prose(i, 60).split()
        for _ in range(3 * toxic):
            words.insert(pick.randrange(60), pick.choice(slurs))
        rows.append((i, " ".join(words), "a"))
        labels.append((i, 1, int(toxic)))
    labels += [(5, None, None), (101, 0, 1), (1000, 1, 1)]
    write_documents(spark, work, rows)
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{work}/labels.parquet")
    got = toxicity.toxicity_scores(spark, work).collect()
    assert len(got) == 1007
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    tested = [r for r in got if r.held_out and r.doc_id >= 1000]
    assert len(tested) > 150
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in tested) >= 0.98 * len(tested)
    assert all(r.predicted == 0 for r in got if r.doc_id < 1000)


def test_patterns_read_the_text_itself():
    """Invented lines, each with one way of writing."""
    cases = {
        "masked spelling": ["what a pl*nker", "you z#@rk!"],
        "spaced-out spelling": ["such a p l o n k", "v.e.x.w.i.t indeed"],
        "shouting": ["GET OUT NOW YOU LOT"],
        "exclamation": ["no way!!", "really?!"],
    }
    names = list(toxicity.PATTERNS)
    for name, texts in cases.items():
        for text in texts:
            assert [n for n, found in zip(names, toxicity.patterns_of(text)) if found] == [name], text
    for text in (None, "", "Write to ann@example.org or pay $5! A B test of NASA data.", "x = a*b; y#1"):
        assert not any(toxicity.patterns_of(text)[1:]), text
    assert not any(toxicity.patterns_of("Write to ann@example.org, it costs $5!"))


def test_without_labels_nothing_is_toxic(spark, work):
    write_documents(spark, work)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{work}/labels.parquet")
    assert toxicity.toxicity_scores(spark, work).where("predicted = 1").count() == 0

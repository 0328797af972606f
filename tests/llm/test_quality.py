from collections import Counter

from loglens.llm import quality
from tests.llm.rows import documents, prose, write_documents


def brute_repeats(words, k=8):
    runs = [tuple(words[i : i + k]) for i in range(len(words) - k + 1)]
    seen = Counter(runs)
    return len({i + j for i, run in enumerate(runs) if seen[run] > 1 for j in range(k)})


def test_repeated_words_equal_brute_force():
    phrase = prose(1, 9).split()
    for words in ([], phrase, phrase * 2, phrase + ["x"] + phrase, ["a"] * 50, prose(2, 300).split() + phrase + phrase):
        assert quality.repeated_words(words) == brute_repeats(words)


def test_counts_by_hand(spark, work):
    text = "one two #\none two #\n \n \nthree é\x0bé"
    write_documents(spark, work, [(1, text, "a")])
    rows = {r.doc_id: r for r in quality.document_quality(spark, work).collect()}
    one = rows[1]
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (9, 21, 2, 1, 0)
    assert one.base_failed and not one.kept
    assert rows[105].n_repeat_words == 30000 and not rows[105].kept
    assert rows[101].n_words == rows[102].n_words == rows[103].n_words == 0


def test_bad_host_drops_documents_with_any_failure_only(spark):
    symbols = lambda i: prose(i, 40) + " # # # # # #"
    rows = [(i, symbols(i), "spam") for i in range(1, 30)] + [(30, prose(30, 40), "spam")]
    rows += [(i, prose(i, 40), "good") for i in range(31, 70)] + [(70, symbols(70), "good")]
    docs = documents(spark, rows)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == set(range(30, 71))


def test_empty_table(spark):
    assert quality.keep_good_documents(documents(spark).limit(0)).count() == 0

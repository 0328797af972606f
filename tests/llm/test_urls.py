from pyspark.sql import functions as F

from loglens.llm import urls

PAGES = "page_id long, url string, host int"
CASES = [
    ("http://A.Example.NET/en/1?x=1", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("https://example.net/fr", "example.net", "/fr", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://notexample.com/de/1#a?b", "notexample.com", "/de/1", None, "allow"),
    ("https://m.example.com/de/", "m.example.com", "/de/", "example.com/de/", "block"),
    ("https://spam.org/fr/2", "spam.org", "/fr/2", "org/fr/", "allow"),
    ("https://www.spam.org/bad/?utm_source=x#top", "www.spam.org", "/bad/", None, "block"),
    ("http://spam.org/bad?b=2&a=1", "spam.org", "/bad", None, "block"),
    ("http://spam.org/good", "spam.org", "/good", None, "allow"),
    ("a://b\nc://d/e", "b\nc:", "//d/e", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
LISTED = ["http://spam.org/bad", "https://SPAM.org/bad/?a=1&b=2", "http://spam.org/fr/2", None, "junk"]


def test_rules_and_list(spark):
    pages = spark.createDataFrame([(i, c[0], 0) for i, c in enumerate(CASES)] * 2, PAGES)
    rows = urls.judge_pages(pages, spark.createDataFrame([(u,) for u in LISTED], "url string")).collect()
    assert len(rows) == 2 * len(CASES)
    for r in rows:
        assert (r.host, r.path, r.rule, r.verdict) == CASES[r.page_id][1:], CASES[r.page_id][0]


def test_filter_loses_no_listed_page(spark):
    pages = spark.range(5000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h.org/"), "id").alias("url"))
    rows = urls.judge_pages(pages, pages.where("page_id % 7 = 0"))
    assert rows.where((F.col("verdict") == "block") != (F.col("page_id") % 7 == 0)).count() == 0
    assert urls.judge_pages(pages, pages.limit(0)).where("verdict = 'allow'").count() == 5000
    assert urls.judge_pages(pages.limit(0), pages).count() == 0

"""URL filters: host and path rules, and a list of blocked pages behind a Bloom filter.

The listed pages' canonical addresses fill a blocked Bloom filter, a table with
256 bits per row.  Pages whose bits are all set may be listed; only those are
joined with the list itself, which removes the false positives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored


class Rule(NamedTuple):
    """Applies to a host with all its subdomains and to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_BITS_PER_URL = 12
_WORDS = 4
#: The filter has at most this many rows (2 MB), so that it can be broadcast; a longer
#: list raises the number of false positives, which the exact join removes.
_MOST_BLOCKS = 1 << 16

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty without a ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit(""))
    return _lower(part(1)), part(2)


def canonical(url: Column) -> Column:
    """Address without scheme, ``www.``, fragment, last slash and campaign parameters; NULL without a host."""
    host, path = host_and_path(url)
    query = F.filter(
        F.split(F.regexp_extract(url, _PARTS, 3), "&"), lambda p: (p != "") & ~F.startswith(p, F.lit("utm_"))
    )
    query = F.array_join(F.array_sort(query), "&")
    address = F.concat(
        F.regexp_replace(host, r"^www\.", ""),
        F.regexp_replace(path, "/$", ""),
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""),
    )
    return F.when(host != "", address)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); NULL without one."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule.host)) & F.startswith(path, F.lit(rule.path))
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def _bits(address: Column) -> list[Column]:
    """One bit in each of a filter row's words."""
    bits = F.xxhash64(address, F.lit("bits"))
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int")) for i in range(_WORDS)]


def judge_pages(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    Without a fitting rule a page is blocked if its canonical address is among
    those of ``listed`` (column url), and allowed otherwise.
    """
    listed = stored(listed.select(canonical(F.col("url")).alias("_listed")).where("_listed is not null").distinct(), "listed")
    blocks = max(1, min(_MOST_BLOCKS, listed.count() * _BITS_PER_URL // (64 * _WORDS)))
    block = lambda address: F.pmod(F.xxhash64(address), F.lit(blocks))
    words = [f"_w{i}" for i in range(_WORDS)]
    bloom = listed.groupBy(block(F.col("_listed")).alias("_block")).agg(
        *(F.bit_or(bit).alias(w) for w, bit in zip(words, _bits(F.col("_listed"))))
    )
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), canonical(F.col("url")).alias("_address"))
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path")))
    judged = judged.join(F.broadcast(bloom), block(F.col("_address")) == F.col("_block"), "left")
    hit = F.lit(True)
    for word, bit in zip(words, _bits(F.col("_address"))):
        hit &= F.col(word).bitwiseAND(bit) != 0
    judged = judged.withColumn("_possible", F.coalesce(hit & F.col("_address").isNotNull(), F.lit(False)))
    judged = judged.drop("_block", *words)
    possible = judged.where("_possible").join(listed, F.col("_address") == F.col("_listed"), "left")
    others = judged.where("not _possible").withColumn("_listed", F.lit(None).cast("string"))
    own = F.when(F.col("_listed").isNotNull(), "block").otherwise("allow")
    return possible.union(others).select(
        "page_id", "host", "path", "_rule.rule", F.coalesce("_rule.verdict", own).alias("verdict")
    )

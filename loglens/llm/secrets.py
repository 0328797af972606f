"""Secret scans with a trigram index.

Each rule's pattern is turned into a Boolean trigram query: every match must
contain one of a few literals, and a literal can only occur where all of its
trigrams do.  The index lists, for each of these trigrams, the texts that hold it.
Intersecting the lists gives each rule's candidate texts, and the pattern
itself is then run on those alone.  A pattern without mandatory trigrams, such as
a bare run of hex digits, is run on every text.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.common import stored, table


class Rule(NamedTuple):
    """A secret's pattern; matches whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int
    least: int


#: A private key up to its END line.  Without one, it runs to the end of its base64: long runs however they are
#: separated (line breaks may be written as \n, or lost), and shorter ones that fill the next line.  The possessive
#: quantifiers keep Java from recursing on long texts.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"""|(?:(?:[\s"'>,+]|\\[nrt])*+(?:Proc-Type|DEK-Info):\x20*[^\s\\"']++)*+"""
    r"""(?:(?:[\s"'>,+]|\\[nrt])*+[A-Za-z0-9+/]{40,}+={0,2}+"""
    r"""|(?:\r?\n|(?:\\r)?\\n)[\x20\t>"']*+[A-Za-z0-9+/]++={0,2}+(?=[\x20\t]*+(?:[\r\n"']|\\[nr]|$)))*+)"""
)

#: In the order in which kinds are listed where spans start together.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("private_key", _PRIVATE_KEY, 0, 0),
)
BASE_KINDS = ("assign", "access", "hex")

#: Literal alternatives are joined with what follows up to this many.
_MOST_LITERALS = 16
_SPAN = "start int, rank int, stop int"


def _fixed(items) -> set[str] | None:
    """All strings a pattern part matches, in lower case, if they are few."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            part = _fixed(value[-1])
        elif kind is op.BRANCH:
            parts = [_fixed(p) for p in value[1]]
            part = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            inner = _fixed(value[2])
            part = None if inner is None else inner | ({""} if value[0] == 0 else set())
        elif kind is op.MAX_REPEAT and value[0] == value[1] <= _MOST_LITERALS:
            part = _fixed(list(value[2]) * value[0])
        else:
            part = None
        if part is None or len(found) * len(part) > _MOST_LITERALS:
            return None
        found = {a + b for a in found for b in part}
    return found


def mandatory_literals(pattern: str) -> list[set[str]]:
    """Sets of lower-case literals; each match holds one of every set."""
    sets, run = [], {""}
    for item in [*parser.parse(pattern), None]:
        part = _fixed([item]) if item else None
        if part is not None and len(run) * len(part) <= _MOST_LITERALS:
            run = {a + b for a in run for b in part}
            continue
        if min(map(len, run)) >= 3:
            sets.append(run)
        run = part or {""}
    return sets


def _trigrams(literal: str) -> list[str]:
    return sorted({literal[i : i + 3] for i in range(len(literal) - 2)})


def candidates(texts: DataFrame, rules=RULES) -> DataFrame:
    """``key`` and ``kinds``: the indexed rules whose trigram query each text meets.

    ``texts`` has key and text.  Equal keys (copies of a text) share one posting.
    """
    queries = {r.kind: sets for r in rules if (sets := mandatory_literals(r.pattern))}
    needs = [  # one row for each trigram of each literal
        (kind, number, literal, gram, 1 << place)
        for kind, sets in queries.items()
        for number, literals in enumerate(sets)
        for literal in sorted(literals)
        for place, gram in enumerate(_trigrams(literal))
    ]
    grams = F.array(*(F.lit(g) for g in sorted({n[3] for n in needs})))
    lower = texts.select("key", F.lower("text").alias("text"))
    postings = lower.select(F.explode(F.filter(grams, lambda g: F.contains("text", g))).alias("gram"), "key")
    terms = texts.sparkSession.createDataFrame(needs, "kind string, number int, literal string, gram string, bit long")
    full = {}
    for kind, number, literal, _, bit in needs:
        full[kind, number, literal] = full.get((kind, number, literal), 0) | bit
    wanted = texts.sparkSession.createDataFrame(
        [(*k, v) for k, v in full.items()], "kind string, number int, literal string, wanted long"
    )
    # Both tables have a row for each trigram or literal of the rules, so they stay tiny.
    literals = (
        postings.join(F.broadcast(terms), "gram")
        .groupBy("key", "kind", "number", "literal")
        .agg(F.bit_or("bit").alias("bits"))
        .join(F.broadcast(wanted), ["kind", "number", "literal"])
        .where("bits = wanted")
    )
    met = literals.groupBy("key", "kind").agg(F.count_distinct("number").alias("met"))
    sizes = F.create_map(*(F.lit(x) for kind, sets in queries.items() for x in (kind, len(sets))))
    return met.where(F.col("met") == sizes[F.col("kind")]).groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Start and stop (code points) of a rule's matches, from the pieces around them."""
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"),
    )

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        stop = start + item["match"]
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop")))
        found = F.when(item["part"] >= rule.least, F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(F.coalesce(stop, start).alias("at"), found.alias("found"))

    empty = F.from_json(F.lit("[]"), f"array<struct<{_SPAN.replace(' ', ':')}>>".replace(",:", ","))
    begin = F.struct(F.lit(0).alias("at"), empty.alias("found"))
    return F.aggregate(lengths, begin, step, lambda s: s["found"])


def with_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """Add ``_secrets``: spans (start, rank of the rule, stop) sorted by start, then rule.

    A NULL text has none.
    """
    key = F.xxhash64("text")
    found = stored(candidates(docs.select(key.alias("key"), "text"), rules), "secret-candidates")
    found = found.withColumnsRenamed({"key": "_key", "kinds": "_kinds"})
    joined = docs.join(found, F.xxhash64(docs["text"]) == found["_key"], "left")
    parts = []
    for rank, rule in enumerate(rules):
        if mandatory_literals(rule.pattern):
            possible = F.array_contains("_kinds", rule.kind)
        else:
            possible = F.col("text").rlike(rule.pattern)
        parts.append(F.when(possible, _spans(F.col("text"), rule, rank)))
    none = F.from_json(F.lit("[]"), f"array<struct<{_SPAN.replace(' ', ':')}>>".replace(",:", ","))
    spans = F.array_sort(F.concat(*(F.coalesce(p, none) for p in parts)))
    return joined.withColumn("_secrets", spans).drop("_key", "_kinds")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Documents with each secret replaced by its kind in brackets; ``n_chars`` follows the text.

    Overlapping spans are replaced once, by the first one's kind.
    """
    kinds = F.array(*(F.lit(f"[{r.kind}]") for r in RULES))
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        new = F.when(span["start"] >= state["at"], F.concat(before, kinds[span["rank"]])).otherwise("")
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), F.concat(state["out"], new).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(
        "_secrets", begin, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )
    hit = F.size("_secrets") > 0
    # The caller's columns travel in one struct, so none can clash with a helper's.
    changed = with_secrets(docs.select(F.struct("*").alias("doc"), "text"))
    changed = changed.select("doc", F.when(hit, clean).otherwise(text).alias("text"), hit.alias("hit"))
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("hit"), F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))
    return changed.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every row of ``documents``: counts, a digest of the three basic kinds and all spans."""
    docs = with_secrets(table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*(F.lit(r.kind) for r in RULES))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["rank"]], s["start"], s["stop"])), ",")

    count = lambda rank: F.size(F.filter("_secrets", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("_secrets", lambda s: s["rank"] < len(BASE_KINDS))
    return docs.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("_secrets")).alias("spans"),
    )

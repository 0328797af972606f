"""Small made-up document tables for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Names that operators use for columns of their own; a document may have columns called the same.
HELPER_NAMES = (
    "size node point epochs threshold copies source_size target kept key kinds doc found hit runs a b root first "
    "digest doc_key n_shingles _m _c _host _bad _kinds _key _secrets _text _copy _source _value _part"
).split()

#: Rows every operator has to survive: NULLs, no words, odd characters, a very long text, a repeated row.
ODD = [
    (101, None, None, None, None),
    (102, "", "en", "a", 0),
    (103, " \n\t\r ", "en", "a", 5),
    (104, "Ein Σίσυφος İstanbul été \U0001f600 x y \x1c z", "xx", "b", 40),
    (105, "word " * 30000, "en", "b", 150000),
    (105, "word " * 30000, "en", "b", 150000),
    (106, "lone", "en", None, 4),
]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(words))


def documents(spark, rows=()):
    """``rows`` of (doc_id, text, source) and the odd rows, with columns that are called like the operators' own."""
    made = [(i, t, "en", s, len(t or "")) for i, t, s in rows] + ODD
    frame = spark.createDataFrame(made, DOCUMENTS)
    return frame.selectExpr("*", *(f"'kept {name}' as {name}" for name in HELPER_NAMES))


def write_documents(spark, folder, rows=()):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    return folder

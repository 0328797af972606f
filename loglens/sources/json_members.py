"""The members of a JSON object as they are written in a delivered line.

A declared schema hides what a line really carries: undeclared fields vanish, a value of an
unexpected type becomes NULL, and a line that was cut short gives nothing.  Here the
text itself is walked, one member after the other.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.schemas import RECORD_FIELDS

_SPACE = " \t\r\n"
_KINDS = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numbers are only located, not converted, so their size does not matter.
_DECODER = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=_refuse)


def _skip(text: str, at: int) -> int:
    while text[at : at + 1] in _SPACE and at < len(text):
        at += 1
    return at


def members(text: str) -> Iterator[tuple[str, str, int]]:
    """Name, value text and end of each member, up to the point where ``text`` stops being an object.

    A member counts only if a comma or the closing brace follows its value; ``end`` is the
    position of that character.
    """
    at = _skip(text, 0)
    if text[at : at + 1] != "{":
        return
    try:
        while text[at] != "}":
            start = _skip(text, at + 1)
            if text[start] != '"':
                return
            name, at = _DECODER.raw_decode(text, start)
            at = _skip(text, at)
            if text[at] != ":":
                return
            start = _skip(text, at + 1)
            _, stop = _DECODER.raw_decode(text, start)
            at = _skip(text, stop)
            if text[at] not in ",}":
                return
            yield name, text[start:stop], at
    except (IndexError, ValueError, RecursionError):
        return


def json_type(value: str) -> str:
    """The JSON type of a value's text; numbers with a fraction or exponent are ``decimal``."""
    number = "decimal" if any(c in value for c in ".eE") else "integer"
    return _KINDS.get(value[0], number)


def _count_types(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: Counter = Counter()
        for text in batch["line"]:
            found.update({(name, json_type(value)) for name, value, _ in members(text)})
        # Half of a surrogate pair has no UTF-8 form; Spark's own reader writes it as "?", too.
        rows = [(name.encode("utf-8", "replace").decode(), kind, n) for (name, kind), n in found.items()]
        yield pd.DataFrame(rows, columns=["field", "json_type", "lines"])


def field_profile(parsed: DataFrame) -> DataFrame:
    """Lines per top-level field and JSON type among the records of ``parsed`` lines.

    ``declared`` tells whether the record schema has the field.  Counts are summed per
    batch in each task first, so only a few rows are shuffled.
    """
    records = parsed.where(F.col("_kind") == "record").select("line")
    counted = records.mapInPandas(_count_types, "field string, json_type string, lines long")
    return counted.groupBy("field", "json_type").agg(
        F.sum("lines").alias("lines"), F.first("field").isin(RECORD_FIELDS).alias("declared")
    )


def _part(text: str) -> str | None:
    ends = [end for _, _, end in members(text)]
    return text[: ends[-1]] + "}" if ends else None


def _parts(lines: pd.Series) -> pd.Series:
    return lines.map(_part, na_action="ignore")


def complete_part(line: Column) -> Column:
    """The members of an object up to where its text breaks off, as an object; NULL if there are none."""
    return F.pandas_udf(_parts, "string")(line)

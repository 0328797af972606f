"""JSON-lines log deliveries.

A delivered line is parsed with the declared record schema, never inferred.
``log_id`` and ``statusCode`` take JSON integers and ``responseTime`` JSON
numbers (the string ``"NaN"`` gives NaN); any other value in those fields gives
NULL for that field only.  Text fields keep the string exactly, and the text of a
non-string value as the line has it (``1e3`` stays ``1e3``).  Unknown fields are ignored.

A line is a record when its text, ignoring surrounding white space, is one JSON
object.  Blank lines are skipped; every other line is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions.text import strip_ws
from loglens.schemas import LANDED_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA

_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_END = "~end"
# A line is parsed as the first item of an array that a marker closes: text after
# the object, or a second object, breaks the array or adds an item.  The marker holds a
# hash of the line, so no line can contain its own.
_WRAPPED = T.ArrayType(T.StructType(RECORD_SCHEMA.fields + [T.StructField(_END, T.LongType())]))

_TEXT_FIELDS = [f.name for f in RECORD_SCHEMA.fields if f.dataType == T.StringType()]
# A text field, or a name with escapes, whose value is neither a string nor null.
_UNQUOTED = r'"(?:' + "|".join(_TEXT_FIELDS) + r'|[^"\\]*+\\[^"]*+)"\s*+:\s*+[^\s"n]'
# Strings, structural characters, and what lies between them.
_TOKEN = r'"(?:[^"\\]|\\.)*+"|[\[\]{},:]|[^"\[\]{},:]++'


def _written_values(text: Column) -> Column:
    """Names and value texts of an object's own members, as an array of (name, value)."""
    start = F.struct(
        F.lit(0).alias("depth"),
        F.lit("").alias("name"),
        F.lit(None).cast("string").alias("value"),
        F.array().cast("array<struct<name:string,value:string>>").alias("found"),
    )

    def read(state: Column, token: Column) -> Column:
        top = state["depth"] == 1
        waiting = top & state["value"].isNull()
        ended = top & token.isin(",", "}") & state["value"].isNotNull()
        deeper = F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        value = F.when(ended, None).when(waiting & (token == ":"), "").otherwise(F.concat(state["value"], token))
        member = F.struct(state["name"].alias("name"), strip_ws(state["value"]).alias("value"))
        return F.struct(
            (state["depth"] + deeper).alias("depth"),
            F.when(waiting & token.startswith('"'), token).otherwise(state["name"]).alias("name"),
            value.alias("value"),
            F.when(ended, F.array_append(state["found"], member)).otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), F.lit(0)), start, read, lambda s: s["found"])
    # The names are JSON strings; parsing them together resolves their escapes.
    names = F.from_json(F.concat(F.lit("["), F.concat_ws(",", found["name"]), F.lit("]")), "array<string>")
    return F.arrays_zip(names.alias("name"), found["value"].alias("value"))


def _as_written(field: str) -> Column:
    """A text field's value: the parsed string, or the text of a value of another type."""
    # Of fields with one name the reader takes the last.
    value = F.get(F.reverse(F.filter("_written", lambda m: m["name"] == field)), F.lit(0))["value"]
    return F.when(~value.rlike('^["n]'), value).otherwise(F.col("_r")[field])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with ``_kind`` (``record``, ``blank`` or ``bad``) and the parsed fields."""
    text = strip_ws(F.col("line"))
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":'), mark, F.lit("}]"))
    # Exploding the one result keeps later filters from being moved below the parse and repeating it.
    once = F.explode(F.array(F.from_json(wrapped, _WRAPPED, _OPTIONS)))
    parsed = lines.select(*lines.columns, text.alias("_text"), wrapped.alias("_wrapped"), once.alias("_p"))
    record, rt = F.get("_p", F.lit(0)), F.get("_p", F.lit(0))["responseTime"]
    one_object = F.col("_text").startswith("{") & (F.size("_p") == 2) & (F.get("_p", F.lit(1))[_END] == F.xxhash64("_text"))
    # A bare NaN is not JSON, the string "NaN" is; only a parse without that extension tells them apart.
    strict = F.from_json("_wrapped", _WRAPPED, _OPTIONS | {"allowNonNumericNumbers": "false"})
    valid = one_object & F.when(F.isnan(rt), strict.isNotNull()).otherwise(True)
    kind = F.when(F.col("_text") == "", "blank").when(F.coalesce(valid, F.lit(False)), "record").otherwise("bad")
    # The reader also turns the strings "Infinity" and "-Infinity" into numbers;
    # only "NaN" is accepted as text, so infinite latencies become NULL.
    finite = F.isnan(rt) | (F.abs(rt) != F.lit(float("inf")))
    written = F.when(F.col("_text").rlike(_UNQUOTED), _written_values(F.col("_text")))
    parsed = parsed.select(
        *lines.columns, kind.alias("_kind"), record.alias("_r"), finite.alias("_finite"), written.alias("_written")
    )
    fields = {f: F.col("_r")[f] for f in RECORD_FIELDS} | {f: _as_written(f) for f in _TEXT_FIELDS}
    fields["responseTime"] = F.when(F.col("_finite"), fields["responseTime"])
    is_record = F.col("_kind") == "record"
    return parsed.select(*lines.columns, "_kind", *(F.when(is_record, v).alias(f) for f, v in fields.items()))


def records(parsed: DataFrame) -> DataFrame:
    """Parsed records: file_name, line_no, arrived_at, then the nine fields."""
    return parsed.where(F.col("_kind") == "record").select(
        "file_name", "line_no", "arrived_at", *RECORD_FIELDS
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object, with their text unchanged."""
    return parsed.where(F.col("_kind") == "bad").select(
        "file_name", "line_no", "arrived_at", "line"
    )


def line_counts(parsed: DataFrame) -> DataFrame:
    """One row: lines read, records landed and lines quarantined."""
    return parsed.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("_kind") == "record").alias("records_landed"),
        F.count_if(F.col("_kind") == "bad").alias("lines_quarantined"),
    )


def read_json_files(
    spark: SparkSession, path: str, infer: bool = False, schema: T.StructType = LANDED_SCHEMA
) -> DataFrame:
    """Read JSON-lines files with a declared schema (landed records by default).

    ``infer=True`` lets the reader infer names and types instead: one text
    value then turns a whole column into strings and broken lines add a
    ``_corrupt_record`` column.  With a declared schema a wrongly typed field
    is NULL, a broken line gives a row of NULLs and blank lines give no row.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    if not infer:
        reader = reader.schema(schema).option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
        )
    return reader.json(path)


def write_json_files(df: DataFrame, path: str, files: int = 10) -> None:
    """Write rows as ``files`` JSON-lines files, replacing the target.

    Rows are spread round-robin, so the files are even in size and a hot series
    never lands in one file.  ``timestamp_ntz`` values keep all 6 fraction
    digits.
    """
    (
        df.repartition(files)
        .write.mode("overwrite")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .json(path)
    )

"""Strict JSON line handling built from Spark's JSON reader.

Spark's JSON functions are lenient: they stop at the end of the first value and
ignore whatever follows.  A line is accepted only when it holds exactly one
strict JSON value, which is tested by wrapping the line as the first element of
an array whose second element is a fixed sentinel string: the wrapped text
parses to exactly two elements ending in the sentinel only when the line itself
is one complete value with nothing after it.  Single quotes, NaN, leading zeros,
unquoted control characters, comments and trailing commas are all refused by
the reader options below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinlake.functions.text import _col, strip_json

SENTINEL = "vinlake:end-of-value"

# JSON reader options that refuse every non-standard spelling.
STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
    # The reader's own limits would refuse valid lines.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

ENTRY_TYPE = "array<struct<variable:string,value:string,value_id:string>>"

# Variant values may repeat an object key; the last one is kept, as for the
# struct reader above.
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def is_strict_json(text: Column | str) -> Column:
    """True when ``text`` is exactly one strict JSON value, false otherwise
    (null text is false)."""
    t = _col(text)
    wrapped = F.concat(F.lit("["), t, F.lit(f',"{SENTINEL}"]'))
    parts = F.from_json(wrapped, "array<string>", STRICT_OPTIONS)
    return F.coalesce(_let(parts, lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == F.lit(SENTINEL))), F.lit(False))


def parse_strict_json(text: Column | str) -> Column:
    """``text`` itself when it is one strict JSON value, else null."""
    t = _col(text)
    return F.when(is_strict_json(t), t)


# Runs of ordinary characters are matched in one step, which is several times
# faster than a choice for every character.
STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def _nested(depth: int) -> str:
    """Pattern of ``|`` and a JSON array or object of up to ``depth`` levels."""
    nested = ""
    for _ in range(depth):
        nested = rf'|[\[{{](?:[^"\[\]{{}}]++|{STRING}{nested})*+[\]}}]'
    return nested


def element_pattern(depth: int = 16) -> str:
    """Pattern of one element of a JSON array with the white space around it,
    for elements nested up to ``depth`` levels.  It never backtracks."""
    return rf'(?s)(?:[^",\[\]{{}}]++|{STRING}{_nested(depth)})++'


def leading_objects(text: Column | str, depth: int = 50) -> Column:
    """The complete strict JSON objects that stand one after another at the start
    of ``text``, or after an opening bracket there, with one comma at most
    between them.  Whatever follows the last one is left out; objects nested
    deeper than ``depth`` levels are not recognised and end the row too."""
    space = r"[ \t\n\r]*+"
    first, later = rf"\A{space}(?:\[{space})?+", rf"(?!\A){space}(?:,{space})?+"
    an_object = rf'\{{(?:[^"\[\]{{}}]++|{STRING}{_nested(depth - 1)})*+\}}'
    found = F.regexp_extract_all(_col(text), F.lit(rf"(?s)\G(?:{first}|{later})({an_object})"), F.lit(1))

    def upto_first_broken(objects: Column) -> Column:
        return _let(
            F.array_position(F.transform(objects, is_strict_json), False),
            lambda at: F.when(at == 0, objects).otherwise(F.slice(objects, 1, F.greatest(at - 1, F.lit(0)).cast("int"))),
        )

    return _let(found, upto_first_broken)


def record_texts(value: Column | str) -> Column:
    """Records of one valid JSON value as an array of JSON texts: the elements
    of a top-level array (one level only, ``[]`` giving none) exactly as
    written, else the value itself.  In arrays nested very deeply elements are
    written anew, fractions as the nearest double."""
    v = _col(value)

    def with_inner(inner):
        def complete(parts):
            # What the pattern cannot match is skipped, so lengths and commas do not add up.
            length = F.aggregate(parts, F.size(parts) - 1, lambda n, e: n + F.octet_length(e))
            stripped = F.filter(F.transform(parts, lambda e: strip_json(e, JSON_SPACE)), lambda e: e != "")
            return F.when(length == F.octet_length(inner), stripped)

        found = F.regexp_extract_all(inner, F.lit(element_pattern()), F.lit(0))
        return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.coalesce(_let(found, complete), rewritten_elements(v)))

    elements = _let(F.substring(v, F.lit(2), F.char_length(v) - 2), with_inner)
    return F.when(v.startswith("["), elements).otherwise(F.array(v))


JSON_SPACE = " \t\n\r"


def rewritten_elements(v: Column) -> Column:
    """Elements of an array as Spark writes them.  The string reader gives each
    element's text but drops a string's quotes, so strings come from the variant
    reader.  That one refuses arrays beyond its size limit; in these, a string
    element appears without quotes."""
    texts = F.from_json(v, "array<string>", STRICT_OPTIONS)
    typed = F.transform(F.try_parse_json(v).cast("array<variant>"), lambda e: F.to_json(e))
    both = F.arrays_zip(texts.alias("text"), F.coalesce(typed, F.array().cast("array<string>")).alias("typed"))
    return F.transform(
        both, lambda e: F.when(e["typed"].startswith('"'), e["typed"]).otherwise(F.coalesce(e["text"], F.lit("null")))
    )


def is_object_text(record: Column | str) -> Column:
    """True when a valid JSON text is an object."""
    return _col(record).startswith("{")


OUTER_SCHEMA = "struct<SearchCriteria:string,Results:string>"
# The fields that are read as text; their names begin so.
TEXT_FIELDS = {"Value": "(?:Id)?", "Variable": "", "SearchCriteria": ""}
# A string value whose text begins with a bracket; only then may Results be a
# string that looks like a list.
QUOTED_LIST = r'"(\[|\\u005[bB])'
RESULTS_SCHEMA = "array<struct<Variable:string,Value:string,ValueId:string>>"
FAULT = "vinlake:fault"
RESPONSE_SCHEMA = f"struct<SearchCriteria:string,Results:{RESULTS_SCHEMA},`{FAULT}`:string>"


def quoted_numbers(record: Column) -> Column:
    """``record`` with the numbers in its text fields quoted, as Spark would write
    them anew.  Inside a string the name's quotes would be escaped.  Patterns
    that begin with fixed text are found much faster than a choice of names."""
    for name, rest in TEXT_FIELDS.items():
        pattern = rf'"{name}({rest}"[ \t\n\r]*+:[ \t\n\r]*+)(-?[0-9][0-9.eE+-]*+)'
        record = F.regexp_replace(record, pattern, f'"{name}$1"$2"')
    return record


def _let(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once:
    Spark would otherwise compute an expression again at every place it is
    used, and a JSON parse is the costly part of a row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def read_response(record: Column | str) -> Column:
    """Struct of search_criteria, results (entries as variable, value,
    value_id) and malformed, read from a record's JSON text with one parse; only
    records that do not fit the usual layout are read step by step.

    ``malformed`` is true for a non-object record and for an object whose
    Results is present and not null but is not a list of objects or nulls.
    Non-string values are read as their JSON text; repeated keys keep the
    last value.  Fractions within an object or list that stands as a value are
    written as the nearest double.
    """
    r = _col(record)

    def with_exact(exact):
        def with_response(whole):
            usual = is_object_text(r) & whole[FAULT].isNull()
            fields = F.struct(
                whole["SearchCriteria"].alias("search_criteria"),
                whole["Results"].cast(ENTRY_TYPE).alias("results"),
                F.lit(False).alias("malformed"),
            )
            return F.when(usual, fields).otherwise(_read_stepwise(r, exact))

        options = STRICT_OPTIONS | {"columnNameOfCorruptRecord": FAULT}
        return _let(F.from_json(exact, RESPONSE_SCHEMA, options), with_response)

    return _let(quoted_numbers(r), with_exact)


def _read_stepwise(r: Column, exact: Column) -> Column:
    """``read_response`` of any record ``r``, its numbers quoted in ``exact``: the
    record first, then its Results."""

    def with_outer(outer):
        raw = outer["Results"]

        def with_results(parsed):
            as_list = F.from_json(r, "struct<Results:array<string>>", STRICT_OPTIONS)["Results"]
            quoted = F.when(r.rlike(QUOTED_LIST), as_list.isNull()).otherwise(False)
            malformed = ~is_object_text(r) | (raw.isNotNull() & (~raw.startswith("[") | parsed.isNull() | quoted))
            return F.struct(
                outer["SearchCriteria"].alias("search_criteria"),
                parsed.cast(ENTRY_TYPE).alias("results"),
                malformed.alias("malformed"),
            )

        return _let(F.from_json(raw, RESULTS_SCHEMA, STRICT_OPTIONS), with_results)

    return _let(F.from_json(exact, OUTER_SCHEMA, STRICT_OPTIONS), with_outer)

"""Safe numeric parsing of decoder text.

Only plain integer text becomes an integer ('2022.0', 'N/A' and '' are null),
and only plain decimal or scientific text (or nan / inf / infinity) becomes a
double ('27,450', '$5', '12.5k' are null).  Spark's own casts accept a few
extra spellings such as '1.5d', so the text is checked with a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.functions.text import _col, strip_unicode

_WS = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in settings.UNICODE_WHITESPACE) + "]*"
INT_PATTERN = f"^{_WS}[+-]?[0-9]+{_WS}$"
NUMBER_PATTERN = (
    f"^{_WS}[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)){_WS}$"
)


def is_int_text(c: Column | str) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return _col(c).rlike(INT_PATTERN)


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal/scientific number or nan/inf."""
    return _col(c).rlike(NUMBER_PATTERN)


def int_text(c: Column | str, name: str = "value") -> Column:
    """Integer of integer text, else null.  Integer text beyond 32 bits fails
    the job instead of silently becoming null."""
    c = _col(c)
    parsed = strip_unicode(c).try_cast("int")
    return F.when(
        is_int_text(c),
        F.coalesce(
            parsed,
            F.raise_error(F.concat(F.lit(f"{name} out of 32-bit range: "), c)).cast("int"),
        ),
    )


def number_text(c: Column | str) -> Column:
    """Double of number text, else null."""
    c = _col(c)
    t = F.lower(strip_unicode(c))
    unsigned = F.regexp_replace(t, "^[+-]", "")
    negative = t.startswith("-")
    special = (
        F.when(unsigned == "nan", F.lit(float("nan")))
        .when(unsigned.isin("inf", "infinity") & negative, F.lit(float("-inf")))
        .when(unsigned.isin("inf", "infinity"), F.lit(float("inf")))
    )
    return F.when(is_number_text(c), F.coalesce(special, t.try_cast("double")))

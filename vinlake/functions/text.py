"""Text expressions: Unicode stripping and the vehicle configuration key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vinlake import settings


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (as Python's str.strip).

    Spark's trim() only removes ASCII spaces, so the full set is passed to btrim.
    """
    return F.btrim(_col(c), F.lit(settings.UNICODE_WHITESPACE))


def strip_json(c: Column | str, spaces: str = settings.UNICODE_WHITESPACE) -> Column:
    """Remove leading and trailing ``spaces`` from JSON text.  Spark reads a whole
    text to trim its end, so that is done only where no closing bracket ends it."""
    c = _col(c)
    start = F.ltrim(c, F.lit(spaces))
    return F.when(c.endswith("}") | c.endswith("]"), start).otherwise(F.rtrim(start, F.lit(spaces)))


def vin_key(
    search_criteria: Column | str,
    marker: str = settings.VIN_MARKER,
    length: int = settings.VIN_KEY_LENGTH,
) -> Column:
    """Configuration key of a response: the first ``length`` characters of the
    stripped text after the last ``marker``; '' when there is no marker, the
    text is shorter, or the criteria are null.  Case is kept."""
    sc = _col(search_criteria)
    tail = strip_unicode(F.substring_index(sc, marker, -1))
    return (
        F.when(sc.contains(marker) & (F.char_length(tail) >= length), F.substring(tail, 1, length))
        .otherwise(F.lit(""))
    )

"""One spelling for each maker, make, model and trim.

Spellings of one name differ in letter case and white space only.  The most
frequent one stands for all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.functions.text import strip_unicode

NAME_COLUMNS = ("manufacturer_name", "make", "model", "trim")
SPACES = "[" + "".join(f"\\x{{{ord(ch):x}}}" for ch in settings.UNICODE_WHITESPACE) + "]+"


def name_of(spelling: Column) -> Column:
    return F.lower(F.regexp_replace(strip_unicode(spelling), SPACES, " "))


def name_spellings(vehicles: DataFrame, columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """``column_name``, ``spelling``, ``rows`` that hold it and ``unified``, the
    spelling of the same name that most rows have (the first by code points of
    equally frequent ones).  Null and '' are left out."""
    cells = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns)))
    counts = (
        vehicles.select(cells.alias("c")).select("c.*").where("spelling != ''")
        .groupBy("column_name", "spelling").agg(F.count("*").alias("rows")).withColumn("_name", name_of(F.col("spelling")))
    )
    most = F.min(F.struct((-F.col("rows")).alias("order"), "spelling"))["spelling"]
    unified = counts.groupBy("column_name", "_name").agg(most.alias("unified"))
    return counts.join(unified, ["column_name", "_name"]).select("column_name", "spelling", "rows", "unified")


def with_unified_names(vehicles: DataFrame, spellings: DataFrame, columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """``vehicles`` with each spelling replaced by its unified one.  Only
    spellings that change are looked up."""
    rows, changed = vehicles, spellings.where("spelling != unified")
    for c in columns:
        new = changed.where(F.col("column_name") == c).select(F.col("spelling").alias(c), F.col("unified").alias("_unified"))
        rows = rows.join(new, c, "left").withColumn(c, F.coalesce("_unified", c)).drop("_unified")
    return rows.select(*vehicles.columns)

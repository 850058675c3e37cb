"""Differences between two states of one table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key``, ``change`` and ``changed_columns`` for each key of ``new`` that
    ``old`` lacks ('added', no columns) or has with other values ('changed').

    Keys are unique in both tables; rows whose key is null or '' are not
    compared.  Null equals null and NaN equals NaN.
    """
    columns = [c for c in new.columns if c != key]

    def keyed(df: DataFrame, side: str) -> DataFrame:
        return df.where(F.col(key) != "").select(key, F.struct(*columns).alias(side))

    both = keyed(new, "_new").join(keyed(old, "_old"), key, "left")
    differing = F.array_compact(F.array(*(F.when(~F.col("_new")[c].eqNullSafe(F.col("_old")[c]), c) for c in columns)))
    added = F.col("_old").isNull()
    changes = both.select(
        key, F.when(added, "added").otherwise("changed").alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
    )
    return changes.where((F.col("change") == "added") | (F.size("changed_columns") > 0))

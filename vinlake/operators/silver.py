"""Silver layer: configuration key, attribute pivot, defaults and first-wins
deduplication.

Inputs are DataFrames with an order (one or more columns giving arrival order),
a search-criteria string and a results array of (variable, value, value_id)
structs.  The key and pivot are per-row expressions; deduplication is one
aggregation on the key whose partial (map-side) step collapses hot keys before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.functions.text import _col, vin_key


def extract_vin(df: DataFrame, criteria_col: str = "search_criteria", key_col: str = settings.KEY_COLUMN) -> DataFrame:
    """Add the configuration key computed from the search criteria."""
    return df.withColumn(key_col, vin_key(F.col(criteria_col)))


ENTRIES = "_entries"


def mapped_entries(results: Column | str) -> Column:
    """Generator of one column, ``_entries``: those of results whose variable
    is a mapped attribute.  Generated columns are computed once, however many
    attributes are looked up in them."""
    names = list(settings.ATTRIBUTES)
    return F.inline(F.array(F.struct(F.filter(_col(results), lambda e: e["variable"].isin(names)).alias(ENTRIES))))


def _is_variable(name: str):
    return lambda e: e["variable"] == name


def attribute_columns(names: Sequence[str] | None = None) -> list[Column]:
    """One column per mapped attribute of ``_entries``, in mapping order: the field the job
    reads (value_id for the two ids, value otherwise) of the last entry whose
    variable equals the attribute name exactly; null when there is no such
    entry or that entry's field is null."""
    out = []
    for (variable, (silver_name, field)), name in zip(
        settings.ATTRIBUTES.items(), names or [s for s, _ in settings.ATTRIBUTES.values()], strict=True
    ):
        last = F.try_element_at(F.filter(ENTRIES, _is_variable(variable)), F.lit(-1))
        out.append(last[field].alias(name))
    return out


def pivot_attributes(df: DataFrame, results_col: str = "results", keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """``keep`` columns plus the ten attributes under typed-layer names, null
    where absent."""
    names = [t for _, t, _ in settings.VEHICLE_COLUMNS[1:]]
    return df.select(*keep, mapped_entries(results_col)).select(*keep, *attribute_columns(names))


def select_value_or_id(df: DataFrame, results_col: str = "results", keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per non-null mapped entry: ``keep``, position in results,
    variable and the selected field (value_id for the two ids, value
    otherwise; no fallback between them)."""
    ids = [v for v, (_, f) in settings.ATTRIBUTES.items() if f == "value_id"]
    exploded = df.select(*keep, F.posexplode(results_col).alias("position", "e"))
    return exploded.filter(
        F.col("e").isNotNull() & F.col("e.variable").isin(list(settings.ATTRIBUTES))
    ).select(
        *keep,
        F.col("position").cast("int"),
        F.col("e.variable").alias("variable"),
        F.when(F.col("e.variable").isin(ids), F.col("e.value_id")).otherwise(F.col("e.value")).alias("selected"),
    )


def fill_defaults(
    df: DataFrame,
    criteria_col: str = "search_criteria",
    results_col: str = "results",
    keep: Sequence[str] = ("record_id",),
) -> DataFrame:
    """The full eleven-column silver string row for every record, '' for
    anything missing: ``keep`` columns, then Sent_VIN and the ten attributes
    under their silver names."""
    silver_names = [s for s, _ in settings.ATTRIBUTES.values()]
    attrs = [F.coalesce(c, F.lit("")).alias(n) for c, n in zip(attribute_columns(), silver_names, strict=True)]
    key = vin_key(F.col(criteria_col)).alias(settings.KEY_COLUMN)
    return df.select(*keep, key, mapped_entries(results_col)).select(*keep, settings.KEY_COLUMN, *attrs)


def dedup_first_wins(df: DataFrame, order: Sequence[str], key_col: str = settings.KEY_COLUMN) -> DataFrame:
    """Keep the first row (smallest ``order``) of every non-empty key, whole,
    and every keyless row ('' or null key).  Columns are unchanged.

    One aggregation over one pass of the input: the group is the key, and a
    keyless row is its own group (its order values).  ``min(struct(order...,
    rest...))`` has a partial (map-side) step, so a key holding a third of all
    rows is reduced to one row per task before the shuffle.
    """
    cols = df.columns
    rest = [c for c in cols if c not in order and c != key_col]
    keyless = F.coalesce(F.col(key_col), F.lit("")) == ""
    solo = F.when(keyless, F.struct(*[F.col(c) for c in order])).alias("_solo")
    return (
        df.groupBy(F.col(key_col), solo)
        .agg(F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first"))
        .select(key_col, "_first.*")
        .select(*cols)
    )


def duplicate_records(df: DataFrame, order_col: str = "record_id", key_col: str = settings.KEY_COLUMN) -> DataFrame:
    """Rows that first-wins deduplication drops: (order_col, key, kept_<order_col>)
    for every non-first row of a non-empty key.

    The kept id per key is an aggregate of one row per key.  Spark broadcasts it
    when its size allows; else adaptive execution splits a hot key's partition.
    """

    keyed = df.filter(F.coalesce(F.col(key_col), F.lit("")) != "").select(order_col, key_col)
    kept = keyed.groupBy(key_col).agg(F.min(order_col).alias(f"kept_{order_col}"))
    return (
        keyed.join(kept, key_col)
        .filter(F.col(order_col) != F.col(f"kept_{order_col}"))
        .select(order_col, key_col, f"kept_{order_col}")
    )


def records_per_key(df: DataFrame, order_col: str = "record_id", key_col: str = settings.KEY_COLUMN) -> DataFrame:
    """Per non-empty key: records, first and last order value."""
    return (
        df.filter(F.coalesce(F.col(key_col), F.lit("")) != "")
        .groupBy(key_col)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min(order_col).alias(f"first_{order_col}"),
            F.max(order_col).alias(f"last_{order_col}"),
        )
    )


def key_conflicts(silver_rows: DataFrame, order_col: str = "record_id", key_col: str = settings.KEY_COLUMN) -> DataFrame:
    """Per (key, silver column) where the key's records hold more than one
    distinct value: variants and kept_value (the value of the first record).

    Rows are unpivoted to (key, column, order, value) and aggregated twice:
    first by (key, column, value), which collapses repeats map-side, then by
    (key, column).
    """
    attrs = [s for s, _ in settings.ATTRIBUTES.values()]
    long = silver_rows.filter(F.col(key_col) != "").select(
        key_col,
        order_col,
        F.explode(F.array(*[F.struct(F.lit(a).alias("column_name"), F.col(a).alias("value")) for a in attrs])).alias("kv"),
    ).select(key_col, order_col, "kv.column_name", "kv.value")
    per_value = long.groupBy(key_col, "column_name", "value").agg(F.min(order_col).alias("first_seen"))
    return (
        per_value.groupBy(key_col, "column_name")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.min(F.struct("first_seen", "value"))["value"].alias("kept_value"),
        )
        .filter(F.col("variants") > 1)
    )

"""What response records say of a vehicle beyond its silver row: every decoded
attribute of a record, and one row from all records of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.functions.json import _let
from vinlake.operators.silver import dedup_first_wins, extract_vin

ATTRIBUTES = [s for s, _ in settings.ATTRIBUTES.values()]


def last_entries(results: Column) -> Column:
    """The last entry of each variable in ``results``; entries without a variable are left out."""
    named = F.filter(results, lambda e: e["variable"].isNotNull())

    def last_of_each(entries: Column) -> Column:
        newest = F.reverse(entries)
        return _let(
            F.struct(newest.alias("entries"), F.transform(newest, lambda e: e["variable"]).alias("names")),
            lambda r: F.transform(
                F.array_distinct(r["names"]), lambda n: F.element_at(r["entries"], F.array_position(r["names"], n).cast("int"))
            ),
        )

    return _let(named, last_of_each)


def vehicle_attributes(records: DataFrame, order_col: str = "record_id") -> DataFrame:
    """One row for each variable of each record that first-wins deduplication
    keeps: the record's last entry with that name, as it was sent.

    Entries are reduced within their record, so only whole records are moved,
    those of a common key after their first row was found in each task.
    """
    keyed = extract_vin(records.select(order_col, "search_criteria", "results"), key_col="sent_vin")
    kept = dedup_first_wins(keyed.select(order_col, "sent_vin", "results"), [order_col], "sent_vin")
    entries = kept.select(order_col, "sent_vin", F.explode(last_entries(F.col("results"))).alias("e"))
    return entries.select(order_col, "sent_vin", "e.variable", "e.variable_id", "e.value", "e.value_id")


def merge_vehicle_records(
    silver_rows: DataFrame, order_col: str = "record_id", key_col: str = settings.KEY_COLUMN, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """One row for each key, each attribute being the non-empty value that most
    of its records have (the first seen of equally frequent ones), '' if there is
    none; ``records`` of the key, and ``filled``, the attributes that are empty
    in its first record but not here.

    Equal rows of a key are counted before its attributes are told apart, so a
    common key is small from then on.
    """
    rows = silver_rows.where(F.col(key_col) != "")
    alike = rows.groupBy(key_col, *attributes).agg(F.count("*").alias("n"), F.min(order_col).alias("first"))
    cells = F.explode(F.array(*(F.struct(F.lit(i).alias("at"), F.col(a).alias("value")) for i, a in enumerate(attributes))))
    values = alike.select(key_col, "n", "first", cells.alias("c")).groupBy(key_col, "c.at", "c.value")
    counts = values.agg(F.sum("n").alias("n"), F.min("first").alias("first"))

    def of(i: int, *order: Column) -> Column:
        return F.when(F.col("at") == i, F.struct(*order, F.col("value")))

    often, early = (F.col("n").alias("n"), (-F.col("first")).alias("early")), F.col("first")
    best = [F.max(F.when(F.col("value") != "", of(i, *often)))["value"] for i in range(len(attributes))]
    kept = [F.min(of(i, early))["value"] for i in range(len(attributes))]
    merged = counts.groupBy(key_col).agg(
        *(F.coalesce(b, F.lit("")).alias(a) for b, a in zip(best, attributes, strict=True)),
        F.sum(F.when(F.col("at") == 0, F.col("n"))).alias("records"),
        F.array(*kept).alias("_kept"),
    )
    filled = sum((F.when((F.col(a) != "") & (F.col("_kept")[i] == ""), 1).otherwise(0) for i, a in enumerate(attributes)), F.lit(0))
    return merged.withColumn("filled", filled.cast("int")).drop("_kept")

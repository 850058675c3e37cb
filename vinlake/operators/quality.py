"""Verification and data-quality reports over the stored layers.

Each report is one aggregation (or a union of single-row aggregations), so a
full scan of the table is the only cost; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.functions.casts import is_int_text, is_number_text
from vinlake.operators.marts import KEY, filter_valid_vin, top_k
from vinlake.operators.typed import load_time_column


def _missing(c):
    return c.isNull() | (c == "")


def layer_row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per named table with its row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias(name_col), "row_count") for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_unique_vins(vehicles: DataFrame) -> DataFrame:
    """Distinct non-null keys; '' counts as one value."""
    return vehicles.agg(F.countDistinct(KEY).alias("unique_vins"))


def top_makes(vehicles: DataFrame, k: int = settings.TOP_MAKES_K) -> DataFrame:
    """The k makes with most rows, every row counted."""
    return top_k(vehicles.groupBy("make").agg(F.count(F.lit(1)).alias("count")), k, "count", ["make"])


def distinct_segments(lookup: DataFrame) -> DataFrame:
    """Distinct level-1 segments, null included."""
    return lookup.select("lx_bodyclass_lvl1").distinct()


def data_quality_profile(vehicles: DataFrame) -> DataFrame:
    """One row of record, key, missing-key, missing-make and year counts."""
    return vehicles.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct(KEY).alias("unique_vins"),
        F.count_if(_missing(F.col(KEY))).alias("missing_vins"),
        F.count_if(_missing(F.col("make"))).alias("missing_makes"),
        F.count_if(F.col("model_year").isNotNull()).alias("records_with_year"),
    )


# Metric name -> description of the summary mart's rows.
SUMMARY_METRICS = {
    "total_vins": "Distinct vehicle configuration keys",
    "total_makes": "Distinct non-empty makes",
    "total_models": "Distinct non-empty model names",
    "total_years": "Distinct model years",
    "records_with_price": "Vehicle rows with a base price",
}


def summary_stats(vehicles: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Summary mart: one row per metric with id (metric_name order),
    metric_value, description and one created_at.  All five metrics come from
    one aggregation, unpivoted with ``stack``."""
    def nonempty(c):
        return F.when(~_missing(F.col(c)), F.col(c))

    wide = vehicles.agg(
        F.countDistinct(nonempty(KEY)).alias("total_vins"),
        F.countDistinct(nonempty("make")).alias("total_makes"),
        F.countDistinct(nonempty("model")).alias("total_models"),
        F.countDistinct("model_year").alias("total_years"),
        F.count("base_price").alias("records_with_price"),
    )
    names = sorted(SUMMARY_METRICS)
    stack = "stack({}, {}) as (metric_name, metric_value, metric_description)".format(
        len(names), ", ".join(f"'{n}', cast({n} as int), '{SUMMARY_METRICS[n]}'" for n in names)
    )
    long = wide.selectExpr(stack)
    ids = {n: i + 1 for i, n in enumerate(names)}
    id_col = F.create_map(*[x for n in names for x in (F.lit(n), F.lit(ids[n]))])[F.col("metric_name")]
    return long.select(
        id_col.cast("int").alias("id"), "metric_name", "metric_value", "metric_description",
        load_time_column(load_time).alias("created_at"),
    )


def unmatched_vehicles(vehicles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per (vehicle_type_id, body_class_id) of keyed vehicles with no lookup
    row (nulls never match): unmatched rows and distinct keys."""
    keys = settings.LOOKUP_KEYS
    lk = lookup.select(*keys).filter(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()).distinct()
    v = filter_valid_vin(vehicles.select(KEY, *keys))
    cond = [v[k] == lk[k] for k in keys]
    return (
        v.join(lk, cond, "left_anti")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(KEY).alias("vehicles"))
    )


def silver_empty_counts(silver: DataFrame) -> DataFrame:
    """Per silver column: rows equal to '' and all rows, from one aggregation."""
    cols = settings.SILVER_COLUMNS
    wide = silver.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c) == "").alias(c) for c in cols])
    stack = "stack({}, {}) as (column_name, empty_rows, total_rows)".format(
        len(cols), ", ".join(f"'{c}', `{c}`, _total" for c in cols)
    )
    return wide.selectExpr(stack)


def attribute_name_inventory(records: DataFrame, results_col: str = "results") -> DataFrame:
    """Per variable text of non-null results entries: entries, records having
    one, and whether the job maps it.

    Each record's first entry of a name is marked inside the record, so both
    counts are plain sums and one row per name and task is shuffled.
    """
    # Structs, as array_position finds no null but finds a struct holding one.
    names = F.transform(F.filter(results_col, lambda e: e.isNotNull()), lambda e: F.struct(e["variable"].alias("variable")))
    marked = F.transform(
        "names", lambda e, i: F.struct(e["variable"].alias("variable"), (F.array_position("names", e) == i + 1).alias("first"))
    )
    return (
        records.select(names.alias("names"))
        .select(F.inline(marked))
        .groupBy("variable")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_if("first").alias("records"))
        .withColumn("mapped", F.coalesce(F.col("variable").isin(list(settings.ATTRIBUTES)), F.lit(False)))
    )


def unparsable_numbers(silver: DataFrame) -> DataFrame:
    """Per (silver column, raw text): non-empty numeric text that does not
    parse, with its occurrences among silver rows."""
    checks = [(c, is_int_text) for c in ("Model_Year", "Vehicle_Type_Id", "Body_Class_Id")] + [("Base_Price", is_number_text)]
    arr = F.array(*[
        F.when((F.col(c) != "") & ~test(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, test in checks
    ])
    bad = silver.select(F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("b")).select("b.*")
    return bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("occurrences"))

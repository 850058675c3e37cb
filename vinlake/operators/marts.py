"""Gold marts and their building blocks: key filter, distinct counts per group,
top-k, the lookup join, segment exclusions, shares, ranks and ids.

Distinct counts are exact ``count(DISTINCT sent_vin)`` aggregates, which Spark
plans as a partial aggregate on (group, key) before the shuffle, so hot keys
and repeated rows collapse map-side.  Spark chooses the lookup's join by its
size.  Ranks, ids and shares are windows
over already aggregated marts, whose size is bounded by k or by the lookup.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.operators.typed import load_time_column

KEY = "sent_vin"


def filter_valid_vin(df: DataFrame, key_col: str = KEY) -> DataFrame:
    """Rows whose key is neither null nor ''."""
    return df.filter(F.col(key_col).isNotNull() & (F.col(key_col) != ""))


def count_distinct_by_group(df: DataFrame, keys: Sequence[str], key_col: str = KEY, name: str = "vehicle_count") -> DataFrame:
    """Distinct keys per group of ``keys`` among rows with a key; null and ''
    group values are ordinary groups."""
    return filter_valid_vin(df, key_col).groupBy(*keys).agg(F.countDistinct(key_col).alias(name))


def _nulls_last(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def top_k(
    counts: DataFrame,
    k: int,
    count_col: str = "vehicle_count",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """The ``k`` rows with the largest count; ties are broken by
    ``tie_breakers`` ascending with nulls last, so the answer is repeatable."""
    if k <= 0:
        return counts.limit(0)
    return counts.orderBy(F.col(count_col).desc(), *_nulls_last(tie_breakers)).limit(k)


MODEL_GROUP = ["model_year", "make", "model"]


def top_vehicle_models(vehicles: DataFrame, k: int = settings.TOP_MODELS_K) -> DataFrame:
    """Gold query 1: the k (model_year, make, model) groups with most distinct
    keys."""
    counts = count_distinct_by_group(vehicles, MODEL_GROUP)
    return top_k(counts, k, tie_breakers=MODEL_GROUP)


def top_makes_by_keys(vehicles: DataFrame, k: int = 10) -> DataFrame:
    """The k makes with most distinct keys."""
    return top_k(count_distinct_by_group(vehicles, ["make"]), k, tie_breakers=["make"])


def join_lookup(
    vehicles: DataFrame,
    lookup: DataFrame,
    lookup_cols: Sequence[str] = ("csv_line", "lx_bodyclass_lvl1", "lx_bodyclass_lvl2"),
) -> DataFrame:
    """Inner equi-join on vehicle_type_id and body_class_id; a null id on
    either side never matches.  One row per matching pair, vehicle columns
    first."""
    keys = settings.LOOKUP_KEYS
    right = lookup.select(*keys, *[c for c in lookup_cols if c in lookup.columns])
    cond = [vehicles[k] == right[k] for k in keys]
    return vehicles.join(right, cond, "inner").select(
        *[vehicles[c] for c in vehicles.columns], *[right[c] for c in lookup_cols if c in lookup.columns]
    )


def segment_kept(
    l1: Column,
    l2: Column,
    excluded_level1: Sequence[str] = settings.EXCLUDED_LEVEL1,
    excluded_pairs: Sequence[tuple[str, str]] = settings.EXCLUDED_PAIRS,
) -> Column:
    """True for segments the body-class report keeps: level 1 not null and not
    excluded, and no excluded (level 1, level 2) pair, a null level 2 matching
    the pair's level 1."""
    keep = l1.isNotNull() & ~l1.isin(list(excluded_level1))
    for a, b in excluded_pairs:
        keep = keep & ~((l1 == a) & (l2.isNull() | (l2 == b)))
    return keep


def exclude_segments(lookup: DataFrame, **kw) -> DataFrame:
    """Lookup rows that survive the segment exclusions."""
    return lookup.filter(segment_kept(F.col("lx_bodyclass_lvl1"), F.col("lx_bodyclass_lvl2"), **kw))


def body_class_distribution(vehicles: DataFrame, lookup: DataFrame, count_fn=None) -> DataFrame:
    """Gold query 2: distinct keys per (lx_bodyclass_lvl1, bodysegment) after
    the lookup join and the exclusions.  The exclusions test lookup columns
    only, so they run on the lookup before the join."""
    seg = exclude_segments(lookup.select(*settings.LOOKUP_KEYS, "lx_bodyclass_lvl1", "lx_bodyclass_lvl2"))
    joined = join_lookup(
        filter_valid_vin(vehicles.select(KEY, *settings.LOOKUP_KEYS)), seg, ("lx_bodyclass_lvl1", "lx_bodyclass_lvl2")
    )
    count = count_fn(F.col(KEY)) if count_fn else F.countDistinct(KEY)
    return joined.groupBy(
        "lx_bodyclass_lvl1", F.col("lx_bodyclass_lvl2").alias("bodysegment")
    ).agg(count.alias("vehicle_count"))


def segment_order() -> list[Column]:
    """Mart order of distribution rows: level 1 ascending, count descending,
    body segment breaking ties."""
    return [F.col("lx_bodyclass_lvl1").asc_nulls_last(), F.col("vehicle_count").desc(), F.col("bodysegment").asc_nulls_last()]


def sort_segments(dist: DataFrame, position_col: str = "position") -> DataFrame:
    """Distribution rows with their 1-based place in level-1 ascending, count
    descending order (body segment breaking ties)."""
    w = Window.orderBy(*segment_order())
    return dist.select(F.row_number().over(w).cast("int").alias(position_col), *dist.columns)


def assign_surrogate_id(dist: DataFrame) -> DataFrame:
    """Sequential id from 1 in the mart's order, renumbered on every build."""
    return sort_segments(dist, "id")


def rank_top_models(top: DataFrame, rank_col: str = "rank_position") -> DataFrame:
    """Top models with rank 1..n, larger counts first."""
    w = Window.orderBy(F.col("vehicle_count").desc(), *_nulls_last(MODEL_GROUP))
    return top.select(*top.columns, F.row_number().over(w).cast("int").alias(rank_col))


def percentage_of_total(dist: DataFrame, count_col: str = "vehicle_count") -> DataFrame:
    """Each row's share of the summed counts, 100 x n / total rounded half up
    to two decimals, as decimal(5,2).  Computed in whole hundredths with
    integer arithmetic, so no intermediate rounding can move the result."""
    with_total = dist.withColumn("_total", F.sum(count_col).over(Window.partitionBy()).cast("bigint"))
    hundredths = F.expr(f"(cast({count_col} as bigint) * 20000 + _total) div (_total * 2)")
    exact = (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")
    return with_total.withColumn("percentage_of_total", exact).drop("_total")


def gold_top_models_mart(vehicles: DataFrame, load_time: dt.datetime | None = None, k: int = settings.TOP_MODELS_K) -> DataFrame:
    """Top models mart: id = rank_position, int counts, one created_at."""
    ranked = rank_top_models(top_vehicle_models(vehicles, k))
    return ranked.select(
        F.col("rank_position").alias("id"),
        *MODEL_GROUP,
        F.col("vehicle_count").cast("int").alias("vehicle_count"),
        "rank_position",
        load_time_column(load_time).alias("created_at"),
    )


def gold_body_class_mart(vehicles: DataFrame, lookup: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Body-class mart: id in mart order, int counts, share of total and one
    created_at."""
    dist = percentage_of_total(body_class_distribution(vehicles, lookup))
    return assign_surrogate_id(dist).select(
        "id",
        "lx_bodyclass_lvl1",
        "bodysegment",
        F.col("vehicle_count").cast("int").alias("vehicle_count"),
        "percentage_of_total",
        load_time_column(load_time).alias("created_at"),
    )


def approx_distinct(rsd: float = settings.APPROX_RSD):
    """HyperLogLog++ distinct count at relative standard deviation ``rsd``."""
    return lambda c: F.approx_count_distinct(c, rsd)


def approx_count_unique_vins(vehicles: DataFrame, rsd: float = settings.APPROX_RSD) -> DataFrame:
    """Estimated distinct non-empty keys."""
    return filter_valid_vin(vehicles).agg(F.approx_count_distinct(KEY, rsd).cast("double").alias("estimated_vins"))


def approx_top_models(vehicles: DataFrame, k: int = settings.TOP_MODELS_K, rsd: float = settings.APPROX_RSD) -> DataFrame:
    """Top k model groups by estimated distinct keys, with no exact distinct
    shuffle: one sketch per group, merged across tasks.  A sketch starts as a
    list of the keys' hashes and takes its full size only in large groups, as
    most groups are small."""
    # A sketch of 2^n registers has a relative standard deviation of 1.04 / 2^(n/2).
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    counts = filter_valid_vin(vehicles).groupBy(*MODEL_GROUP).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(KEY, registers)).cast("double").alias("vehicle_count")
    )
    return top_k(counts, k, tie_breakers=MODEL_GROUP)


def approx_body_class_distribution(vehicles: DataFrame, lookup: DataFrame, rsd: float = settings.APPROX_RSD) -> DataFrame:
    """Body-class distribution with estimated distinct keys per segment."""
    dist = body_class_distribution(vehicles, lookup, count_fn=approx_distinct(rsd))
    return dist.withColumn("vehicle_count", F.col("vehicle_count").cast("double"))

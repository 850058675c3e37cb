"""Vehicles and their body-class segments: one segment for each vehicle, and
price statistics of each segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vinlake.operators.marts import KEY, filter_valid_vin, join_lookup

SEGMENT = ("csv_line", "lx_bodyclass_lvl1", "lx_bodyclass_lvl2")


def classify_vehicles(vehicles: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every vehicle row with the lookup row of its type and body class
    (``matched`` 'exact'), else with its type's row without a body class
    ('fallback'), else with nulls ('none').

    Of several lookup rows the first by ``csv_line`` counts, so no vehicle is
    multiplied.  Null type ids match nothing.
    """
    row = F.min(F.struct(*SEGMENT))
    exact = lookup.where("body_class_id is not null").groupBy("vehicle_type_id", "body_class_id").agg(row.alias("_exact"))
    fallback = lookup.where("body_class_id is null").groupBy("vehicle_type_id").agg(row.alias("_fallback"))
    found = F.coalesce("_exact", "_fallback")
    matched = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_fallback").isNotNull(), "fallback").otherwise("none")
    return (
        vehicles.select(KEY, "vehicle_type_id", "body_class_id")
        .join(exact, ["vehicle_type_id", "body_class_id"], "left")
        .join(fallback, "vehicle_type_id", "left")
        .select(KEY, "vehicle_type_id", "body_class_id", matched.alias("matched"), *(found[c].alias(c) for c in SEGMENT))
    )


def price_by_segment(vehicles: DataFrame, lookup: DataFrame) -> DataFrame:
    """``priced_vehicles`` and the lowest, mean, median and highest base price of
    each level-1 segment, null being one too.

    A vehicle's price counts once in a segment, however often its rows or the
    lookup's repeat; missing and non-finite prices don't count.  The median is
    exact: it comes from running totals over a segment's different prices, so
    no segment is gathered in one row.
    """
    segment, price = "lx_bodyclass_lvl1", F.col("base_price")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    priced = filter_valid_vin(vehicles).where(finite).select(KEY, "vehicle_type_id", "body_class_id", "base_price")
    segments = lookup.select("vehicle_type_id", "body_class_id", segment).distinct()
    pairs = join_lookup(priced, segments, (segment,)).select(segment, KEY, "base_price").distinct()
    keys = pairs.groupBy(segment).agg(F.countDistinct(KEY).alias("priced_vehicles"))

    rising = Window.partitionBy(segment).orderBy("base_price")
    counts = pairs.groupBy(segment, "base_price").agg(F.count("*").alias("n")).select(
        "*", F.sum("n").over(rising).alias("upto"), F.sum("n").over(Window.partitionBy(segment)).alias("total")
    )

    def at(place):  # the price at a place (from 1) in rising order
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), price))

    middle = (at(F.expr("(total + 1) div 2")) + at(F.expr("total div 2 + 1"))) / 2
    prices = counts.groupBy(F.col(segment).alias("_segment")).agg(
        F.min(price).alias("min_price"), (F.sum(price * F.col("n")) / F.sum("n")).alias("avg_price"),
        middle.alias("median_price"), F.max(price).alias("max_price"),
    )
    return keys.join(prices, F.col(segment).eqNullSafe(F.col("_segment"))).drop("_segment")

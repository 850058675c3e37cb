"""Gold building blocks on made-up vehicles and lookup rows."""

import decimal

from pyspark.sql import functions as F

from vinlake.operators import marts, quality

VEH = "sent_vin string, make string, model string, model_year int, vehicle_type_id int, body_class_id int, base_price double"
LK = "csv_line int, vehicle_type_id int, body_class_id int, lx_bodyclass_lvl1 string, lx_bodyclass_lvl2 string"


def vehicles(spark):
    rows = [
        ("K1", "A", "X", 2020, 2, 3, None), ("K1", "A", "X", 2020, 2, 3, None), ("k1", "A", "X", 2020, 2, 3, 1.0),
        ("K2", "A", "X", 2020, 2, 3, None), ("K3", "", "", None, 2, None, None), ("", "A", "X", 2020, 2, 3, None),
        (None, "B", "Y", 2021, 2, 9, None), ("K4", "B", "Y", 2021, 7, 60, None), ("K5", "Bus", "Z", 2019, 10, 1, None),
        ("K6", "C", "W", 2018, 2, 1, None),
    ]
    return spark.createDataFrame(rows, VEH)


def lookup(spark):
    rows = [
        (1, 2, 3, "PASSENGER CAR", "SEDAN"), (2, 2, 3, "PASSENGER CAR", "SEDAN"), (3, 7, 60, "PICKUP", "PICKUP"),
        (4, 10, 1, "BUS", None), (5, 2, 1, "PASSENGER CAR", "CONVERTIBLE"), (6, 2, None, "PASSENGER CAR", None),
    ]
    return spark.createDataFrame(rows, LK)


def test_body_class_distribution_counts_distinct_keys(spark):
    got = {(r[0], r[1]): r[2] for r in marts.body_class_distribution(vehicles(spark), lookup(spark)).collect()}
    assert got == {("PASSENGER CAR", "SEDAN"): 3, ("PICKUP", "PICKUP"): 1}


def test_percentage_half_up(spark):
    dist = spark.createDataFrame([("A", "x", 1), ("B", "y", 7)], "lx_bodyclass_lvl1 string, bodysegment string, vehicle_count bigint")
    got = {r[0]: r[3] for r in marts.percentage_of_total(dist).collect()}
    assert got == {"A": decimal.Decimal("12.50"), "B": decimal.Decimal("87.50")}
    dist = spark.createDataFrame([("A", "x", 1), ("B", "y", 199)], "lx_bodyclass_lvl1 string, bodysegment string, vehicle_count bigint")
    got = {r[0]: r[3] for r in marts.percentage_of_total(dist).collect()}
    assert got == {"A": decimal.Decimal("0.50"), "B": decimal.Decimal("99.50")}


def test_top_k_zero_and_ties(spark):
    v = vehicles(spark)
    assert marts.top_makes_by_keys(v, 0).count() == 0
    got = [(r["make"], r["vehicle_count"]) for r in marts.top_makes_by_keys(v, 2).collect()]
    assert got[0] == ("A", 3) and got[1][1] == 1


def test_top_models_ignore_keyless_rows(spark):
    got = [tuple(r) for r in marts.top_vehicle_models(vehicles(spark), 10).collect()]
    assert got[0] == (2020, "A", "X", 3)
    assert (None, "", "", 1) in got


def test_unmatched_vehicles(spark):
    got = {(r[0], r[1]): (r[2], r[3]) for r in quality.unmatched_vehicles(vehicles(spark), lookup(spark)).collect()}
    assert got == {(2, None): (1, 1)}


def test_exclusions_are_exact(spark):
    lk = spark.createDataFrame(
        [(1, 1, 1, "BUS ", None), (2, 1, 2, "Bus", "X"), (3, 1, 3, None, "X"), (4, 1, 4, "TRUCK", None)], LK
    )
    got = sorted(r["csv_line"] for r in marts.exclude_segments(lk).collect())
    assert got == [1, 2, 4]


def test_approx_within_bound(spark):
    df = spark.range(200000).select(
        F.concat(F.lit("K"), (F.col("id") % 50000).cast("string")).alias("sent_vin"),
        F.lit("A").alias("make"), F.lit("X").alias("model"), F.lit(2020).alias("model_year"),
    )
    est = marts.approx_count_unique_vins(df).first()[0]
    assert abs(est - 50000) / 50000 < 0.05


def test_summary_metrics(spark):
    got = {r["metric_name"]: (r["id"], r["metric_value"]) for r in quality.summary_stats(vehicles(spark)).collect()}
    assert got == {
        "records_with_price": (1, 1), "total_makes": (2, 4), "total_models": (3, 4),
        "total_vins": (4, 7), "total_years": (5, 4),
    }

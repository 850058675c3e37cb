"""Safe casts, length limits, lookup typing and audit stamps."""

import datetime as dt
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vinlake.functions.casts import int_text, number_text
from vinlake.operators import typed

INT_CASES = {
    "2022": 2022, " 2022 ": 2022, "+7": 7, "-3": -3, " 2021　": 2021,
    "2022.0": None, "N/A": None, "": None, "1e3": None, "12a": None, "٣": None, None: None,
}
NUMBER_CASES = {
    "27450": 27450.0, " 1.5 ": 1.5, "1e3": 1000.0, "-2.5E-1": -0.25, ".5": 0.5, "5.": 5.0,
    "27,450": None, "$5": None, "12.5k": None, "": None, "1.5d": None, "abc": None, None: None,
}


def test_int_text(spark):
    df = spark.createDataFrame([(k,) for k in INT_CASES], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", int_text(F.col("t")).alias("v")).collect()}
    assert got == INT_CASES


def test_int_text_beyond_32_bits_fails(spark):
    df = spark.createDataFrame([("2147483648",)], "t string")
    with pytest.raises(PySparkException):
        df.select(int_text(F.col("t"))).collect()


def test_number_text(spark):
    df = spark.createDataFrame([(k,) for k in NUMBER_CASES], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", number_text(F.col("t")).alias("v")).collect()}
    assert got == NUMBER_CASES


def test_number_text_special_values(spark):
    df = spark.createDataFrame([("nan",), ("-Infinity",), ("INF",)], "t string")
    got = [r["v"] for r in df.select(number_text(F.col("t")).alias("v")).collect()]
    assert math.isnan(got[0]) and got[1] == float("-inf") and got[2] == float("inf")


def test_enforce_column_limits(spark):
    ok = spark.createDataFrame([("A" * 50, "B" * 20)], "make string, sent_vin string")
    assert typed.enforce_column_limits(ok).count() == 1
    bad = spark.createDataFrame([("A" * 51, "B")], "make string, sent_vin string")
    with pytest.raises(PySparkException):
        typed.enforce_column_limits(bad).collect()


def test_normalize_lookup(spark):
    raw = spark.createDataFrame(
        [(1, "2", "Car", "3", None, "PASSENGER CAR", "SEDAN", "TRUE"),
         (2, "2", "Car", None, "Sedan", None, None, None),
         (3, "7", "Truck", "60", "Pickup", "PICKUP", "PICKUP ", "fAlSe")],
        "csv_line int, vehicle_type_id string, vehicle_type string, body_class_id string, body_class string, "
        "lx_bodyclass_lvl1 string, lx_bodyclass_lvl2 string, incomplete_chassis string",
    )
    got = [tuple(r) for r in typed.normalize_lookup(raw).orderBy("csv_line").collect()]
    assert got == [
        (1, 2, "Car", 3, None, "PASSENGER CAR", "SEDAN", True),
        (2, 2, "Car", None, "Sedan", None, None, False),
        (3, 7, "Truck", 60, "Pickup", "PICKUP", "PICKUP ", False),
    ]


def test_normalize_lookup_rejects_other_flags(spark):
    raw = spark.createDataFrame([(1, "1", "yes")], "csv_line int, vehicle_type_id string, incomplete_chassis string")
    raw = raw.select("*", *[F.lit(None).cast("string").alias(c) for c in
                            ("vehicle_type", "body_class_id", "body_class", "lx_bodyclass_lvl1", "lx_bodyclass_lvl2")])
    with pytest.raises(PySparkException):
        typed.normalize_lookup(raw).collect()


def test_audit_timestamp_is_one_value(spark):
    t = dt.datetime(2024, 5, 1, 12, 30, tzinfo=dt.timezone.utc)
    df = typed.add_audit_timestamp(spark.range(100), t)
    got = df.select("created_at", "updated_at").distinct().collect()
    assert len(got) == 1 and got[0][0] == got[0][1]
    assert got[0][0].replace(tzinfo=dt.timezone.utc) == t

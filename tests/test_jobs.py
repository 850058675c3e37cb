"""Jobs that build, store and read back the marts, on a made-up folder of tables."""

import decimal

import pytest
from pyspark.sql import functions as F

from vinlake.plans import jobs, layers

VEHICLES = "sent_vin string, make string, model string, model_year int, vehicle_type_id int, body_class_id int, base_price double"
LOOKUP = (
    "csv_line int, vehicle_type_id int, vehicle_type string, body_class_id int, body_class string, "
    "lx_bodyclass_lvl1 string, lx_bodyclass_lvl2 string, incomplete_chassis string"
)
MODELS = [(2020, "A", "X", 3), (2018, "C", "W", 1), (2019, "Bus", "Z", 1), (2021, "B", "Y", 1), (None, "", "", 1)]
SEGMENTS = [("PASSENGER CAR", "SEDAN", 3), ("PICKUP", "PICKUP", 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    vehicles = [
        ("K1", "A", "X", 2020, 2, 3, None), ("K1", "A", "X", 2020, 2, 3, None), ("k1", "A", "X", 2020, 2, 3, 1.0),
        ("K2", "A", "X", 2020, 2, 3, None), ("K3", "", "", None, 2, None, None), ("", "A", "X", 2020, 2, 3, None),
        (None, "B", "Y", 2021, 2, 9, None), ("K4", "B", "Y", 2021, 7, 60, None), ("K5", "Bus", "Z", 2019, 10, 1, None),
        ("K6", "C", "W", 2018, 2, 1, None),
    ]
    lookup = [
        (1, 2, "CAR", 3, "Sedan", "PASSENGER CAR", "SEDAN", "FALSE"), (2, 2, "CAR", 3, "Sedan", "PASSENGER CAR", "SEDAN", None),
        (3, 7, "TRUCK", 60, "Pickup", "PICKUP", "PICKUP", "true"), (4, 10, "BUS", 1, "Bus", "BUS", None, None),
        (5, 2, "CAR", 1, "Convertible", "PASSENGER CAR", "CONVERTIBLE", None),
    ]
    spark.createDataFrame(vehicles, VEHICLES).write.parquet(f"{path}/decoded_vehicles.parquet")
    spark.createDataFrame(lookup, LOOKUP).write.parquet(f"{path}/body_class_lookup.parquet")
    return path


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_makes_and_models_in_order(spark, folder):
    assert rows(jobs.top_makes(spark, folder))[:3] == [("A", 5), ("B", 2), ("", 1)]
    ranked = sorted(rows(jobs.rank_top_models(spark, folder)), key=lambda r: r[-1])
    assert ranked == [(*m, i + 1) for i, m in enumerate(MODELS)]
    assert rows(jobs.preview_top_models(spark, folder)) == MODELS


def test_stored_marts(spark, folder):
    top = jobs.gold_top_models_mart(spark, folder).orderBy("id")
    assert rows(top.select("id", "model_year", "make", "model", "vehicle_count")) == [(i + 1, *m) for i, m in enumerate(MODELS)]
    body = jobs.gold_body_class_mart(spark, folder).orderBy("id")
    shares = [decimal.Decimal("75.00"), decimal.Decimal("25.00")]
    assert rows(body.drop("created_at")) == [(i + 1, *s, share) for i, (s, share) in enumerate(zip(SEGMENTS, shares, strict=True))]


def test_gold_layer_has_both_marts_and_one_load_time(spark, folder):
    gold = jobs.gold_layer(spark, folder)
    found = {(r["mart"], r["model_year"], r["make"], r["model"], r["lx_bodyclass_lvl1"], r["bodysegment"], r["vehicle_count"]) for r in gold.collect()}
    want = {("top_vehicle_models", *m[:3], None, None, m[3]) for m in MODELS}
    assert found == want | {("body_class_distribution", None, None, None, *s) for s in SEGMENTS}
    assert gold.select("created_at").distinct().count() == 1
    assert sorted(rows(jobs.materialize_marts(spark, folder))) == [("body_class_distribution", 2, 1), ("top_vehicle_models", 5, 1)]


def test_refreshed_tables_and_summary(spark, folder):
    assert sorted(rows(jobs.refresh_tables(spark, folder))) == [("lookup", 5), ("vehicles", 10)]
    metrics = [("records_with_price", 1), ("total_makes", 4), ("total_models", 4), ("total_vins", 7), ("total_years", 4)]
    assert rows(jobs.read_marts_ordered(spark, folder)) == [(i + 1, *m) for i, m in enumerate(metrics)]


def test_estimates_of_few_keys_are_exact(spark, folder):
    assert rows(jobs.approx_top_models(spark, folder)) == MODELS
    assert sorted(rows(jobs.approx_body_class_distribution(spark, folder))) == SEGMENTS


def test_long_lookup_text_fails(spark, folder):
    lookup = spark.read.parquet(f"{folder}/body_class_lookup.parquet")
    assert layers.checked_lookup(lookup).count() == 5
    with pytest.raises(Exception, match="lx_bodyclass_lvl1 longer than 50"):
        layers.checked_lookup(lookup.withColumn("lx_bodyclass_lvl1", F.repeat(F.lit("x"), F.lit(51)))).collect()

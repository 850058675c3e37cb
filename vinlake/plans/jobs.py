"""Runnable jobs over a folder of tables.

Each job takes a SparkSession and a folder holding the input tables as
``<folder>/<table>.parquet`` (decode_lines, decode_records, decoded_vehicles,
body_class_lookup) and returns a DataFrame.  Jobs that store layers write them
below the session's shared checkpoint folder (``spark.checkpoint.dir``) in a
fresh sub-folder, then return what they read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake import session, settings
from vinlake.functions.casts import int_text, number_text
from vinlake.functions.text import vin_key
from vinlake.operators import marts, quality, records, segments, silver, typed
from vinlake.plans import history, layers, loads, merge, storage
from vinlake.sources import files, lines as src

log = logging.getLogger(__name__)
SILVER_SCHEMA = ", ".join(f"{c} string" for c in settings.SILVER_COLUMNS)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _lines(spark, folder):
    session.prepare(spark)
    return session.spread(table(spark, folder, "decode_lines"))


def _records(spark, folder):
    return session.spread(table(spark, folder, "decode_records"))


def _vehicles(spark, folder):
    return table(spark, folder, "decoded_vehicles")


def _lookup(spark, folder):
    return table(spark, folder, "body_class_lookup")


def _silver_rows(spark, folder) -> DataFrame:
    """Silver rows of decode_records without deduplication, with record_id."""
    return silver.fill_defaults(_records(spark, folder))


def _silver(spark, folder, keep_order: bool = False) -> DataFrame:
    return layers.silver_from_records(_records(spark, folder), keep_order=keep_order)


def _lines_silver(spark, folder) -> DataFrame:
    """Silver rows straight from the lines, without storing bronze: the
    single-pass ingest's records (idx >= 0; quarantined lines carry -1)."""
    bronze = src.ingest_lines(_lines(spark, folder)).filter(F.col("idx") >= 0)
    s, _ = layers.silver_from_bronze(bronze)
    return s.select(*settings.SILVER_COLUMNS)


# Scans and parsing of raw lines.

def scan_jsonl_gz(spark: SparkSession, folder: str) -> DataFrame:
    return src.scan_lines(_lines(spark, folder))


def parse_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return src.parse_json_lines(_lines(spark, folder))


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    return src.bronze_records(_lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return src.rejected_lines(_lines(spark, folder))


def file_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return src.file_ingest_counts(_lines(spark, folder))


def silver_rejects(spark: SparkSession, folder: str) -> DataFrame:
    bronze = src.bronze_records(_lines(spark, folder))
    _, rejects = src.split_rejects(bronze)
    root = session.new_work_dir(spark, "silver-rejects")
    run = storage.publish(spark, root, {"silver_rejects": rejects})
    return storage.read_table(spark, root, "silver_rejects", run)


def salvage_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    readable = src.ingest_lines(lines).where("kind = 'record' and not malformed")
    keys = readable.select(vin_key("search_criteria").alias("sent_vin")).where("sent_vin != ''").distinct()
    return src.salvaged_records(src.rejected_lines(lines), keys)


# Silver-layer operators over structured records.

def extract_vin(spark: SparkSession, folder: str) -> DataFrame:
    return silver.extract_vin(_records(spark, folder), key_col="sent_vin").select("record_id", "sent_vin")


def pivot_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return silver.pivot_attributes(_records(spark, folder))


def select_value_or_id(spark: SparkSession, folder: str) -> DataFrame:
    return silver.select_value_or_id(_records(spark, folder))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_rows(spark, folder)


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    keyed = silver.extract_vin(_records(spark, folder).select("record_id", "search_criteria"), key_col="sent_vin")
    return silver.dedup_first_wins(keyed.select("record_id", "sent_vin"), ["record_id"], "sent_vin")


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    keyed = silver.extract_vin(_records(spark, folder).select("record_id", "search_criteria"), key_col="sent_vin")
    dups = silver.duplicate_records(keyed, key_col="sent_vin")
    root = session.new_work_dir(spark, "duplicates")
    run = storage.publish(spark, root, {"duplicate_records": dups})
    return storage.read_table(spark, root, "duplicate_records", run)


def records_per_key(spark: SparkSession, folder: str) -> DataFrame:
    keyed = silver.extract_vin(_records(spark, folder).select("record_id", "search_criteria"), key_col="sent_vin")
    return silver.records_per_key(keyed, key_col="sent_vin")


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    c = silver.key_conflicts(_silver_rows(spark, folder))
    return c.select(F.col(settings.KEY_COLUMN).alias("sent_vin"), "column_name", "variants", "kept_value")


def vehicle_attributes(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "attributes")
    run = storage.publish(spark, root, {"attributes": records.vehicle_attributes(_records(spark, folder))})
    return storage.read_table(spark, root, "attributes", run)


def _typed_names(df: DataFrame) -> DataFrame:
    """Silver columns under the vehicles table's names, as text."""
    return df.withColumnsRenamed({s: t for s, t, _ in settings.VEHICLE_COLUMNS})


def merge_vehicle_records(spark: SparkSession, folder: str) -> DataFrame:
    return _typed_names(records.merge_vehicle_records(_silver_rows(spark, folder)))


def _timed_rows(spark, folder) -> DataFrame:
    """Silver rows of all records with record_id and received_at."""
    session.prepare(spark)
    return silver.fill_defaults(_records(spark, folder), keep=("record_id", "received_at"))


def vehicle_history(spark: SparkSession, folder: str) -> DataFrame:
    return _typed_names(history.vehicle_history(spark, _timed_rows(spark, folder), session.new_work_dir(spark, "history")))


def silver_layer(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "silver")
    run = storage.publish(spark, root, {"silver": _silver(spark, folder)})
    return storage.read_table(spark, root, "silver", run)


def write_json_layer(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "silver-json")
    run = storage.publish(spark, root, {"silver": _silver(spark, folder)}, fmt="json")
    return files.read_json_layer(spark, storage.table_path(spark, root, "silver", run), SILVER_SCHEMA)


def silver_empty_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_empty_counts(_silver(spark, folder))


def attribute_name_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return quality.attribute_name_inventory(_records(spark, folder))


def unparsable_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unparsable_numbers(_silver(spark, folder))


# Typing.

def safe_cast_int(spark: SparkSession, folder: str) -> DataFrame:
    rows = _silver_rows(spark, folder)
    return rows.select(
        "record_id",
        int_text(F.col("Model_Year"), "model_year").alias("model_year"),
        int_text(F.col("Vehicle_Type_Id"), "vehicle_type_id").alias("vehicle_type_id"),
        int_text(F.col("Body_Class_Id"), "body_class_id").alias("body_class_id"),
    )


def safe_cast_double(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_rows(spark, folder).select("record_id", number_text(F.col("Base_Price")).alias("base_price"))


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    return typed.rename_columns(_silver_rows(spark, folder), keep=("record_id",))


def normalize_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return typed.normalize_lookup(_lookup(spark, folder))


def enforce_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    return typed.enforce_column_limits(_vehicles(spark, folder))


def add_audit_timestamp(spark: SparkSession, folder: str, load_time: dt.datetime | None = None) -> DataFrame:
    return typed.add_audit_timestamp(_vehicles(spark, folder), load_time)


def filter_valid_vin(spark: SparkSession, folder: str) -> DataFrame:
    return marts.filter_valid_vin(_vehicles(spark, folder))


def exclude_segments(spark: SparkSession, folder: str) -> DataFrame:
    return marts.exclude_segments(_lookup(spark, folder)).select("csv_line", "lx_bodyclass_lvl1", "lx_bodyclass_lvl2")


# Gold queries and marts.

def join_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return marts.join_lookup(_vehicles(spark, folder), _lookup(spark, folder))


def count_distinct_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return marts.count_distinct_by_group(_vehicles(spark, folder), ["make", "model_year"])


def top_vehicle_models(spark: SparkSession, folder: str) -> DataFrame:
    return marts.top_vehicle_models(_vehicles(spark, folder))


def body_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return marts.body_class_distribution(_vehicles(spark, folder), _lookup(spark, folder))


def price_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return segments.price_by_segment(_vehicles(spark, folder), _lookup(spark, folder))


def classify_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return segments.classify_vehicles(_vehicles(spark, folder), _lookup(spark, folder))


def backfill_top_models(spark: SparkSession, folder: str) -> DataFrame:
    return history.top_models_by_day(_timed_rows(spark, folder))


def rank_top_models(spark: SparkSession, folder: str) -> DataFrame:
    return marts.rank_top_models(marts.top_vehicle_models(_vehicles(spark, folder)))


def percentage_of_total(spark: SparkSession, folder: str) -> DataFrame:
    return marts.percentage_of_total(body_class_distribution(spark, folder))


def assign_surrogate_id(spark: SparkSession, folder: str) -> DataFrame:
    return marts.assign_surrogate_id(body_class_distribution(spark, folder))


def sort_segments(spark: SparkSession, folder: str) -> DataFrame:
    return marts.sort_segments(body_class_distribution(spark, folder))


def top_k(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return marts.top_makes_by_keys(_vehicles(spark, folder), k)


def _gold(spark, folder, load_time=None):
    root = session.new_work_dir(spark, "gold")
    top, body, _ = layers.gold_layer(spark, _vehicles(spark, folder), _lookup(spark, folder), root, load_time)
    return root, top, body


def gold_top_models_mart(spark: SparkSession, folder: str) -> DataFrame:
    _, top, _ = _gold(spark, folder)
    return top


def gold_body_class_mart(spark: SparkSession, folder: str) -> DataFrame:
    _, _, body = _gold(spark, folder)
    return body


def gold_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both marts, log the leading models as stored, return all rows."""
    root, top, body = _gold(spark, folder)
    for row in layers.preview_top_models(spark, root).collect():
        log.info("%s %s %s: %s vehicles", row["model_year"], row["make"], row["model"], row["vehicle_count"])
    return layers.gold_rows(top, body)


def preview_top_models(spark: SparkSession, folder: str) -> DataFrame:
    root, _, _ = _gold(spark, folder)
    return layers.preview_top_models(spark, root).select(
        *marts.MODEL_GROUP, F.col("vehicle_count").cast("bigint").alias("vehicle_count")
    )


def materialize_marts(spark: SparkSession, folder: str) -> DataFrame:
    _, top, body = _gold(spark, folder)

    def stats(name, df):
        return df.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("created_at").alias("load_times")).select(
            F.lit(name).alias("mart"), "row_count", "load_times"
        )

    return stats("top_vehicle_models", top).unionByName(stats("body_class_distribution", body))


def _summary(spark, folder):
    root = session.new_work_dir(spark, "summary")
    run = storage.publish(spark, root, {"summary_stats": quality.summary_stats(_vehicles(spark, folder))})
    return storage.read_table(spark, root, "summary_stats", run)


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return _summary(spark, folder)


def read_marts_ordered(spark: SparkSession, folder: str) -> DataFrame:
    mart = _summary(spark, folder)
    return mart.select(
        F.col("id").alias("position"), "metric_name", F.col("metric_value").cast("bigint").alias("metric_value")
    ).orderBy("metric_name")


# Verification reports.

def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    names = ["decode_lines", "decode_records", "decoded_vehicles", "body_class_lookup"]
    return quality.layer_row_counts({n: table(spark, folder, n) for n in names})


def count_unique_vins(spark: SparkSession, folder: str) -> DataFrame:
    return quality.count_unique_vins(_vehicles(spark, folder))


def top_makes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.top_makes(_vehicles(spark, folder))


def distinct_segments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_segments(_lookup(spark, folder))


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_profile(_vehicles(spark, folder))


def unmatched_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_vehicles(_vehicles(spark, folder), _lookup(spark, folder))


def approx_count_unique_vins(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_count_unique_vins(_vehicles(spark, folder))


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_top_models(_vehicles(spark, folder))


def approx_body_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_body_class_distribution(_vehicles(spark, folder), _lookup(spark, folder))


# Composed stages from raw inputs.

def bronze_layer(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "bronze")
    return layers.bronze_layer(spark, _lines(spark, folder), root).select("line_id", "idx", "record")


def lines_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "lines-silver")
    bronze = layers.bronze_layer(spark, _lines(spark, folder), f"{root}/bronze")
    return layers.silver_layer(spark, bronze, f"{root}/silver").select(*settings.SILVER_COLUMNS)


def typed_layer_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "lines-typed")
    bronze = layers.bronze_layer(spark, _lines(spark, folder), f"{root}/bronze")
    s = layers.silver_layer(spark, bronze, f"{root}/silver").select(*settings.SILVER_COLUMNS)
    vehicles, _ = layers.typed_layer(spark, s, _lookup(spark, folder), f"{root}/typed")
    return vehicles


def typed_layer(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "typed")
    vehicles, _ = layers.typed_layer(spark, _silver(spark, folder), _lookup(spark, folder), root)
    return vehicles


def refresh_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "refresh")
    run = storage.publish(
        spark, root,
        {"vehicles": _vehicles(spark, folder), "lookup": layers.checked_lookup(_lookup(spark, folder))},
    )
    return quality.layer_row_counts(
        {n: storage.read_table(spark, root, n, run) for n in ("vehicles", "lookup")}
    )


def _first_day_and_all(spark, folder) -> list[DataFrame]:
    """Two loads: the records of the earliest UTC day, then all."""
    session.prepare(spark)
    every = _records(spark, folder)
    first = table(spark, folder, "decode_records").agg(F.min(F.to_date("received_at"))).first()[0]
    return [every.where(F.to_date("received_at") == F.lit(first).cast("date")), every]


def reload_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return loads.reload_vehicles(spark, _first_day_and_all(spark, folder), session.new_work_dir(spark, "reload"))


def model_dimension(spark: SparkSession, folder: str) -> DataFrame:
    both = [typed.rename_columns(layers.silver_from_records(r)) for r in _first_day_and_all(spark, folder)]
    return loads.reload_models(spark, both, session.new_work_dir(spark, "models"))


def unify_names(spark: SparkSession, folder: str) -> DataFrame:
    return loads.unify_names(spark, _vehicles(spark, folder), session.new_work_dir(spark, "names"))


def run_all_layers(spark: SparkSession, folder: str) -> DataFrame:
    root = session.new_work_dir(spark, "pipeline")
    return layers.run_all_layers(spark, _lines(spark, folder), _lookup(spark, folder), root)


def top_models_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    s = _lines_silver(spark, folder)
    vehicles = s.select(
        F.col("Sent_VIN").alias("sent_vin"),
        int_text(F.col("Model_Year"), "model_year").alias("model_year"),
        F.col("Make").alias("make"),
        F.col("Model").alias("model"),
    )
    return marts.top_vehicle_models(vehicles)


def body_class_distribution_from_records(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    vehicles = s.select(
        F.col("Sent_VIN").alias("sent_vin"),
        int_text(F.col("Vehicle_Type_Id"), "vehicle_type_id").alias("vehicle_type_id"),
        int_text(F.col("Body_Class_Id"), "body_class_id").alias("body_class_id"),
    )
    return marts.body_class_distribution(vehicles, typed.normalize_lookup(_lookup(spark, folder)))


def incremental_silver_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily merge of decode_records into a stored silver table, oldest UTC
    day of received_at first; the result equals one full silver rebuild."""
    session.prepare(spark)
    root = session.new_work_dir(spark, "silver-daily")
    records = table(spark, folder, "decode_records")
    merge.merge_daily(spark, records, root, lambda day: silver.fill_defaults(day, keep=("record_id",)))
    return merge.read_silver(spark, root).select(*settings.SILVER_COLUMNS)

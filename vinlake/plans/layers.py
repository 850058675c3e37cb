"""The pipeline stages: bronze, silver, typed and gold, and the full run.

Each stage is a transformation plus one publication (see ``storage``), so a
stage either replaces all of its tables or leaves the previous ones readable,
and the next stage reads what was published, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake import session, settings
from vinlake.operators import marts, quality
from vinlake.operators.silver import dedup_first_wins, fill_defaults
from vinlake.operators.typed import enforce_column_limits, normalize_lookup, rename_columns
from vinlake.plans import storage
from vinlake.sources.lines import ingest_lines, read_records

BRONZE_ORDER = ["line_id", "idx"]


def silver_from_bronze(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(silver rows with their line_id and idx, rejected records) from bronze
    records.  Objects are pivoted, defaulted and deduplicated first-wins in
    (line_id, idx) order.  A stored bronze table already carries the parsed
    fields (see ``bronze_layer``), so its JSON is not parsed again."""
    if "malformed" in bronze.columns:
        read = bronze
    else:
        read = read_records(bronze.select("line_id", "idx", "record"))
    fields = read.filter(~F.col("malformed")).select("line_id", "idx", "search_criteria", "results")
    rejects = read.filter(F.col("malformed")).select("line_id", "idx", "record")
    rows = fill_defaults(fields, keep=BRONZE_ORDER)
    return dedup_first_wins(rows, BRONZE_ORDER), rejects


def silver_from_records(records: DataFrame, order_col: str = "record_id", keep_order: bool = False) -> DataFrame:
    """Silver rows of structured bronze records (search_criteria, results),
    first record per key by ``order_col``."""
    rows = fill_defaults(records, keep=(order_col,))
    silver = dedup_first_wins(rows, [order_col])
    return silver if keep_order else silver.select(*settings.SILVER_COLUMNS)


def bronze_layer(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Publish the bronze records of ``lines`` (line_id, file_name, line_no,
    line) and the malformed lines in one pass; return stored bronze.

    Both go into one table, told apart by its column ``kind``.  A folder for each
    kind would make Spark sort every task's rows, texts included, before it
    writes them.  Each record is stored as its JSON text (every field kept)
    next to the fields silver reads (search_criteria, results) and its
    malformed flag, so the record is parsed once, here, and silver reads plain
    columns."""
    session.prepare(spark)
    run = storage.publish(spark, root, {INGESTED: ingest_lines(lines)})
    return stored_bronze(spark, root, run)


INGESTED = "ingested_lines"


def stored_bronze(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Bronze records of a published bronze stage: line_id, idx, record,
    search_criteria, results, malformed."""
    df = storage.read_table(spark, root, INGESTED, run_id)
    return df.filter(F.col("kind") == "record").select(
        "line_id", "idx", "record", "search_criteria", "results", "malformed"
    )


def stored_malformed_lines(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """Malformed lines of a published bronze stage: line_id, file_name,
    line_no and the line as stored."""
    df = storage.read_table(spark, root, INGESTED, run_id)
    return df.filter(F.col("kind") == "malformed").select(
        "line_id", "file_name", "line_no", F.col("record").alias("text")
    )


def silver_layer(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Publish silver (and the rejected records) from bronze; return the
    stored silver rows with their order columns."""
    session.prepare(spark)
    silver, rejects = silver_from_bronze(bronze)
    run = storage.publish(spark, root, {"silver": silver, "silver_rejects": rejects})
    return storage.read_table(spark, root, "silver", run)


def checked_lookup(raw_lookup: DataFrame) -> DataFrame:
    """The typed lookup; text over its column's limit fails the job."""
    return enforce_column_limits(normalize_lookup(raw_lookup), settings.LOOKUP_TEXT_LIMITS)


def typed_layer(spark: SparkSession, silver: DataFrame, raw_lookup: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Publish vehicles and the typed lookup together; length and 32-bit
    violations fail the write before anything is published."""
    vehicles = enforce_column_limits(rename_columns(silver))
    lookup = checked_lookup(raw_lookup)
    run = storage.publish(spark, root, {"vehicles": vehicles, "lookup": lookup})
    return storage.read_table(spark, root, "vehicles", run), storage.read_table(spark, root, "lookup", run)


def gold_layer(
    spark: SparkSession,
    vehicles: DataFrame,
    lookup: DataFrame,
    root: str,
    load_time: dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame, str]:
    """Publish both gold marts, stamped with one load time, together; return
    the stored marts and the run id."""
    load_time = load_time or dt.datetime.now(dt.timezone.utc)
    top = marts.gold_top_models_mart(vehicles, load_time)
    body = marts.gold_body_class_mart(vehicles, lookup, load_time)
    run = storage.publish(spark, root, {"top_vehicle_models": top, "body_class_distribution": body})
    return (
        storage.read_table(spark, root, "top_vehicle_models", run),
        storage.read_table(spark, root, "body_class_distribution", run),
        run,
    )


def preview_top_models(spark: SparkSession, root: str, n: int = settings.PREVIEW_ROWS) -> DataFrame:
    """The n leading rows of the stored top models mart."""
    mart = storage.read_table(spark, root, "top_vehicle_models")
    return mart.orderBy(F.col("vehicle_count").desc(), "rank_position").limit(n)


def gold_rows(top: DataFrame, body: DataFrame) -> DataFrame:
    """Both marts as one frame, ``mart`` naming which, the other mart's
    columns null."""
    t = top.select(
        F.lit("top_vehicle_models").alias("mart"), "model_year", "make", "model",
        F.lit(None).cast("string").alias("lx_bodyclass_lvl1"), F.lit(None).cast("string").alias("bodysegment"),
        "vehicle_count", "created_at",
    )
    b = body.select(
        F.lit("body_class_distribution").alias("mart"), F.lit(None).cast("int").alias("model_year"),
        F.lit(None).cast("string").alias("make"), F.lit(None).cast("string").alias("model"),
        "lx_bodyclass_lvl1", "bodysegment", "vehicle_count", "created_at",
    )
    return t.unionByName(b)


def run_all_layers(
    spark: SparkSession,
    lines: DataFrame,
    raw_lookup: DataFrame,
    root: str,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Bronze, silver, typed and gold in order, each published under its own
    folder of ``root``; an exception stops the run at the failing stage and
    earlier stages stay published.  Returns each layer's row count, read from
    the published tables."""
    session.prepare(spark)
    bronze = bronze_layer(spark, lines, f"{root}/bronze")
    silver = silver_layer(spark, bronze, f"{root}/silver")
    vehicles, lookup = typed_layer(spark, silver.select(*settings.SILVER_COLUMNS), raw_lookup, f"{root}/typed")
    top, body, _ = gold_layer(spark, vehicles, lookup, f"{root}/gold", load_time)
    malformed = stored_malformed_lines(spark, f"{root}/bronze")
    return quality.layer_row_counts(
        {
            "lines": lines,
            "malformed_lines": malformed,
            "bronze_records": bronze,
            "silver_rows": silver,
            "vehicles": vehicles,
            "lookup": lookup,
            "top_vehicle_models": top,
            "body_class_distribution": body,
        },
        name_col="layer",
    )

"""Loads into stored tables.  Each replaces or extends its table at once, as
``storage.publish`` does, so a failed load leaves the table as it was."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinlake import session, settings
from vinlake.functions.casts import number_text
from vinlake.operators.changes import table_changes
from vinlake.operators.marts import MODEL_GROUP
from vinlake.operators.names import name_spellings, with_unified_names
from vinlake.operators.silver import dedup_first_wins, fill_defaults
from vinlake.operators.typed import chassis_flag, enforce_column_limits, rename_columns
from vinlake.plans import layers, storage
from vinlake.sources.files import scan_lookup_csv
from vinlake.sources.lines import ingest_lines

PLACE = ["file_path", "line_no", "idx"]


def load_files(spark: SparkSession, paths: str | Sequence[str], root: str) -> DataFrame:
    """Load JSON Lines files (gzip or plain, globs allowed) through bronze into
    silver below ``root``, replacing both, and return stored silver: the silver
    columns with the ``file_name``, ``line_no`` (from 1) and ``idx`` (place in an
    array line, else 0) of the record they come from.

    The first record of a key counts, by the files' paths, then line and place.
    Records that silver cannot read are stored apart.  A missing path fails
    before anything is written.  Each file is read once: bronze keeps a row for
    every line, and lines are numbered from these.
    """
    session.prepare(spark)
    lines = spark.read.text([paths] if isinstance(paths, str) else list(paths)).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"),
    )
    bronze_root, silver_root = f"{root}/bronze", f"{root}/silver"
    run = storage.publish(spark, bronze_root, {layers.INGESTED: ingest_lines(lines, every_line=("file_path", "block"))})
    bronze = numbered_lines(storage.read_table(spark, bronze_root, layers.INGESTED, run)).where("kind = 'record'")

    rows = fill_defaults(bronze.where("not malformed"), keep=PLACE)
    rejects = bronze.where("malformed").select(*PLACE, "record")
    run = storage.publish(spark, silver_root, {"silver": dedup_first_wins(rows, PLACE), "silver_rejects": rejects})
    name = F.url_decode(F.replace(F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")))
    return storage.read_table(spark, silver_root, "silver", run).select(name.alias("file_name"), "line_no", "idx", *settings.SILVER_COLUMNS)


def numbered_lines(ingested: DataFrame) -> DataFrame:
    """``line_no`` from the rising ``line_id`` s of each block of a file."""
    blocks = ingested.groupBy("file_path", "block").agg(F.min("line_id").alias("first"), F.max("line_id").alias("last"))
    before = F.sum(F.col("last") - F.col("first") + 1).over(Window.partitionBy("file_path").orderBy("block"))
    shift = (before - F.col("last")).alias("shift")
    return ingested.drop("line_no").join(blocks.select("file_path", "block", shift), ["file_path", "block"]).withColumn(
        "line_no", F.col("line_id") + F.col("shift")
    )


def strict_lookup(cells: DataFrame) -> DataFrame:
    """The typed lookup from the cells of its CSV file.  Empty cells are null, an
    empty flag false.  A cell that is no 32-bit id, no flag or too long fails."""

    def cell(name: str):
        return F.nullif(F.col(name), F.lit(""))

    def id_number(name: str):
        number = number_text(cell(name))
        fits = (number > -(2.0**31) - 1) & (number < 2.0**31)  # NaN is larger than all
        wrong = F.raise_error(F.concat(F.lit(f"{name} is no 32-bit number: "), cell(name))).cast("int")
        return F.when(cell(name).isNotNull(), F.when(fits, number.cast("int")).otherwise(wrong)).alias(name)

    typed = {"incomplete_chassis": chassis_flag(cell("incomplete_chassis")).alias("incomplete_chassis")}
    typed |= {k: id_number(k) for k in settings.LOOKUP_KEYS}
    rows = cells.select(*(typed.get(c, cell(c).alias(c)) for c in settings.LOOKUP_HEADER.values()))
    return enforce_column_limits(rows, settings.LOOKUP_TEXT_LIMITS)


def load_lookup(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Replace the stored lookup below ``root`` by the CSV file's rows; returns it
    as stored."""
    run = storage.publish(spark, root, {"lookup": strict_lookup(scan_lookup_csv(spark, csv_path))})
    return storage.read_table(spark, root, "lookup", run)


def load_vehicles(spark: SparkSession, records: DataFrame, root: str) -> str:
    """Replace the stored vehicles below ``root`` by those of ``records``; returns
    the load's run id, under which this state stays readable."""
    silver = layers.silver_from_records(records)
    return storage.publish(spark, root, {"vehicles": enforce_column_limits(rename_columns(silver))})


def reload_vehicles(spark: SparkSession, loads: Sequence[DataFrame], root: str) -> DataFrame:
    """Load the records of each of ``loads`` in turn and report the vehicles that
    the last load added or changed."""
    old, new = [load_vehicles(spark, records, root) for records in loads][-2:]
    return table_changes(*(storage.read_table(spark, root, "vehicles", run) for run in (old, new)), "sent_vin")


MODELS = "models"
MODELS_SCHEMA = "make string, model string, model_year int, model_key long"


def same_model(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in MODEL_GROUP]


def load_models(spark: SparkSession, vehicles: DataFrame, root: str) -> DataFrame:
    """Extend the stored dimension of models below ``root`` by those of
    ``vehicles`` that it lacks, each with a new ``model_key``, and return it as
    stored.  Models and keys that it has never change."""
    stored = storage.latest_run(spark, root) is not None
    old = storage.read_table(spark, root, MODELS) if stored else spark.createDataFrame([], MODELS_SCHEMA)
    last = old.agg(F.coalesce(F.max("model_key"), F.lit(0))).first()[0]
    models = vehicles.select("make", "model", "model_year").distinct()
    new = models.join(old, same_model(models, old), "left_anti").withColumn("model_key", F.monotonically_increasing_id() + last + 1)
    return storage.read_table(spark, root, MODELS, storage.publish(spark, root, {MODELS: old.unionByName(new)}))


def reload_models(spark: SparkSession, loads: Sequence[DataFrame], root: str) -> DataFrame:
    """Load the models of the vehicles of each of two ``loads`` in turn.  Returns the
    dimension with ``first_key``, null for models that the second load added, and
    the second load's ``vehicles`` of each model."""
    first, second = (load_models(spark, vehicles, root) for vehicles in loads)
    known = first.select(F.col("model_key").alias("first_key"))
    counts = loads[1].groupBy("make", "model", "model_year").agg(F.count("*").alias("vehicles"))
    rows = second.join(known, F.col("model_key") == F.col("first_key"), "left")
    return rows.join(counts, same_model(rows, counts), "left").select(
        *(second[c] for c in second.columns), "first_key", F.coalesce("vehicles", F.lit(0)).alias("vehicles")
    )


def unify_names(spark: SparkSession, vehicles: DataFrame, root: str) -> DataFrame:
    """Publish the spellings of the vehicles' names and the vehicles with one
    spelling for each name; returns the spellings as stored."""
    run = storage.publish(spark, f"{root}/spellings", {"spellings": name_spellings(vehicles)})
    spellings = storage.read_table(spark, f"{root}/spellings", "spellings", run)
    storage.publish(spark, f"{root}/vehicles", {"vehicles": with_unified_names(vehicles, spellings)})
    return spellings

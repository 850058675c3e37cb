"""Vehicles over time: every version of a vehicle's attributes, and the top
models of every past day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vinlake import session, settings
from vinlake.functions.casts import int_text
from vinlake.operators.marts import MODEL_GROUP
from vinlake.operators.records import ATTRIBUTES
from vinlake.plans import storage


def vehicle_versions(
    ordered: DataFrame,
    key_col: str = settings.KEY_COLUMN,
    time_col: str = "received_at",
    order_col: str = "record_id",
    attributes: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """One row for each run of a key's records with equal ``attributes``:
    ``version`` (from 1), the attributes, ``valid_from``, ``valid_to`` (the next
    version's start, null for the last) and ``records``.

    ``ordered`` holds the rows in ``block`` s, each a range of key, time and order
    (see ``in_blocks``).  Rows are compared within their block, and blocks of a
    key by their first and last rows alone, so that a common key is never ordered
    in one task.
    """
    order, state = [time_col, order_col], F.struct(*attributes)
    place = F.struct(*order)
    in_block = Window.partitionBy(key_col, "block").orderBy(*order)
    rows = ordered.select(key_col, "block", *order, state.alias("state"))
    rows = rows.withColumn("differs", F.col("state") != F.lag("state").over(in_block))
    blocks = rows.groupBy(key_col, "block").agg(
        F.min_by("state", place).alias("first"), F.max_by("state", place).alias("last"), F.count_if("differs").alias("within")
    )
    by_block = Window.partitionBy(key_col).orderBy("block")
    opens = F.coalesce(F.col("first") != F.lag("last").over(by_block), F.lit(True))
    upto = F.sum(F.col("within") + F.col("opens").cast("long")).over(by_block)
    blocks = blocks.withColumn("opens", opens).select(key_col, "block", "opens", (upto - F.col("within")).alias("number"))

    # ``number`` is the version of the block's first row.
    changes = F.sum(F.coalesce(F.col("differs").cast("int"), F.lit(0))).over(in_block)
    numbered = rows.join(blocks, [key_col, "block"]).select(
        key_col, time_col, "state", (F.col("number") + changes).alias("version"), F.coalesce("differs", "opens").alias("starts")
    )
    # A version's first record also ends the version before.
    own, ends = F.struct("version", F.lit(True).alias("own")), F.struct((F.col("version") - 1).alias("version"), F.lit(False).alias("own"))
    told = F.when(F.col("starts") & (F.col("version") > 1), F.array(own, ends)).otherwise(F.array(own))
    return (
        numbered.select(key_col, time_col, "state", F.inline(told))
        .groupBy(key_col, "version")
        .agg(
            F.max(F.when(F.col("own"), F.col("state"))).alias("state"),
            F.min(F.when(F.col("own"), F.col(time_col))).alias("valid_from"),
            F.min(F.when(~F.col("own"), F.col(time_col))).alias("valid_to"),
            F.count_if("own").alias("records"),
        )
        .select(key_col, F.col("version").cast("int").alias("version"), "state.*", "valid_from", "valid_to", "records")
    )


def in_blocks(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` in ranges of ``order``, numbered by ``block``.  Store the result
    before reading it twice, as the ranges come from a sample."""
    return rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id())


def vehicle_history(spark: SparkSession, silver_rows: DataFrame, root: str) -> DataFrame:
    """Publish the versions of every key of ``silver_rows`` (with ``record_id`` and
    ``received_at``) under ``root`` and return them as stored."""
    rows, work = silver_rows.where(F.col(settings.KEY_COLUMN) != ""), session.new_work_dir(spark, "ordered-records")
    in_blocks(rows, [settings.KEY_COLUMN, "received_at", "record_id"]).write.parquet(work)
    run = storage.publish(spark, root, {"vehicle_history": vehicle_versions(spark.read.parquet(work))})
    storage.remove(spark, work)
    return storage.read_table(spark, root, "vehicle_history", run)


def top_models_by_day(silver_rows: DataFrame, k: int = settings.TOP_MODELS_K) -> DataFrame:
    """For every UTC day from the first to the last of ``received_at``, the ``k``
    models with most vehicles in the records received so far: ``day``, the model
    and ``vehicle_count``.

    A vehicle counts for the model of its smallest ``record_id`` so far.  It is
    reduced to one row a day, and only the days on which it changes its model
    are counted, so each record is read once whatever the number of days.
    """
    group = F.struct(int_text(F.col("Model_Year"), "model_year").alias("model_year"), F.col("Make").alias("make"), F.col("Model").alias("model"))
    rows = silver_rows.select(F.col(settings.KEY_COLUMN).alias("key"), F.to_date("received_at").alias("day"), "record_id", group.alias("group"))
    last = rows.agg(F.max("day")).first()[0]
    daily = rows.where("key != ''").groupBy("key", "day").agg(F.min(F.struct("record_id", "group")).alias("best"))
    so_far = Window.partitionBy("key").orderBy("day")
    known = daily.select("key", "day", F.min("best").over(so_far)["group"].alias("new"))
    moves = known.withColumn("old", F.lag("new").over(so_far)).where(~F.col("new").eqNullSafe(F.col("old")))
    gain, loss = F.struct(F.col("new").alias("group"), F.lit(1).alias("n")), F.struct(F.col("old").alias("group"), F.lit(-1).alias("n"))
    deltas = (
        moves.select("day", F.inline(F.when(F.col("old").isNull(), F.array(gain)).otherwise(F.array(gain, loss))))
        .groupBy("group", "day").agg(F.sum("n").alias("n"))
    )
    by_day = Window.partitionBy("group").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last).cast("date"))
    counts = deltas.select("group", "day", until.alias("until"), F.sum("n").over(by_day).alias("vehicle_count")).where("vehicle_count > 0")
    every_day = counts.select(F.explode(F.sequence("day", "until")).alias("day"), "group.*", "vehicle_count")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("vehicle_count").desc(), *MODEL_GROUP))
    return every_day.withColumn("rank", rank).where(F.col("rank") <= k).select("day", *MODEL_GROUP, "vehicle_count")

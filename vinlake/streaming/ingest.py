"""Streaming ingestion of response lines.

Lines arrive as files in a landing folder (any order, late ones included).
Bronze records and quarantined lines are appended to file sinks, which with a
checkpoint write each micro-batch exactly once.  Silver is kept current by key
with ``foreachBatch``: each micro-batch's silver rows are appended to the
stored silver table (``plans.merge``) with its checkpoint and batch id, so a
batch replayed after a crash is skipped, a stream with a new checkpoint loses
nothing, and a key's earliest record wins even when it arrives last.  The top models mart is recomputed from the stored silver
after each merge.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vinlake import session, settings
from vinlake.operators import marts
from vinlake.operators.silver import fill_defaults
from vinlake.operators.typed import rename_columns
from vinlake.plans import merge, storage
from vinlake.sources.lines import ingest_lines, rejected_lines, split_lines

LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, received_at timestamp, line string"
BRONZE_ORDER = ["line_id", "idx"]


def read_line_stream(
    spark: SparkSession,
    landing: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of the line files dropped into ``landing``."""
    reader = spark.readStream.schema(LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing)


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_bronze_ingest(
    spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append the bronze records (line_id, idx, record) of streamed lines and the
    malformed lines, set aside whole, to ``sink``, told apart by their ``kind``
    (see ``streamed_bronze``)."""
    session.prepare(spark)
    return _start(split_lines(lines).select("kind", "line_id", "idx", "record"), sink, checkpoint, available_now)


def streamed_bronze(spark: SparkSession, sink: str, kind: str = "record") -> DataFrame:
    """The records, or the malformed lines, that ``start_bronze_ingest`` has stored."""
    rows = spark.read.schema("line_id bigint, idx int, record string, kind string").parquet(sink)
    return rows.where(F.col("kind") == kind).drop("kind")


def start_rejected_lines(
    spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append malformed lines (line_id, file_name, line_no, text) as they arrive."""
    session.prepare(spark)
    return _start(rejected_lines(lines), sink, checkpoint, available_now)


def series_of(checkpoint: str) -> str:
    """Name of a checkpoint's batches, which count from 0 in each of them."""
    return hashlib.sha256(checkpoint.encode()).hexdigest()[:16]


def silver_and_malformed(lines: DataFrame) -> DataFrame:
    """The silver row of every record of ``lines``, and every malformed line as
    ``text``, from one pass.  The rows are small next to the lines."""
    text = F.when(F.col("kind") == "malformed", F.col("record"))
    return fill_defaults(
        ingest_lines(lines).withColumn("text", text), keep=("kind", "malformed", *BRONZE_ORDER, "file_name", "line_no", "text")
    )


def start_silver_ingest(
    spark: SparkSession,
    lines: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    with_top_models: bool = False,
) -> StreamingQuery:
    """Keep the silver table under ``<root>/silver`` current by key while
    lines stream in; malformed lines of each batch go to
    ``<root>/malformed/<series>-<batch>`` and, when asked, the top models mart
    is republished under ``<root>/gold`` after each batch."""
    session.prepare(spark)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        series = series_of(checkpoint)
        rows = silver_and_malformed(batch).persist()
        try:
            malformed = rows.where("kind = 'malformed'").select("line_id", "file_name", "line_no", "text")
            malformed.write.mode("overwrite").parquet(f"{root}/malformed/{series}-{batch_id:020d}")
            readable = rows.where("kind = 'record' and not malformed").select(*BRONZE_ORDER, *settings.SILVER_COLUMNS)
            merge.merge_into_silver(spark, f"{root}/silver", readable, BRONZE_ORDER, series, batch_id)
        finally:
            rows.unpersist()
        if with_top_models:
            publish_top_models(spark, root)

    w = lines.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def publish_top_models(spark: SparkSession, root: str) -> None:
    """Recompute the top models from the stored silver and publish them."""
    vehicles = rename_columns(merge.read_silver(spark, f"{root}/silver", BRONZE_ORDER).select(*settings.SILVER_COLUMNS))
    storage.publish(spark, f"{root}/gold", {"top_vehicle_models": marts.top_vehicle_models(vehicles)})


def current_silver(spark: SparkSession, root: str) -> DataFrame:
    return merge.read_silver(spark, f"{root}/silver", BRONZE_ORDER).select(*settings.SILVER_COLUMNS)


def current_top_models(spark: SparkSession, root: str) -> DataFrame:
    return storage.read_table(spark, f"{root}/gold", "top_vehicle_models")

"""Exact deduplication against a stored index of text digests.

The index is a table bucketed and sorted by digest.  A batch of new documents
is reduced to one row per digest, joined against the index without moving the
index's rows, and only digests that the index lacks are appended.  An index
therefore keeps the document that was first to bring a text; among the
documents of one batch the longest original stays, then the smallest id.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.llm.work import intermediate_files, numbered, stored

WHITE_SPACE = " \t\n\v\f\r"
BUCKET_ROWS = 2_000_000
LEAST_BUCKETS = 16


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without ASCII white space; null
    counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def new_index(spark: SparkSession, purpose: str = "text_digests") -> str:
    """Name for an index table that does not exist yet."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def bucket_count(spark: SparkSession, index: str, rows: int) -> int:
    """The buckets of ``index``, or those that a new one of ``rows`` rows gets."""
    if spark.catalog.tableExists(index):
        return int(spark.sql(f"DESCRIBE TABLE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    return max(LEAST_BUCKETS, -(-rows // BUCKET_ROWS))


def append_new(digests: DataFrame, index: str, batch: str, buckets: int | None = None) -> None:
    """Append to table ``index`` one row for each digest it lacks, marked with ``batch``.

    ``digests`` has ``text_sha256``, ``doc_id``, ``n_chars`` and ``row_key``.
    ``buckets`` sets those of a new index that is to grow far beyond this batch.
    """
    spark = digests.sparkSession
    best = F.min(F.struct((-F.col("n_chars")).alias("order"), "doc_id", "row_key"))
    winners = (
        digests.groupBy("text_sha256")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("text_sha256", F.col("best.doc_id").alias("keep_id"), F.col("best.row_key").alias("keep_row"), "group_size", F.lit(batch).alias("batch"))
    )
    buckets = buckets or bucket_count(spark, index, digests.count())
    if spark.catalog.tableExists(index):
        known = spark.table(index).select("text_sha256")
        winners = winners.join(known.hint("merge"), "text_sha256", "left_anti")
    winners.write.bucketBy(buckets, "text_sha256").sortBy("text_sha256").mode("append").format("parquet").saveAsTable(index)


def exact_duplicates(docs: DataFrame, index: str | None = None, buckets: int | None = None, row_key: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``row_key``, the document's number in this call (or its
    value of the column that ``row_key`` names, which must be unique).

    ``docs`` needs ``doc_id`` and ``text``.  Texts are equal when they agree
    without ASCII white space; null and empty texts are equal too.  A repeated
    row counts as a document of its own, and one of them stays.  With an
    existing ``index`` the batch is compared with it as well: texts that it
    knows keep its document, and ``group_size`` is that of the batch which
    brought the text.  Without one, the index lasts only for this call.
    """
    spark, table, batch = docs.sparkSession, index or new_index(docs.sparkSession), uuid.uuid4().hex
    with intermediate_files(spark):
        digests = stored(
            numbered(docs, row_key).select(
                "doc_id",
                text_digest(F.col("text")).alias("text_sha256"),
                F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
                "row_key",
            ),
            "digests",
        )
        append_new(digests, table, batch, buckets)
        kept = (F.col("batch") == batch) & (F.col("row_key") == F.col("keep_row"))
        found = digests.join(spark.table(table), "text_sha256").select(
            "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256", "row_key"
        )
        found = stored(found, "exact-classes", keep=True)
    if index is None:
        spark.sql(f"DROP TABLE {table}")
    return found


def duplicates_in_batches(batches: list[DataFrame]) -> DataFrame:
    """``exact_duplicates`` of several batches that arrive one after another and
    share an index, ``group_size`` counting all of them.  An earlier batch's
    document stays."""
    spark = batches[0].sparkSession
    index = new_index(spark)
    found = [exact_duplicates(b, index).drop("group_size", "row_key") for b in batches]
    spark.sql(f"DROP TABLE {index}")
    rows = functools.reduce(DataFrame.unionByName, found)
    sizes = rows.groupBy("text_sha256").agg(F.count("*").alias("group_size"))
    return rows.join(sizes, "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

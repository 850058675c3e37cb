"""Small helpers shared by the operators of this subpackage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vinlake.session import new_work_dir

SLICE_BYTES = 8 << 20
BATCH_BYTES = 2 << 20


_to_remove: list[list[str]] = []


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared folder and read
    back: later steps read the same rows even if executors are lost.  Inside
    ``intermediate_files`` it lasts as long as that block; with ``keep``, as long
    as the block around that one, if any."""
    path = new_work_dir(df.sparkSession, purpose)
    blocks = _to_remove[:-1] if keep else _to_remove
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_files(spark: SparkSession) -> Iterator[None]:
    """Remove what ``stored`` wrote within the block once the block ends."""
    _to_remove.append([])
    try:
        yield
    finally:
        for path in _to_remove.pop():
            remove(spark, path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def with_row_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` with a number for each row, so that repeated rows stay apart.  The
    numbers follow the splits of the input, which change with the number of live
    cores; store the result before reading it twice."""
    return df.withColumn(key, F.monotonically_increasing_id())


def numbered(docs: DataFrame, row_key: str | None = None) -> DataFrame:
    """``doc_id``, ``text`` and ``row_key``: the column of this name, or else new numbers."""
    if row_key is None:
        return with_row_key(docs.select("doc_id", "text"), "row_key")
    return docs.select("doc_id", "text", F.col(row_key).alias("row_key"))


def with_place(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with each row's file and position in it, which stay the same
    however a scan is split.  Rows that do not come from Parquet files are
    stored once."""
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(key, F.struct(place["file_path"].alias("file"), place["row_index"].alias("row")))
    except AnalysisException:
        return with_place(stored(docs, "documents"), key)


def use_small_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python in batches of about ``BATCH_BYTES``
    from now on.  Batches limited by rows only hold tens of megabytes of text,
    several times over in the executor and its workers."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def map_texts(docs: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``docs.mapInArrow(run, schema)`` in small batches."""
    use_small_batches(docs.sparkSession)
    return docs.mapInArrow(run, schema)


def text_slices(
    batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES, rows: int = 1 << 30
) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``limit`` bytes of text each (one row
    at least, ``rows`` at most), with null texts as empty ones.  Bounds a
    worker's memory."""
    for batch in batches:
        column = batch.schema.get_field_index(text)
        filled = pc.fill_null(batch.column(column), "")
        batch = batch.set_column(column, text, filled)
        ends = np.cumsum(pc.binary_length(filled).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            done = ends[start - 1] if start else 0
            end = min(start + rows, max(start + 1, int(np.searchsorted(ends, done + limit, side="right"))))
            yield batch.slice(start, end - start)
            start = end


def flat_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all strings end to end, and where each begins (with
    the end of the last)."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(array.buffers()[1], np.int32)[array.offset : array.offset + len(array) + 1].astype(np.int64)
    data = array.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, end to end."""
    lengths = lengths.astype(np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def as_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """``counts[i]`` of ``values`` as the bytes of row ``i``."""
    ends = np.append(0, np.cumsum(counts * values.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])

"""All-or-nothing publication of tables.

A Spark overwrite deletes the old files before writing the new ones, so a
failed overwrite loses the previous table.  Instead every publication writes
its tables into a fresh run folder ``<root>/_runs/<run_id>/<table>`` and, only
after all of them are written, a small manifest file ``<root>/_runs/<run_id>/_manifest.json``.
Readers take the newest run that has a manifest, so they see either all the
old tables or all the new ones.  Folders are listed through the Hadoop file
system of the path, so the same code works on HDFS, object stores and local
disk.  Old runs are left in place; their retention is an operations choice.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RUNS = "_runs"
MANIFEST = "_manifest.json"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run_id() -> str:
    """Sortable run id: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def completed_runs(spark: SparkSession, root: str) -> list[str]:
    """Run ids under ``root`` that have a manifest, oldest first."""
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/{RUNS}/*/{MANIFEST}")
    found = fs.globStatus(pattern)
    if found is None:
        return []
    return sorted(s.getPath().getParent().getName() for s in found)


def latest_run(spark: SparkSession, root: str) -> str | None:
    runs = completed_runs(spark, root)
    return runs[-1] if runs else None


def publish(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    fmt: str = "parquet",
    run_id: str | None = None,
) -> str:
    """Write every table into one new run folder, then the manifest; return
    the run id.  Any failure before the manifest leaves the previous run as
    the published one.  The manifest keeps the tables' schemas, so that an
    empty table reads back with its columns."""
    run_id = run_id or new_run_id()
    base = f"{root}/{RUNS}/{run_id}"
    for name, df in tables.items():
        df.write.mode("errorifexists").format(fmt).save(f"{base}/{name}")
    schemas = {name: df.schema.json() for name, df in tables.items()}
    manifest = {"run_id": run_id, "schemas": schemas}
    _write_text(spark, f"{base}/{MANIFEST}", json.dumps(manifest))
    return run_id


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file through the path's file system, failing if it
    exists; the file becomes visible when closed."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def manifest(spark: SparkSession, root: str, run_id: str | None = None) -> dict:
    """The manifest of the given or latest published run; empty when nothing
    is published yet."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        return {}
    return json.loads(_read_text(spark, f"{root}/{RUNS}/{run_id}/{MANIFEST}"))


def table_path(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> str:
    """Folder of ``name`` in the given or latest published run."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {root}")
    return f"{root}/{RUNS}/{run_id}/{name}"


def read_table(spark: SparkSession, root: str, name: str, run_id: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a published table from the given or latest run."""
    run_id = run_id or latest_run(spark, root)
    path = table_path(spark, root, name, run_id)
    schema = StructType.fromJson(json.loads(manifest(spark, root, run_id)["schemas"][name]))
    return spark.read.format(fmt).schema(schema).load(path)

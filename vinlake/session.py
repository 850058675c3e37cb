"""Session settings the jobs rely on and where their working files go."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vinlake.functions.json import DUPLICATE_KEYS_CONF


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the parsing jobs need: repeated JSON keys keep their
    last value, and times are read and written in UTC."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for working tables: the checkpoint folder
    named by spark.checkpoint.dir (or set on the context), else a folder below
    the session's warehouse directory, which clusters also keep on shared
    storage."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_vinlake_work"
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job's tables."""
    return f"{shared_dir(spark)}/vinlake-{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's cores when its scan would
    leave three of four idle (one large row group or a few gzip files), so the
    per-line parsing runs in parallel; unchanged otherwise, which is the normal
    case on a large input."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 4 <= cores else df

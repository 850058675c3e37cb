"""Typed layer: silver strings to the vehicles table, the raw lookup to the
typed lookup, length and range checks, and audit timestamps.

All steps are projections; the checks use ``raise_error`` inside the plan so a
violating row fails the job on the executor that meets it, before anything is
published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.functions.casts import int_text, number_text


def safe_cast_int(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each source text column by the integer of its text under the
    target name (``{source: target}``); unparsable text is null and integer
    text beyond 32 bits fails the job."""
    return df.select(
        *[c for c in df.columns if c not in columns],
        *[int_text(F.col(s), t).alias(t) for s, t in columns.items()],
    )


def safe_cast_double(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each source text column by the double of its number text under
    the target name; other text is null."""
    return df.select(
        *[c for c in df.columns if c not in columns],
        *[number_text(F.col(s)).alias(t) for s, t in columns.items()],
    )


def rename_columns(silver: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver string rows to the typed vehicle layout: lower-case names, the
    year and two ids as integers, the price as a double, text unchanged."""
    out = []
    for src, dst, ty in settings.VEHICLE_COLUMNS:
        c = F.col(src)
        if ty == "int":
            c = int_text(c, dst)
        elif ty == "double":
            c = number_text(c)
        out.append(c.alias(dst))
    return silver.select(*keep, *out)


def enforce_column_limits(df: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Every row unchanged, or a failed job when a text value is longer (in
    characters, trailing spaces included) than its column's limit."""
    limits = settings.TEXT_LIMITS if limits is None else limits
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in limits:
            n = limits[name]
            c = F.when(
                F.char_length(c) > n,
                F.raise_error(F.concat(F.lit(f"{name} longer than {n} characters: "), c)).cast("string"),
            ).otherwise(c)
        out.append(c.alias(name))
    return df.select(*out)


def chassis_flag(c):
    """'true' / 'false' in any case to a boolean, null to false; other text
    fails the job."""
    low = F.lower(c)
    return (
        F.when(c.isNull() | (low == "false"), F.lit(False))
        .when(low == "true", F.lit(True))
        .otherwise(F.raise_error(F.concat(F.lit("incomplete_chassis is not true/false: "), c)).cast("boolean"))
    )


def normalize_lookup(raw: DataFrame) -> DataFrame:
    """Typed lookup from the raw lookup, whether its columns carry the CSV
    header names or the typed names: ids as integers ('3.0' is 3), labels as
    text with nulls kept, incomplete_chassis as a boolean defaulting to false.
    A csv_line column, when present, is kept first."""
    rename = {k: v for k, v in settings.LOOKUP_HEADER.items() if k in raw.columns}
    df = raw
    for k, v in rename.items():
        df = df.withColumnRenamed(k, v)

    def as_id(name):
        c = F.col(name)
        return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(c.cast("string").try_cast("double").cast("int"))

    cols = [F.col("csv_line").cast("int").alias("csv_line")] if "csv_line" in df.columns else []
    cols += [
        as_id("vehicle_type_id").alias("vehicle_type_id"),
        F.col("vehicle_type").cast("string").alias("vehicle_type"),
        as_id("body_class_id").alias("body_class_id"),
        F.col("body_class").cast("string").alias("body_class"),
        F.col("lx_bodyclass_lvl1").cast("string").alias("lx_bodyclass_lvl1"),
        F.col("lx_bodyclass_lvl2").cast("string").alias("lx_bodyclass_lvl2"),
        chassis_flag(F.col("incomplete_chassis").cast("string")).alias("incomplete_chassis"),
    ]
    return df.select(*cols)


def add_audit_timestamp(
    df: DataFrame,
    load_time: dt.datetime | None = None,
    columns: tuple[str, ...] = ("created_at", "updated_at"),
) -> DataFrame:
    """Every row plus one load time in each of ``columns``; the time defaults
    to now (UTC) and is the same value on every row."""
    return df.select("*", *[load_time_column(load_time).alias(c) for c in columns])


def load_time_column(load_time: dt.datetime | None = None):
    """A timestamp literal for one load: ``load_time`` (naive values are UTC)
    or now.  Built from epoch microseconds, so it does not depend on the
    session time zone."""
    ts = load_time or dt.datetime.now(dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    micros = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))

"""The typed and gold tables in the session's catalog, with the text limits that
their columns enforce."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake import settings
from vinlake.operators.quality import layer_row_counts

# A number is a text column's limit in characters.
LOOKUP_LIMITS = settings.LOOKUP_TEXT_LIMITS
TABLES: dict[str, dict[str, str | int]] = {
    "vehicles": {name: settings.TEXT_LIMITS.get(name, kind) for _, name, kind in settings.VEHICLE_COLUMNS},
    "lookup": {
        name: LOOKUP_LIMITS.get(name, "boolean" if name == "incomplete_chassis" else "int") for name in settings.LOOKUP_HEADER.values()
    },
    "top_vehicle_models": {
        "model_year": "int", "make": settings.TEXT_LIMITS["make"], "model": settings.TEXT_LIMITS["model"],
        "vehicle_count": "int", "created_at": "timestamp",
    },
    "body_class_distribution": {
        "lx_bodyclass_lvl1": LOOKUP_LIMITS["lx_bodyclass_lvl1"], "bodysegment": LOOKUP_LIMITS["lx_bodyclass_lvl2"],
        "vehicle_count": "int", "created_at": "timestamp",
    },
}


def create_tables(spark: SparkSession, database: str, names: list[str] | None = None) -> None:
    """Create the tables (all, or those named) that ``database`` lacks, empty.
    Tables that exist stay as they are, with their rows.  Writing a text longer
    than its column's limit fails."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table in names or TABLES:
        columns = ", ".join(f"{c} {f'VARCHAR({kind})' if isinstance(kind, int) else kind}" for c, kind in TABLES[table].items())
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{table} ({columns}) USING parquet")


def table_columns(spark: SparkSession, database: str) -> DataFrame:
    """The columns of the tables as the catalog has them: ``table_name``,
    ``position`` (from 1), ``column_name``, ``data_type``, ``max_length`` of text
    columns and the table's ``row_count``."""
    columns = []
    for table in TABLES:
        for i, (name, kind, _) in enumerate(spark.sql(f"DESCRIBE TABLE {database}.{table}").collect(), 1):
            limit = re.fullmatch(r"varchar\((\d+)\)", kind)
            columns.append((table, i, name, "string" if limit else kind, int(limit[1]) if limit else None))
    found = spark.createDataFrame(columns, "table_name string, position int, column_name string, data_type string, max_length int")
    counts = layer_row_counts({t: spark.table(f"{database}.{t}") for t in TABLES}, name_col="table_name")
    return found.join(F.broadcast(counts), "table_name").select(*found.columns, "row_count")

"""Incremental silver: batches are appended, and the first record wins on reading.

Each batch is reduced to its own first row per key and written as a part of its
own, so a merge costs one batch whatever is stored already.  Reading resolves
keys over all parts by their order columns, exactly as one full rebuild would: a
later batch may hold an earlier record.  Whenever eight parts of one level have
gathered they are merged into one of the next, so a table has few parts however
many batches it took, and each row is written again once a level.

A small commit file names the parts that make up the table and the batches in
them.  Readers keep the parts of the commit they started with; batches that a
commit names are skipped, so reruns change nothing and a stopped series resumes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators.silver import dedup_first_wins
from vinlake.plans import storage

PARTS = "parts"
COMMITS = "commits"
PARTS_A_LEVEL = 8
TIME = "received_at"


def last_commit(spark: SparkSession, root: str) -> dict:
    """``number``, ``parts`` (level by name) and ``merged`` (the last batch
    number of each series) of the silver table under ``root``."""
    fs, pattern = storage._fs(spark, f"{root}/{COMMITS}/*.json")
    files = sorted(f.getPath().toString() for f in fs.globStatus(pattern) or [])
    return json.loads(storage._read_text(spark, files[-1])) if files else {"number": 0, "parts": {}, "merged": {}}


def read_parts(spark: SparkSession, root: str, parts: Sequence[str], order: Sequence[str]) -> DataFrame:
    return dedup_first_wins(spark.read.parquet(*(f"{root}/{PARTS}/{p}" for p in parts)), list(order))


def append_part(spark: SparkSession, root: str, rows: DataFrame, order: Sequence[str], batches: dict[str, int]) -> None:
    """Write ``rows`` as a new part holding ``batches`` and merge full levels."""
    commit = last_commit(spark, root)
    parts, level, new = dict(commit["parts"]), 0, dedup_first_wins(rows, list(order))
    while True:
        name = storage.new_run_id()
        new.write.parquet(f"{root}/{PARTS}/{name}")
        parts[name] = level
        full = [p for p, at in parts.items() if at == level]
        if len(full) < PARTS_A_LEVEL:
            break
        new, level = read_parts(spark, root, full, order), level + 1
        parts = {p: at for p, at in parts.items() if p not in full}
    number = commit["number"] + 1
    # A second writer of the same number fails here and leaves the table as it is.
    text = json.dumps({"number": number, "parts": parts, "merged": commit["merged"] | batches})
    storage._write_text(spark, f"{root}/{COMMITS}/{number:012d}.json", text)


def merge_into_silver(spark: SparkSession, root: str, rows: DataFrame, order: Sequence[str], series: str, number: int = 0) -> bool:
    """Merge one batch of silver rows (order columns plus silver columns) into
    the silver table under ``root``; returns False when the batch was already
    merged.  The batches of a series come by rising number."""
    if number <= last_commit(spark, root)["merged"].get(series, -1):
        return False
    append_part(spark, root, rows, order, {series: number})
    return True


def read_silver(spark: SparkSession, root: str, order: Sequence[str] = ("record_id",)) -> DataFrame:
    """The silver table under ``root``: the first row of every non-empty key
    over all parts, and every keyless row (once, if batches repeat it)."""
    return read_parts(spark, root, list(last_commit(spark, root)["parts"]), order)


def day_labels(records: DataFrame, time_col: str = TIME) -> list[str]:
    """UTC days present in ``records`` (ISO dates), oldest first.  One value
    per calendar day, so the list stays small whatever the row count.  A record
    without a time fails the job."""
    days = records.select(
        F.coalesce(F.to_date(F.col(time_col)), F.raise_error(F.lit(f"record without {time_col}")).cast("date")).alias("d")
    )
    return [r["d"].isoformat() for r in days.distinct().orderBy("d").toLocalIterator()]


def merge_daily(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    to_rows: Callable[[DataFrame], DataFrame],
    order: Sequence[str] = ("record_id",),
    time_col: str = TIME,
) -> list[str]:
    """Merge the UTC days of ``records`` that the silver table under ``root``
    lacks; ``to_rows`` turns records into silver rows with the order columns.
    Usually that is one day.  Several waiting days are merged in one step, which
    gives the same table as one after another.  Returns the days merged by this
    call, oldest first."""
    commit = last_commit(spark, root)
    days = [d for d in day_labels(records, time_col) if d not in commit["merged"]]
    if days or not commit["parts"]:
        waiting = records.where(F.to_date(F.col(time_col)).isin([F.to_date(F.lit(d)) for d in days] or [None]))
        append_part(spark, root, to_rows(waiting), order, {d: 0 for d in days})
    return days

"""Publication, the daily silver merge and the streams."""


import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from frames import rows_of
from vinlake import session, settings
from vinlake.operators import silver, typed
from vinlake.plans import layers, merge, storage
from vinlake.sources import lines as src
from vinlake.streaming import ingest


def test_failed_publication_keeps_previous_tables(spark):
    root = session.new_work_dir(spark, "test-publish")
    good = spark.createDataFrame([("A", "B")], "make string, sent_vin string")
    run = storage.publish(spark, root, {"vehicles": good, "lookup": good})
    bad = typed.enforce_column_limits(spark.createDataFrame([("A" * 60, "B")], "make string, sent_vin string"))
    with pytest.raises(PySparkException):
        storage.publish(spark, root, {"lookup": good, "vehicles": bad})
    assert storage.latest_run(spark, root) == run
    assert storage.read_table(spark, root, "vehicles").count() == 1


def test_bronze_is_written_in_one_folder(spark):
    # Folders by a column's value would have every task sort its texts first.
    root = session.new_work_dir(spark, "test-bronze-files")
    bronze = layers.bronze_layer(spark, _frame(spark, DROP_1), root)
    assert sorted((r["line_id"], r["idx"]) for r in bronze.collect()) == [(5, 0), (7, 0), (7, 1)]
    assert [r["text"] for r in layers.stored_malformed_lines(spark, root).collect()] == ["not json"]
    table = storage.table_path(spark, root, layers.INGESTED)
    files = spark.read.parquet(table).select("_metadata.file_path").distinct().collect()
    assert {r["file_path"].rsplit("/", 2)[1] for r in files} == {layers.INGESTED}


def test_daily_merge_equals_full_rebuild_and_resumes(spark, data_dir):
    session.prepare(spark)
    records = spark.read.parquet(f"{data_dir}/odd/decode_records.parquet")
    root = session.new_work_dir(spark, "test-daily")

    def to_rows(day):
        return silver.fill_defaults(day, keep=("record_id",))

    days = merge.day_labels(records)
    first_half = records.filter(F.to_date("received_at") <= F.lit(days[len(days) // 2]))
    assert merge.merge_daily(spark, first_half, root, to_rows) == days[: len(days) // 2 + 1]
    # A stopped series resumes after the last merged day; a rerun merges nothing.
    assert merge.merge_daily(spark, records, root, to_rows) == days[len(days) // 2 + 1:]
    assert merge.merge_daily(spark, records, root, to_rows) == []
    full = layers.silver_from_records(records)
    assert rows_of(merge.read_silver(spark, root).select(*settings.SILVER_COLUMNS)) == rows_of(full)


def test_later_batch_with_earlier_record_replaces_row(spark):
    root = session.new_work_dir(spark, "test-merge")
    schema = "record_id bigint, Sent_VIN string, Make string"
    merge.merge_into_silver(spark, root, spark.createDataFrame([(10, "K1", "late"), (11, "", "x")], schema), ["record_id"], "a")
    merge.merge_into_silver(spark, root, spark.createDataFrame([(5, "K1", "early"), (12, "", "y")], schema), ["record_id"], "b")
    assert not merge.merge_into_silver(spark, root, spark.createDataFrame([(1, "K1", "z")], schema), ["record_id"], "b")
    got = sorted(tuple(r) for r in merge.read_silver(spark, root).collect())
    assert got == [(5, "K1", "early"), (11, "", "x"), (12, "", "y")]
    # A batch writes its own rows only.
    newest = max(merge.last_commit(spark, root)["parts"])
    assert spark.read.parquet(f"{root}/{merge.PARTS}/{newest}").count() == 2


def test_many_batches_leave_few_parts(spark):
    root = session.new_work_dir(spark, "test-compaction")
    schema = "record_id bigint, Sent_VIN string, Make string"
    before = None
    for i in range(20):
        rows = spark.createDataFrame([(100 - i, "K1", f"m{i}"), (200 + i, f"K{i}", "x"), (300 + i, "", "y")], schema)
        assert merge.merge_into_silver(spark, root, rows, ["record_id"], "stream", i)
        before = before or merge.read_silver(spark, root)
    assert not merge.merge_into_silver(spark, root, rows, ["record_id"], "stream", 19)
    assert sorted(merge.last_commit(spark, root)["parts"].values()) == [0, 0, 0, 0, 1, 1]
    got = sorted(tuple(r) for r in merge.read_silver(spark, root).collect())
    want = [(81, "K1", "m19")] + [(200 + i, f"K{i}", "x") for i in range(20) if i != 1] + [(300 + i, "", "y") for i in range(20)]
    assert got == sorted(want)
    # A reader that started with the first batch is not disturbed.
    assert before.count() == 3


# Made-up response lines: the key K1 first arrives late with line_id 1.
def _line(vin, make):
    return '{"SearchCriteria": "VIN:%s", "Results": [{"Variable": "Make", "Value": "%s"}]}' % (vin, make)


DROP_1 = [(5, _line("1HGCM82633A004352", "LATE")), (6, "not json"), (7, '[%s, 42]' % _line("2HGCM82633A00435", "B"))]
DROP_2 = [(1, _line("1HGCM82633A004352", "FIRST")), (2, "   "), (3, _line("", "KEYLESS"))]
SCHEMA = "line_id bigint, file_name string, line_no bigint, received_at timestamp, line string"


def _frame(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, line string").select(
        "line_id", F.lit("f").alias("file_name"), F.col("line_id").alias("line_no"),
        F.current_timestamp().alias("received_at"), "line",
    )


def _feed(spark, work, start):
    landing = f"{work}/landing"
    for drop in (DROP_1, DROP_2):
        _frame(spark, drop).repartition(2).write.mode("append").parquet(landing)
        start(ingest.read_line_stream(spark, landing, max_files_per_trigger=1)).awaitTermination()


def test_stream_silver_matches_batch_after_restart(spark):
    session.prepare(spark)
    work = session.new_work_dir(spark, "test-stream-silver")
    _feed(spark, work, lambda s: ingest.start_silver_ingest(spark, s, f"{work}/out", f"{work}/ckpt", with_top_models=True))
    got = rows_of(ingest.current_silver(spark, f"{work}/out"))
    batch, _ = layers.silver_from_bronze(src.bronze_records(_frame(spark, DROP_1 + DROP_2)))
    assert got == rows_of(batch.select(*settings.SILVER_COLUMNS))
    makes = {r["Sent_VIN"]: r["Make"] for r in ingest.current_silver(spark, f"{work}/out").collect()}
    assert makes["1HGCM82633A"] == "FIRST"
    top = {r["make"]: r["vehicle_count"] for r in ingest.current_top_models(spark, f"{work}/out").collect()}
    assert top == {"FIRST": 1, "B": 1}


def test_stream_bronze_and_quarantine_exactly_once(spark):
    session.prepare(spark)
    work = session.new_work_dir(spark, "test-stream-bronze")
    _feed(spark, work, lambda s: ingest.start_bronze_ingest(spark, s, f"{work}/bronze", f"{work}/ckpt"))
    # A restart with nothing new must not repeat anything.
    ingest.start_bronze_ingest(spark, ingest.read_line_stream(spark, f"{work}/landing"), f"{work}/bronze", f"{work}/ckpt").awaitTermination()
    got = sorted((r["line_id"], r["idx"]) for r in ingest.streamed_bronze(spark, f"{work}/bronze").collect())
    assert got == [(1, 0), (3, 0), (5, 0), (7, 0), (7, 1)]
    assert [r["record"] for r in ingest.streamed_bronze(spark, f"{work}/bronze", "malformed").collect()] == ["not json"]
    stored = spark.read.parquet(f"{work}/bronze").select("_metadata.file_path").distinct().collect()
    assert {r["file_path"].rsplit("/", 2)[1] for r in stored} == {"bronze"}
    work2 = session.new_work_dir(spark, "test-stream-rejects")
    _feed(spark, work2, lambda s: ingest.start_rejected_lines(spark, s, f"{work2}/rejects", f"{work2}/ckpt"))
    assert [r["line_id"] for r in spark.read.parquet(f"{work2}/rejects").collect()] == [6]


def test_a_batch_gives_silver_and_malformed_rows_in_one_pass(spark):
    rows = ingest.silver_and_malformed(_frame(spark, DROP_1)).collect()
    assert sorted((r["kind"], r["line_id"], r["idx"], r["malformed"], r["Make"]) for r in rows) == [
        ("malformed", 6, -1, True, ""), ("record", 5, 0, False, "LATE"), ("record", 7, 0, False, "B"), ("record", 7, 1, True, ""),
    ]
    assert [r["text"] for r in rows if r["text"] is not None] == ["not json"]

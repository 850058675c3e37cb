"""Line scanning, strict parsing, flattening, rejects and silver from lines,
on made-up lines with every kind of fault and on whole test tables against
a row-by-row Python statement of the rules."""

import gzip
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import bruteforce as bf
from frames import rows_of
from vinlake import session, settings
from vinlake.functions.json import read_response, record_texts
from vinlake.functions.text import strip_json
from vinlake.plans import layers
from vinlake.sources import lines as src

# Made-up response lines covering the faults the parser must handle.
ODD_LINES = [
    '{"SearchCriteria": "VIN:1HGCM82633*004352", "Results": [{"Variable": "Make", "Value": "HONDA"}]}',
    '[{"SearchCriteria": "VIN:2T1BURHE0J*123456"}, {"SearchCriteria": "x"}, 42, null]',
    "[]",
    "42",
    "null",
    '"ok"',
    "true",
    "",
    " \t   ",
    '{"SearchCriteria": "VIN:1HGCM82633*0043',
    '{"a": 1} junk',
    "{'SearchCriteria': 'VIN:1HGCM82633*004352'}",
    '{"a": 1}, {"b": 2}',
    '{"a": 1, "a": 2}',
    ' {"SearchCriteria": "vin:abc"}　',
    '{"a": NaN}',
    '{"a": 01}',
    '[[1, 2], {"Results": "bad"}]',
    '{"Results": [1, 2]}',
    '{"Results": null, "SearchCriteria": "VIN: 3FAHP0HA7A*123456 "}',
]


@pytest.fixture
def odd(spark):
    session.prepare(spark)
    rows = [(i + 1, f"f{i % 3}", i + 1, line) for i, line in enumerate(ODD_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_classify_matches_python(odd):
    got = {r["line_id"]: r["kind"] for r in src.classify_lines(odd).collect()}
    want = {i + 1: bf.classify(line)[0] for i, line in enumerate(ODD_LINES)}
    assert got == want


def test_flatten_one_level(odd):
    got = {(r["line_id"], r["idx"]): json.loads(r["record"]) for r in src.bronze_records(odd).collect()}
    want = {}
    for i, line in enumerate(ODD_LINES):
        kind, _, v = bf.classify(line)
        if kind == "valid":
            for j, rec in enumerate(bf.records(v)):
                want[(i + 1, j)] = rec
    assert got == want
    assert got[(14, 0)] == {"a": 2}


def test_rejected_lines_keep_raw_text(odd):
    got = {r["line_id"]: r["text"] for r in src.rejected_lines(odd).collect()}
    want = {i + 1: line for i, line in enumerate(ODD_LINES) if bf.classify(line)[0] == "malformed"}
    assert got == want


def test_silver_rejects(odd):
    _, rejects = src.split_rejects(src.bronze_records(odd))
    got = sorted((r["line_id"], r["idx"]) for r in rejects.collect())
    assert got == [(2, 2), (2, 3), (4, 0), (5, 0), (6, 0), (7, 0), (18, 0), (18, 1), (19, 0)]


def test_silver_from_odd_lines(odd):
    silver, _ = layers.silver_from_bronze(src.bronze_records(odd))
    got = sorted(rows_of(silver.select(*settings.SILVER_COLUMNS)))
    want = sorted(tuple(r[c] for c in settings.SILVER_COLUMNS) for r in bf.lines_to_silver(enumerate(ODD_LINES, 1)))
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_lines_to_silver_whole_table(spark, data_dir, folder_name):
    session.prepare(spark)
    lines = spark.read.parquet(f"{data_dir}/{folder_name}/decode_lines.parquet")
    silver, _ = layers.silver_from_bronze(src.bronze_records(lines))
    got = rows_of(silver.select(*settings.SILVER_COLUMNS))
    py = [(r["line_id"], r["line"]) for r in lines.select("line_id", "line").toLocalIterator()]
    want = sorted(
        (tuple(r[c] for c in settings.SILVER_COLUMNS) for r in bf.lines_to_silver(py)),
        key=lambda t: [(x is not None, str(x)) for x in t],
    )
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_file_ingest_counts_whole_table(spark, data_dir, folder_name):
    session.prepare(spark)
    lines = spark.read.parquet(f"{data_dir}/{folder_name}/decode_lines.parquet")
    got = {r["file_name"]: tuple(r)[1:] for r in src.file_ingest_counts(lines).collect()}
    want = {}
    for r in lines.select("file_name", "line").toLocalIterator():
        kind, _, v = bf.classify(r["line"])
        n, b, m, rec = want.get(r["file_name"], (0, 0, 0, 0))
        want[r["file_name"]] = (
            n + 1, b + (kind == "blank"), m + (kind == "malformed"), rec + (len(bf.records(v)) if kind == "valid" else 0)
        )
    assert got == want


def test_scan_lines_strips_unicode(spark, odd):
    got = {r["line_id"]: r["text"] for r in src.scan_lines(odd).collect()}
    assert 9 not in got and 8 not in got
    assert got[15] == '{"SearchCriteria": "vin:abc"}'


def test_blank_malformed_valid_cover_every_line(spark, data_dir):
    session.prepare(spark)
    lines = spark.read.parquet(f"{data_dir}/sf0.01/decode_lines.parquet")
    parsed = src.parse_json_lines(lines).count()
    rejected = src.rejected_lines(lines).count()
    blank = src.classify_lines(lines).filter(F.col("kind") == "blank").count()
    assert parsed + rejected + blank == lines.count()


def test_single_pass_ingest_splits_records_and_rejects(odd):
    out = src.ingest_lines(odd)
    recs = sorted((r["line_id"], r["idx"]) for r in out.filter("kind = 'record'").collect())
    want = sorted((r["line_id"], r["idx"]) for r in src.bronze_records(odd).collect())
    assert recs == want
    bad = {r["line_id"]: (r["record"], r["idx"], r["file_name"]) for r in out.filter("kind = 'malformed'").collect()}
    assert {k: v[0] for k, v in bad.items()} == {r["line_id"]: r["text"] for r in src.rejected_lines(odd).collect()}
    assert all(v[1] == -1 and v[2] is not None for v in bad.values())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_top_models_from_lines_whole_table(spark, data_dir, folder_name):
    from collections import defaultdict

    from vinlake.plans import jobs

    folder = f"{data_dir}/{folder_name}"
    lines = spark.read.parquet(f"{folder}/decode_lines.parquet")
    groups = defaultdict(set)
    for r in bf.lines_to_silver([(x["line_id"], x["line"]) for x in lines.toLocalIterator()]):
        if r["Sent_VIN"]:
            y = r["Model_Year"]
            year = int(y.strip(bf.WS)) if bf.INT_TEXT.fullmatch(y) else None
            groups[(year, r["Make"], r["Model"])].add(r["Sent_VIN"])
    counts = {g: len(v) for g, v in groups.items()}
    got = jobs.top_models_from_lines(spark, folder).collect()
    assert sorted((r["vehicle_count"] for r in got), reverse=True) == sorted(counts.values(), reverse=True)[:10]
    assert all(counts[(r["model_year"], r["make"], r["model"])] == r["vehicle_count"] for r in got)


def test_array_elements_keep_their_spelling(spark):
    session.prepare(spark)
    numbers = ["2022.0", "1" * 50, '"2022.0"', "null", "true", '{"a": 2022.0}', "[1.5]"]
    numbers += ["1e999", "1.50", "0.1234567890123456789012345", r'"\ud800, ]\""', '{"a":[{"b":"}"}]}', "[]"]
    parsed = spark.createDataFrame([(1, "[" + ", ".join(numbers) + "]")], "line_id bigint, value string")
    got = [r["record"] for r in src.flatten_records(parsed).orderBy("idx").collect()]
    assert [g.replace(" ", "") for g in got] == [n.replace(" ", "") for n in numbers]


def test_an_array_line_is_cut_once(spark):
    # Each cut and each count of characters reads the whole line.
    elements = str(record_texts("line"))
    assert elements.count("substring(") == 1
    assert elements.count("char_length(") == 1


def test_json_text_is_stripped_at_both_ends(spark):
    # Made-up texts, some with white space after the closing bracket.
    texts = [' {"a": 1}', '\u2003[1] \u3000', "\t42\x1f", '{"a": "é"}\n', "[] x ", " \xa0 ", "", "}", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_json("t").alias("t")).collect()
    assert [r["t"] for r in got] == [t and t.strip() for t in texts]


def test_number_values_keep_their_spelling(spark):
    session.prepare(spark)
    # A made-up response with numbers where text is usual.
    record = r'{"SearchCriteria": "VIN: \"Value\": 5", "Results": [{"Variable": "Make", "Value": 1.50, "ValueId" : -1e999}]}'
    good, _ = src.split_rejects(spark.createDataFrame([(1, 0, record)], "line_id bigint, idx int, record string"))
    assert tuple(good.first())[2:] == ('VIN: "Value": 5', [("Make", "1.50", "-1e999")])


def test_lines_beyond_reader_limits_are_valid(spark):
    session.prepare(spark)
    # Made-up lines: a very long string, a very long number, an array over the variant size limit.
    long = [(1, '{"a": "%s"}' % ("x" * 21_000_000)), (2, '{"a": %s}' % ("1" * 1200))]
    long += [(3, "[%s]" % ", ".join('{"a": "%s"}' % ("y" * 1_000_000) for _ in range(20)))]
    lines = spark.createDataFrame(long, "line_id bigint, line string")
    got = src.bronze_records(lines).select("line_id", F.length("record").alias("n")).collect()
    assert sorted(r["line_id"] for r in got) == [1, 2] + [3] * 20
    assert all(r["n"] > 1000 for r in got)


def test_quoted_results_are_rejected(spark):
    session.prepare(spark)
    records = ['{"Results": "[]"}', '{"Results": "[{}]"}', '{"Results": "\\u005b]"}', '{"Results": []}', '{"Results": [{"Value": "[x]"}]}', '{"a": "[", "Results": null}']
    bronze = spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "line_id bigint, idx int, record string")
    good, bad = src.split_rejects(bronze)
    assert sorted(r["line_id"] for r in bad.collect()) == [0, 1, 2]
    assert sorted(r["line_id"] for r in good.collect()) == [3, 4, 5]


def test_unusual_responses_are_read_as_written(spark):
    # Made-up records: the first three fit the usual layout, the others do not.
    records = [
        '{"SearchCriteria": 1.50, "Results": [{"Variable": "a", "Value": 1.10, "ValueId" : -0}, null]}', '{"Results": [1], "Results": []}',
        '{"SearchCriteria": "k"}', '{"SearchCriteria": "k", "Results": [1]}', '{"Results": {}}', "42",
    ]
    rows = spark.createDataFrame([(i, r) for i, r in enumerate(records)], "i int, record string")
    read = rows.select("i", read_response("record").alias("r")).orderBy("i").select("r.*").collect()
    assert [r["malformed"] for r in read] == [False, False, False, True, True, True]
    assert [r["search_criteria"] for r in read] == ["1.50", None, "k", "k", None, None]
    assert [None if e is None else tuple(e) for e in read[0]["results"]] == [("a", "1.10", "-0"), None]
    assert read[1]["results"] == [] and read[2]["results"] is None


def test_gzipped_files_to_silver(spark, tmp_path):
    session.prepare(spark)
    # Made-up responses of one key: the first line of the first file wins.
    line = '{"SearchCriteria": "VIN:1HGCM82633A004352", "Results": [{"Variable": "Make", "Value": "%s"}]}'
    for name, makes in (("b", ["LATE", "LATER"]), ("a", ["FIRST", "SECOND"])):
        with gzip.open(tmp_path / f"{name}.jsonl.gz", "wt") as f:
            f.write("\n".join(line % m for m in makes) + "\nnot json\n")
    lines = src.read_jsonl_files(spark, f"{tmp_path}/*.jsonl.gz")
    assert [r["line_no"] for r in lines.orderBy("line_id").collect()] == [1, 2, 3, 1, 2, 3]
    root = session.new_work_dir(spark, "test-gzip")
    bronze = layers.bronze_layer(spark, lines, f"{root}/bronze")
    silver = layers.silver_layer(spark, bronze, f"{root}/silver").collect()
    assert [r["Make"] for r in silver] == ["FIRST"]
    with pytest.raises(PySparkException):
        src.read_jsonl_files(spark, f"{tmp_path}/none.jsonl.gz").count()

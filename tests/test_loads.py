"""Loads into stored tables: files with their places, the lookup, the catalog's
tables, and vehicles and VINs looked up in them.  All rows are made up."""

import gzip

import pytest

from frames import rows_of
from vinlake import settings
from vinlake.operators import inventory
from vinlake.plans import catalog, loads, storage


def response(vin, make):
    return '{"SearchCriteria": "VIN:%s", "Results": [{"Variable": "Make", "Value": "%s"}]}' % (vin, make)


FIRST = ["", response("1HGCM82633A004352", "B"), "broken {", "[]", f"[42, {response('2HGCM82633A004352', 'C')}, {response('', 'D')}]"]
SECOND = [response("1HGCM82633A99", "late"), response("3HGCM82633A004352", "E")]


def test_gzip_files_to_silver(spark, tmp_path):
    for day, lines in (("1", FIRST), ("2", SECOND)):
        (tmp_path / day).mkdir()
        with gzip.open(tmp_path / day / f"{'zy'[int(day) - 1]} +%é.jsonl.gz", "wt", encoding="utf-8") as f:
            f.write("\n".join(lines))
    root = f"{tmp_path}/layers"
    found = loads.load_files(spark, f"{tmp_path}/*/*.gz", root)
    want = [
        ("z +%é.jsonl.gz", 2, 0, "1HGCM82633A", "B"), ("z +%é.jsonl.gz", 5, 1, "2HGCM82633A", "C"),
        ("z +%é.jsonl.gz", 5, 2, "", "D"), ("y +%é.jsonl.gz", 2, 0, "3HGCM82633A", "E"),
    ]
    picked = ["file_name", "line_no", "idx", "Sent_VIN", "Make"]
    assert rows_of(found.select(picked)) == sorted(want, key=lambda t: [(x is not None, str(x)) for x in t])
    assert [r["record"] for r in storage.read_table(spark, f"{root}/silver", "silver_rejects").collect()] == ["42"]
    # A second load replaces the first, and one of a missing path changes nothing.
    assert loads.load_files(spark, f"{tmp_path}/2/*.gz", root).count() == 2
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        loads.load_files(spark, f"{tmp_path}/3/*.gz", root)
    assert storage.read_table(spark, f"{root}/silver", "silver").count() == 2


def test_lines_of_split_files(spark, tmp_path):
    """Plain files are read in several blocks; lines keep their numbers."""
    (tmp_path / "long.jsonl").write_text("\n".join(response(f"{i:011d}", i) for i in range(500)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = loads.load_files(spark, f"{tmp_path}/long.jsonl", f"{tmp_path}/layers").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["line_no"], r["Make"]) for r in found) == [(i + 1, str(i)) for i in range(500)]


GOOD = ["2", "CAR", "3.0", " Sedan", "PASSENGER CAR", "SEDAN", "TRUE"]
HEADER = list(settings.LOOKUP_HEADER)
BAD = {
    "vehicle_type_id is no 32-bit number": [(0, "two"), (0, "nan"), (0, "2147483648"), (0, "2d")],
    "body_class_id is no 32-bit number": [(2, "1e10"), (2, "inf"), (2, " ")],
    "incomplete_chassis is not true/false": [(6, "yes")],
    "longer than 100": [(1, "x" * 101), (3, "x" * 101)],
    "longer than 50": [(4, "x" * 51), (5, "x" * 51)],
}


def test_load_lookup(spark, tmp_path):
    root = f"{tmp_path}/lookup"

    def load(name, *lines):
        (tmp_path / name).write_text("\n".join(",".join(c) for c in (HEADER[::-1], *(line[::-1] for line in lines))))
        return loads.load_lookup(spark, f"{tmp_path}/{name}", root)

    empty = ["7", "", '""', "", "", "", ""]
    want = rows_of(load("good.csv", GOOD, GOOD, empty, ["-2147483648", *GOOD[1:6], "false"]))
    sedan = (2, "CAR", 3, " Sedan", "PASSENGER CAR", "SEDAN", True)
    assert sorted(want, key=str) == sorted([sedan, sedan, (7, None, None, None, None, None, False), (-(2**31), *sedan[1:6], False)], key=str)
    for message, cells in BAD.items():
        for at, cell in cells:
            with pytest.raises(Exception, match=message):
                load("bad.csv", GOOD, [cell if i == at else c for i, c in enumerate(GOOD)])
    assert rows_of(storage.read_table(spark, root, "lookup")) == want
    assert rows_of(loads.load_lookup(spark, f"{tmp_path}/good.csv", root)) == want


def test_create_tables(spark):
    database = "vinlake_test_tables"
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    catalog.create_tables(spark, database, ["lookup"])
    spark.sql(f"INSERT INTO {database}.lookup VALUES (2, 'CAR', 3, 'Sedan', 'PASSENGER CAR', 'SEDAN', false)")
    for _ in range(2):
        catalog.create_tables(spark, database)
        found = {tuple(r) for r in catalog.table_columns(spark, database).collect()}
        assert len(found) == 11 + 7 + 5 + 4
        assert {r[5] for r in found if r[0] == "lookup"} == {1} and {r[5] for r in found if r[0] != "lookup"} == {0}
        assert {("vehicles", 1, "sent_vin", "string", 20, 0), ("top_vehicle_models", 5, "created_at", "timestamp", None, 0)} < found
    with pytest.raises(Exception, match="50"):
        spark.sql(f"INSERT INTO {database}.lookup VALUES (2, 'CAR', 3, 'Sedan', repeat('x', 51), 'SEDAN', false)")
    spark.sql(f"DROP DATABASE {database} CASCADE")


VEHICLES = [
    ("1HGCM82633A", "HONDA", "Honda", "Accord", 2003, "EX"), ("1HGCM8263XB", "HONDA", "", "Civic", None, ""),
    ("1HGZZ82633A", "HONDA CO", "Honda", "", 2004, ""), ("", "OTHER", "Other", "", None, ""),
]


def test_decoding_vins(spark):
    vehicles = spark.createDataFrame(VEHICLES, "sent_vin string, manufacturer_name string, make string, model string, model_year int, trim string")
    vins = ["1HGCM82633A004352", "1HGCM82633A", "1HGCM82633", "1HGCM8263", "1HGXX", "1HG", "1H", "", "1hgcm82633a004352", "1HGCM8263XC004352"]
    stock = spark.createDataFrame([(i, v) for i, v in enumerate([*vins, vins[5]])], "record_id long, vin string")
    decoded = inventory.decode_vins(stock, vehicles)
    accord = ("HONDA", "Honda", "Accord", 2003, "EX")
    assert sorted(tuple(r)[2:] for r in decoded.collect() if r["record_id"] < 2) == [(True, *accord)] * 2
    missing = decoded.where("not found")
    assert missing.count() == 9 and missing.dropna(subset=["make"]).count() == 0
    found = {r["record_id"]: tuple(r)[2:] for r in inventory.decode_by_beginning(missing.select("record_id", "vin"), vehicles).collect()}
    all_three, none = ("1HG", 3, None, "Honda"), (None, 0, None, None)
    assert found == {
        2: ("1HGCM82633", 1, "HONDA", "Honda"), 3: ("1HGCM8263", 2, "HONDA", "Honda"), 4: all_three, 5: all_three, 10: all_three,
        6: none, 7: none, 8: none, 9: ("1HGCM8263X", 1, "HONDA", None),
    }

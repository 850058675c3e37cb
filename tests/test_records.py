"""Silver reports over structured records against a row-by-row Python
statement of the rules, on whole test tables."""

from collections import defaultdict

import pytest

import bruteforce as bf
from vinlake import settings
from vinlake.plans import jobs

COLS = settings.SILVER_COLUMNS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    recs = spark.read.parquet(f"{folder}/decode_records.parquet").orderBy("record_id").collect()
    rows = [(r["record_id"], bf.silver_row(bf.record_dict(r))) for r in recs]
    return folder, recs, rows


def _sorted(rows):
    return sorted(rows, key=lambda t: [(x is not None, str(x)) for x in t])


def test_silver_layer(spark, case):
    folder, _, rows = case
    want = _sorted(tuple(r[c] for c in COLS) for r in bf.first_wins([r for _, r in rows]))
    got = _sorted(tuple(r) for r in jobs.silver_layer(spark, folder).select(*COLS).collect())
    assert got == want


def test_json_layer_keeps_text_as_it_is(spark, case):
    folder, _, rows = case
    layer = jobs.write_json_layer(spark, folder)
    want = _sorted(tuple(r[c] for c in COLS) for r in bf.first_wins([r for _, r in rows]))
    assert _sorted(tuple(r) for r in layer.select(*COLS).collect()) == want
    written = spark.read.text(layer.inputFiles())
    beyond_ascii = sum(any(not x.isascii() for x in r) for r in want)
    assert written.where(r"value rlike '[^\\x00-\\x7F]'").count() == beyond_ascii
    assert written.where(r"value rlike '\\\\u00[89a-fA-F]'").count() == 0


def test_body_class_distribution_from_records(spark, case):
    folder, _, rows = case
    lookup = spark.read.parquet(f"{folder}/body_class_lookup.parquet").collect()
    keys = defaultdict(set)
    for r in bf.first_wins([r for _, r in rows]):
        ids = [int(r[c].strip(bf.WS)) if bf.INT_TEXT.fullmatch(r[c]) else None for c in ("Vehicle_Type_Id", "Body_Class_Id")]
        if r["Sent_VIN"] == "" or None in ids:
            continue
        for m in lookup:
            segment = (m["lx_bodyclass_lvl1"], m["lx_bodyclass_lvl2"])
            left_out = segment[0] in (None, "MOTORCYCLE", "BUS") or segment in (("PASSENGER CAR", "CONVERTIBLE"), ("PASSENGER CAR", None))
            if [m["vehicle_type_id"], m["body_class_id"]] == ids and not left_out:
                keys[segment].add(r["Sent_VIN"])
    got = {(r[0], r[1]): r[2] for r in jobs.body_class_distribution_from_records(spark, folder).collect()}
    assert got == {s: len(k) for s, k in keys.items()}


def test_key_conflicts(spark, case):
    folder, _, rows = case
    seen = defaultdict(dict)
    for rid, r in rows:
        if r["Sent_VIN"] == "":
            continue
        for c in COLS[1:]:
            seen[(r["Sent_VIN"], c)].setdefault(r[c], rid)
    want = _sorted(
        (k, c, len(vals), min(vals.items(), key=lambda kv: kv[1])[0])
        for (k, c), vals in seen.items() if len(vals) > 1
    )
    got = _sorted(tuple(r) for r in jobs.key_conflicts(spark, folder).collect())
    assert got == want


def test_silver_empty_counts(spark, case):
    folder, _, rows = case
    silver = bf.first_wins([r for _, r in rows])
    want = {c: (sum(r[c] == "" for r in silver), len(silver)) for c in COLS}
    got = {r["column_name"]: (r["empty_rows"], r["total_rows"]) for r in jobs.silver_empty_counts(spark, folder).collect()}
    assert got == want


def test_unparsable_numbers(spark, case):
    folder, _, rows = case
    want = defaultdict(int)
    for r in bf.first_wins([r for _, r in rows]):
        for c, rule in [("Model_Year", bf.INT_TEXT), ("Vehicle_Type_Id", bf.INT_TEXT),
                        ("Body_Class_Id", bf.INT_TEXT), ("Base_Price", bf.NUMBER_TEXT)]:
            if r[c] != "" and not rule.fullmatch(r[c]):
                want[(c, r[c])] += 1
    got = {(r["column_name"], r["raw_value"]): r["occurrences"] for r in jobs.unparsable_numbers(spark, folder).collect()}
    assert got == dict(want)


def test_attribute_name_inventory(spark, case):
    folder, recs, _ = case
    entries, records = defaultdict(int), defaultdict(set)
    for r in recs:
        for e in r["results"] or []:
            if e is not None:
                entries[e["variable"]] += 1
                records[e["variable"]].add(r["record_id"])
    mapped = {v for v, _, _ in bf.ATTRS}
    want = {v: (entries[v], len(records[v]), v in mapped) for v in entries}
    got = {r["variable"]: (r["entries"], r["records"], r["mapped"]) for r in jobs.attribute_name_inventory(spark, folder).collect()}
    assert got == want


def test_pivot_and_select(spark, case):
    folder, recs, _ = case
    got = {r["record_id"]: tuple(r)[1:] for r in jobs.pivot_attributes(spark, folder).collect()}
    for r in recs:
        d = bf.record_dict(r)
        want = []
        for variable, _, field in bf.ATTRS:
            val = None
            for e in d["Results"] or []:
                if e is not None and e["Variable"] == variable:
                    val = e[field]
            want.append(val)
        assert got[r["record_id"]] == tuple(want)
    n_selected = sum(
        1 for r in recs for e in (r["results"] or []) if e is not None and e["variable"] in {v for v, _, _ in bf.ATTRS}
    )
    assert jobs.select_value_or_id(spark, folder).count() == n_selected


def _int(text):
    return int(text.strip(bf.WS)) if bf.INT_TEXT.fullmatch(text) else None


def _number(text):
    return float(text.strip(bf.WS)) if bf.NUMBER_TEXT.fullmatch(text) else None


def test_typed_layer(spark, case):
    folder, _, rows = case
    typed = {
        "Model_Year": _int, "Vehicle_Type_Id": _int, "Body_Class_Id": _int, "Base_Price": _number,
    }
    want = _sorted(
        tuple(typed.get(c, lambda x: x)(r[c]) for c in COLS) for r in bf.first_wins([r for _, r in rows])
    )
    got = _sorted(tuple(r) for r in jobs.typed_layer(spark, folder).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want, strict=True):
        assert all((a == b) or (a != a and b != b) for a, b in zip(g, w, strict=True))

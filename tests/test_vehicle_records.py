"""Reports on all records of each vehicle against a row-by-row Python statement
of them, on whole test tables."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import bruteforce as bf
from frames import rows_of
from vinlake import session, settings
from vinlake.plans import history, jobs

COLS = settings.SILVER_COLUMNS
UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    records = spark.read.parquet(f"{folder}/decode_records.parquet").orderBy("record_id").collect()
    return folder, [(r["record_id"], r["received_at"], tuple(bf.silver_row(bf.record_dict(r))[c] for c in COLS)) for r in records]


def by_key(rows):
    out = defaultdict(list)
    for record_id, at, (key, *attributes) in rows:
        if key:
            out[key].append((record_id, at, tuple(attributes)))
    return out


def versions(records):
    out = []
    for _, at, attributes in sorted(records, key=lambda r: (r[1], r[0])):
        if not out or out[-1][0] != attributes:
            out.append([attributes, at, 0])
        out[-1][2] += 1
    ends = [v[1] for v in out[1:]] + [None]
    return [(i + 1, *v[0], v[1], end, v[2]) for i, (v, end) in enumerate(zip(out, ends, strict=True))]


def test_vehicle_history(spark, case):
    folder, rows = case
    want = {(key, *v) for key, records in by_key(rows).items() for v in versions(records)}
    found = jobs.vehicle_history(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_versions_across_blocks(spark):
    """A key whose records lie in many blocks, returns to earlier values and has equal times."""
    session.prepare(spark)
    rows = [(i, dt.datetime(2024, 1, 1 + i // 7, tzinfo=UTC), "K", "ABBA"[i // 5 % 4], "") for i in range(99)] + [(999, None, "L", "A", "")]
    df = spark.createDataFrame(rows, "record_id long, received_at timestamp, Sent_VIN string, Make string, Model string")
    blocks = df.selectExpr("*", "if(Sent_VIN = 'K', record_id div 3, 0) as block")
    found = history.vehicle_versions(blocks, attributes=["Make", "Model"]).collect()
    plain = [(i, at.replace(tzinfo=None), (make, model)) for i, at, key, make, model in rows if key == "K"]
    assert sorted(tuple(r)[1:] for r in found if r[0] == "K") == versions(plain)
    assert [tuple(r) for r in found if r[0] == "L"] == [("L", 1, "A", "", None, None, 1)]
    assert history.vehicle_versions(blocks.limit(0), attributes=["Make", "Model"]).count() == 0


def test_merge_vehicle_records(spark, case):
    folder, rows = case
    want = set()
    for key, records in by_key(rows).items():
        merged = []
        for values in zip(*(a for _, _, a in records), strict=True):
            counts = Counter(v for v in values if v)  # keeps the order of first sight
            merged.append(max(counts, key=counts.get) if counts else "")
        filled = sum(m != "" and first == "" for m, first in zip(merged, records[0][2], strict=True))
        want.add((key, *merged, len(records), filled))
    found = jobs.merge_vehicle_records(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def year(text):
    return int(text.strip(bf.WS)) if bf.INT_TEXT.fullmatch(text) else None


def test_backfill_top_models(spark, case):
    folder, rows = case
    days = [at.date() for _, at, _ in rows]
    found = defaultdict(dict)
    for day, *model, n in jobs.backfill_top_models(spark, folder).collect():
        found[day][tuple(model)] = n
    day = min(days)
    while day <= max(days):
        known = {}
        for _, at, row in rows:  # by record_id
            if row[0] and at.date() <= day:
                known.setdefault(row[0], (year(row[COLS.index("Model_Year")]), row[COLS.index("Make")], row[COLS.index("Model")]))
        counts = Counter(known.values())
        assert sorted(found[day].values()) == sorted(n for _, n in counts.most_common(10)), day
        assert all(counts[m] == n for m, n in found[day].items())
        day += dt.timedelta(days=1)
    assert not any(d > max(days) or d < min(days) for d in found)


def first_day(rows):
    return min(at.date() for _, at, _ in rows)


def test_reload_vehicles(spark, case):
    folder, rows = case
    firsts = [{}, {}]
    for _, at, row in rows:
        if row[0]:
            firsts[1].setdefault(row[0], row)
            if at.date() == first_day(rows):
                firsts[0].setdefault(row[0], row)
    found = {r["sent_vin"]: (r["change"], r["changed_columns"]) for r in jobs.reload_vehicles(spark, folder).collect()}
    old, new = firsts
    assert {k for k, (change, _) in found.items() if change == "added"} == new.keys() - old.keys()
    names = settings.VEHICLE_NAMES
    for key in old:
        text = [n for n, a, b in zip(names, old[key], new[key], strict=True) if a != b]
        # Numbers may be written in two ways; then the text differs and the vehicle does not.
        numbers = {"model_year", "vehicle_type_id", "body_class_id", "base_price"}
        columns = found.get(key, ("changed", []))[1]
        assert columns == [n for n in text if n not in numbers or n in columns]


def test_model_dimension(spark, case):
    folder, rows = case
    at = [COLS.index(c) for c in ("Make", "Model", "Model_Year")]

    def models(rows):
        seen, counts = set(), Counter()
        for _, _, row in rows:
            if not row[0] or row[0] not in seen:
                seen.add(row[0])
                counts[row[at[0]], row[at[1]], year(row[at[2]])] += 1
        return counts

    early, every = models([r for r in rows if r[1].date() == first_day(rows)]), models(rows)
    found = jobs.model_dimension(spark, folder).collect()
    assert {(r["make"], r["model"], r["model_year"]): r["vehicles"] for r in found} == {m: every[m] for m in early | every}
    assert len({r["model_key"] for r in found}) == len(found) and min(r["model_key"] for r in found) > 0
    assert {(r["make"], r["model"], r["model_year"]) for r in found if r["first_key"] is not None} == set(early)
    assert all(r["first_key"] in (None, r["model_key"]) for r in found)


def test_vehicle_attributes(spark, case):
    folder, _ = case
    kept = {r["record_id"]: r["sent_vin"] for r in jobs.dedup_first_wins(spark, folder).collect()}
    want = []
    for r in spark.read.parquet(f"{folder}/decode_records.parquet").collect():
        if r["record_id"] in kept:
            last = {e["variable"]: e for e in r["results"] or [] if e is not None and e["variable"] is not None}
            want += [(r["record_id"], kept[r["record_id"]], v, e["variable_id"], e["value"], e["value_id"]) for v, e in last.items()]
    found = jobs.vehicle_attributes(spark, folder)
    assert rows_of(found) == sorted(want, key=lambda t: [(x is not None, str(x)) for x in t])


def leading_objects(text):
    """Objects at the start of a malformed line, with a plain decoder."""
    out, at, decoder = [], 0, bf.json.JSONDecoder(parse_constant=bf._no_constant)
    skip = lambda i: i + len(text[i:]) - len(text[i:].lstrip(" \t\r\n"))
    at = skip(at)
    at = skip(at + 1) if text[at : at + 1] == "[" else at
    while text[at : at + 1] == "{":
        try:
            value, end = decoder.raw_decode(text, at)
        except ValueError:
            break
        out.append(value)
        at = skip(end)
        at = skip(at + 1) if text[at : at + 1] == "," else at
    return out


def test_salvage_rejected_lines(spark, case, tmp_path):
    folder, _ = case
    one, two = '{"SearchCriteria": "VIN:1HGCM82633A004352", "n": [1, {"a": "}"}]}', '{"SearchCriteria": null, "a": 1, "a": 2}'
    # Made-up faulty lines.
    faulty = [f"{one}{two}", f" [ {one} , {two},", f"{one},,{two}", f"[[{one}]", f"{{'a': 1}},{one}", f"{one} x {two}", f",{one}", f'[{two},{one[:-1]}', "[", "{" * 60]
    made_up = [(10**9 + i, "made-up", i + 1, line) for i, line in enumerate(faulty)]
    given = spark.read.parquet(f"{folder}/decode_lines.parquet").select("line_id", "file_name", "line_no", "line")
    given.unionByName(spark.createDataFrame(made_up, given.schema)).write.parquet(f"{tmp_path}/decode_lines.parquet")
    lines = [(r["line_id"], r["line"]) for r in given.collect()] + [(r[0], r[3]) for r in made_up]
    known = {r["Sent_VIN"] for r in bf.lines_to_silver(lines)}
    want = {}
    for line_id, line in lines:
        kind, text, _ = bf.classify(line)
        for idx, record in enumerate(leading_objects(text) if kind == "malformed" else []):
            key = bf.key_of(bf.as_text(record.get("SearchCriteria")))
            want[line_id, idx] = (record, key, key != "" and key not in known)
    found = jobs.salvage_rejected_lines(spark, str(tmp_path)).collect()
    assert {(r["line_id"], r["idx"]): (bf.json.loads(r["record"]), r["sent_vin"], r["is_new"]) for r in found} == want
    assert sum(k[0] >= 10**9 for k in want) == 7

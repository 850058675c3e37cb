"""Plain-Python statement of the line, record and silver rules, row by row,
used to check the Spark jobs on whole test tables."""

from __future__ import annotations

import json
import re

# Characters str.strip() removes by default, spelled out: ASCII controls,
# space, next line, no-break and ogham space, the U+2000 block, line and
# paragraph separators, narrow no-break, medium math and ideographic space.
WS = "".join(chr(c) for c in [
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
])
ATTRS = [
    ("Manufacturer Name", "Manufacturer_Name", "Value"),
    ("Make", "Make", "Value"),
    ("Model", "Model", "Value"),
    ("Model Year", "Model_Year", "Value"),
    ("Trim", "TRIM", "Value"),
    ("Vehicle Type", "Vehicle_Type_Id", "ValueId"),
    ("Body Class", "Body_Class_Id", "ValueId"),
    ("Base Price ($)", "Base_Price", "Value"),
    ("NCSA Make", "NCSA_Make", "Value"),
    ("NCSA Model", "NCSA_Model", "Value"),
]


def _no_constant(name):
    raise ValueError(name)


def strict(text):
    """(True, value) when text is exactly one strict JSON value."""
    try:
        return True, json.loads(text, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return False, None


def classify(line):
    t = line.strip(WS)
    if t == "":
        return "blank", t, None
    ok, v = strict(t)
    return ("valid" if ok else "malformed"), t, v


def records(value):
    return list(value) if isinstance(value, list) else [value]


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def key_of(sc):
    if sc is None or "VIN:" not in sc:
        return ""
    tail = sc.split("VIN:")[-1].strip(WS)
    return tail[:11] if len(tail) >= 11 else ""


def is_reject(rec):
    if not isinstance(rec, dict):
        return True
    r = rec.get("Results")
    return r is not None and (not isinstance(r, list) or any(e is not None and not isinstance(e, dict) for e in r))


def silver_row(rec):
    sc = as_text(rec.get("SearchCriteria"))
    row = {"Sent_VIN": key_of(sc)}
    results = rec.get("Results") or []
    for variable, col, field in ATTRS:
        val = None
        for e in results:
            if e is not None and e.get("Variable") == variable:
                val = as_text(e.get(field))
        row[col] = "" if val is None else val
    return row


def first_wins(ordered_rows):
    seen, out = set(), []
    for r in ordered_rows:
        k = r["Sent_VIN"]
        if k == "":
            out.append(r)
        elif k not in seen:
            seen.add(k)
            out.append(r)
    return out


def lines_to_silver(lines):
    """lines: iterable of (line_id, line) in any order."""
    rows = []
    for line_id, line in sorted(lines):
        kind, _, v = classify(line)
        if kind != "valid":
            continue
        for rec in records(v):
            if not is_reject(rec):
                rows.append(silver_row(rec))
    return first_wins(rows)


def record_dict(row):
    """A decode_records row as the response object it came from."""
    results = row["results"]
    if results is not None:
        results = [
            None if e is None else {"Variable": e["variable"], "Value": e["value"], "ValueId": e["value_id"]}
            for e in results
        ]
    return {"SearchCriteria": row["search_criteria"], "Results": results}


_W = "[" + "".join("\\u%04x" % ord(c) for c in WS) + "]*"
INT_TEXT = re.compile(f"{_W}[+-]?[0-9]+{_W}")
NUMBER_TEXT = re.compile(f"{_W}[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity)){_W}")

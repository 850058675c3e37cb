"""DuckDB SQL stating the expected result of the jobs whose answer plain SQL
can express, over views named after the input tables (decode_records,
decoded_vehicles, body_class_lookup, decode_lines).  The tests run each
statement and compare it with the Spark job of the same name."""

from __future__ import annotations

from vinlake import settings

# Configuration key of a response: the stripped text after the last 'VIN:',
# first 11 characters when at least 11 long, else ''.
_TAIL = f"trim(string_split(search_criteria, 'VIN:')[-1], '{settings.UNICODE_WHITESPACE}')"
VIN_KEY = (
    f"CASE WHEN coalesce(contains(search_criteria, 'VIN:'), false) AND length({_TAIL}) >= 11 "
    f"THEN substr({_TAIL}, 1, 11) ELSE '' END"
)

_VALID = "sent_vin IS NOT NULL AND sent_vin <> ''"
_KEPT_SEGMENT = (
    "l.lx_bodyclass_lvl1 IS NOT NULL AND l.lx_bodyclass_lvl1 NOT IN ('MOTORCYCLE', 'BUS') "
    "AND NOT (l.lx_bodyclass_lvl1 = 'PASSENGER CAR' "
    "AND (l.lx_bodyclass_lvl2 IS NULL OR l.lx_bodyclass_lvl2 = 'CONVERTIBLE'))"
)

EXTRACT_VIN = f"SELECT record_id, {VIN_KEY} AS sent_vin FROM decode_records"

DEDUP_FIRST_WINS = f"""
WITH k AS ({EXTRACT_VIN})
SELECT min(record_id) AS record_id, sent_vin FROM k WHERE sent_vin <> '' GROUP BY sent_vin
UNION ALL
SELECT record_id, sent_vin FROM k WHERE sent_vin = ''
"""

RECORDS_PER_KEY = f"""
WITH k AS ({EXTRACT_VIN})
SELECT sent_vin, count(*) AS records, min(record_id) AS first_record_id, max(record_id) AS last_record_id
FROM k WHERE sent_vin <> '' GROUP BY sent_vin
"""

DUPLICATE_RECORDS = f"""
WITH k AS ({EXTRACT_VIN}),
kept AS (SELECT sent_vin, min(record_id) AS kept_record_id FROM k WHERE sent_vin <> '' GROUP BY sent_vin)
SELECT k.record_id, k.sent_vin, kept.kept_record_id
FROM k JOIN kept ON k.sent_vin = kept.sent_vin
WHERE k.record_id <> kept.kept_record_id
"""

JOIN_LOOKUP = """
SELECT v.*, l.csv_line, l.lx_bodyclass_lvl1, l.lx_bodyclass_lvl2
FROM decoded_vehicles v JOIN body_class_lookup l
  ON v.vehicle_type_id = l.vehicle_type_id AND v.body_class_id = l.body_class_id
"""

COUNT_DISTINCT_BY_GROUP = f"""
SELECT make, model_year, count(DISTINCT sent_vin) AS vehicle_count
FROM decoded_vehicles WHERE {_VALID} GROUP BY make, model_year
"""

BODY_CLASS_DISTRIBUTION = f"""
SELECT l.lx_bodyclass_lvl1, l.lx_bodyclass_lvl2 AS bodysegment, count(DISTINCT v.sent_vin) AS vehicle_count
FROM decoded_vehicles v JOIN body_class_lookup l
  ON v.vehicle_type_id = l.vehicle_type_id AND v.body_class_id = l.body_class_id
WHERE v.{_VALID} AND {_KEPT_SEGMENT}
GROUP BY l.lx_bodyclass_lvl1, l.lx_bodyclass_lvl2
"""

PERCENTAGE_OF_TOTAL = f"""
WITH d AS ({BODY_CLASS_DISTRIBUTION}),
t AS (SELECT *, sum(vehicle_count) OVER () AS total FROM d)
SELECT lx_bodyclass_lvl1, bodysegment, vehicle_count,
  CAST(((vehicle_count * 20000 + total) // (total * 2)) / 100 AS DECIMAL(5, 2)) AS percentage_of_total
FROM t
"""

_SEGMENT_ORDER = "lx_bodyclass_lvl1 ASC NULLS LAST, vehicle_count DESC, bodysegment ASC NULLS LAST"

SORT_SEGMENTS = f"""
WITH d AS ({BODY_CLASS_DISTRIBUTION})
SELECT CAST(row_number() OVER (ORDER BY {_SEGMENT_ORDER}) AS INTEGER) AS position, * FROM d
"""

ASSIGN_SURROGATE_ID = f"""
WITH d AS ({BODY_CLASS_DISTRIBUTION})
SELECT CAST(row_number() OVER (ORDER BY {_SEGMENT_ORDER}) AS INTEGER) AS id, * FROM d
"""

LAYER_ROW_COUNTS = """
SELECT 'decode_lines' AS table_name, count(*) AS row_count FROM decode_lines
UNION ALL SELECT 'decode_records', count(*) FROM decode_records
UNION ALL SELECT 'decoded_vehicles', count(*) FROM decoded_vehicles
UNION ALL SELECT 'body_class_lookup', count(*) FROM body_class_lookup
"""

COUNT_UNIQUE_VINS = "SELECT count(DISTINCT sent_vin) AS unique_vins FROM decoded_vehicles"

DISTINCT_SEGMENTS = "SELECT DISTINCT lx_bodyclass_lvl1 FROM body_class_lookup"

DATA_QUALITY_PROFILE = """
SELECT count(*) AS total_records,
  count(DISTINCT sent_vin) AS unique_vins,
  count(*) FILTER (WHERE sent_vin IS NULL OR sent_vin = '') AS missing_vins,
  count(*) FILTER (WHERE make IS NULL OR make = '') AS missing_makes,
  count(model_year) AS records_with_year
FROM decoded_vehicles
"""

UNMATCHED_VEHICLES = f"""
SELECT vehicle_type_id, body_class_id, count(*) AS "rows", count(DISTINCT sent_vin) AS vehicles
FROM decoded_vehicles v
WHERE v.{_VALID} AND NOT EXISTS (
  SELECT 1 FROM body_class_lookup l
  WHERE l.vehicle_type_id = v.vehicle_type_id AND l.body_class_id = v.body_class_id)
GROUP BY vehicle_type_id, body_class_id
"""

FILTER_VALID_VIN = f"SELECT * FROM decoded_vehicles WHERE {_VALID}"

EXCLUDE_SEGMENTS = f"SELECT l.csv_line, l.lx_bodyclass_lvl1, l.lx_bodyclass_lvl2 FROM body_class_lookup l WHERE {_KEPT_SEGMENT}"

ENFORCE_COLUMN_LIMITS = "SELECT * FROM decoded_vehicles"

PRICE_BY_SEGMENT = f"""
WITH pairs AS (
  SELECT DISTINCT l.lx_bodyclass_lvl1, v.sent_vin, v.base_price
  FROM decoded_vehicles v JOIN body_class_lookup l USING (vehicle_type_id, body_class_id)
  WHERE {_VALID} AND isfinite(v.base_price))
SELECT lx_bodyclass_lvl1, count(DISTINCT sent_vin) AS priced_vehicles, min(base_price) AS min_price,
  avg(base_price) AS avg_price, median(base_price) AS median_price, max(base_price) AS max_price
FROM pairs GROUP BY lx_bodyclass_lvl1
"""

CLASSIFY_VEHICLES = """
WITH candidates AS (
  SELECT v.rowid AS id, l.*, row_number() OVER (PARTITION BY v.rowid ORDER BY l.body_class_id IS NULL, l.csv_line) AS place
  FROM (SELECT row_number() OVER () AS rowid, * FROM decoded_vehicles) v JOIN body_class_lookup l
  ON l.vehicle_type_id = v.vehicle_type_id AND (l.body_class_id = v.body_class_id OR l.body_class_id IS NULL))
SELECT v.sent_vin, v.vehicle_type_id, v.body_class_id,
  CASE WHEN c.id IS NULL THEN 'none' WHEN c.body_class_id IS NULL THEN 'fallback' ELSE 'exact' END AS matched,
  c.csv_line, c.lx_bodyclass_lvl1, c.lx_bodyclass_lvl2
FROM (SELECT row_number() OVER () AS rowid, * FROM decoded_vehicles) v LEFT JOIN candidates c ON c.id = v.rowid AND c.place = 1
"""

UNIFY_NAMES = f"""
WITH cells AS (
  UNPIVOT (SELECT manufacturer_name, make, model, trim FROM decoded_vehicles)
  ON manufacturer_name, make, model, trim INTO NAME column_name VALUE spelling),
counts AS (
  SELECT column_name, spelling, count(*) AS "rows",
    lower(regexp_replace(trim(spelling, '{settings.UNICODE_WHITESPACE}'), '[{settings.UNICODE_WHITESPACE}]+', ' ', 'g')) AS name
  FROM cells WHERE spelling <> '' GROUP BY column_name, spelling)
SELECT column_name, spelling, "rows",
  first_value(spelling) OVER (PARTITION BY column_name, name ORDER BY "rows" DESC, spelling) AS unified
FROM counts
"""

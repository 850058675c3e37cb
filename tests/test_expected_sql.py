"""Spark jobs against DuckDB SQL stating the same result, over the small
generated tables and over the copy with nulls, repeated rows and keys."""

import decimal

import duckdb
import pytest

from frames import rows_of
from vinlake.plans import expected_sql, jobs

CASES = {
    "join_lookup": expected_sql.JOIN_LOOKUP,
    "dedup_first_wins": expected_sql.DEDUP_FIRST_WINS,
    "count_distinct_by_group": expected_sql.COUNT_DISTINCT_BY_GROUP,
    "body_class_distribution": expected_sql.BODY_CLASS_DISTRIBUTION,
    "layer_row_counts": expected_sql.LAYER_ROW_COUNTS,
    "count_unique_vins": expected_sql.COUNT_UNIQUE_VINS,
    "distinct_segments": expected_sql.DISTINCT_SEGMENTS,
    "data_quality_profile": expected_sql.DATA_QUALITY_PROFILE,
    "records_per_key": expected_sql.RECORDS_PER_KEY,
    "duplicate_records": expected_sql.DUPLICATE_RECORDS,
    "unmatched_vehicles": expected_sql.UNMATCHED_VEHICLES,
    "extract_vin": expected_sql.EXTRACT_VIN,
    "filter_valid_vin": expected_sql.FILTER_VALID_VIN,
    "exclude_segments": expected_sql.EXCLUDE_SEGMENTS,
    "percentage_of_total": expected_sql.PERCENTAGE_OF_TOTAL,
    "sort_segments": expected_sql.SORT_SEGMENTS,
    "assign_surrogate_id": expected_sql.ASSIGN_SURROGATE_ID,
    "enforce_column_limits": expected_sql.ENFORCE_COLUMN_LIMITS,
    "classify_vehicles": expected_sql.CLASSIFY_VEHICLES,
    "unify_names": expected_sql.UNIFY_NAMES,
}
TABLES = ["decode_lines", "decode_records", "decoded_vehicles", "body_class_lookup"]


def duck_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    out = [tuple(float(x) if isinstance(x, decimal.Decimal) else x for x in r) for r in con.execute(sql).fetchall()]
    return sorted(out, key=lambda t: [(x is not None, str(x)) for x in t])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    got = [tuple(float(x) if isinstance(x, decimal.Decimal) else x for x in r) for r in rows_of(getattr(jobs, name)(spark, folder))]
    got = sorted(got, key=lambda t: [(x is not None, str(x)) for x in t])
    assert got == duck_rows(folder, CASES[name])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_price_by_segment(spark, data_dir, folder_name):
    """Means differ in their last digits with the order of the sum."""
    folder = f"{data_dir}/{folder_name}"
    want = duck_rows(folder, expected_sql.PRICE_BY_SEGMENT)
    for found, expected in zip(rows_of(jobs.price_by_segment(spark, folder)), want, strict=True):
        assert found[0] == expected[0] and found[1:] == pytest.approx(expected[1:])

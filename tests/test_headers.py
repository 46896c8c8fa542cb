"""CSV files with differing headers, their inferred types, and the daily volume check. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

from salesmart.operators.quality import daily_volume_check
from salesmart.plans.ingest import load_by_header
from salesmart.session import Lakehouse
from salesmart.sources.landed import LINES_SCHEMA, infer_types, parse_csv_by_header

FILES = {
    "a.csv": ["transaction_id,sale_amount,quantity", "T1,2.5,1", "T2,x,1", "T3,1", ""],
    "b.csv": ["till,quantity,transaction_id", "7,3,T4", "8,99999999999999999999,T5"],
    "c.csv": ["till,quantity", ",", ","],
}


def _lines(spark):
    return spark.createDataFrame([(p, i, x) for p, lines in FILES.items() for i, x in enumerate(lines, 1)], LINES_SCHEMA)


def test_values_stand_under_their_own_header(spark, scratch_dir):
    reasons = {(r["file_path"], r["line_no"]): r["reason"] for r in parse_csv_by_header(_lines(spark)).collect()}
    assert {k: r for k, r in reasons.items() if r} == {("a.csv", 3): "bad_number", ("a.csv", 4): "field_count", ("a.csv", 5): "blank", ("b.csv", 3): "bad_number"}
    table = load_by_header(_lines(spark), Lakehouse(spark, os.path.join(scratch_dir, "lake")))
    rows = {(r["transaction_id"], r["sale_amount"], r["quantity"], r["till"], r["region"]) for r in table.collect()}
    assert rows == {("T1", 2.5, 1, None, None), ("T4", None, 3, "7", None), (None, None, None, None, None)}


def test_types_are_the_narrowest_that_fit(spark):
    got = {(r["file_path"], r["column_name"]): (r["position"], r["inferred_type"], r["text_values"], r["table_type"]) for r in infer_types(_lines(spark)).collect()}
    assert got == {
        ("a.csv", "transaction_id"): (1, "string", 2, "string"),
        ("a.csv", "sale_amount"): (2, "string", 1, "string"),
        ("a.csv", "quantity"): (3, "bigint", 0, "double"),
        ("b.csv", "till"): (1, "bigint", 0, "bigint"),
        ("b.csv", "quantity"): (2, "double", 0, "double"),
        ("b.csv", "transaction_id"): (3, "string", 2, "string"),
        ("c.csv", "till"): (1, "void", 0, "bigint"),
        ("c.csv", "quantity"): (2, "void", 0, "double"),
    }


def test_half_a_load_fails_and_a_quiet_weekend_passes(spark):
    first = dt.date(2024, 1, 1)
    size = lambda i: (100 if i % 7 in (5, 6) else 1_000) + i % 5
    rows = [(first + dt.timedelta(days=i), size(i) if i != 65 else 480) for i in range(75) if i != 70]
    got = {r["load_date"]: r["status"] for r in daily_volume_check(spark.createDataFrame(rows, "load_date date, actual_count long")).collect()}
    day = lambda i: first + dt.timedelta(days=i)
    assert {d for d, s in got.items() if s == "FAIL"} == {day(65), day(70)}
    assert got[day(68)] == "PASS" and got[day(55)] == "SKIPPED" and len(got) == 75

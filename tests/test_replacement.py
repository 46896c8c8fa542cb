"""Partitions that lose their last row, JSON lines with more than one object, and the silver key rule.

All rows and lines are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from salesmart.plans.ingest import load_date, read_dated_bronze
from salesmart.plans.silver import merge_updates, read_silver, run_funnel, silver_rows, write_silver
from salesmart.session import Lakehouse
from salesmart.sources.landed import BRONZE_SCHEMA, LINES_SCHEMA, parse_json_lines

BRONZE = "row_id long, transaction_id string, sale_date string, customer_id string, product_id string, store_id string, sale_amount double, quantity long, region string, discount double, source_file string, ingested_at timestamp"
NOW = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def sale(n: int, key: str | None, day: str | None, amount: float = 5.0) -> tuple:
    return (n, key, day, "C1", "P1", "S1", amount, 2, "North", None, "f.csv", NOW)


def test_a_correction_can_empty_a_date(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir)
    write_silver(silver_rows(spark.createDataFrame([sale(1, "T1", "2024-01-01"), sale(2, "T2", "2024-01-02")], BRONZE)), lake)
    schema = "update_id long, transaction_id string, sale_date string, customer_id string, product_id string, store_id string, sale_amount double, quantity long, region string, discount double, updated_at timestamp"
    moved = spark.createDataFrame([(1, "T1", "2024-01-05", "C1", "P1", "S1", 6.0, 2, "North", None, NOW)], schema)
    for _ in range(2):
        merge_updates(lake, moved)
        got = sorted((r["transaction_id"], str(r["sale_date"]), r["sale_amount"]) for r in read_silver(lake).collect())
        assert got == [("T1", "2024-01-05", 6.0), ("T2", "2024-01-02", 5.0)]


def test_a_date_reloaded_without_rows_is_empty(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir)
    values = {"sale_date": None, "file_path": "f.csv"}
    rows = spark.createDataFrame([tuple(d if f.name == "sale_date" else values.get(f.name) for f in BRONZE_SCHEMA.fields) for d in ("2024-01-01", "2024-01-02")], BRONZE_SCHEMA)
    load_date(rows, lake, "2024-01-01")
    load_date(rows, lake, "2024-01-02")
    load_date(rows.where("false"), lake, "2024-01-01")
    assert [str(r["sale_date"]) for r in read_dated_bronze(lake).collect()] == ["2024-01-02"]


def test_a_full_rebuild_replaces_all_dates_in_a_dynamic_session(spark, scratch_dir):
    lake = Lakehouse(spark, scratch_dir)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in ("2024-01-01", "2024-01-02"):
            write_silver(silver_rows(spark.createDataFrame([sale(1, "T1", day)], BRONZE)), lake)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [str(r["sale_date"]) for r in read_silver(lake).collect()] == ["2024-01-02"]


@pytest.mark.parametrize(
    ("line", "loads"),
    [
        ('{"transaction_id": "A"}', True),
        ('{"transaction_id": "A B\u0085C", "sale_amount": NaN}', True),
        ('{"transaction_id": "A"}{"transaction_id": "B"}', False),
        ('{"transaction_id": "A"}, {"transaction_id": "B"}', False),
        ('{"transaction_id": "A"} junk }', False),
        ("[" + json.dumps({"transaction_id": "A"}) + "]", False),
    ],
)
def test_a_json_line_is_exactly_one_object(spark, line, loads):
    row = parse_json_lines(spark.createDataFrame([("a.json", 1, line)], LINES_SCHEMA)).first()
    assert (row["reason"] is None) == loads


def test_nan_is_an_amount_and_an_empty_funnel_has_counts(spark):
    odd = spark.createDataFrame([sale(1, None, None, float("nan"))], BRONZE)
    assert silver_rows(odd).count() == 1
    assert tuple(run_funnel(odd).first()) == (1, 1, 1, 0)
    assert tuple(run_funnel(odd.where(F.lit(False))).first()) == (0, 0, 0, 0)

"""Loads and table updates: reruns, stops and resumes, in-place merges, full rebuilds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from salesmart.plans import gold, ingest, nightly, validate
from salesmart.plans import silver as plan
from salesmart.session import Lakehouse
from salesmart.sources.landed import CSV_HEADER, LINES_SCHEMA

# Made-up landed files: three days of sales, one line each day plus a repeat.
FILES = {
    "landing/sales/2024/12/01/s.csv": ["TXN-1,2024-12-01,C1,P1,S1,10.00,1,North,0", "TXN-2,2024-12-01,C2,P1,S1,5.00,2,North,0"],
    "landing/sales/2024/12/02/s.csv": ["TXN-3,2024-12-02,C1,P2,S1,7.00,1,East,0", "TXN-1,2024-12-03,C1,P1,S1,11.00,1,North,0"],
    "landing/sales/2024/12/03/s.csv": ["TXN-4,2024-12-03,C3,P2,S2,3.00,3,West,0"],
}
MODIFIED = {
    "landing/sales/2024/12/01/s.csv": "2024-12-02 00:00:00",
    "landing/sales/2024/12/02/s.csv": "2024-12-03 00:00:00",
    "landing/sales/2024/12/03/s.csv": "2024-12-04 00:00:00",
}


@pytest.fixture
def lake(spark, scratch_dir):
    return Lakehouse(spark, os.path.join(scratch_dir, "lake"))


@pytest.fixture
def lines(spark):
    rows = []
    for path, body in FILES.items():
        rows.append((path, 1, CSV_HEADER))
        rows.extend((path, i + 2, text) for i, text in enumerate(body))
    return spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.fixture
def listing(spark):
    rows = [(p, 100, m, "etag") for p, m in MODIFIED.items()]
    return spark.createDataFrame(rows, "path string, size_bytes long, modified_at string, etag string").withColumn(
        "modified_at", F.col("modified_at").cast("timestamp")
    )


def keys(df) -> list[tuple]:
    return sorted((r["file_path"], r["line_no"]) for r in df.select("file_path", "line_no").collect())


class Stop(Exception):
    """Raised to simulate a job stopped midway."""


def test_incremental_load_resumes_a_stopped_batch_exactly_once(spark, lake, lines, listing):
    def stop(_batch):
        raise Stop()

    with pytest.raises(Stop):
        ingest.load_since(lines, listing, lake, "2024-12-02 00:00:00", before_commit=stop)
    assert ingest.last_processed(lake) is None
    ingest.load_since(lines, listing, lake, "2024-12-02 00:00:00")
    expected = [("landing/sales/2024/12/02/s.csv", 2), ("landing/sales/2024/12/02/s.csv", 3), ("landing/sales/2024/12/03/s.csv", 2)]
    assert keys(ingest.read_incremental(lake)) == expected
    assert ingest.last_processed(lake) == dt.datetime(2024, 12, 4)
    assert ingest.load_since(lines, listing, lake, "2024-12-02 00:00:00") is None
    assert keys(ingest.read_incremental(lake)) == expected


def test_incremental_load_skips_a_file_exactly_at_the_last_time(spark, lake, lines, listing):
    ingest.load_since(lines, listing, lake, "2024-12-03 00:00:00")
    assert keys(ingest.read_incremental(lake)) == [("landing/sales/2024/12/03/s.csv", 2)]


def test_range_load_includes_both_ends(spark, lines, listing):
    rows = ingest.rows_between(lines, listing, "2024-12-02 00:00:00", "2024-12-03 00:00:00")
    assert {k[0] for k in keys(rows)} == {"landing/sales/2024/12/01/s.csv", "landing/sales/2024/12/02/s.csv"}


def test_date_load_replaces_only_its_partition(spark, lake, lines):
    rows = ingest.csv_rows(lines)
    ingest.load_dates(rows, lake)
    before = {r["file_path"]: r for r in ingest.read_dated_bronze(lake).where("sale_date = '2024-12-01'").collect()}
    changed = rows.withColumn("sale_amount", F.when(F.col("sale_date") == "2024-12-03", F.lit(99.0)).otherwise(F.col("sale_amount")))
    ingest.load_date(changed, lake, "2024-12-03")
    ingest.load_date(changed, lake, "2024-12-03")
    table = ingest.read_dated_bronze(lake)
    assert table.count() == 5
    assert {r["sale_amount"] for r in table.where("sale_date = '2024-12-03'").collect()} == {99.0}
    after = {r["file_path"]: r for r in table.where("sale_date = '2024-12-01'").collect()}
    assert after == before


def test_backfill_resumes_from_first_unfinished_date(spark, lake, lines):
    rows = ingest.csv_rows(lines)
    seen = []

    def stop_after_first(day):
        seen.append(day)
        if len(seen) == 1:
            raise Stop()

    with pytest.raises(Stop):
        ingest.backfill(rows, lake, dt.date(2024, 12, 1), dt.date(2024, 12, 3), on_date_done=stop_after_first)
    resumed = ingest.backfill(rows, lake, dt.date(2024, 12, 1), dt.date(2024, 12, 3))
    assert resumed == [dt.date(2024, 12, 2), dt.date(2024, 12, 3)]
    assert ingest.backfill(rows, lake, dt.date(2024, 12, 1), dt.date(2024, 12, 3)) == []
    assert ingest.read_dated_bronze(lake).count() == 5


def test_full_load_metrics_are_counted_during_the_write(spark, lake, lines, listing):
    metrics = ingest.load_with_metrics(lines, listing, lake)
    assert metrics["files_processed"] == 3 and metrics["records_ingested"] == 5
    assert metrics["total_size_mb"] == round(300 / 1048576, 2) and metrics["duration_seconds"] > 0
    assert ingest.read_bronze(lake).count() == 5


SALES = "row_id long, transaction_id string, sale_date string, customer_id string, product_id string, store_id string, " \
    "sale_amount double, quantity long, region string, discount double, source_file string, ingested_at timestamp"
UPDATES = "update_id long, transaction_id string, sale_date string, customer_id string, product_id string, store_id string, " \
    "sale_amount double, quantity long, region string, discount double, updated_at timestamp"


@pytest.fixture
def sales(spark):
    rows = [
        (1, "T1", "2024-01-01", "C1", "P1", "S1", 10.0, 1, "North", 0.0, "f1", dt.datetime(2024, 1, 2)),
        (2, "T2", "2024-01-01", "C2", "P1", "S1", 20.0, 2, "North", 0.0, "f1", dt.datetime(2024, 1, 2)),
        (3, "T3", "2024-01-02", "C3", "P2", "S2", 30.0, 3, "South", 0.0, "f2", dt.datetime(2024, 1, 3)),
    ]
    return spark.createDataFrame(rows, SALES)


@pytest.fixture
def updates(spark):
    rows = [
        (1, "T1", "2024-01-05", "C1", "P1", "S1", 12.0, 1, "North", 0.0, dt.datetime(2024, 1, 6)),
        (2, "T1", "2024-01-06", "C1", "P1", "S1", 13.0, 1, "North", 0.0, dt.datetime(2024, 1, 6)),
        (3, "T9", "2024-01-02", "C9", "P9", "S9", 5.0, 0, "West", 0.0, dt.datetime(2024, 1, 7)),
    ]
    return spark.createDataFrame(rows, UPDATES)


def test_merge_moves_corrected_rows_and_is_idempotent(spark, lake, sales, updates):
    plan.write_silver(plan.silver_rows(sales), lake)
    plan.merge_updates(lake, updates)
    first = sorted(plan.read_silver(lake).drop("ingested_at").collect(), key=repr)
    plan.merge_updates(lake, updates)
    second = sorted(plan.read_silver(lake).drop("ingested_at").collect(), key=repr)
    assert first == second
    got = {r["transaction_id"]: r for r in plan.read_silver(lake).collect()}
    assert set(got) == {"T1", "T2", "T3", "T9"}
    assert got["T1"]["sale_amount"] == 13.0 and got["T1"]["sale_date"] == dt.date(2024, 1, 6) and got["T1"]["row_id"] is None
    assert got["T9"]["unit_price"] is None
    assert sorted(r["transaction_id"] for r in plan.merge_rows(plan.silver_rows(sales), updates).collect()) == ["T1", "T2", "T3", "T9"]


def test_full_rebuild_leaves_no_transaction_in_two_partitions(spark, lake, sales):
    old = sales.withColumn("sale_date", F.lit("2023-12-31"))
    plan.write_silver(plan.silver_rows(old), lake)
    plan.write_silver(plan.silver_rows(sales), lake)
    table = plan.read_silver(lake)
    assert table.count() == 3
    assert table.where("sale_date = DATE '2023-12-31'").count() == 0
    assert not any(name.startswith("sale_date=2023-12-31") for name in os.listdir(lake.path("silver", "sales")))


def test_validation_needs_silver_and_falls_back_to_all_rows(spark, lake, sales):
    with pytest.raises(validate.MissingTableError):
        validate.validate_stored(lake, "2024-01-01")
    plan.write_silver(plan.silver_rows(sales), lake)
    one_day = validate.validate_stored(lake, "2024-01-01").first()
    assert one_day["records_checked"] == 2 and one_day["verdict"] == "SUCCESS"
    fallback = validate.validate_stored(lake, "2030-01-01").first()
    assert fallback["records_checked"] == 3


def test_gold_tables_add_up_to_silver(spark, lake, sales):
    s = plan.silver_rows(sales)
    report = {r["table_name"]: r for r in gold.build_gold(s, lake, weekly=True).collect()}
    assert set(report) == {"daily_summary", "monthly_summary", "product_summary", "customer_summary", "weekly_summary"}
    assert {r["total_revenue"] for r in report.values()} == {60.0}
    check = gold.reconcile(s, gold.gold_frames(s))
    assert all(r["matches"] for r in check.collect())


def test_nightly_run_stops_at_the_first_failed_stage(spark, lake, lines):
    ok = {r["stage"]: r for r in nightly.nightly_run(spark, lines, lake, "run-1", "2024-12-05 00:00:00", "2024-12-01").collect()}
    assert [ok[s]["status"] for s in ("ingest", "transform", "validate")] == ["SUCCESS"] * 3
    assert ok["ingest"]["rows_out"] == 5 and ok["transform"]["rows_out"] == 4 and ok["validate"]["rows_out"] == 1
    broken = lines.withColumnRenamed("line", "text")
    failed = nightly.nightly_run(spark, broken, lake, "run-2", "2024-12-05 00:00:00", "2024-12-01").collect()
    assert [(r["stage"], r["status"], r["run_status"]) for r in failed] == [("ingest", "FAILED", "FAILED")]

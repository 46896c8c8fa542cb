"""Tables brought up to date in steps equal tables built at once; replayed lines; time zones."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesmart.jobs import audits, updates
from salesmart.plans import ingest, nightly
from salesmart.plans.silver import read_silver, silver_rows
from salesmart.session import Lakehouse
from salesmart.sources.tables import read_table

CSV = "landing/sales/a.csv"
JSON = "landing/sales/a.json"


def _sorted(df):
    return sorted(map(repr, df.collect()))


def test_new_files_give_the_same_silver_as_a_full_build(spark, data_dir, scratch_dir):
    folder = os.path.join(data_dir, "sf0.001")
    sales, lines, products = (read_table(spark, folder, t) for t in ("sale_records", "raw_lines", "products"))
    # One month is enough, and keeps the number of date partitions low.
    sales = sales.where("sale_date LIKE '2024-12%' OR sale_date LIKE '12/%/2024' OR sale_date IS NULL")
    lines = lines.where("line NOT LIKE '%2024-1%' OR line LIKE '%2024-12-1%' OR line_no = 1")
    lake = Lakehouse(spark, scratch_dir)
    nightly.start_from(sales, lake)
    report = nightly.add_new_files(spark, lines, lake, "first", products, "2025-01-01 02:00:00+00:00")
    assert [r["status"] for r in report.collect()] == ["SUCCESS"] * 4
    new = ingest.bronze_as_sales(ingest.csv_rows(lines).unionByName(ingest.json_rows(lines)))
    every = sales.withColumns({"line_no": F.lit(None).cast("int"), "_new": F.lit(0)}).unionByName(new.withColumn("_new", F.lit(1)))
    order = (("_new", "desc"), ("_file", "desc"), ("line_no", "desc"), ("row_id", "desc"))
    every = every.withColumn("_file", F.when(F.col("_new") == 1, F.col("source_file")))
    columns = ["transaction_id", "sale_date", "sale_amount", "quantity", "source_file"]
    whole = _sorted(silver_rows(every, order).select(columns))
    assert _sorted(read_silver(lake).select(columns)) == whole
    again = nightly.add_new_files(spark, lines, lake, "second", products, "2025-01-01 02:00:00+00:00").collect()
    assert [r["rows_out"] for r in again[:2]] == [0, 0]
    assert _sorted(read_silver(lake).select(columns)) == whole


def test_replay_recovers_badly_written_numbers_only(spark, scratch_dir):
    # Made-up lines with the faults that tills produce.
    lines = spark.createDataFrame(
        [
            (CSV, 1, "header"),
            (CSV, 2, "T1,2024-12-01,C1,P1,S1,$45.00,1,North,"),
            (CSV, 3, "T2,2024-12-01,C1,P1,S1,N/A,1,North,0"),
            (CSV, 4, "T3,2024-12-01,C1,P1,S1,12,50,1,North,0"),
            (JSON, 1, '{"transaction_id": "T4", "sale_amount": "$7.5", "quantity": "2", "discount": ""}'),
            (JSON, 2, '{"transaction_id": "T5", "sale_amount": "12,50"}'),
            (JSON, 3, '{"transaction_id": "T6", "sale_am'),
            (JSON, 4, '{"transaction_id": "T7", "sale_amount": 1.5, "quantity": 1}'),
        ],
        "file_path string, line_no int, line string",
    )
    lake = Lakehouse(spark, scratch_dir)
    ingest.full_load(ingest.csv_rows(lines).unionByName(ingest.json_rows(lines)), lake)
    ingest.write_quarantine(lines, lake)
    outcome = {(r["file_path"], r["line_no"]): (r["outcome"], r["sale_amount"], r["quantity"], r["discount"]) for r in ingest.replay_quarantine(lake).collect()}
    dead = ("dead", None, None, None)
    assert outcome == {(CSV, 2): ("recovered", 45.0, 1, None), (CSV, 3): dead, (CSV, 4): dead, (JSON, 1): ("recovered", 7.5, 2, None), (JSON, 2): dead, (JSON, 3): dead}
    assert {r["outcome"] for r in ingest.replay_quarantine(lake).collect()} == {"dead"}
    assert sorted(r["transaction_id"] for r in ingest.read_bronze(lake).collect()) == ["T1", "T4", "T7"]


def test_replayed_lines_reach_silver_with_the_next_nightly_run(spark, data_dir, scratch_dir):
    products = read_table(spark, os.path.join(data_dir, "sf0.001"), "products")
    sales = read_table(spark, os.path.join(data_dir, "sf0.001"), "sale_records").where("sale_date = '2024-12-01'")
    # Made-up lines; the only data line of the JSON file is badly written, and so is one of two in the CSV file.
    lines = spark.createDataFrame(
        [
            (CSV, 1, "header"),
            (CSV, 2, "T1,2024-12-01,C1,P1,S1,$45.00,1,North,"),
            (CSV, 3, "T2,2024-12-01,C1,P1,S1,3.5,1,North,0"),
            (CSV, 4, "T3,2024-12-01,C1,P1,S1,N/A,1,North,0"),
            (JSON, 1, '{"transaction_id": "T4", "sale_date": "2024-12-02", "sale_amount": "$7.5", "quantity": "2"}'),
        ],
        "file_path string, line_no int, line string",
    )
    lake = Lakehouse(spark, scratch_dir)
    nightly.start_from(sales, lake)

    def night(run_id):
        report = nightly.add_new_files(spark, lines, lake, run_id, products, "2025-01-01 02:00:00+00:00").collect()
        assert [r["status"] for r in report] == ["SUCCESS"] * 4
        return [r["rows_out"] for r in report[:2]]

    def landed(df):
        return sorted((r["transaction_id"], r["source_file"]) for r in df.where("source_file IN ('%s', '%s')" % (CSV, JSON)).collect())

    def quarantined():
        return sorted((r["file_path"], r["line_no"]) for r in lake.read("quarantine", "bad_lines", "file_path string, line_no int").collect())

    assert night("first") == [1, 1]
    assert quarantined() == [(CSV, 2), (CSV, 4), (JSON, 1)]
    ingest.replay_quarantine(lake)
    assert quarantined() == [(CSV, 4)]
    assert night("second") == [0, 2]
    every = [("T1", CSV), ("T2", CSV), ("T4", JSON)]
    assert landed(ingest.bronze_as_sales(ingest.read_bronze(lake))) == landed(read_silver(lake)) == every
    assert night("third") == [0, 0]
    assert quarantined() == [(CSV, 4)] and landed(read_silver(lake)) == every
    assert read_silver(lake).count() == silver_rows(sales).count() + 3


def test_days_do_not_follow_the_session_time_zone(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    jobs = [audits.duplicate_rate_by_date, audits.late_arrival_profile, updates.silver_version_history]
    expected = [_sorted(job(spark, folder)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [_sorted(job(spark, folder)) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

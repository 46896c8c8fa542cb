"""Streaming jobs over small made-up file drops: exactly-once output across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from salesmart import streaming
from salesmart.sources.landed import CSV_HEADER, LINES_SCHEMA

SALES = "row_id long, transaction_id string, sale_date string, sale_amount double, quantity long, region string"


def _drop(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_first_arrivals_survive_a_restart_on_new_drops(spark, scratch_dir):
    # Made-up sales arriving in three drops; T1 repeats inside a drop and across drops.
    landing = os.path.join(scratch_dir, "landing")
    drops = [
        [(1, "T1", "2024-01-01", 5.0, 1, "North"), (2, "T1", "2024-01-02", 6.0, 1, "North"), (3, None, "2024-01-01", 1.0, 1, None)],
        [(4, "T2", "2024-01-03", 7.0, 1, "East"), (5, "T1", "2024-01-04", 8.0, 1, "North")],
        [(6, "T3", "bad", 9.0, 1, "West"), (7, "T2", "2024-01-05", 1.0, 1, "East"), (8, None, None, 2.0, 1, None)],
    ]

    def source():
        return spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")

    sink, cp = os.path.join(scratch_dir, "firsts"), os.path.join(scratch_dir, "cp")
    _drop(spark, landing, "d0", drops[0], SALES)
    streaming.dedup_stream(source(), sink, cp)
    _drop(spark, landing, "d1", drops[1], SALES)
    _drop(spark, landing, "d2", drops[2], SALES)
    streaming.dedup_stream(source(), sink, cp)
    streaming.dedup_stream(source(), sink, cp)
    got = sorted(r["row_id"] for r in spark.read.parquet(sink).collect())
    assert got == [1, 3, 4, 6, 8]


def test_first_arrivals_leave_out_keys_seen_before(spark):
    batch = spark.createDataFrame(
        [(10, "T1", "2024-01-01", 1.0, 1, None), (11, "T9", "2024-01-01", 1.0, 1, None), (9, "T9", "2024-01-01", 1.0, 1, None),
         (12, None, "2024-01-01", 1.0, 1, None)],
        SALES,
    )
    seen = spark.createDataFrame([("T1",), ("T5",)], "transaction_id string")
    assert sorted(r["row_id"] for r in streaming.first_arrivals(batch, seen).collect()) == [9, 12]


def test_running_revenue_counts_each_transaction_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    rows = [
        (1, "T1", "2024-01-01", 5.0, 1, "North"),
        (2, "T1", "2024-01-02", 6.0, 1, "North"),
        (3, "T2", "01/02/2024", 7.0, 1, "East"),
        (4, "T3", "junk", 9.0, 1, "West"),
        (5, None, "2024-01-01", 1.0, 1, None),
    ]
    _drop(spark, landing, "d0", rows[:2], SALES)
    _drop(spark, landing, "d1", rows[2:], SALES)
    source = spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    deltas = os.path.join(scratch_dir, "deltas")
    streaming.revenue_stream(source, os.path.join(scratch_dir, "firsts"), deltas, os.path.join(scratch_dir, "cp"))
    got = {r["sale_date"]: (r["total_revenue"], r["transaction_count"]) for r in streaming.daily_revenue_totals(spark, deltas).collect()}
    assert got == {dt.date(2024, 1, 1): (5.0, 1), dt.date(2024, 1, 2): (7.0, 1)}


def test_ingest_stream_loads_each_line_once(spark, scratch_dir):
    # Made-up landed CSV lines, one drop per landed file.
    landing = os.path.join(scratch_dir, "landing")
    first = [("a.csv", 1, CSV_HEADER), ("a.csv", 2, "T1,2024-01-01,C1,P1,S1,5.00,1,North,0"), ("a.csv", 3, "")]
    second = [("b.csv", 1, CSV_HEADER), ("b.csv", 2, "T2,2024-01-02,C2,P1,S1,oops,1,North,0"), ("b.csv", 3, "T3,2024-01-02,C2,P1,S1,2,1,East,0")]
    sink, cp = os.path.join(scratch_dir, "bronze"), os.path.join(scratch_dir, "cp")

    def source():
        return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")

    _drop(spark, landing, "a", first, LINES_SCHEMA)
    streaming.ingest_stream(source(), sink, cp, "2024-01-03 00:00:00")
    _drop(spark, landing, "b", second, LINES_SCHEMA)
    streaming.ingest_stream(source(), sink, cp, "2024-01-03 00:00:00")
    streaming.ingest_stream(source(), sink, cp, "2024-01-03 00:00:00")
    got = sorted((r["file_path"], r["line_no"]) for r in spark.read.parquet(sink).collect())
    assert got == [("a.csv", 2), ("b.csv", 3)]


def test_watermark_drops_rows_far_behind_the_newest_day(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _drop(spark, landing, "d0", [(1, "T1", "2024-03-01", 5.0, 1, "North")], SALES)
    _drop(spark, landing, "d1", [(2, "T2", "2024-03-20", 6.0, 1, "North")], SALES)
    _drop(spark, landing, "d2", [(3, "T3", "2024-03-02", 7.0, 1, "North"), (4, "T4", "2024-03-19", 8.0, 1, "North")], SALES)
    source = spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    sink = os.path.join(scratch_dir, "daily")
    streaming.late_dropping_daily_totals(source, sink, os.path.join(scratch_dir, "cp"), 7)
    got = {r["sale_date"]: r["transaction_count"] for r in streaming.watermarked_daily_totals(spark, sink).collect()}
    assert got == {dt.date(2024, 3, 1): 1, dt.date(2024, 3, 20): 1, dt.date(2024, 3, 19): 1}
    marks = {r["epoch"]: (r["newest_day"], r["dropped"]) for r in spark.read.parquet(sink + "_marks").collect()}
    assert marks == {0: (dt.date(2024, 3, 1), 0), 1: (dt.date(2024, 3, 20), 0), 2: (dt.date(2024, 3, 20), 1)}


def test_quality_counts_per_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _drop(spark, landing, "d0", [(1, None, "2024-01-01", -1.0, 1, "Central"), (2, "T2", None, 5.0, 1, "North")], SALES)
    _drop(spark, landing, "d1", [(3, "T3", "2024-01-02", 200000.0, 1, "North")], SALES)
    source = spark.readStream.schema(SALES).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    sink = os.path.join(scratch_dir, "quality")
    streaming.quality_counts_stream(source, sink, os.path.join(scratch_dir, "cp"))
    report = spark.read.parquet(sink)
    rows = {(r["epoch"], r["check_name"], r["column_name"], r["rule"]): r["count"] for r in report.collect()}
    assert rows[(0, "null_percentage", "transaction_id", None)] == 1
    assert rows[(0, "business_rules", "sale_amount", "min")] == 1
    assert rows[(0, "business_rules", "region", "allowed_values")] == 1
    assert rows[(1, "business_rules", "sale_amount", "max")] == 1
    assert {r["rows"] for r in report.where(F.col("epoch") == 0).collect()} == {2}

"""Gold kept current day by day against gold built from all of silver. All sales are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

import pytest

from salesmart.plans import gold, silver
from salesmart.session import Lakehouse

SALES = (
    "row_id long, transaction_id string, sale_date string, customer_id string, product_id string, store_id string, sale_amount double, "
    "quantity long, region string, discount double, source_file string, ingested_at timestamp"
)
UPDATES = (
    "update_id long, transaction_id string, sale_date string, customer_id string, product_id string, store_id string, sale_amount double, "
    "quantity long, region string, discount double, updated_at timestamp"
)


def _sale(rng: random.Random, i: int) -> tuple:
    day = rng.choice([f"2024-0{rng.randint(1, 2)}-{rng.randint(1, 9):02d}", "junk"] if i % 9 == 0 else [f"2024-01-{rng.randint(1, 20):02d}"])
    amount = rng.choice([rng.randint(1, 900) / 4, float("nan")] if i % 25 == 0 else [rng.randint(1, 900) / 4])
    return f"T{i}", day, rng.choice([None, "C1", "C2", "C3"]), rng.choice([None, "P1", "P2"]), "S1", amount, rng.randint(0, 5), "North", 0.0


def _same_as_full_build(lake: Lakehouse) -> None:
    close = lambda x, y: x == pytest.approx(y, nan_ok=True) if isinstance(y, float) else x == y
    key = lambda r: [str(x) for x in r if not isinstance(x, float)]
    for name, frame in gold.gold_frames(silver.read_silver(lake)).items():
        got = sorted(lake.read(gold.GOLD_LAYER, name, frame.schema).collect(), key=key)
        want = sorted(frame.collect(), key=key)
        assert len(got) == len(want), name
        for a, b in zip(got, want, strict=True):
            assert all(map(close, a, b)), (name, a, b)


def test_gold_equals_a_full_build_after_every_change(spark, scratch_dir):
    rng, lake = random.Random(6), Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    sales = [(i, *_sale(rng, i), "a.csv", dt.datetime(2024, 3, 1)) for i in range(300)]
    silver.write_silver(silver.silver_rows(spark.createDataFrame(sales[:200], SALES)), lake)
    gold.refresh_gold(lake)
    _same_as_full_build(lake)
    note = lambda days: gold.note_stale_days(lake, days)
    # Corrections move dates, lower the largest amounts and change customers.
    updates = [(i, *_sale(rng, i * 7 % 230), dt.datetime(2024, 4, 1)) for i in range(40)]
    silver.merge_updates(lake, spark.createDataFrame(updates, UPDATES), before_write=note)
    silver.add_bronze_rows(lake, spark.createDataFrame(sales[200:], SALES), before_write=note)
    gold.refresh_gold(lake)
    _same_as_full_build(lake)
    assert gold.refresh_gold(lake).count() == len(gold.GOLD_TABLES)
    _same_as_full_build(lake)


def test_only_changed_days_of_silver_are_read(spark, scratch_dir, monkeypatch):
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    rows = [(i, f"T{i}", f"2024-01-{i:02d}", "C1", "P1", "S1", 5.0, 1, "North", 0.0, "a.csv", dt.datetime(2024, 3, 1)) for i in range(1, 10)]
    silver.write_silver(silver.silver_rows(spark.createDataFrame(rows, SALES)), lake)
    gold.refresh_gold(lake)
    read = []
    monkeypatch.setattr(gold, "day_parts", lambda df, key, real=gold.day_parts: (read.append(df), real(df, key))[1])
    gold.note_stale_days(lake, [dt.date(2024, 1, 3)])
    gold.refresh_gold(lake)
    assert len(read) == 2
    for df in read:
        assert [f for f in df.inputFiles()] and df.count() == 1
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(sale_date" in plan or "PartitionFilters: [(sale_date" in plan


def test_days_are_dealt_out_once(spark):
    """Sums per day and key lie together by day, as the partitioned table needs them."""
    sales = spark.createDataFrame([(dt.date(2024, 1, 1), "P1", 2.0, 1)], "sale_date date, product_id string, sale_amount double, quantity long")
    plan = gold.day_parts(sales, "product_id")._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(dealt) == 1 and "sale_date" in dealt[0] and "product_id" not in dealt[0]

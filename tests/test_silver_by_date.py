"""Silver stored by date equals silver worked out by transaction, and little is shuffled for it. All sales are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

from salesmart.plans import silver
from salesmart.session import Lakehouse

SALES = (
    "row_id long, transaction_id string, sale_date string, customer_id string, product_id string, store_id string, sale_amount double, "
    "quantity long, region string, discount double, source_file string, ingested_at timestamp"
)


def _sales(spark, n: int, first: int = 0, days: int = 4):
    rng = random.Random(first)
    dates = [f"2024-01-{d:02d}" for d in range(1, days + 1)] + ["01/02/2024", "junk", None]
    rows = [
        (first + i, rng.choice([None, *[f"T{k}" for k in range(n // 3)]]), rng.choice(dates), "C1", "P1", "S1", rng.choice([None, -1.0, float("nan"), *[2.5] * 9]), rng.choice([None, -1, *[2] * 9]), "North", 0.0, "a.csv", dt.datetime(2024, 3, 1))
        for i in range(n)
    ]
    return spark.createDataFrame(rows, SALES)


def _sorted(df):
    return sorted(map(repr, df.collect()))


def _dealt(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


def test_rows_by_date_are_the_silver_rows(spark):
    sales = _sales(spark, 900)
    assert silver.silver_rows_by_date(sales).schema == silver.silver_rows(sales).schema
    assert _sorted(silver.silver_rows_by_date(sales)) == _sorted(silver.silver_rows(sales))


def test_stored_silver_is_the_silver_rows(spark, scratch_dir):
    sales, lake = _sales(spark, 300), Lakehouse(spark, scratch_dir)
    silver.build_silver(sales, lake)
    stored = silver.read_silver(lake)
    assert _sorted(stored) == _sorted(silver.silver_rows(sales).select(stored.columns))


def test_stored_rows_stay_where_they_are_when_new_ones_come(spark, scratch_dir, monkeypatch):
    lake, old, new = Lakehouse(spark, scratch_dir), _sales(spark, 300), _sales(spark, 60, first=1000)
    silver.build_silver(old, lake)
    written = []
    monkeypatch.setattr(Lakehouse, "write", lambda self, df, *a, real=Lakehouse.write, **how: (written.append((how["rebalance"], _dealt(df))), real(self, df, *a, **how))[1])
    silver.add_bronze_rows(lake, new)
    ((rebalanced, dealt),) = written
    assert not rebalanced and len(dealt) == 1
    whole = silver.silver_rows(old.unionByName(new)).select(silver.read_silver(lake).columns)
    assert _sorted(silver.read_silver(lake)) == _sorted(whole)


def test_many_small_files_are_joined_when_their_dates_change(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(silver, "MOST_FILES", 1)
    lake = Lakehouse(spark, scratch_dir)
    silver.build_silver(_sales(spark, 300), lake)
    for night in range(1, 4):
        silver.add_bronze_rows(lake, _sales(spark, 60, first=1000 * night))
    files = silver.read_silver(lake).inputFiles()
    assert len(files) <= 2 * len({f.rsplit("/", 1)[0] for f in files})


def test_rows_without_an_id_are_not_dealt_out_to_be_traced(spark):
    sales = _sales(spark, 300)
    built = silver.silver_rows(sales).localCheckpoint()
    traced = silver.trace_rows(sales, built)
    rows = {r["row_id"]: r for r in traced.collect()}
    winner = {r["transaction_id"]: r["row_id"] for r in built.collect()}
    assert len(rows) == traced.count() == 300
    assert all(rows[r["row_id"]]["silver_row_id"] == winner.get(r["transaction_id"]) for r in sales.collect())
    assert {i for i, r in rows.items() if r["outcome"] == "silver"} == set(winner.values())
    assert "coalesce(transaction_id" not in traced._jdf.queryExecution().executedPlan().toString()

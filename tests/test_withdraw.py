"""After bad files are taken back, every layer equals one built without them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesmart.plans import withdraw
from salesmart.plans.gold import GOLD_LAYER, gold_frames, refresh_gold
from salesmart.plans.silver import read_silver, silver_rows, write_silver
from salesmart.session import Lakehouse, Scratch
from salesmart.sources.tables import sale_records


def _sorted(df):
    """Rows in one order, with sums that do not depend on the order of adding."""
    return sorted(repr([round(v, 4) if isinstance(v, float) else v for v in r]) for r in df.collect())


def test_layers_equal_a_build_without_the_withdrawn_files(spark, data_dir, scratch_dir):
    sales = sale_records(spark, os.path.join(data_dir, "sf0.001")).where("sale_date LIKE '2024-06-0%' OR sale_date IS NULL OR transaction_id IS NULL")
    bad = F.col("source_file").contains("/2024/06/")
    lake = Lakehouse(spark, scratch_dir)
    withdraw.store_by_load_month(sales, lake)
    write_silver(silver_rows(sales), lake)
    refresh_gold(lake, everything=True)
    files = sales.where(bad).select(F.col("source_file").alias("file_path"))
    assert withdraw.withdraw_files(lake, files).count() == silver_rows(sales).where(bad).count() > 0

    rest = sales.where(~bad)
    silver = silver_rows(rest)

    def check():
        assert sorted(r[0] for r in withdraw.read_by_load_month(lake).select("row_id").collect()) == sorted(r[0] for r in rest.select("row_id").collect())
        assert _sorted(read_silver(lake)) == _sorted(silver.select(read_silver(lake).columns))
        for name, frame in gold_frames(silver).items():
            assert _sorted(lake.read(GOLD_LAYER, name, frame.schema)) == _sorted(frame), name

    check()
    assert withdraw.withdraw_files(lake, files).count() == 0
    check()


def test_remaining_rows_are_not_copied_before_they_are_stored(spark, data_dir, scratch_dir, monkeypatch):
    sales = sale_records(spark, os.path.join(data_dir, "sf0.001")).where("sale_date IN ('2024-06-01', '2024-06-02')")
    lake = Lakehouse(spark, scratch_dir)
    withdraw.store_by_load_month(sales, lake)
    write_silver(silver_rows(sales), lake)
    refresh_gold(lake, everything=True)
    copied = []
    monkeypatch.setattr(Scratch, "stage", lambda self, df, real=Scratch.stage: (copied.append(df.columns), real(self, df))[1])
    file = sales.select(F.col("source_file").alias("file_path")).orderBy("file_path").limit(1)
    assert withdraw.withdraw_files(lake, file).count() > 0
    assert copied and not [c for c in copied if "load_month" in c]

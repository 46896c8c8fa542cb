"""Lakehouse layout, per-source job roots, staging under the checkpoint folder."""

from __future__ import annotations

import os

from salesmart.session import Lakehouse, checkpoint_dir, job_lakehouse, path_exists, stage


def test_job_roots_differ_by_job_and_source(spark):
    a = job_lakehouse(spark, "daily", "/data/one")
    b = job_lakehouse(spark, "daily", "/data/two")
    c = job_lakehouse(spark, "monthly", "/data/one")
    assert len({a.root, b.root, c.root}) == 3
    assert a.root == job_lakehouse(spark, "daily", "/data/one").root
    assert a.path("silver", "sales") == f"{a.root}/silver/sales"


def test_stage_writes_under_the_checkpoint_folder_and_reads_back(spark):
    df = spark.range(10).withColumnRenamed("id", "n")
    staged = stage(df, "unit")
    assert sorted(r["n"] for r in staged.collect()) == list(range(10))
    files = staged.inputFiles()
    assert files and all(checkpoint_dir(spark).split(":", 1)[-1] in f for f in files)


def test_partitioned_write_exists_and_dynamic_overwrite_keeps_other_partitions(spark, scratch_dir):
    lake = Lakehouse(spark, os.path.join(scratch_dir, "lake"))
    assert not lake.exists("bronze", "t")
    rows = spark.createDataFrame([("2024-01-01", 1), ("2024-01-02", 2)], "d string, v long")
    lake.write(rows, "bronze", "t", partition_by=["d"])
    assert lake.exists("bronze", "t") and path_exists(spark, lake.path("bronze", "t") + "/d=*")
    lake.write(spark.createDataFrame([("2024-01-02", 5)], "d string, v long"), "bronze", "t", partition_by=["d"], dynamic=True)
    got = sorted((r["d"], r["v"]) for r in lake.read("bronze", "t", rows.schema).collect())
    assert got == [("2024-01-01", 1), ("2024-01-02", 5)]

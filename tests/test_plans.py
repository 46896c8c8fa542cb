"""Plan shapes: pushdown and pruning reach the scan, checks share one scan, no Python in the plan."""

from __future__ import annotations

import os

import pytest

from salesmart.jobs import audits, cleansing, dedup, summaries
from salesmart.operators import quality
from salesmart.plans.silver import silver_rows
from salesmart.sources.tables import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_filters_and_columns_reach_the_parquet_scan(spark, sf):
    plan = physical(cleansing.filter_valid(spark, sf))
    pushed = plan.split("PushedFilters: [", 1)[1]
    assert pushed.startswith("IsNotNull(sale_amount), IsNotNull(quantity), GreaterThan(sale_amount,0.0)")
    assert "ReadSchema: struct<row_id:bigint,sale_amount:double,quantity:bigint>" in plan


def test_quality_checks_share_one_scan(spark, sf):
    sales = read_table(spark, sf, "sale_records")
    specs = [
        quality.record_count_spec(min_count=100),
        quality.null_rate_spec(sales),
        quality.freshness_spec(sales, "ingested_at", "2025-01-01 00:00:00"),
        quality.range_rules_spec(sales),
        quality.allowed_values_spec(sales),
    ]
    plan = physical(quality.run_checks(sales, specs))
    assert plan.count("FileScan parquet") == 1


def test_keep_latest_cuts_each_key_before_the_shuffle(spark, sf):
    plan = physical(dedup.dedup_latest(spark, sf))
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1


def test_silver_needs_one_shuffle(spark, sf):
    plan = physical(silver_rows(read_table(spark, sf, "sale_records")))
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1


def test_carry_windows_are_bounded_by_buckets(spark, sf):
    plan = physical(cleansing.fill_forward(spark, sf))
    # Row-level windows partition by store and bucket; only the small carry table is windowed by store alone.
    assert "hashpartitioning(store_id#" in plan and "_b#" in plan
    row_windows = [line for line in plan.splitlines() if "Window [last(_v0" in line and "currentrow" in line]
    assert row_windows and all("_b#" in line for line in row_windows)


def test_integrity_counts_keys_before_joining(spark, sf):
    from salesmart.jobs import quality as quality_jobs

    plan = physical(quality_jobs.check_customer_integrity(spark, sf))
    # The only aggregate keyed by customer_id is the per-key count feeding the anti join.
    assert "LeftAnti" in plan and "HashAggregate(keys=[customer_id" in plan


@pytest.mark.parametrize(
    "job",
    [
        cleansing.fill_forward,
        cleansing.fill_median_exact,
        cleansing.fill_mode,
        cleansing.clean_all,
        dedup.flag_duplicates,
        summaries.daily_summary,
        summaries.customer_first_purchase_cohorts,
        audits.duplicate_rate_by_date,
    ],
)
def test_no_python_in_plans(spark, sf, job):
    plan = physical(job(spark, sf))
    assert "Python" not in plan and "ArrowEval" not in plan

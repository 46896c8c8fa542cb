"""Twelve hand-made sales rows with answers worked out by hand, plus edge-case tables.

The rows are made up for the tests: duplicate and missing transaction ids,
missing and unparseable values, a padded region, a region outside the
allowed four, a negative amount, an amount above the limit and a product
missing from the dimension.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.plans.validate import HISTORY_SCHEMA, HISTORY_TABLE, record_run
from salesmart.session import Lakehouse
from salesmart.operators import cleanse, dedup, quality
from salesmart.plans.silver import silver_rows

SCHEMA = (
    "row_id long, transaction_id string, sale_date string, customer_id string, product_id string, "
    "sale_amount double, quantity long, region string"
)

ROWS = [
    (1, "T1", "2024-01-01", "C1", "P1", 100.0, 2, "North"),
    (2, "T1", "2024-01-02", "C1", "P1", 110.0, 2, "North"),
    (3, "T2", "2024-01-02", "C2", "P2", 50.0, 1, " south "),
    (4, "T2", "2024-01-02", "C2", "P2", 50.0, 1, " south "),
    (5, "T3", "2024-01-03", None, "P1", 30.0, 0, "East"),
    (6, "T4", "2024-01-03", "C3", "P3", -20.0, 1, "West"),
    (7, "T5", "2024-01-04", "C3", "P9", None, 3, "West"),
    (8, None, None, "C4", "P2", None, 1, None),
    (9, None, "2024-01-05", "C4", "P2", 10.0, 1, "Central"),
    (10, None, "2024-01-06", "C5", "P3", 20.0, 4, "North"),
    (11, "T6", "2024-12-30", "C1", None, 150000.0, 3, "South"),
    (12, "T7", None, "C2", "P1", 40.0, None, "East"),
]


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids(df) -> list[int]:
    return sorted(r["row_id"] for r in df.select("row_id").collect())


def test_null_drop_needs_all_listed_columns_missing(sales):
    assert ids(cleanse.drop_null_rows(sales, cleanse.KEY_COLUMNS)) == [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12]
    assert ids(cleanse.drop_null_rows(sales, cleanse.KEY_COLUMNS, "any")) == [1, 2, 3, 4, 5, 6, 11]


def test_validity_rules_drop_nulls_and_negatives(sales):
    assert ids(cleanse.filter_valid(sales)) == [1, 2, 3, 4, 5, 9, 10, 11]


def test_rule_on_absent_column_is_skipped(sales):
    assert ids(cleanse.filter_valid(sales, {"no_such_column": lambda c: c > 0})) == list(range(1, 13))


def test_silver_keeps_latest_version_and_adds_revenue(sales):
    out = silver_rows(sales).orderBy("row_id").collect()
    # T2's two copies share a date; the later load (greater row_id) wins.
    assert [r["row_id"] for r in out] == [2, 4, 5, 10, 11]
    assert [r["net_revenue"] for r in out] == [220.0, 50.0, 0.0, 80.0, 450000.0]
    assert [r["unit_price"] for r in out] == [55.0, 50.0, None, 5.0, 50000.0]
    assert out[0]["sale_date"] == dt.date(2024, 1, 2)


def test_silver_is_stable_when_rerun_on_itself(sales):
    once = silver_rows(sales)
    twice = silver_rows(once)
    assert sorted(once.collect()) == sorted(twice.select(*once.columns).collect())


def test_earliest_lets_missing_dates_win(sales):
    kept = dedup.dedup_earliest(sales, ["transaction_id"], F.to_date("sale_date"), [("row_id", "asc")])
    assert ids(kept) == [1, 3, 5, 6, 7, 8, 11, 12]


def test_latest_lets_missing_dates_lose(sales):
    kept = dedup.dedup_latest(sales, ["transaction_id"], F.to_date("sale_date"), [("row_id", "desc")])
    assert ids(kept) == [2, 4, 5, 6, 7, 10, 11, 12]


def test_null_keys_can_pass_through(sales):
    kept = dedup.dedup_by_key(sales, ["transaction_id"], "sale_date", keep_null_keys=True, tiebreak=[("row_id", "asc")])
    assert {8, 9, 10} <= set(ids(kept))


def test_bad_keep_is_rejected(sales):
    with pytest.raises(ValueError):
        dedup.dedup_by_key(sales, ["transaction_id"], "sale_date", keep="newest")


def test_duplicate_summary(sales):
    row = dedup.duplicate_summary(sales, ["transaction_id"]).first().asDict()
    assert row == {
        "total_records": 12,
        "unique_keys": 8,
        "duplicate_keys": 3,
        "duplicate_records": 4,
        "duplicate_percentage": 33.33,
    }


def test_duplicate_summary_without_duplicates_and_empty(sales, empty):
    unique = dedup.duplicate_summary(sales, ["row_id"]).first()
    assert (unique["duplicate_keys"], unique["duplicate_records"], unique["duplicate_percentage"]) == (0, 0, 0.0)
    none = dedup.duplicate_summary(empty, ["row_id"]).first()
    assert (none["total_records"], none["unique_keys"], none["duplicate_percentage"]) == (0, 0, 0.0)


def test_flag_duplicates_counts_group_and_nulls_get_none(sales):
    got = {r["row_id"]: r["duplicate_count"] for r in dedup.flag_duplicates(sales, ["transaction_id"]).collect()}
    assert got[1] == 2 and got[3] == 2 and got[5] == 1
    assert got[8] is None and got[9] is None


def test_null_profile_counts_and_fails(sales):
    got = {r["column_name"]: (r["null_count"], r["status"]) for r in quality.null_profile(sales).collect()}
    assert got == {
        "transaction_id": (3, "FAIL"),
        "sale_date": (2, "FAIL"),
        "sale_amount": (2, "FAIL"),
        "customer_id": (1, "FAIL"),
        "product_id": (1, "FAIL"),
    }


def test_null_profile_skips_absent_columns_and_empty_tables(sales, empty):
    got = {r["column_name"]: r["status"] for r in quality.null_profile(sales, ["transaction_id", "nope"]).collect()}
    assert got == {"transaction_id": "FAIL", "nope": "SKIPPED"}
    assert {r["status"] for r in quality.null_profile(empty).collect()} == {"SKIPPED"}
    verdict = quality.quality_gate(quality.null_profile(empty)).first()
    assert verdict["verdict"] == "WARNING"


def test_gate_fails_only_when_asked(sales):
    profile = quality.null_profile(sales)
    assert quality.quality_gate(profile, fail_on_critical=False).first()["verdict"] == "SUCCESS"
    assert quality.quality_gate(profile, fail_on_critical=True).first()["verdict"] == "FAILED"


def test_range_and_allowed_values(sales):
    ranges = {r["rule"]: r["violations"] for r in quality.check_range_rules(sales).collect()}
    assert ranges == {"min": 1, "max": 1}
    allowed = quality.check_allowed_values(sales).first()
    assert allowed["violations"] == 3 and allowed["status"] == "FAIL"


def test_allowed_list_with_null_still_counts(sales):
    allowed = quality.check_allowed_values(sales, {"region": ["North", "South", "East", "West", None]}).first()
    assert allowed["violations"] == 3


def test_referential_integrity_counts_rows(spark, sales):
    dim = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "product_id string")
    row = quality.check_referential_integrity(sales, dim, ["product_id"]).first()
    assert (row["orphan_rows"], row["status"]) == (2, "FAIL")


def test_record_count_variance_and_bounds(sales):
    row = quality.check_record_count(sales, expected_count=10, min_count=5).first()
    assert row["actual_count"] == 12 and abs(row["variance"] - 0.2) < 1e-12 and row["status"] == "FAIL"
    assert quality.check_record_count(sales, expected_count=12).first()["status"] == "PASS"
    assert quality.check_record_count(sales, max_count=11).first()["status"] == "FAIL"
    assert quality.check_record_count(sales, expected_count=0).first()["variance"] == 0.0


def test_null_rate_warns_on_empty(empty):
    assert {r["status"] for r in quality.check_null_rate(empty).collect()} == {"WARNING"}


def test_freshness_states(spark, sales):
    stamped = sales.withColumn("ts", F.lit("2024-12-31 00:00:00").cast("timestamp"))
    row = quality.check_freshness(stamped, "ts", "2025-01-01 12:00:00", 24).first()
    assert row["age_hours"] == 36.0 and row["status"] == "FAIL"
    future = quality.check_freshness(stamped, "ts", "2024-12-30 00:00:00", 24).first()
    assert future["age_hours"] == -24.0 and future["status"] == "PASS"
    assert quality.check_freshness(sales, "missing", "2025-01-01 00:00:00").first()["status"] == "ERROR"
    nulls = sales.withColumn("ts", F.lit(None).cast("timestamp"))
    assert quality.check_freshness(nulls, "ts", "2025-01-01 00:00:00").first()["status"] == "WARNING"
    dated = sales.withColumn("d", F.lit(dt.date(2024, 12, 31)))
    assert quality.check_freshness(dated, "d", "2025-01-01 00:00:00").first()["age_hours"] == 24.0


def test_suite_verdict_follows_critical_checks(spark, sales):
    stamped = sales.withColumn("ingested_at", F.lit("2024-12-31 00:00:00").cast("timestamp"))
    dim = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "product_id string")
    checks = [
        quality.record_count_spec(min_count=100),
        quality.null_rate_spec(stamped),
        quality.freshness_spec(stamped, "ingested_at", "2024-12-31 01:00:00"),
        quality.range_rules_spec(stamped, {"sale_amount": {"min": 0.01, "max": 100000}}),
        quality.allowed_values_spec(stamped, {"region": ["North", "South", "East", "West"]}),
    ]
    report = quality.run_checks(stamped, checks).unionByName(quality.referential_integrity(stamped, dim, ["product_id"]))
    rows = {r["check_name"]: r for r in quality.suite_verdict(report).collect()}
    assert rows["record_count"]["status"] == "FAIL" and rows["record_count"]["critical"]
    assert rows["business_rules"]["status"] == "FAIL" and not rows["business_rules"]["critical"]
    assert rows["referential_integrity"]["status"] == "FAIL"
    assert rows["data_freshness"]["status"] == "PASS"
    first = next(iter(rows.values()))
    assert first["overall_status"] == "FAIL"
    assert (first["passed"], first["failed"], first["warnings"], first["errors"]) == (1, 4, 0, 0)
    assert {r["overall_status"] for r in quality.suite_verdict(report, critical=[]).collect()} == {"PASS"}


def test_history_of_runs_can_be_followed(spark, sales, scratch_dir):
    lake = Lakehouse(spark, scratch_dir)
    for day, rows in ((1, sales), (2, sales.limit(5))):
        report = quality.run_checks(rows, [quality.record_count_spec(min_count=6), quality.null_rate_spec(rows, ["sale_amount"], 0.9)])
        verdict = record_run(report, lake, f"run-{day}", dt.datetime(2025, 1, day, tzinfo=dt.timezone.utc))
        assert {r["overall_status"] for r in verdict.collect()} == {"PASS" if day == 1 else "FAIL"}
    trend = quality.history_trend(lake.read("ops", HISTORY_TABLE, HISTORY_SCHEMA)).where("check_name = 'record_count' AND run_id = 'run-2'").first()
    assert (trend["observed"], trend["previous_status"], trend["observed_change"]) == (5.0, "PASS", 5.0 - sales.count())


def test_text_cleaning_trims_only_spaces(spark):
    # Made-up region spellings: padded, tab, no-break space and a German sharp s.
    df = spark.createDataFrame([(" south ",), ("\tEast",), ("West ",), ("",), (None,), ("straße",)], "region string")
    got = [r["region"] for r in cleanse.clean_text(df, ["region"], uppercase=True).collect()]
    assert got == ["SOUTH", "\tEAST", "WEST ", "", None, "STRASSE"]


def test_standardize_dates_is_strict(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("2024-1-5",), ("2024-01-01 00:00:00",), ("",), (None,)], "sale_date string")
    got = [r["sale_date"] for r in cleanse.standardize_dates(df).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_clean_all_order_and_defaults(sales):
    assert cleanse.clean_all(sales).count() == 12
    cleaned = cleanse.clean_all(
        sales,
        keys=cleanse.KEY_COLUMNS,
        dates={"sale_date": "yyyy-MM-dd"},
        text=["region"],
        uppercase=True,
        fills={"sale_amount": "mean", "region": "constant"},
        constants={"region": "UNKNOWN"},
        rules=cleanse.DEFAULT_RULES,
    )
    out = {r["row_id"]: r for r in cleaned.collect()}
    # Mean over the 10 rows left after the null drop that have an amount.
    mean = (100 + 110 + 50 + 50 + 30 - 20 + 10 + 20 + 150000 + 40) / 10
    assert out[7]["sale_amount"] == mean
    assert out[3]["region"] == "SOUTH"
    assert 6 not in out and 12 not in out

"""The quality stage: profile silver for a date and decide whether the run may go on.

Also the checks of the sales pipeline, whose results and observed values are appended to a
history table, so that quality can be followed from run to run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.quality import (
    DEFAULT_ALLOWED_VALUES,
    DEFAULT_MIN_RECORDS,
    DEFAULT_RANGE_RULES,
    PROFILE_COLUMNS,
    RECORD_COUNT,
    allowed_values_spec,
    freshness_spec,
    null_profile,
    null_rate_spec,
    range_rules_spec,
    record_count_spec,
    referential_integrity,
    run_checks,
    suite_verdict,
)
from salesmart.plans.silver import SILVER_LAYER, SILVER_TABLE, read_silver
from salesmart.session import Lakehouse

OPS_LAYER = "ops"
HISTORY_TABLE = "quality_results"


class MissingTableError(RuntimeError):
    """The table a stage needs has not been written."""


def rows_for_date(silver: DataFrame, target_date: str | dt.date | None) -> DataFrame:
    """Silver rows of ``target_date`` if there are any, else the whole table.

    The presence test filters on the partition column, so it reads at most
    one partition and one row.
    """
    if target_date is None or target_date == "":
        return silver
    day = F.lit(str(target_date)).cast("date")
    that_day = silver.where(F.col("sale_date") == day)
    return that_day if that_day.take(1) else silver


def validate(silver: DataFrame, target_date=None, fail_on_critical: bool = False, columns=PROFILE_COLUMNS) -> DataFrame:
    """Per key column: null_count, null_percentage, status, plus the run verdict and records_checked."""
    checked = rows_for_date(silver, target_date)
    profile = null_profile(checked, columns)
    # The verdict is a window over the handful of profile rows, so silver is
    # scanned once rather than once for the rows and again for the verdict.
    everything = Window.partitionBy()
    fails = F.max(F.when(F.col("status") == "FAIL", 1).otherwise(0)).over(everything)
    skipped = F.max(F.when(F.col("status") == "SKIPPED", 1).otherwise(0)).over(everything)
    verdict = F.when((fails == 1) & F.lit(fail_on_critical), "FAILED").when(skipped == 1, "WARNING").otherwise("SUCCESS")
    return profile.select("column_name", "null_count", "null_percentage", "status", verdict.alias("verdict"), "records_checked")


def validate_stored(lake: Lakehouse, target_date=None, fail_on_critical: bool = False) -> DataFrame:
    """``validate`` over the stored silver table; fails when silver does not exist."""
    if not lake.exists(SILVER_LAYER, SILVER_TABLE):
        raise MissingTableError(f"silver table not found at {lake.path(SILVER_LAYER, SILVER_TABLE)}")
    return validate(read_silver(lake), target_date, fail_on_critical)


def sales_report(silver: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """The checks that the sales pipeline runs on silver, one row per check, column and rule."""
    checks = [
        record_count_spec(min_count=DEFAULT_MIN_RECORDS),
        null_rate_spec(silver),
        freshness_spec(silver, "ingested_at", as_of),
        range_rules_spec(silver, DEFAULT_RANGE_RULES),
        allowed_values_spec(silver, DEFAULT_ALLOWED_VALUES),
    ]
    return run_checks(silver, checks).unionByName(referential_integrity(silver, products, ["product_id"]))


HISTORY_SCHEMA = (
    "result_id long, run_id string, checked_at timestamp, check_name string, column_name string, rule string, "
    "status string, observed double, threshold double, row_count long"
)


def record_run(report: DataFrame, lake: Lakehouse, run_id: str, checked_at: dt.datetime | None = None) -> DataFrame:
    """Append every row of a quality report to the history table, with the value observed, and sum the run up.

    ``observed`` is what the check measured: the row count, a share of missing values, an age in
    hours, or the number of rows that break a rule. ``history_trend`` follows these values from run to run.
    """
    when = F.lit(checked_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    counted = F.col("check_name") == RECORD_COUNT
    # A report has a few rows, so windows over all of it are small.
    order = Window.partitionBy().orderBy("check_name", "column_name", "rule")
    rows = report.select(
        (F.unix_micros(when) * 1000 + F.row_number().over(order)).alias("result_id"),
        F.lit(run_id).alias("run_id"),
        when.alias("checked_at"),
        "check_name",
        "column_name",
        "rule",
        "status",
        F.when(counted, F.col("count")).otherwise(F.coalesce("observed", "count")).cast("double").alias("observed"),
        F.when(~counted, F.col("threshold")).alias("threshold"),
        F.max(F.when(counted, F.col("count"))).over(Window.partitionBy()).alias("row_count"),
    )
    lake.write(rows, OPS_LAYER, HISTORY_TABLE, "append")
    history = lake.read(OPS_LAYER, HISTORY_TABLE, HISTORY_SCHEMA)
    return suite_verdict(history.where((F.col("run_id") == run_id) & (F.col("checked_at") == when))).select(F.lit(run_id).alias("run_id"), "*")

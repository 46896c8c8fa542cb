"""Data-quality checks as report rows.

A check contributes aggregate expressions and turns their one-row result
into report rows; ``run_checks`` evaluates any set of checks with a single
scan of the data (one aggregate) and lays the rows out with ``inline``, so
the report is itself a lazy DataFrame. Only referential integrity needs a
second pass, an anti join against the dimension.

Every report row has the fields of ``REPORT_SCHEMA``; each public check
returns a projection of its rows with the columns callers know it by.
Statuses are PASS, FAIL, WARNING, ERROR and SKIPPED.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from salesmart.functions.columns import ALLOWED_REGIONS, hours_between, missing_flag
from salesmart.operators.dedup import dedup_by_key

REPORT_SCHEMA = (
    "check_name string, column_name string, rule string, status string, "
    "observed double, threshold double, count long, latest timestamp"
)

RECORD_COUNT = "record_count"
NULL_PERCENTAGE = "null_percentage"
DATA_FRESHNESS = "data_freshness"
BUSINESS_RULES = "business_rules"
REFERENTIAL_INTEGRITY = "referential_integrity"

# Thresholds the sales pipeline runs with.
DEFAULT_NULL_THRESHOLD = 0.05
DEFAULT_MAX_AGE_HOURS = 24
DEFAULT_MIN_RECORDS = 100
DEFAULT_VARIANCE = 0.10
DEFAULT_RANGE_RULES = {"sale_amount": {"min": 0.01, "max": 100000}}
DEFAULT_ALLOWED_VALUES = {"region": ALLOWED_REGIONS}
# Key columns whose null share the quality stage watches.
PROFILE_COLUMNS = ["transaction_id", "sale_date", "sale_amount", "customer_id", "product_id"]


def _row(
    check: str,
    status: Column,
    column: str | None = None,
    rule: str | None = None,
    observed: Column | None = None,
    threshold: float | None = None,
    count: Column | None = None,
    latest: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.lit(rule).cast("string").alias("rule"),
        status.cast("string").alias("status"),
        (observed if observed is not None else F.lit(None)).cast("double").alias("observed"),
        F.lit(threshold).cast("double").alias("threshold"),
        (count if count is not None else F.lit(None)).cast("long").alias("count"),
        (latest if latest is not None else F.lit(None)).cast("timestamp").alias("latest"),
    )


@dataclass
class CheckSpec:
    """Aggregates a check needs and the report rows it builds from them."""

    aggs: list[Column] = field(default_factory=list)
    rows: list[Column] = field(default_factory=list)


def _fail_if(cond: Column) -> Column:
    return F.when(cond, F.lit("FAIL")).otherwise(F.lit("PASS"))


def record_count_spec(
    expected: int | None = None,
    min_count: int | None = None,
    max_count: int | None = None,
    variance_threshold: float = DEFAULT_VARIANCE,
) -> CheckSpec:
    n = F.col("_rc_n")
    variance = F.lit(0.0)
    if expected is not None and expected > 0:
        variance = F.abs(n - F.lit(expected)) / F.lit(float(expected))
    bad = variance > F.lit(variance_threshold)
    if min_count is not None:
        bad = bad | (n < F.lit(min_count))
    if max_count is not None:
        bad = bad | (n > F.lit(max_count))
    return CheckSpec(
        aggs=[F.count("*").alias("_rc_n")],
        rows=[_row(RECORD_COUNT, _fail_if(bad), observed=variance, threshold=variance_threshold, count=n)],
    )


def null_rate_spec(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = DEFAULT_NULL_THRESHOLD) -> CheckSpec:
    names = [c for c in (columns if columns is not None else df.columns) if c in df.columns]
    n = F.col("_nr_n")
    aggs = [F.count("*").alias("_nr_n")]
    rows = []
    for i, c in enumerate(names):
        aggs.append(F.count_if(missing_flag(df, c)).alias(f"_nr_{i}"))
        rate = F.when(n > 0, F.col(f"_nr_{i}") / n).otherwise(F.lit(0.0))
        status = F.when(n == 0, F.lit("WARNING")).when(rate > F.lit(threshold), F.lit("FAIL")).otherwise(F.lit("PASS"))
        rows.append(_row(NULL_PERCENTAGE, status, column=c, observed=rate, threshold=threshold, count=F.col(f"_nr_{i}")))
    return CheckSpec(aggs=aggs, rows=rows)


def _as_timestamp(df: DataFrame, column: str) -> Column | None:
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, TimestampType):
        return c
    if isinstance(dtype, (TimestampNTZType, DateType)):
        return c.cast("timestamp")
    if isinstance(dtype, StringType):
        return F.try_to_timestamp(c)
    return None


def _as_of_col(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def freshness_spec(
    df: DataFrame,
    timestamp_column: str = "ingested_at",
    as_of: dt.datetime | str | None = None,
    max_age_hours: float = DEFAULT_MAX_AGE_HOURS,
) -> CheckSpec:
    ts = _as_timestamp(df, timestamp_column) if timestamp_column in df.columns else None
    if ts is None:
        return CheckSpec(rows=[_row(DATA_FRESHNESS, F.lit("ERROR"), column=timestamp_column, threshold=max_age_hours)])
    latest = F.col("_fr_latest")
    age = hours_between(_as_of_col(as_of), latest)
    status = F.when(latest.isNull(), F.lit("WARNING")).when(age > F.lit(float(max_age_hours)), F.lit("FAIL")).otherwise(F.lit("PASS"))
    return CheckSpec(
        aggs=[F.max(ts).alias("_fr_latest")],
        rows=[_row(DATA_FRESHNESS, status, column=timestamp_column, observed=age, threshold=max_age_hours, latest=latest)],
    )


def range_rules_spec(df: DataFrame, rules: Mapping[str, Mapping[str, float]] = DEFAULT_RANGE_RULES) -> CheckSpec:
    spec = CheckSpec()
    for i, (c, bounds) in enumerate(rules.items()):
        if c not in df.columns:
            continue
        for side, op in (("min", lambda x, b: x < b), ("max", lambda x, b: x > b)):
            if bounds.get(side) is None:
                continue
            name = f"_rr_{i}_{side}"
            spec.aggs.append(F.count_if(op(F.col(c), F.lit(bounds[side]))).alias(name))
            spec.rows.append(
                _row(BUSINESS_RULES, _fail_if(F.col(name) > 0), column=c, rule=side, threshold=float(bounds[side]), count=F.col(name))
            )
    return spec


def allowed_values_spec(df: DataFrame, rules: Mapping[str, Sequence[object]] = DEFAULT_ALLOWED_VALUES) -> CheckSpec:
    spec = CheckSpec()
    for i, (c, values) in enumerate(rules.items()):
        if c not in df.columns:
            continue
        allowed = [v for v in values if v is not None]
        name = f"_av_{i}"
        spec.aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(allowed)).alias(name))
        spec.rows.append(_row(BUSINESS_RULES, _fail_if(F.col(name) > 0), column=c, rule="allowed_values", count=F.col(name)))
    return spec


def run_checks(df: DataFrame, specs: Sequence[CheckSpec]) -> DataFrame:
    """Evaluate the checks with one aggregate over ``df`` and return their report rows."""
    aggs = [a for s in specs for a in s.aggs] or [F.count("*").alias("_none")]
    rows = [r for s in specs for r in s.rows]
    if not rows:
        return df.sparkSession.createDataFrame([], REPORT_SCHEMA)
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def referential_integrity(df: DataFrame, reference_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Report row counting fact rows whose key is missing from the dimension.

    A NULL key part is an orphan. Fact rows are first counted per key with
    map-side combining, so the anti join sees each key once, however hot;
    Spark picks the join strategy from the dimension's real size.
    """
    keys = list(key_columns)
    per_key = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    orphans = per_key.join(reference_df.select(*keys), keys, "left_anti")
    n = F.col("_ri_n")
    return orphans.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("_ri_n")).select(
        F.inline(F.array(_row(REFERENTIAL_INTEGRITY, _fail_if(n > 0), column=",".join(keys), count=n)))
    )


# Projections callers know each check by.


def check_record_count(df: DataFrame, expected_count=None, min_count=None, max_count=None, variance_threshold=DEFAULT_VARIANCE) -> DataFrame:
    """One row: check_name, actual_count, variance, status."""
    report = run_checks(df, [record_count_spec(expected_count, min_count, max_count, variance_threshold)])
    return report.select("check_name", F.col("count").alias("actual_count"), F.col("observed").alias("variance"), "status")


def check_null_rate(df: DataFrame, columns: Sequence[str] | None = None, threshold: float = DEFAULT_NULL_THRESHOLD) -> DataFrame:
    """One row per column: check_name, column_name, null_count, null_rate, status."""
    report = run_checks(df, [null_rate_spec(df, columns, threshold)])
    return report.select("check_name", "column_name", F.col("count").alias("null_count"), F.col("observed").alias("null_rate"), "status")


def check_freshness(df: DataFrame, timestamp_column: str = "ingested_at", as_of=None, max_age_hours: float = DEFAULT_MAX_AGE_HOURS) -> DataFrame:
    """One row: check_name, latest, age_hours, status."""
    report = run_checks(df, [freshness_spec(df, timestamp_column, as_of, max_age_hours)])
    return report.select("check_name", "latest", F.col("observed").alias("age_hours"), "status")


def check_range_rules(df: DataFrame, rules: Mapping[str, Mapping[str, float]] = DEFAULT_RANGE_RULES) -> DataFrame:
    """One row per (column, 'min'|'max'): check_name, column_name, rule, violations, status."""
    report = run_checks(df, [range_rules_spec(df, rules)])
    return report.select("check_name", "column_name", "rule", F.col("count").alias("violations"), "status")


def check_allowed_values(df: DataFrame, rules: Mapping[str, Sequence[object]] = DEFAULT_ALLOWED_VALUES) -> DataFrame:
    """One row per column: check_name, column_name, rule, violations, status."""
    report = run_checks(df, [allowed_values_spec(df, rules)])
    return report.select("check_name", "column_name", "rule", F.col("count").alias("violations"), "status")


def check_referential_integrity(df: DataFrame, reference_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """One row: check_name, orphan_rows, status."""
    return referential_integrity(df, reference_df, key_columns).select("check_name", F.col("count").alias("orphan_rows"), "status")


def null_profile(df: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, threshold: float = DEFAULT_NULL_THRESHOLD) -> DataFrame:
    """Per column: null_count, null_percentage (share rounded to 4 places), status.

    PASS when the unrounded share is at most ``threshold``, else FAIL;
    SKIPPED for a column the table lacks and for every column of an empty
    table. NaN counts as null only in float columns.
    """
    n = F.col("_np_n")
    aggs = [F.count("*").alias("_np_n")]
    rows = []
    for i, c in enumerate(columns):
        if c in df.columns:
            aggs.append(F.count_if(missing_flag(df, c)).alias(f"_np_{i}"))
            share = F.col(f"_np_{i}") / n
            status = F.when(n == 0, F.lit("SKIPPED")).when(share > F.lit(threshold), F.lit("FAIL")).otherwise(F.lit("PASS"))
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_np_{i}").cast("long").alias("null_count"),
                    F.when(n > 0, F.round(share, 4)).cast("double").alias("null_percentage"),
                    status.alias("status"),
                )
            )
        else:
            rows.append(
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(None).cast("long").alias("null_count"),
                    F.lit(None).cast("double").alias("null_percentage"),
                    F.lit("SKIPPED").alias("status"),
                )
            )
    return df.agg(*aggs).select(F.inline(F.array(*rows)), n.alias("records_checked"))


def quality_gate(profile: DataFrame, fail_on_critical: bool = False) -> DataFrame:
    """Reduce a null profile to one verdict with the rows checked.

    FAILED when a column FAILs and ``fail_on_critical``; else WARNING when a
    column was SKIPPED; else SUCCESS. ``failed_checks`` shows the FAIL count
    beside the verdict, since failures alone do not stop a run unless asked.
    """
    fails = F.count_if(F.col("status") == "FAIL")
    skipped = F.count_if(F.col("status") == "SKIPPED")
    verdict = F.when((fails > 0) & F.lit(fail_on_critical), F.lit("FAILED")).when(skipped > 0, F.lit("WARNING")).otherwise(F.lit("SUCCESS"))
    return profile.agg(verdict.alias("verdict"), F.max("records_checked").alias("records_checked"), fails.alias("failed_checks"))


def check_status(report: DataFrame) -> DataFrame:
    """One status per check_name: FAIL if any row fails, else ERROR, WARNING, PASS in that order."""
    rank = (
        F.when(F.col("status") == "FAIL", 4)
        .when(F.col("status") == "ERROR", 3)
        .when(F.col("status") == "WARNING", 2)
        .when(F.col("status") == "SKIPPED", 1)
        .otherwise(0)
    )
    worst = report.groupBy("check_name").agg(F.max(rank).alias("_r"))
    return worst.select(
        "check_name",
        F.when(F.col("_r") == 4, "FAIL").when(F.col("_r") == 3, "ERROR").when(F.col("_r") == 2, "WARNING").when(F.col("_r") == 1, "SKIPPED").otherwise("PASS").alias("status"),
    )


DEFAULT_CRITICAL = (RECORD_COUNT, NULL_PERCENTAGE, DATA_FRESHNESS)


def suite_verdict(report: DataFrame, critical: Sequence[str] = DEFAULT_CRITICAL) -> DataFrame:
    """Sum up a report of any checks: one row per check, with the verdict on the whole.

    ``overall_status`` is FAIL when a check named in ``critical`` fails, else PASS; passed, failed, warnings
    and errors count checks. ``report`` is what ``run_checks`` or ``referential_integrity`` gives, or both in one.
    """
    checks = check_status(report).withColumn("critical", F.col("check_name").isin(list(critical)))
    # The totals are windows over the few checks, so the data behind the report is scanned once.
    everything = Window.partitionBy()
    stopped = F.max(F.col("critical") & (F.col("status") == "FAIL")).over(everything)
    counts = {"passed": "PASS", "failed": "FAIL", "warnings": "WARNING", "errors": "ERROR"}
    return checks.select(
        "check_name",
        "status",
        "critical",
        F.when(stopped, "FAIL").otherwise("PASS").alias("overall_status"),
        *[F.count_if(F.col("status") == status).over(everything).alias(name) for name, status in counts.items()],
    )


def history_trend(results: DataFrame) -> DataFrame:
    """Every check of every run with the status and the change of the observed value since the run before.

    A series is a (check_name, column_name, rule). Of a run's repeated results the newest counts. A
    series grows by a row per run for ever, so it is windowed in stretches of 30 days, and each stretch is
    handed the last result before it.
    """
    series = ["check_name", "column_name", "rule"]
    newest = dedup_by_key(results, ["run_id", *series], "checked_at", "latest", [("result_id", "desc")])
    rows = newest.withColumn("_stretch", F.floor(F.unix_seconds("checked_at") / (30 * 86_400)))
    last = rows.groupBy(*series, "_stretch").agg(F.max(F.struct("checked_at", "result_id", "status", "observed")).alias("_last"))
    handed = last.withColumn("_last", F.lag("_last").over(Window.partitionBy(*series).orderBy("_stretch")))
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"h.{c}")) for c in [*series, "_stretch"]])
    joined = rows.alias("r").join(handed.alias("h"), same).select("r.*", "h._last")
    within = Window.partitionBy(*series, "_stretch").orderBy("checked_at", "result_id")
    before = F.coalesce(F.lag(F.struct("status", "observed")).over(within), F.when(F.col("_last").isNotNull(), F.struct("_last.status", "_last.observed")))
    moved = joined.withColumn("_before", before)
    return moved.select("run_id", *series, "checked_at", "status", "observed", F.col("_before.status").alias("previous_status"), (F.col("observed") - F.col("_before.observed")).alias("observed_change"))


def daily_volume_check(days: DataFrame, weeks: int = 8, tolerance: float = 0.1, spreads: float = 5.0) -> DataFrame:
    """Check each day's row count against what its weekday's history leads one to expect.

    ``days`` has a row per loaded day: ``load_date`` and ``actual_count``; days missing in between count as 0.
    ``expected_count`` is the median of the same weekday in the ``weeks`` before, ``spread`` the median
    distance from it; both shrug off single bad loads, and weekends are compared with weekends. A day fails if it
    is off by more than ``tolerance`` and by more than ``spreads`` times the spread. Days with a shorter history are 'SKIPPED'.
    """
    span = days.agg(F.min("load_date").alias("a"), F.max("load_date").alias("b")).where("a IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("a", "b")).alias("load_date"))
    counted = calendar.join(days, "load_date", "left").select("load_date", F.coalesce("actual_count", F.lit(0)).cast("long").alias("actual_count"))
    before = Window.partitionBy(F.weekday("load_date")).orderBy("load_date").rowsBetween(-weeks, -1)

    def median(values: Column) -> Column:
        ordered = F.array_sort(values)
        return (F.get(ordered, F.lit((weeks - 1) // 2)) + F.get(ordered, F.lit(weeks // 2))) / 2.0

    history = counted.withColumn("_past", F.collect_list("actual_count").over(before))
    expected = history.withColumn("expected_count", F.when(F.size("_past") == weeks, median(F.col("_past"))))
    spread = median(F.transform("_past", lambda n: F.abs(n - F.col("expected_count"))))
    off = F.abs(F.col("actual_count") - F.col("expected_count"))
    failed = (off > tolerance * F.col("expected_count")) & (off > spreads * F.col("spread"))
    status = F.when(F.col("expected_count").isNull(), "SKIPPED").when(failed, "FAIL").otherwise("PASS")
    return expected.withColumn("spread", spread).select("load_date", "actual_count", "expected_count", "spread", status.alias("status"))

"""Gold: the summary tables of silver, kept current day by day, and their reconciliation with silver.

Gold can be built from all of silver at once, or kept current: two tables hold partial
sums, counts and extremes per sale day, by product and by customer. When silver changes,
the days it touched are noted, and only those days are read again; the summaries are then
merged from the partial results, which no correction can leave with an outdated extreme.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.summaries import all_summaries
from salesmart.plans.silver import in_dates, read_silver
from salesmart.session import Lakehouse

GOLD_LAYER = "gold"


#: The summaries that gold always holds; the weekly one is built on request.
GOLD_TABLES = ("daily_summary", "monthly_summary", "product_summary", "customer_summary")


def gold_frames(silver: DataFrame, weekly: bool = False) -> dict[str, DataFrame]:
    """The gold summaries of silver, by table name, unsorted (tables have no order)."""
    return all_summaries(silver, [*GOLD_TABLES, *["weekly_summary"] * weekly], ordered=False)


def build_gold(silver: DataFrame, lake: Lakehouse, weekly: bool = False) -> DataFrame:
    """Write each gold table unpartitioned, replacing old contents; report what was written.

    One row per table: table_name, row_count, total_revenue, read back from
    the written tables. Summaries are small (one row per key), so the report
    costs a scan of gold, not of silver.
    """
    return _store(gold_frames(silver, weekly), lake)


def _store(frames: dict[str, DataFrame], lake: Lakehouse) -> DataFrame:
    reports = []
    for name, frame in frames.items():
        lake.write(frame, GOLD_LAYER, name, "overwrite")
        written = lake.read(GOLD_LAYER, name, frame.schema)
        reports.append(
            written.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.sum("total_revenue").cast("double").alias("total_revenue"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


#: Partial results per sale day: the table and the key that each day is broken down by.
PARTS = {"product_days": "product_id", "customer_days": "customer_id"}
OPS_LAYER = "ops"
STALE_DAYS = "stale_gold_days"


def day_parts(silver: DataFrame, key: str) -> DataFrame:
    """What the sales of each day and ``key`` add to any summary, small enough to merge on demand.

    The days are dealt out once, for the sums and for the table that is partitioned by day.
    """
    amount = F.col("sale_amount")
    # With a number, Spark does not join these narrow rows into few large tasks.
    tasks = int(silver.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return silver.select("sale_date", key, "sale_amount", "quantity").repartition(tasks, "sale_date").groupBy("sale_date", key).agg(
        F.sum(amount).alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("sales"),
        F.count(amount).alias("amounts"),
        F.max(amount).alias("largest"),
        F.min(amount).alias("smallest"),
    )


def merged_frames(products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The gold summaries from partial results, with the columns that ``gold_frames`` gives them."""

    def measures(quantity: str, average: str) -> list[Column]:
        return [
            F.sum("revenue").cast("double").alias("total_revenue"),
            F.sum("quantity").cast("long").alias(quantity),
            F.sum("sales").cast("long").alias("transaction_count"),
            F.try_divide(F.sum("revenue"), F.sum("amounts")).cast("double").alias(average),
        ]

    extremes = lambda name: [F.max("largest").alias(f"max_{name}"), F.min("smallest").alias(f"min_{name}")]
    sales = measures("total_quantity", "avg_transaction_value")
    month = [F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")]
    dates = [F.min("sale_date").alias("first_purchase_date"), F.max("sale_date").alias("last_purchase_date")]
    return {
        "daily_summary": products.groupBy("sale_date").agg(*sales, *extremes("transaction_value")),
        "monthly_summary": products.groupBy(*month).agg(*sales),
        "product_summary": products.groupBy("product_id").agg(*measures("total_quantity_sold", "avg_sale_price"), *extremes("sale_price")),
        "customer_summary": customers.groupBy("customer_id").agg(*measures("total_quantity_purchased", "avg_transaction_value"), *dates),
    }


def note_stale_days(lake: Lakehouse, days: Sequence[dt.date | None]) -> None:
    """Remember that silver is about to change on ``days``, so that gold catches up even after a stop in between."""
    if days:
        lake.write(lake.spark.createDataFrame([(d,) for d in days], "sale_date date"), OPS_LAYER, STALE_DAYS, "append")


def refresh_gold(lake: Lakehouse, everything: bool = False) -> DataFrame:
    """Bring gold up to date with stored silver, reading only the days noted as changed; report like ``build_gold``.

    With ``everything``, or on the first run, all days count as changed.
    """
    silver, stale = read_silver(lake), None
    if not everything and all(lake.exists(GOLD_LAYER, t) for t in PARTS):
        noted = lake.read(OPS_LAYER, STALE_DAYS, "sale_date date") if lake.exists(OPS_LAYER, STALE_DAYS) else None
        stale = [] if noted is None else [r[0] for r in noted.distinct().collect()]
        silver = in_dates(silver, stale)
    parts = []
    for table, key in PARTS.items():
        fresh = day_parts(silver, key)
        if stale is None:
            lake.write(fresh, GOLD_LAYER, table, "overwrite", ["sale_date"], rebalance=False)
        elif stale:
            lake.replace_partitions(fresh, GOLD_LAYER, table, "sale_date", stale, found=silver, rebalance=False)
        parts.append(lake.read(GOLD_LAYER, table, fresh.schema))
    report = _store(merged_frames(*parts), lake)
    lake.write(lake.spark.createDataFrame([], "sale_date date"), OPS_LAYER, STALE_DAYS)
    return report


def reconcile(silver: DataFrame, summaries: dict[str, DataFrame], tolerance: float = 1e-9) -> DataFrame:
    """Check each summary adds up to silver's revenue and row count.

    One row per summary: revenue (sum of its total_revenue), transactions
    (sum of its transaction_count), matches (transactions equal silver's
    rows and revenue equal silver's amount total within ``tolerance``
    relative; NaN totals match only NaN).
    """
    truth = silver.agg(F.count("*").alias("_rows"), F.sum("sale_amount").cast("double").alias("_revenue"))
    parts = [
        frame.agg(
            F.lit(name).alias("summary"),
            F.sum("total_revenue").cast("double").alias("revenue"),
            F.sum("transaction_count").cast("long").alias("transactions"),
        )
        for name, frame in summaries.items()
    ]
    totals = reduce(DataFrame.unionByName, parts).crossJoin(F.broadcast(truth))
    rev, ref = F.col("revenue"), F.col("_revenue")
    both_nan = F.isnan(rev) & F.isnan(ref)
    close = ~F.isnan(rev) & ~F.isnan(ref) & (F.abs(rev - ref) <= F.lit(tolerance) * F.greatest(F.abs(ref), F.lit(1e-300)))
    same = F.coalesce(rev == ref, F.lit(False)) | both_nan | close
    matches = (F.coalesce(F.col("transactions"), F.lit(0)) == F.col("_rows")) & F.coalesce(same | (rev.isNull() & ref.isNull()), F.lit(False))
    return totals.select("summary", "revenue", "transactions", matches.alias("matches"))

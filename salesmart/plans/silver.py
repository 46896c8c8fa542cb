"""Bronze to silver: cleanse, parse dates, keep the latest version, add revenue.

The whole transform is one lazy chain with a single shuffle (the dedup
window on ``transaction_id``). Silver is stored partitioned by
``sale_date`` so date-bounded readers prune to the days they need.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from salesmart.functions.columns import ISO_DATE, parse_date, parse_sale_date, utc_date
from salesmart.operators.cleanse import DEFAULT_RULES, KEY_COLUMNS, filter_valid, validity
from salesmart.operators.dedup import dedup_by_key
from salesmart.operators.summaries import revenue_columns
from salesmart.session import Lakehouse, Scratch

SILVER_LAYER = "silver"
SILVER_TABLE = "sales"

# The silver columns, in order.
SILVER_COLUMNS = [
    "row_id",
    "transaction_id",
    "sale_date",
    "customer_id",
    "product_id",
    "store_id",
    "sale_amount",
    "quantity",
    "region",
    "discount",
    "source_file",
    "ingested_at",
    "net_revenue",
    "unit_price",
]

SILVER_SCHEMA = (
    "row_id long, transaction_id string, sale_date date, customer_id string, product_id string, store_id string, sale_amount double, "
    "quantity long, region string, discount double, source_file string, ingested_at timestamp, net_revenue double, unit_price double"
)

# When dates have more files than this on average, those that change are written anew in as few as their size needs.
MOST_FILES = 8

DaysCallback = Callable[[list[dt.date | None]], None]

# Later loads win; the load sequence number settles equal dates.
DEFAULT_TIEBREAK = (("row_id", "desc"),)


def cleanse_for_silver(bronze: DataFrame) -> DataFrame:
    """Drop rows missing every key column, then rows failing the sale rules."""
    return filter_valid(bronze.where(~_no_key()), DEFAULT_RULES)


def _no_key() -> Column:
    """Whether every key column is NULL; NaN is a value here, which the sale rules let pass."""
    return functools.reduce(lambda a, b: a & b, [F.col(c).isNull() for c in KEY_COLUMNS])


def _dated(df: DataFrame) -> DataFrame:
    if isinstance(df.schema["sale_date"].dataType, DateType):
        return df
    return df.withColumn("sale_date", parse_sale_date("sale_date"))


def silver_rows(bronze: DataFrame, tiebreak: Sequence[tuple[str, str]] = DEFAULT_TIEBREAK) -> DataFrame:
    """Silver rows from bronze rows.

    1. drop rows whose transaction_id, sale_date and sale_amount are all NULL;
    2. keep sale_amount > 0 and quantity >= 0 (NULL fails, NaN passes);
    3. parse sale_date as yyyy-MM-dd, else MM/dd/yyyy, else NULL;
    4. keep one row per transaction_id (all NULL ids are one group): the
       latest date, NULL dates last, then ``tiebreak``;
    5. add net_revenue = sale_amount * quantity and unit_price =
       sale_amount / quantity rounded half up to 2 places.

    Rerunning on its own output changes nothing.
    """
    tb = [t for t in tiebreak if t[0] in bronze.columns]
    deduped = dedup_by_key(_dated(cleanse_for_silver(bronze)), ["transaction_id"], "sale_date", "latest", tb)
    return revenue_columns(deduped.drop("net_revenue", "unit_price"), scale=2)


# Rows without a date are spread over so many tasks; a day's sales lie in one.
UNDATED_PARTS = 64


def silver_rows_by_date(bronze: DataFrame, tiebreak: Sequence[tuple[str, str]] = DEFAULT_TIEBREAK) -> DataFrame:
    """The rows of ``silver_rows`` with each sale date's rows in one task, for a table partitioned by date.

    Whole rows are shuffled once, by date. Which dates of a transaction lost to a later one is found from ids and
    dates alone; a marker then leads the rows of that transaction and date, so that none of them is kept.
    """
    tb = [t for t in tiebreak if t[0] in bronze.columns]
    rows = _dated(cleanse_for_silver(bronze)).drop("net_revenue", "unit_price")
    by_date = Window.partitionBy("transaction_id").orderBy(F.col("sale_date").desc_nulls_last())
    # Dealt out before they are sorted, so that a scan task holds no sorted copy of its files.
    dates = rows.select("transaction_id", "sale_date").repartition("transaction_id").withColumn("_place", F.rank().over(by_date))
    lost = dates.where("_place > 1").select("transaction_id", "sale_date").distinct().withColumn("_lost", F.lit(1))
    part = F.when(F.col("sale_date").isNull(), F.pmod(F.xxhash64("transaction_id"), F.lit(UNDATED_PARTS)))
    marked = rows.withColumn("_lost", F.lit(0)).unionByName(lost, allowMissingColumns=True).withColumn("_part", part)
    kept = dedup_by_key(marked.repartition("sale_date", "_part"), ["sale_date", "_part", "transaction_id"], "_lost", "latest", tb)
    return revenue_columns(kept.where("_lost = 0").drop("_lost", "_part"), scale=2)


def run_funnel(bronze: DataFrame) -> DataFrame:
    """One row: bronze_records, cleansed_records, deduped_records, duplicates_removed.

    Computed by one aggregate over bronze: the deduplicated count is the
    number of distinct transaction ids among cleansed rows, with all NULL
    ids counting as one.
    """
    kept = ~_no_key() & validity(bronze, DEFAULT_RULES)
    tid = F.col("transaction_id")
    funnel = bronze.agg(
        F.count("*").alias("bronze_records"),
        F.count_if(kept).alias("cleansed_records"),
        (F.count_distinct(F.when(kept, tid)) + F.coalesce(F.max(F.when(kept & tid.isNull(), 1).otherwise(0)), F.lit(0))).cast("long").alias("deduped_records"),
    )
    return funnel.withColumn("duplicates_removed", F.col("cleansed_records") - F.col("deduped_records"))


def rejection() -> Column:
    """Why a bronze row cannot reach silver: 'empty', 'bad_amount' or 'bad_quantity'; NULL for valid rows."""
    fails = lambda rule: ~F.coalesce(F.expr(rule), F.lit(False))
    return F.when(_no_key(), "empty").when(fails("sale_amount > 0"), "bad_amount").when(fails("quantity >= 0"), "bad_quantity")


def trace_rows(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per bronze row its ``outcome``, and the ``silver_row_id`` of the row that silver has for its transaction.

    The outcome is 'silver', the reason of ``rejection``, or 'superseded' if another row of the transaction won.
    Rows without an id are one transaction; they meet its one silver row where they are, not in one task.
    """
    rows = bronze.select("row_id", "transaction_id", rejection().alias("_reason"))
    winners = silver.select(F.col("transaction_id").alias("_id"), F.col("row_id").alias("silver_row_id"))
    named = rows.where("transaction_id IS NOT NULL").join(winners, F.col("transaction_id") == F.col("_id"), "left")
    nameless = rows.where("transaction_id IS NULL").join(F.broadcast(winners.where("_id IS NULL")), F.lit(True), "left")
    traced = named.unionByName(nameless)
    outcome = F.when(F.col("row_id") == F.col("silver_row_id"), "silver").otherwise(F.coalesce("_reason", F.lit("superseded")))
    return traced.select("row_id", outcome.alias("outcome"), "silver_row_id")


def version_history(bronze: DataFrame) -> DataFrame:
    """Every row that silver has shown on some load day, with the days between which it was current.

    ``valid_from`` is the UTC load day on which the row won its transaction and ``valid_to`` the day on which
    another took its place (NULL while current). Each transaction keeps one
    row per load day before the versions are compared, so a window never holds more than its load days.
    """
    rows = _dated(cleanse_for_silver(bronze)).withColumn("valid_from", utc_date("ingested_at")).where("valid_from IS NOT NULL")
    daily = dedup_by_key(rows, ["transaction_id", "valid_from"], "sale_date", "latest", DEFAULT_TIEBREAK)
    days = Window.partitionBy("transaction_id").orderBy("valid_from")
    # Structs compare field by field and NULL is least, so a row without a date loses.
    own = F.struct("sale_date", "row_id")
    best = daily.withColumn("_own", own).withColumn("_before", F.max(own).over(days.rowsBetween(Window.unboundedPreceding, -1)))
    won = best.where("_before IS NULL OR _own > _before").withColumn("valid_to", F.lead("valid_from").over(days))
    return won.select("row_id", "transaction_id", "sale_date", "sale_amount", "quantity", "valid_from", "valid_to")


def write_silver(silver: DataFrame, lake: Lakehouse, table: str = SILVER_TABLE) -> str:
    """Replace the silver table, partitioned by sale_date.

    A full replacement: partitions left without rows disappear, so no
    transaction can sit in two date partitions afterwards.
    """
    return lake.write(silver.drop(*_MEASURES), SILVER_LAYER, table, "overwrite", ["sale_date"], derive=_measured(silver.columns))


def build_silver(bronze: DataFrame, lake: Lakehouse, tiebreak: Sequence[tuple[str, str]] = DEFAULT_TIEBREAK, columns: Sequence[str] | None = None) -> StructType:
    """Replace the silver table with the ``silver_rows`` of bronze, or some of their columns; returns the table's schema."""
    silver = silver_rows_by_date(bronze, tiebreak).select(*(columns or ["*"]))
    lake.write(silver, SILVER_LAYER, SILVER_TABLE, "overwrite", ["sale_date"], rebalance=False)
    return silver.schema


_MEASURES = ("net_revenue", "unit_price")


def _measured(columns: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Adds the revenue measures again to rows that were shuffled without them."""
    return lambda rows: revenue_columns(rows, scale=2).select(columns)


def read_silver(lake: Lakehouse, table: str = SILVER_TABLE, schema=None) -> DataFrame:
    """The silver table with its columns in silver order; fails if it does not exist.

    The schema is given, because a table without rows has no file to infer it from.
    """
    df = lake.read(SILVER_LAYER, table, schema or SILVER_SCHEMA)
    return df.select(*[c for c in SILVER_COLUMNS if c in df.columns], *[c for c in df.columns if c not in SILVER_COLUMNS])


def latest_updates(updates: DataFrame) -> DataFrame:
    """The newest correction of each transaction: greatest updated_at, then update_id."""
    return dedup_by_key(updates, ["transaction_id"], "updated_at", "latest", [("update_id", "desc")])


def updates_as_silver(updates: DataFrame, like: DataFrame) -> DataFrame:
    """Correction rows in silver layout: parsed date, recomputed revenue, no row_id."""
    rows = updates.select(
        F.lit(None).cast("long").alias("row_id"),
        "transaction_id",
        parse_date("sale_date", ISO_DATE).alias("sale_date"),
        "customer_id",
        "product_id",
        "store_id",
        "sale_amount",
        "quantity",
        "region",
        "discount",
        F.lit(None).cast("string").alias("source_file"),
        F.col("updated_at").alias("ingested_at"),
    )
    rows = revenue_columns(rows, scale=2)
    return rows.select(*[F.col(c).cast(like.schema[c].dataType) for c in like.columns])


def merge_rows(silver: DataFrame, updates: DataFrame) -> DataFrame:
    """Silver after an upsert of the correction feed (a pure function of both).

    The newest update per transaction replaces that transaction's silver row
    or is added when silver lacks it; other rows stay. Corrections are not
    validated. Merging the same feed twice gives the same rows.
    """
    newest = updates_as_silver(latest_updates(updates), silver)
    kept = silver.join(newest.select("transaction_id"), "transaction_id", "left_anti")
    return kept.unionByName(newest)


def replace_transactions(lake: Lakehouse, newest: DataFrame, table: str = SILVER_TABLE, null_is_id: bool = False, before_write: DaysCallback | None = None, gone: DataFrame | None = None) -> list[dt.date | None]:
    """Put ``newest`` (one row per transaction) in the place of those transactions' stored silver rows.

    Only the date partitions that lose or gain a row are read whole and
    rewritten; their dates are returned. A date whose last row moved away ends up empty. A rerun rewrites the same partitions
    with the same rows. With ``null_is_id`` the rows without an id are one transaction. ``before_write`` is told the dates before they change.
    Transactions of ``gone`` (their ``transaction_id``) leave silver even if ``newest`` has no row for them.
    """
    silver = read_silver(lake, table)
    with Scratch(lake.spark, "silver-upsert") as scratch:
        newest = scratch.stage(newest)
        ids = newest.select(F.col("transaction_id").alias("_id"))
        if gone is not None:
            ids = scratch.stage(ids.union(gone.select("transaction_id")).distinct())
        same = F.col("transaction_id").eqNullSafe(F.col("_id")) if null_is_id else F.col("transaction_id") == F.col("_id")
        # Found by two columns, so that whole rows are compared with these few ids only.
        replaced = scratch.stage(silver.select("transaction_id", "sale_date").join(ids, same, "left_semi"))
        dates = [r[0] for r in replaced.select("sale_date").union(newest.select("sale_date")).distinct().collect()]
        if before_write is not None:
            before_write(dates)
        # Literal dates prune the scan to the touched partitions.
        kept = in_dates(silver, dates).join(replaced.select(F.col("transaction_id").alias("_id")), same, "left_anti")
        # Stored rows lie together by date, so only new ones are dealt out, until there are many files to join.
        files = silver.inputFiles()
        scattered = len(files) > MOST_FILES * len({os.path.dirname(f) for f in files})
        rows = kept.unionByName(newest if scattered else newest.hint("rebalance", "sale_date"))
        lake.replace_partitions(rows.drop(*_MEASURES), SILVER_LAYER, table, "sale_date", dates, rebalance=scattered, derive=_measured(silver.columns))
    return dates


def in_dates(silver: DataFrame, dates: Sequence[dt.date | None]) -> DataFrame:
    """Silver rows whose sale_date is one of ``dates``, where None stands for rows without a date."""
    known = F.col("sale_date").isin([d for d in dates if d is not None])
    return silver.where(known | F.col("sale_date").isNull() if None in dates else known)


def merge_updates(lake: Lakehouse, updates: DataFrame, table: str = SILVER_TABLE, before_write: DaysCallback | None = None) -> list[dt.date | None]:
    """Upsert the correction feed into the stored silver table; returns the dates rewritten."""
    return replace_transactions(lake, updates_as_silver(latest_updates(updates), read_silver(lake, table)), table, before_write=before_write)


def add_bronze_rows(lake: Lakehouse, rows: DataFrame, tiebreak: Sequence[tuple[str, str]] = DEFAULT_TIEBREAK, table: str = SILVER_TABLE, before_write: DaysCallback | None = None) -> list[dt.date | None]:
    """Bring stored silver up to date with newly loaded bronze rows; returns the dates rewritten.

    Silver holds the winner of all earlier rows of a transaction, so the new rows only
    compete with that one: earlier bronze rows are not read again. ``tiebreak`` may
    also name ``_new``, 1 in new rows and 0 in stored ones.
    """
    silver = read_silver(lake, table)
    fresh = _dated(cleanse_for_silver(rows)).withColumn("_new", F.lit(1))
    ids = fresh.select(F.col("transaction_id").alias("_id")).distinct()
    same = F.col("transaction_id").eqNullSafe(F.col("_id"))
    with Scratch(lake.spark, "silver-rivals") as scratch:
        # The ids that both sides have are few, so silver's whole rows need not be shuffled to find them.
        shared = scratch.stage(silver.select("transaction_id").join(ids, same, "left_semi").withColumnRenamed("transaction_id", "_id"))
        stored = silver.join(shared, same, "left_semi").withColumn("_new", F.lit(0))
        # Equal rows keep the stored one's place, so a rerun changes nothing.
        winners = dedup_by_key(fresh.unionByName(stored, allowMissingColumns=True), ["transaction_id"], "sale_date", "latest", tiebreak)
        return replace_transactions(lake, revenue_columns(winners, scale=2).select(silver.columns), table, null_is_id=True, before_write=before_write)


def transform(spark: SparkSession, bronze: DataFrame, lake: Lakehouse, tiebreak=DEFAULT_TIEBREAK) -> DataFrame:
    """Build and store silver from bronze; returns the stored table."""
    return read_silver(lake, schema=build_silver(bronze, lake, tiebreak))

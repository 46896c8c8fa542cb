"""Tables for dashboards: sales with all their attributes, and stored summaries of each day's amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.gold import GOLD_LAYER
from salesmart.session import Lakehouse

REPORTING_TABLE = "sales_report"
AMOUNT_SKETCHES = "daily_amount_sketches"
# Gives ranks within about half a percent of the values, in some 24 KB a day at most.
SKETCH_SIZE = 1000


def shopper_of(sales: DataFrame, shoppers: DataFrame) -> DataFrame:
    """For each spelling of ``customer_id`` in the sales, the shopper meant and their loyalty tier.

    An exact match wins over one after trimming spaces and upper-casing. Spellings of nobody are left out.
    """
    known = shoppers.select(F.col("customer_id").alias("shopper_id"), "loyalty_tier")
    spellings = sales.select("customer_id").where("customer_id IS NOT NULL").distinct()
    exact = spellings.join(known, F.col("customer_id") == F.col("shopper_id"))
    others = spellings.join(known, F.col("customer_id") == F.col("shopper_id"), "left_anti")
    return exact.unionByName(others.join(known, F.upper(F.trim("customer_id")) == F.col("shopper_id")))


def reporting_rows(silver: DataFrame, products: DataFrame, stores: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Every silver sale once, with the attributes of its product, store and shopper; NULL where an id is unknown."""
    sales = silver.select("transaction_id", "sale_date", "product_id", "store_id", "sale_amount", "quantity", "net_revenue", "customer_id")
    wide = (
        sales.join(products.select("product_id", "category", "brand"), "product_id", "left")
        .join(stores.select("store_id", F.col("region").alias("store_region"), "city"), "store_id", "left")
        .join(shopper_of(sales, shoppers), "customer_id", "left")
    )
    return wide.select(*[c for c in sales.columns if c != "customer_id"], "category", "brand", "store_region", "city", "shopper_id", "loyalty_tier")


def publish_report(rows: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replace the reporting table, partitioned by sale date, and return it as stored."""
    lake.write(rows, GOLD_LAYER, REPORTING_TABLE, "overwrite", ["sale_date"])
    return lake.read(GOLD_LAYER, REPORTING_TABLE, rows.schema).select(*rows.columns)


def store_amount_sketches(silver: DataFrame, lake: Lakehouse) -> DataFrame:
    """Store one sketch of bounded size of each day's sale amounts (neither NULL nor NaN), and return the table."""
    amounts = silver.where("sale_date IS NOT NULL AND sale_amount IS NOT NULL AND NOT isnan(sale_amount)")
    days = amounts.groupBy("sale_date").agg(F.count("*").alias("amounts"), F.kll_sketch_agg_double("sale_amount", SKETCH_SIZE).alias("sketch"))
    lake.write(days, GOLD_LAYER, AMOUNT_SKETCHES)
    return lake.read(GOLD_LAYER, AMOUNT_SKETCHES, days.schema)


def trailing_percentiles(sketches: DataFrame, days: int, shares: Sequence[float]) -> DataFrame:
    """For each day with a sketch, percentiles of the amounts of the ``days`` days up to it, from the sketches alone.

    Each percentile, named like ``p50``, is one of the amounts, at a rank within one percent of the one asked for.
    """
    # A day's sketch counts for that day and the ones after it.
    spread = sketches.withColumn("sale_date", F.explode(F.sequence("sale_date", F.date_add("sale_date", days - 1))))
    windows = spread.join(sketches.select("sale_date"), "sale_date", "left_semi")
    merged = windows.groupBy("sale_date").agg(F.sum("amounts").alias("amounts"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("_sketch"))
    found = [F.kll_sketch_get_quantile_double("_sketch", F.lit(float(s))).alias(f"p{round(100 * s)}") for s in shares]
    return merged.select("sale_date", "amounts", *found)

"""Revenue columns and summary jobs over silver rows of sale_records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.jobs.common import SILVER_CTE, sales, silver, table, unit_price_sql
from salesmart.operators import summaries
from salesmart.plans.gold import reconcile
from salesmart.session import stage


def revenue_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """net_revenue less discount and unit_price rounded to cents, for every sale row."""
    out = summaries.revenue_columns(sales(spark, sf_dir), discount_column="discount", scale=2)
    return out.select("row_id", "net_revenue", "unit_price")


NET_REVENUE_WITH_DISCOUNT_SQL = f"""SELECT row_id, sale_amount * quantity - discount AS net_revenue,
  {unit_price_sql('sale_amount', 'quantity')} AS unit_price
FROM sale_records"""


def revenue_columns_unrounded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """net_revenue without discount and the exact unit_price, for every sale row."""
    out = summaries.revenue_columns(sales(spark, sf_dir), scale=None)
    return out.select("row_id", "net_revenue", "unit_price")


NET_REVENUE_UNROUNDED_SQL = """SELECT row_id, sale_amount * quantity AS net_revenue,
  CASE WHEN quantity IS NULL OR quantity = 0 THEN NULL ELSE sale_amount / quantity END AS unit_price
FROM sale_records"""


_MEASURES_SQL = """sum(sale_amount) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS {qty},
  count(*) AS transaction_count, avg(sale_amount) AS {avg}"""


def _measures(qty: str = "total_quantity", avg: str = "avg_transaction_value") -> str:
    return _MEASURES_SQL.format(qty=qty, avg=avg)


def daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per silver sale_date: revenue, quantity, count, average, largest and smallest sale."""
    return summaries.daily_summary(silver(spark, sf_dir))


DAILY_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT sale_date, {_measures()}, max(sale_amount) AS max_transaction_value, min(sale_amount) AS min_transaction_value
FROM silver GROUP BY sale_date"""


def weekly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (calendar year, ISO week) of silver sale_date: revenue, quantity, count, average."""
    return summaries.weekly_summary(silver(spark, sf_dir))


WEEKLY_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(weekofyear(sale_date) AS INTEGER) AS week, {_measures()}
FROM silver GROUP BY 1, 2"""


def weekly_summary_iso_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (ISO week-numbering year, ISO week): revenue, quantity, count, average."""
    return summaries.weekly_summary(silver(spark, sf_dir), iso_year=True)


ISO_WEEKLY_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(isoyear(sale_date) AS INTEGER) AS year, CAST(weekofyear(sale_date) AS INTEGER) AS week, {_measures()}
FROM silver GROUP BY 1, 2"""


def monthly_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (year, month) of silver sale_date: revenue, quantity, count, average."""
    return summaries.monthly_summary(silver(spark, sf_dir))


MONTHLY_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, {_measures()}
FROM silver GROUP BY 1, 2"""


def monthly_clean_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue and count after dropping empty, invalid and duplicate sales."""
    return summaries.monthly_summary(silver(spark, sf_dir)).select("year", "month", "total_revenue", "transaction_count")


MONTHLY_CLEAN_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
  sum(sale_amount) AS total_revenue, count(*) AS transaction_count
FROM silver GROUP BY 1, 2"""


def product_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per product: revenue, units, count and sale price statistics, by revenue descending."""
    return summaries.product_summary(silver(spark, sf_dir))


PRODUCT_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT product_id, {_measures('total_quantity_sold', 'avg_sale_price')},
  max(sale_amount) AS max_sale_price, min(sale_amount) AS min_sale_price
FROM silver GROUP BY product_id"""


def product_region_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per (product, store, region text): revenue, units, count and average price."""
    out = summaries.product_summary(silver(spark, sf_dir), additional_grouping=["store_id", "region"])
    return out.select(
        "product_id", "store_id", "region", "total_revenue", "total_quantity_sold", "transaction_count", "avg_sale_price"
    )


PRODUCT_STORE_REGION_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT product_id, store_id, region, {_measures('total_quantity_sold', 'avg_sale_price')}
FROM silver GROUP BY product_id, store_id, region"""


def customer_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per customer: revenue, units, count, average, first and last purchase date."""
    return summaries.customer_summary(silver(spark, sf_dir))


CUSTOMER_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT customer_id, {_measures('total_quantity_purchased')},
  min(sale_date) AS first_purchase_date, max(sale_date) AS last_purchase_date
FROM silver GROUP BY customer_id"""


def approx_daily_distinct_customers(spark: SparkSession, sf_dir: str, exact_below: int = 1000) -> DataFrame:
    """Approximate distinct customers per sale day, exact for small days.

    Every day gets a HyperLogLog++ estimate (1% standard error), merged
    map-side, so a busy day costs one sketch per map task. Days whose
    estimate is under ``exact_below`` are then counted exactly from their
    distinct (day, customer) pairs, which are few by definition; a small day
    is therefore never off by the sketch's rounding.
    """
    s = stage(
        silver(spark, sf_dir).where(F.col("sale_date").isNotNull()).select("sale_date", "customer_id"), "daily-customers"
    )
    estimate = s.groupBy("sale_date").agg(F.approx_count_distinct("customer_id", 0.01).alias("estimate"))
    small_days = estimate.where(F.col("estimate") < exact_below).select("sale_date")
    exact = (
        s.join(small_days, "sale_date", "left_semi")
        .where(F.col("customer_id").isNotNull())
        .distinct()
        .groupBy("sale_date")
        .agg(F.count("*").alias("exact"))
    )
    joined = estimate.join(exact, "sale_date", "left")
    return joined.select("sale_date", F.coalesce(F.col("exact"), F.col("estimate")).alias("customers"))


def approx_product_median_amount(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median sale amount per product from a per-group quantile sketch."""
    s = silver(spark, sf_dir)
    value = F.when(~F.isnan("sale_amount"), F.col("sale_amount"))
    return s.groupBy("product_id").agg(F.percentile_approx(value, 0.5, 10_000).alias("median_amount"))


def gold_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that the daily, monthly, product and customer summaries add up to silver.

    Silver is staged once; the four summaries and the silver totals read it
    instead of each repeating the deduplication shuffle.
    """
    s = stage(silver(spark, sf_dir), "reconcile-silver")
    frames = {
        "daily_summary": summaries.daily_summary(s, ordered=False),
        "monthly_summary": summaries.monthly_summary(s, ordered=False),
        "product_summary": summaries.product_summary(s, ordered=False),
        "customer_summary": summaries.customer_summary(s, ordered=False),
    }
    return reconcile(s, frames)


def store_daily_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily revenue per store with the store's region from the store dimension.

    Aggregating first shrinks the sales to one row per (store, day) before
    the join, so the join never sees the skew of busy stores.
    """
    s = silver(spark, sf_dir).where(F.col("sale_date").isNotNull())
    daily = s.groupBy("store_id", "sale_date").agg(
        F.sum("sale_amount").cast("double").alias("total_revenue"), F.count("*").alias("transaction_count")
    )
    stores = table(spark, sf_dir, "stores").select("store_id", F.col("region").alias("store_region"))
    return daily.join(stores, "store_id", "left").select("store_id", "sale_date", "store_region", "total_revenue", "transaction_count")


STORE_DAILY_REVENUE_SQL = f"""WITH {SILVER_CTE},
d AS (SELECT store_id, sale_date, sum(sale_amount) AS total_revenue, count(*) AS transaction_count
      FROM silver WHERE sale_date IS NOT NULL GROUP BY store_id, sale_date)
SELECT d.store_id, d.sale_date, s.region AS store_region, d.total_revenue, d.transaction_count
FROM d LEFT JOIN stores s ON s.store_id = d.store_id"""


def category_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue, units and count per product category (NULL for unknown products)."""
    s = silver(spark, sf_dir).where(F.col("sale_date").isNotNull())
    per_product = s.groupBy("product_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.sum("sale_amount").alias("r"), F.sum("quantity").alias("q"), F.count("*").alias("n")
    )
    products = table(spark, sf_dir, "products").select("product_id", "category")
    joined = per_product.join(products, "product_id", "left")
    return joined.groupBy("category", F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.sum("r").cast("double").alias("total_revenue"),
        F.sum("q").cast("long").alias("total_quantity"),
        F.sum("n").cast("long").alias("transaction_count"),
    )


CATEGORY_MONTHLY_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT p.category, CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month,
  sum(s.sale_amount) AS total_revenue, CAST(sum(s.quantity) AS BIGINT) AS total_quantity, count(*) AS transaction_count
FROM silver s LEFT JOIN products p ON p.product_id = s.product_id
WHERE s.sale_date IS NOT NULL
GROUP BY 1, 2, 3"""


def top_products_per_region(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue in each store region.

    Revenue is summed per (store, product) first, so the join with the store
    dimension and the ranking window see one row per pair, not per sale.
    """
    s = silver(spark, sf_dir)
    per_store = s.groupBy("store_id", "product_id").agg(F.sum("sale_amount").alias("r"))
    stores = table(spark, sf_dir, "stores").where(F.col("region").isNotNull()).select("store_id", "region")
    per_region = per_store.join(stores, "store_id").groupBy("region", "product_id").agg(F.sum("r").cast("double").alias("total_revenue"))
    w = Window.partitionBy("region").orderBy(F.col("total_revenue").desc(), F.col("product_id").asc_nulls_last())
    ranked = per_region.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("region", "rank", "product_id", "total_revenue")


TOP_PRODUCTS_PER_REGION_SQL = f"""WITH {SILVER_CTE},
r AS (SELECT st.region, s.product_id, sum(s.sale_amount) AS total_revenue
      FROM silver s JOIN stores st ON st.store_id = s.store_id
      WHERE st.region IS NOT NULL GROUP BY st.region, s.product_id),
k AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC, product_id ASC NULLS LAST) AS rank FROM r)
SELECT region, CAST(rank AS INTEGER) AS rank, product_id, total_revenue FROM k WHERE rank <= 10"""


def customer_first_purchase_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers by month of first purchase, and how many of them buy in each later month.

    Each customer's activity is first reduced to distinct (customer, month)
    pairs, so the house account costs one row per month, not one per sale.
    """
    s = silver(spark, sf_dir).where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    months = s.select("customer_id", F.trunc("sale_date", "month").alias("activity_month")).distinct()
    # A customer has at most one row per month here, so this window is small
    # for every customer, the house account included.
    cohort = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", "activity_month")
        .agg(F.count("*").alias("customers"))
        .select("cohort_month", "activity_month", "customers")
    )


CUSTOMER_COHORTS_SQL = f"""WITH {SILVER_CTE},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS activity_month
      FROM silver WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
f AS (SELECT customer_id, min(activity_month) AS cohort_month FROM m GROUP BY customer_id)
SELECT f.cohort_month, m.activity_month, count(*) AS customers
FROM m JOIN f USING (customer_id) GROUP BY 1, 2"""


def discount_share_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per month of silver sales: amounts, discounts given, their ratio and how many sales had one."""
    s = silver(spark, sf_dir).where(F.col("sale_date").isNotNull())
    monthly = s.groupBy(F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")).agg(
        F.sum("sale_amount").cast("double").alias("total_amount"),
        F.sum("discount").cast("double").alias("total_discount"),
        F.count_if(F.col("discount") > 0).alias("discounted_sales"),
    )
    return monthly.withColumn("discount_share", F.try_divide(F.col("total_discount"), F.col("total_amount")))


DISCOUNT_SHARE_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
  sum(sale_amount) AS total_amount, sum(discount) AS total_discount,
  count(*) FILTER (WHERE discount > 0) AS discounted_sales,
  CASE WHEN sum(sale_amount) = 0 THEN NULL ELSE sum(discount) / sum(sale_amount) END AS discount_share
FROM silver WHERE sale_date IS NOT NULL GROUP BY 1, 2"""


def loyalty_tier_monthly_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per loyalty tier and month: revenue, sales and buying customers.

    The tier is the shopper dimension's, by exact customer id (NULL for
    unknown customers or shoppers without a tier). Sales are reduced to one
    row per (customer, month) before the join, so the house account costs
    one row per month.
    """
    s = silver(spark, sf_dir).where(F.col("sale_date").isNotNull())
    per_customer = s.groupBy(
        "customer_id", F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month")
    ).agg(F.sum("sale_amount").alias("r"), F.count("*").alias("n"))
    tiers = table(spark, sf_dir, "shoppers").select("customer_id", "loyalty_tier")
    return (
        per_customer.join(tiers, "customer_id", "left")
        .groupBy("loyalty_tier", "year", "month")
        .agg(
            F.sum("r").cast("double").alias("total_revenue"),
            F.sum("n").cast("long").alias("transaction_count"),
            F.count("customer_id").alias("customers"),
        )
    )


LOYALTY_TIER_REVENUE_SQL = f"""WITH {SILVER_CTE}
SELECT c.loyalty_tier, CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month,
  sum(s.sale_amount) AS total_revenue, count(*) AS transaction_count, count(DISTINCT s.customer_id) AS customers
FROM silver s LEFT JOIN shoppers c ON c.customer_id = s.customer_id
WHERE s.sale_date IS NOT NULL GROUP BY 1, 2, 3"""

"""Cleansing and imputation jobs over sale_records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.jobs.common import iso_date_sql, missing_sql, sales
from salesmart.operators import cleanse, impute

SHOWN = ["row_id"]


def standardize_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sale_date parsed as yyyy-MM-dd; text that does not fit wholly becomes NULL."""
    return cleanse.standardize_dates(sales(spark, sf_dir), {"sale_date": "yyyy-MM-dd"}).select("row_id", "sale_date")


ISO_SALE_DATES_SQL = f"SELECT row_id, {iso_date_sql('sale_date')} AS sale_date FROM sale_records"


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """region with ASCII spaces trimmed at both ends, upper-cased."""
    return cleanse.clean_text(sales(spark, sf_dir), ["region"], trim_whitespace=True, uppercase=True).select("row_id", "region")


TRIMMED_UPPER_REGION_SQL = "SELECT row_id, upper(trim(region, ' ')) AS region FROM sale_records"


def drop_null_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows kept unless transaction_id, sale_date and sale_amount are all missing."""
    return cleanse.drop_null_rows(sales(spark, sf_dir), cleanse.KEY_COLUMNS, "all").select("row_id")


ROWS_WITH_SOME_KEY_SQL = (
    "SELECT row_id FROM sale_records "
    f"WHERE NOT (transaction_id IS NULL AND sale_date IS NULL AND {missing_sql('sale_amount')})"
)


def drop_rows_missing_any(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows kept only when transaction_id, sale_date and sale_amount are all present."""
    return cleanse.drop_null_rows(sales(spark, sf_dir), cleanse.KEY_COLUMNS, "any").select("row_id")


ROWS_WITH_ALL_KEYS_SQL = (
    "SELECT row_id FROM sale_records "
    f"WHERE transaction_id IS NOT NULL AND sale_date IS NOT NULL AND NOT {missing_sql('sale_amount')}"
)


def filter_valid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows with sale_amount > 0 and quantity >= 0."""
    return cleanse.filter_valid(sales(spark, sf_dir)).select("row_id")


VALID_SALES_SQL = "SELECT row_id FROM sale_records WHERE sale_amount > 0 AND quantity >= 0"


def fill_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sale_amount, quantity and discount with missing values set to 0."""
    return impute.fill_zero(sales(spark, sf_dir), ["sale_amount", "quantity", "discount"]).select(
        "row_id", "sale_amount", "quantity", "discount"
    )


ZERO_FILLED_SQL = f"""SELECT row_id,
  CASE WHEN {missing_sql('sale_amount')} THEN 0.0 ELSE sale_amount END AS sale_amount,
  coalesce(quantity, 0) AS quantity,
  CASE WHEN {missing_sql('discount')} THEN 0.0 ELSE discount END AS discount
FROM sale_records"""


def fill_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """region 'Unknown', discount 0.0 and quantity 1 where missing."""
    filled = impute.fill_constant(sales(spark, sf_dir), {"region": "Unknown", "discount": 0.0, "quantity": 1})
    return filled.select("row_id", "region", "discount", "quantity")


CONSTANT_FILLED_SQL = f"""SELECT row_id, coalesce(region, 'Unknown') AS region,
  CASE WHEN {missing_sql('discount')} THEN 0.0 ELSE discount END AS discount,
  coalesce(quantity, 1) AS quantity
FROM sale_records"""


def fill_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sale_amount and quantity with missing values set to the column mean."""
    return impute.fill_mean(sales(spark, sf_dir), ["sale_amount", "quantity"]).select("row_id", "sale_amount", "quantity")


MEAN_FILLED_SQL = f"""WITH s AS (
  SELECT avg(sale_amount) FILTER (WHERE NOT isnan(sale_amount)) AS a, trunc(avg(quantity)) AS q FROM sale_records
)
SELECT row_id,
  CASE WHEN {missing_sql('sale_amount')} AND s.a IS NOT NULL THEN s.a ELSE sale_amount END AS sale_amount,
  CASE WHEN quantity IS NULL AND s.q IS NOT NULL THEN CAST(s.q AS BIGINT) ELSE quantity END AS quantity
FROM sale_records, s"""


def fill_median_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sale_amount and quantity with missing values set to the exact lower median."""
    return impute.fill_median_exact(sales(spark, sf_dir), ["sale_amount", "quantity"]).select("row_id", "sale_amount", "quantity")


LOWER_MEDIAN_FILLED_SQL = f"""WITH a AS (
  SELECT sale_amount AS v, row_number() OVER (ORDER BY sale_amount) AS rn, count(*) OVER () AS n
  FROM sale_records WHERE NOT {missing_sql('sale_amount')}
), ma AS (SELECT v FROM a WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)),
q AS (
  SELECT quantity AS v, row_number() OVER (ORDER BY quantity) AS rn, count(*) OVER () AS n
  FROM sale_records WHERE quantity IS NOT NULL
), mq AS (SELECT v FROM q WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT row_id,
  CASE WHEN {missing_sql('sale_amount')} THEN coalesce((SELECT v FROM ma), sale_amount) ELSE sale_amount END AS sale_amount,
  coalesce(quantity, (SELECT v FROM mq)) AS quantity
FROM sale_records"""


def fill_median_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """sale_amount with missing values set to a one-pass approximate median."""
    return impute.fill_median_approx(sales(spark, sf_dir), ["sale_amount"]).select("row_id", "sale_amount")


def fill_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """region carried forward in row_id order within each store."""
    filled = impute.fill_forward(sales(spark, sf_dir), ["region"], order_by="row_id", partition_by=["store_id"])
    return filled.select("row_id", "region")


FORWARD_FILLED_REGION_SQL = """SELECT row_id, coalesce(region, last_value(region IGNORE NULLS) OVER (
  PARTITION BY store_id ORDER BY row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS region
FROM sale_records"""


def fill_backward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """region taken from the next present value in row_id order within each store."""
    filled = impute.fill_backward(sales(spark, sf_dir), ["region"], order_by="row_id", partition_by=["store_id"])
    return filled.select("row_id", "region")


BACKWARD_FILLED_REGION_SQL = """SELECT row_id, coalesce(region, first_value(region IGNORE NULLS) OVER (
  PARTITION BY store_id ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS region
FROM sale_records"""


def fill_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """region and quantity with missing values set to the most frequent value."""
    return impute.fill_mode(sales(spark, sf_dir), ["region", "quantity"]).select("row_id", "region", "quantity")


MODE_FILLED_SQL = """WITH r AS (
  SELECT region AS v FROM sale_records WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region ASC LIMIT 1
), q AS (
  SELECT quantity AS v FROM sale_records WHERE quantity IS NOT NULL GROUP BY quantity ORDER BY count(*) DESC, quantity ASC LIMIT 1
)
SELECT row_id, coalesce(region, (SELECT v FROM r)) AS region, coalesce(quantity, (SELECT v FROM q)) AS quantity
FROM sale_records"""


# The cleansing chain the sales feed runs with.
def clean_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The configured chain: null drop, date parse, region tidy, fills, validation."""
    out = cleanse.clean_all(
        sales(spark, sf_dir),
        keys=cleanse.KEY_COLUMNS,
        dates={"sale_date": "yyyy-MM-dd"},
        text=["region"],
        uppercase=True,
        fills={"sale_amount": "mean", "region": "constant"},
        constants={"region": "UNKNOWN"},
        rules=cleanse.DEFAULT_RULES,
    )
    return out.select("row_id", "sale_date", "region", "sale_amount", "quantity")


CLEANSED_SALES_SQL = f"""WITH a AS (
  SELECT row_id, {iso_date_sql('sale_date')} AS sale_date, upper(trim(region, ' ')) AS region, sale_amount, quantity
  FROM sale_records
  WHERE NOT (transaction_id IS NULL AND sale_date IS NULL AND {missing_sql('sale_amount')})
), m AS (SELECT avg(sale_amount) FILTER (WHERE NOT isnan(sale_amount)) AS mu FROM a),
b AS (
  SELECT row_id, sale_date, coalesce(region, 'UNKNOWN') AS region,
    CASE WHEN {missing_sql('sale_amount')} AND m.mu IS NOT NULL THEN m.mu ELSE sale_amount END AS sale_amount,
    quantity
  FROM a, m
)
SELECT * FROM b WHERE sale_amount > 0 AND quantity >= 0"""

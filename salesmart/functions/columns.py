"""Typed column expressions: missing values, dates, rounding and division.

Everything here returns a Spark ``Column`` so it compiles into whole-stage
code; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# The four regions a store may belong to, as the business spells them.
ALLOWED_REGIONS = ["North", "South", "East", "West"]

# Columns of a landed sales line, in file order.
SALES_COLUMNS = [
    "transaction_id",
    "sale_date",
    "customer_id",
    "product_id",
    "store_id",
    "sale_amount",
    "quantity",
    "region",
    "discount",
]

ISO_DATE = "yyyy-MM-dd"
US_DATE = "MM/dd/yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_floating(dtype: DataType) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(c: str | Column, dtype: DataType) -> Column:
    """NULL, or NaN when the column is floating point."""
    col = _col(c)
    if is_floating(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_flag(df: DataFrame, name: str) -> Column:
    """``is_missing`` for a column of ``df`` looked up by name."""
    return is_missing(df[name], df.schema[name].dataType)


def parse_date(c: str | Column, pattern: str = ISO_DATE) -> Column:
    """The date the whole text gives under ``pattern``; anything else is NULL.

    ``try_to_date`` is strict: no trimming, no trailing text, no impossible
    calendar dates, and it never raises under ANSI mode.
    """
    return F.call_function("try_to_date", _col(c), F.lit(pattern))


def parse_sale_date(c: str | Column = "sale_date") -> Column:
    """The sale day as tills type it: ISO first, then US month/day/year.

    A cheap shape test picks the one pattern that can fit, so the date
    parser runs at most once per row and never on text that cannot parse.
    """
    col = _col(c)
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), parse_date(col, ISO_DATE)).when(
        col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), parse_date(col, US_DATE)
    )


def ascii_trim(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or NULL instead of an ANSI error."""
    return F.try_divide(_col(a), _col(b))


def round_half_up(c: str | Column, scale: int = 2) -> Column:
    """Round half away from zero at ``scale`` decimal places."""
    return F.round(_col(c), scale)


def utc_date(c: str | Column) -> Column:
    """The UTC day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86_400).cast("int"))


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact hours from ``earlier`` to ``later`` (negative when reversed)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)

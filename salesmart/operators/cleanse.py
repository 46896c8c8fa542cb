"""Cleansing: drop empty rows, parse dates, tidy text, keep valid rows.

Each function takes and returns a DataFrame and adds at most one projection
or filter to the plan, so a chain of them collapses into one stage that
Catalyst can push down into the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.functions.columns import ISO_DATE, ascii_trim, missing_flag, parse_date

# Columns whose joint absence makes a sales row useless.
KEY_COLUMNS = ["transaction_id", "sale_date", "sale_amount"]

# Validation applied before deduplication: a sale has a positive amount and a
# non-negative quantity.
DEFAULT_RULES: dict[str, Callable[[Column], Column]] = {
    "sale_amount": lambda c: c > 0,
    "quantity": lambda c: c >= 0,
}

Rule = Column | Callable[[Column], Column]


def drop_null_rows(
    df: DataFrame, columns: Sequence[str] | None = None, how: str = "all"
) -> DataFrame:
    """Drop rows whose listed columns are missing (NULL, or NaN in a float column).

    ``how='all'`` drops a row only when every listed column is missing;
    ``how='any'`` drops it when one is. Columns the table lacks are ignored;
    the default list is every column.
    """
    if how not in ("all", "any"):
        raise ValueError(f"how must be 'all' or 'any', not {how!r}")
    names = [c for c in (columns if columns is not None else df.columns) if c in df.columns]
    if not names:
        return df
    flags = [missing_flag(df, c) for c in names]
    combine = (lambda a, b: a & b) if how == "all" else (lambda a, b: a | b)
    return df.where(~reduce(combine, flags))


def standardize_dates(df: DataFrame, date_columns: Mapping[str, str] | None = None) -> DataFrame:
    """Parse each listed text column in place with its own pattern.

    Text that does not match the whole pattern becomes NULL. Absent columns
    are skipped.
    """
    patterns = date_columns if date_columns is not None else {"sale_date": ISO_DATE}
    present = {c: p for c, p in patterns.items() if c in df.columns}
    if not present:
        return df
    return df.withColumns({c: parse_date(F.col(c), p) for c, p in present.items()})


def clean_text(
    df: DataFrame,
    text_columns: Sequence[str] | None = None,
    trim_whitespace: bool = True,
    uppercase: bool = False,
) -> DataFrame:
    """Trim ASCII spaces from both ends and optionally upper-case.

    The default is every string column. Only U+0020 is trimmed, '' stays '',
    and upper-casing follows full Unicode rules.
    """
    if text_columns is None:
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    else:
        names = [c for c in text_columns if c in df.columns]
    if not names or not (trim_whitespace or uppercase):
        return df

    def tidy(name: str) -> Column:
        c = F.col(name)
        if trim_whitespace:
            c = ascii_trim(c)
        if uppercase:
            c = F.upper(c)
        return c

    return df.withColumns({c: tidy(c) for c in names})


def _rule_column(column: str, rule: Rule) -> Column:
    return rule(F.col(column)) if callable(rule) else rule


def _conjunction(df: DataFrame, rules: Mapping[str, Rule] | None) -> Column:
    active = rules if rules is not None else DEFAULT_RULES
    checks = [_rule_column(c, r) for c, r in active.items() if c in df.columns]
    if not checks:
        return F.lit(True)
    return reduce(lambda a, b: a & b, checks)


def validity(df: DataFrame, rules: Mapping[str, Rule] | None = None) -> Column:
    """The conjunction of the rules on columns present in ``df``, with NULL read as false."""
    return F.coalesce(_conjunction(df, rules), F.lit(False))


def filter_valid(df: DataFrame, rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """Keep rows for which every rule is true.

    A rule is a Column or a function from the column to a boolean Column. A
    rule that evaluates to NULL drops the row; a rule on an absent column is
    skipped. NaN is above every number, so it passes ``> 0``.
    """
    # A filter already drops rows whose condition is NULL; leaving the bare
    # conjunction lets Spark push each comparison into the scan.
    return df.where(_conjunction(df, rules))


def clean_all(
    df: DataFrame,
    *,
    keys: Sequence[str] = (),
    dates: Mapping[str, str] | None = None,
    text: Sequence[str] = (),
    uppercase: bool = False,
    fills: Mapping[str, object] | None = None,
    constants: Mapping[str, object] | None = None,
    order_by: str | None = None,
    partition_by: Sequence[str] = (),
    rules: Mapping[str, Rule] | None = None,
) -> DataFrame:
    """All cleansing of a table in one call; a step without its argument is left out.

    Rows without any of ``keys`` go first, then ``dates`` are parsed by their patterns and
    ``text`` is trimmed. ``fills`` names a strategy per column, whose statistics cover
    the rows left by then; forward and backward fills run along ``order_by`` within
    ``partition_by``. Rows that break one of ``rules`` go last.
    """
    from salesmart.operators.impute import handle_missing_values

    rows = drop_null_rows(df, keys, "all") if keys else df
    rows = standardize_dates(rows, dates) if dates else rows
    rows = clean_text(rows, text, uppercase=uppercase) if text else rows
    rows = handle_missing_values(rows, fills, constants, order_by, partition_by) if fills else rows
    return filter_valid(rows, rules) if rules else rows

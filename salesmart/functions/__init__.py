"""Column-level building blocks shared by the operators."""

from salesmart.functions.columns import (
    ALLOWED_REGIONS,
    SALES_COLUMNS,
    ascii_trim,
    hours_between,
    is_missing,
    missing_flag,
    parse_date,
    parse_sale_date,
    round_half_up,
    safe_divide,
)

__all__ = [
    "ALLOWED_REGIONS",
    "SALES_COLUMNS",
    "ascii_trim",
    "hours_between",
    "is_missing",
    "missing_flag",
    "parse_date",
    "parse_sale_date",
    "round_half_up",
    "safe_divide",
]

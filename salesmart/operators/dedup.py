"""Deduplication by business key.

Keeping one row per key is written as ``row_number() = 1`` over the key, which
Spark plans with a group limit on both sides of the shuffle: each map task
first cuts every key down to its best row, so a hot key (or the group of all
NULL keys) reaches the reducer as one row per map task, not as a third of the
table. Counting duplicates is a group-by with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_salesmart_rank"

Order = str | Column


def _order_col(order: Order) -> Column:
    return F.col(order) if isinstance(order, str) else order


def _tiebreak(tiebreak: Sequence[tuple[str, str]] | None) -> list[Column]:
    cols = []
    for name, direction in tiebreak or ():
        if direction not in ("asc", "desc"):
            raise ValueError(f"tiebreak direction must be 'asc' or 'desc', not {direction!r}")
        cols.append(F.col(name).asc_nulls_last() if direction == "asc" else F.col(name).desc_nulls_last())
    return cols


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order | None = None,
    keep: str = "latest",
    tiebreak: Sequence[tuple[str, str]] | None = None,
    keep_null_keys: bool = False,
) -> DataFrame:
    """One row per key value; all-NULL keys form one group.

    ``keep='latest'`` keeps the greatest ``order_by`` with NULLs losing;
    ``keep='earliest'`` keeps the least with NULLs winning. ``tiebreak`` is a
    list of ``(column, 'asc'|'desc')`` that settles equal orders. Without
    ``order_by`` an arbitrary whole row per key is kept. With
    ``keep_null_keys`` rows whose key has a NULL part all pass through. The
    output schema equals the input schema.
    """
    if keep not in ("latest", "earliest"):
        raise ValueError(f"keep must be 'latest' or 'earliest', not {keep!r}")
    keys = list(keys)
    if order_by is not None and isinstance(order_by, str) and order_by not in df.columns:
        order_by = None
    passthrough = None
    source = df
    if keep_null_keys:
        has_null = F.lit(False)
        for k in keys:
            has_null = has_null | F.col(k).isNull()
        passthrough = df.where(has_null)
        source = df.where(~has_null)
    if order_by is None and not tiebreak:
        kept = source.dropDuplicates(keys)
    else:
        ordering: list[Column] = []
        if order_by is not None:
            o = _order_col(order_by)
            ordering.append(o.desc_nulls_last() if keep == "latest" else o.asc_nulls_first())
        ordering.extend(_tiebreak(tiebreak))
        w = Window.partitionBy(*keys).orderBy(*ordering)
        kept = source.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
    if passthrough is not None:
        kept = kept.unionByName(passthrough)
    return kept


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Order, tiebreak=None) -> DataFrame:
    """Greatest ``order_by`` per key; NULL orders lose."""
    return dedup_by_key(df, keys, order_by, "latest", tiebreak)


def dedup_earliest(df: DataFrame, keys: Sequence[str], order_by: Order, tiebreak=None) -> DataFrame:
    """Least ``order_by`` per key; NULL orders win."""
    return dedup_by_key(df, keys, order_by, "earliest", tiebreak)


def dedup_any(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary whole row per key."""
    return dedup_by_key(df, keys)


def dedup_transactions(
    df: DataFrame,
    transaction_id_col: str = "transaction_id",
    timestamp_col: Order | None = None,
    tiebreak: Sequence[tuple[str, str]] | None = None,
) -> DataFrame:
    """One row per transaction: the latest by ``timestamp_col`` when given, else any."""
    return dedup_by_key(df, [transaction_id_col], timestamp_col, "latest", tiebreak)


def dedup_customer_time(
    df: DataFrame,
    customer_id_col: str = "customer_id",
    timestamp_col: str = "sale_date",
    tiebreak: Sequence[tuple[str, str]] | None = (("row_id", "desc"),),
) -> DataFrame:
    """One row per (customer, time) pair; the tiebreak picks among the copies."""
    tb = [t for t in (tiebreak or ()) if t[0] in df.columns]
    return dedup_by_key(df, [customer_id_col, timestamp_col], timestamp_col, "latest", tb)


def flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row plus ``duplicate_count``, the number of rows sharing its key.

    The count is NULL when any key part is NULL. Counts come from a
    map-side-combined group-by joined back on the key, so a hot key costs one
    small row per map task rather than a whole window partition.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    counts = df.where(not_null).groupBy(*keys).agg(F.count("*").alias("duplicate_count"))
    # One scan: rows with a NULL key part find no match. When the counts are
    # too big to broadcast, adaptive execution splits an oversized join
    # partition (a hot key, or the NULL keys) across tasks.
    return df.join(counts, keys, "left").select(*df.columns, "duplicate_count")


def duplicate_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: total_records, unique_keys, duplicate_keys, duplicate_records, duplicate_percentage.

    NULL key values count as one key. ``duplicate_records`` is the surplus
    rows beyond the first of each key; the percentage is of all rows,
    rounded to 2 places, and 0 on empty input.
    """
    per_key = df.groupBy(*keys).agg(F.count("*").alias("n"))
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    surplus = F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("long")
    return per_key.agg(
        total.alias("total_records"),
        F.count("*").alias("unique_keys"),
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        surplus.alias("duplicate_records"),
    ).withColumn(
        "duplicate_percentage",
        F.when(
            F.col("total_records") > 0,
            F.round(F.col("duplicate_records") / F.col("total_records") * 100.0, 2),
        ).otherwise(F.lit(0.0)),
    )

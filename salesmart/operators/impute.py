"""Filling missing values: constants, whole-column statistics and carries.

A value is missing when it is NULL, or NaN in a float column. Statistics are
computed over the whole input as one-row aggregates and attached with a
broadcast cross join, so the fill itself stays a map-side projection. Forward
and backward fills carry values along an order within a group; they cut the
order into buckets so that no single task ever holds a whole
group, however large one store or customer grows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
)

from salesmart.functions.columns import is_missing
from salesmart.session import Scratch, stage

STRATEGIES = (
    "zero",
    "mean",
    "median",
    "median_exact",
    "mode",
    "forward_fill",
    "backward_fill",
)

# Rows per order-key bucket in forward and backward fills: the most rows a
# single window partition can hold, whatever the skew of the group key.
DEFAULT_BUCKET_WIDTH = 1_000_000


def _dtype(df: DataFrame, name: str) -> DataType:
    return df.schema[name].dataType


def _fill_with(df: DataFrame, name: str, value: Column) -> Column:
    """Replace the missing values of ``name`` with ``value`` when it is not NULL."""
    dtype = _dtype(df, name)
    col = F.col(name)
    return F.when(is_missing(col, dtype) & value.isNotNull(), value.cast(dtype)).otherwise(col)


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing becomes 0 (``'0'`` in a string column)."""
    names = [c for c in columns if c in df.columns]
    if not names:
        return df
    return df.withColumns({c: _fill_with(df, c, F.lit("0") if isinstance(_dtype(df, c), StringType) else F.lit(0)) for c in names})


def fill_constant(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Missing becomes the given constant, cast to the column's type."""
    present = {c: v for c, v in constants.items() if c in df.columns}
    if not present:
        return df
    return df.withColumns({c: _fill_with(df, c, F.lit(v)) for c, v in present.items()})


def _valid(df: DataFrame, name: str) -> Column:
    """The column's value when present, else NULL (so aggregates skip NaN too)."""
    col = F.col(name)
    return F.when(~is_missing(col, _dtype(df, name)), col)


def _attach_stats(df: DataFrame, stats: DataFrame, fills: Mapping[str, str]) -> DataFrame:
    """Cross join a one-row statistics frame and fill each column from its stat."""
    joined = df.crossJoin(F.broadcast(stats))
    filled = joined.withColumns({c: _fill_with(df, c, F.col(s)) for c, s in fills.items()})
    return filled.select(*df.columns)


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing becomes the column mean over present values.

    In a whole-number column the mean is truncated toward zero. A column
    without any present value is left alone.
    """
    names = [c for c in columns if c in df.columns and isinstance(_dtype(df, c), NumericType)]
    if not names:
        return df
    aggs = []
    for i, c in enumerate(names):
        mean = F.avg(_valid(df, c))
        if isinstance(_dtype(df, c), IntegralType):
            mean = F.when(mean >= 0, F.floor(mean)).otherwise(F.ceil(mean))
        aggs.append(mean.alias(f"_stat{i}"))
    stats = df.agg(*aggs)
    return _attach_stats(df, stats, {c: f"_stat{i}" for i, c in enumerate(names)})


def fill_median_approx(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Missing becomes an approximate median, one of the column's own values.

    One pass with Spark's quantile sketch; the rank of the chosen value is
    within n / ``accuracy`` of n/2.
    """
    names = [c for c in columns if c in df.columns and isinstance(_dtype(df, c), NumericType)]
    if not names:
        return df
    stats = df.agg(*[F.percentile_approx(_valid(df, c), 0.5, accuracy).alias(f"_stat{i}") for i, c in enumerate(names)])
    return _attach_stats(df, stats, {c: f"_stat{i}" for i, c in enumerate(names)})


def exact_lower_medians(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row holding the exact lower median of each column (NULL for a column without values).

    The lower median is the value at position ceil(n/2) of the n non-NULL
    values sorted ascending. Equal values are first counted into one row, so a value that
    half the table holds costs no more than a rare one. The counts are dealt into ranges of
    (column, value); totals per range tell which range holds the middle, and only that
    range is ranked. Whole-number columns are ranked as longs, other numbers as doubles.
    """
    integral = [isinstance(values.schema[c].dataType, IntegralType) for c in columns]
    none = F.lit(None)
    items = F.array(
        *[
            F.struct(F.lit(i).alias("c"), (none if whole else F.col(c)).cast("double").alias("d"), (F.col(c) if whole else none).cast("long").alias("l"))
            for i, (c, whole) in enumerate(zip(columns, integral, strict=True))
        ]
    )
    counts = values.select(F.inline(items)).where("d IS NOT NULL OR l IS NOT NULL").groupBy("c", "d", "l").agg(F.count("*").alias("n"))
    with Scratch(values.sparkSession, "medians") as scratch:
        # Stored, so that every reader sees the same ranges.
        ranged = scratch.stage(counts.repartitionByRange("c", "d", "l").withColumn("part", F.spark_partition_id()))
        by_part = Window.partitionBy("c").orderBy("part")
        totals = ranged.groupBy("c", "part").agg(F.sum("n").alias("own")).withColumn("upto", F.sum("own").over(by_part))
        middle = totals.withColumn("place", F.ceil(F.max("upto").over(Window.partitionBy("c")) / 2)).where("upto >= place AND upto - own < place")
        inside = ranged.join(middle, ["c", "part"])
        running = F.col("upto") - F.col("own") + F.sum("n").over(Window.partitionBy("c").orderBy("d", "l"))
        found = {r["c"]: r for r in inside.withColumn("running", running).where("running >= place").groupBy("c").agg(F.min("d").alias("d"), F.min("l").alias("l")).collect()}
    medians = [F.lit(found[i]["l" if whole else "d"] if i in found else None) for i, whole in enumerate(integral)]
    return values.sparkSession.range(1).select(*[m.cast(values.schema[c].dataType).alias(c) for m, c in zip(medians, columns, strict=True)])


def exact_lower_median(values: DataFrame, column: str) -> DataFrame:
    """One row with the exact lower median of ``column`` as ``median``."""
    return exact_lower_medians(values.select(column), [column]).select(F.col(column).alias("median"))


def fill_median_exact(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing becomes the exact lower median of the present values."""
    names = [c for c in columns if c in df.columns and isinstance(_dtype(df, c), NumericType)]
    if not names:
        return df
    present = df.select(*[_valid(df, c).alias(c) for c in names])
    stats = exact_lower_medians(present, names).select(*[F.col(c).alias(f"_stat{i}") for i, c in enumerate(names)])
    return _attach_stats(df, stats, {c: f"_stat{i}" for i, c in enumerate(names)})


def mode_value(df: DataFrame, column: str) -> DataFrame:
    """One-row frame with the most frequent present value of ``column``.

    Ties go to the smallest value (strings by code point). Counting is a
    distributed group-by with map-side combining, so a hot value never
    lands whole in one task; only one row per distinct value is shuffled.
    """
    counts = df.select(_valid(df, column).alias("v")).where(F.col("v").isNotNull()).groupBy("v").count()
    best = counts.agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("v").alias("v"))).alias("m"))
    return best.select(F.col("m.v").alias("mode"))


def fill_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing becomes the column's most frequent value."""
    names = [c for c in columns if c in df.columns]
    if not names:
        return df
    stats = None
    for i, c in enumerate(names):
        one = mode_value(df, c).select(F.col("mode").alias(f"_stat{i}"))
        stats = one if stats is None else stats.crossJoin(one)
    return _attach_stats(df, stats, {c: f"_stat{i}" for i, c in enumerate(names)})


def _carry(
    df: DataFrame,
    columns: Sequence[str],
    partition_by: Sequence[str],
    order_by: str,
    forward: bool,
    bucket_width: int,
) -> DataFrame:
    names = [c for c in columns if c in df.columns]
    if not names:
        return df
    group = [g for g in partition_by]
    order = F.col(order_by)
    if isinstance(_dtype(df, order_by), (IntegralType, DecimalType)):
        bucket = F.floor(order / F.lit(bucket_width))
    else:
        # Times, dates, doubles and text have no fixed width, so the rows are dealt into ranges of
        # the key; they are stored, so that every reader sees the same ranges.
        df = stage(df.repartitionByRange(*group, order_by).withColumn("_range", F.spark_partition_id()), "carry")
        bucket = F.col("_range")
    # NaN counts as missing in float columns: blank it so windows skip it.
    clean = {c: _valid(df, c) for c in names}
    keyed = df.withColumns({f"_v{i}": clean[c] for i, c in enumerate(names)}).withColumn("_b", bucket)

    # The value each bucket hands on: its last present value (first, going backward).
    pick = F.max_by if forward else F.min_by
    edges = keyed.groupBy(*group, "_b").agg(
        *[pick(F.col(f"_v{i}"), F.when(F.col(f"_v{i}").isNotNull(), order)).alias(f"_e{i}") for i in range(len(names))]
    )
    bucket_order = F.col("_b").asc() if forward else F.col("_b").desc()
    before = Window.partitionBy(*group).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(
        *[F.col(g).alias(f"_g{j}") for j, g in enumerate(group)],
        F.col("_b").alias("_cb"),
        *[F.last(f"_e{i}", ignorenulls=True).over(before).alias(f"_c{i}") for i in range(len(names))],
    )
    cond = [keyed[g].eqNullSafe(carry[f"_g{j}"]) for j, g in enumerate(group)] + [keyed["_b"] == carry["_cb"]]
    joined = keyed.join(carry, cond, "left")

    row_order = order.asc() if forward else order.desc()
    upto = Window.partitionBy(*group, "_b").orderBy(row_order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = joined.withColumns(
        {c: F.coalesce(F.last(f"_v{i}", ignorenulls=True).over(upto), F.col(f"_c{i}")).cast(_dtype(df, c)) for i, c in enumerate(names)}
    )
    return filled.select(*[c for c in df.columns if c != "_range"])


def fill_forward(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    partition_by: Sequence[str] = (),
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """A missing value takes the nearest earlier present value in ``order_by`` within its group.

    Leading missing values stay missing; present values, dirty or not, stay
    and are carried.
    """
    return _carry(df, columns, partition_by, order_by, True, bucket_width)


def fill_backward(
    df: DataFrame,
    columns: Sequence[str],
    order_by: str,
    partition_by: Sequence[str] = (),
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """A missing value takes the nearest later present value in ``order_by`` within its group."""
    return _carry(df, columns, partition_by, order_by, False, bucket_width)


def handle_missing_values(
    df: DataFrame,
    fill_strategy: Mapping[str, object],
    constants: Mapping[str, object] | None = None,
    order_by: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Fill each column by its strategy.

    Strategy names are those in ``STRATEGIES`` plus ``'constant'``, which
    takes its value from ``constants``. Any other value is itself the
    constant. Carries need ``order_by``.
    """
    constants = dict(constants or {})
    by_strategy: dict[str, list[str]] = {}
    literal: dict[str, object] = {}
    for column, strategy in fill_strategy.items():
        if column not in df.columns:
            continue
        if isinstance(strategy, str) and strategy in STRATEGIES:
            by_strategy.setdefault(strategy, []).append(column)
        elif strategy == "constant":
            if column not in constants:
                raise ValueError(f"no constant given for column {column!r}")
            literal[column] = constants[column]
        else:
            literal[column] = strategy
    out = df
    if literal:
        out = fill_constant(out, literal)
    if "zero" in by_strategy:
        out = fill_zero(out, by_strategy["zero"])
    if "mean" in by_strategy:
        out = fill_mean(out, by_strategy["mean"])
    if "median" in by_strategy:
        out = fill_median_approx(out, by_strategy["median"])
    if "median_exact" in by_strategy:
        out = fill_median_exact(out, by_strategy["median_exact"])
    if "mode" in by_strategy:
        out = fill_mode(out, by_strategy["mode"])
    for strategy, func in (("forward_fill", fill_forward), ("backward_fill", fill_backward)):
        if strategy in by_strategy:
            if order_by is None:
                raise ValueError(f"{strategy} needs order_by")
            out = func(out, by_strategy[strategy], order_by, partition_by)
    return out

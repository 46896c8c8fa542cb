"""Market baskets: items that occur together more often than chance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(baskets: DataFrame, basket: Sequence[str], item: str) -> DataFrame:
    """Each pair of items that share a basket, with the number of shared baskets and the lift.

    ``baskets`` holds each (basket, item) once. ``lift`` is the number of shared baskets over the number that
    chance would give if items were bought independently of each other.
    """
    basket = list(basket)
    total = baskets.select(*basket).distinct().agg(F.count("*").alias("_total"))
    sizes = baskets.groupBy(item).agg(F.count("*").alias("_n"))
    left, right = (baskets.select(*basket, F.col(item).alias(f"{item}_{s}")) for s in "ab")
    # Each pair of items meets in one order only.
    pairs = left.join(right, basket).where(F.col(f"{item}_a") < F.col(f"{item}_b")).groupBy(f"{item}_a", f"{item}_b").agg(F.count("*").alias("baskets"))
    for s in "ab":
        pairs = pairs.join(sizes.select(F.col(item).alias(f"{item}_{s}"), F.col("_n").alias(f"_{s}")), f"{item}_{s}")
    # The total is one row, so every task can hold it.
    lift = F.col("baskets").cast("double") * F.col("_total") / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.crossJoin(F.broadcast(total)).select(f"{item}_a", f"{item}_b", "baskets", lift.alias("lift"))

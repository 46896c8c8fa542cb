"""Comparing two builds of a table row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The keys that were added, removed or changed between two tables with one row per ``key``.

    NULL is a key like any other. Values are the same if equal, both NULL or both NaN. ``changed_columns`` names the
    differing columns in alphabetical order, joined by commas; it is NULL for added and removed rows.
    """
    names = sorted(columns)

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.col(key).alias(f"_{name}_key"), F.struct(*names).alias(name))

    both = side(old, "old").join(side(new, "new"), F.col("_old_key").eqNullSafe(F.col("_new_key")), "full_outer")
    differing = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in names]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = both.select(F.coalesce("_old_key", "_new_key").alias(key), change.alias("change"), F.concat_ws(",", *differing).alias("_names"))
    listed = F.when(F.col("change") == "changed", F.col("_names"))
    return rows.where("change <> 'changed' OR _names <> ''").select(key, "change", listed.alias("changed_columns"))

"""Keeping a table's own columns apart from working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` under column names that no operation uses, and those names by the original ones."""
    names = {c: f"_column_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def put_back(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """The columns of ``set_apart`` under their original names, without any others."""
    return rows.select(*names.values()).toDF(*names)

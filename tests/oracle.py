"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["quality_results", "sale_records", "sale_updates", "raw_lines", "landed_files", "products", "stores", "shoppers"]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def _key(r):
    return tuple((0, "") if x is None else (1, str(x)) for x in r)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> list[str]:
    """Differences between the Spark frame and the SQL result, ignoring row order."""
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    cols = spark_df.columns
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    got_s, want_s = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got_s, want_s):
        if len(g) != len(w) or not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"{dict(zip(cols, g))} != {w}")
            if len(problems) > 5:
                break
    return problems

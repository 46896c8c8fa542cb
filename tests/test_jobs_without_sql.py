"""Jobs without reference SQL, checked against plain-Python brute force or their laws."""

from __future__ import annotations

import json
import math
import os
import re

import pytest

from salesmart.jobs import summaries
from salesmart.jobs.common import silver
from salesmart.sources.landed import SALES_COLUMNS

FOLDERS = ["sf0.001", "odd"]
_DECIMAL = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def _lines(spark, sf):
    return [(r["file_path"], r["line_no"], r["line"]) for r in spark.read.parquet(os.path.join(sf, "raw_lines.parquet")).collect()]


def _csv_reason(line: str):
    if re.fullmatch(" *", line):
        return "blank"
    fields = line.split(",")
    if len(fields) != 9:
        return "field_count"
    for i in (5, 8):
        if fields[i] and fields[i] != "NaN" and not _DECIMAL.fullmatch(fields[i]):
            return "bad_number"
    q = fields[6]
    if q and not (re.fullmatch(r"[+-]?[0-9]+", q) and -(2**63) <= int(q) < 2**63):
        return "bad_number"
    return None


def _json_row(line: str):
    if re.fullmatch(" *", line):
        return None
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    for key in ("sale_amount", "discount"):
        v = obj.get(key)
        if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
            return None
    q = obj.get("quantity")
    if q is not None and (isinstance(q, bool) or not isinstance(q, int) or abs(q) >= 2**63):
        return None
    return obj


def _reason(path: str, line: str):
    if path.endswith(".csv"):
        return _csv_reason(line)
    if re.fullmatch(" *", line):
        return "blank"
    return None if _json_row(line) is not None else "bad_json"


@pytest.mark.parametrize("folder", FOLDERS)
def test_gold_reconciliation_agrees_with_silver(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    n = silver(spark, sf).count()
    rows = summaries.gold_reconciliation(spark, sf).collect()
    assert {r["summary"] for r in rows} == {"daily_summary", "monthly_summary", "product_summary", "customer_summary"}
    assert all(r["matches"] and r["transactions"] == n for r in rows)

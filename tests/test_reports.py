"""Percentiles from stored sketches against exact ranks, and the laws of comparing two builds."""

from __future__ import annotations

import bisect
import datetime as dt
import os
from collections import defaultdict

import pytest

from salesmart.jobs import reports
from salesmart.jobs.common import silver
from salesmart.operators.compare import row_changes


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_from_sketches_lie_near_the_exact_rank(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    by_day = defaultdict(list)
    for day, amount in silver(spark, path).where("sale_date IS NOT NULL AND NOT isnan(sale_amount)").select("sale_date", "sale_amount").collect():
        by_day[day].append(amount)
    found = {r["sale_date"]: r for r in reports.trailing_amount_percentiles(spark, path).collect()}
    assert set(found) == set(by_day)
    for day, row in found.items():
        window = sorted(a for back in range(28) for a in by_day.get(day - dt.timedelta(days=back), ()))
        n = len(window)
        assert row["amounts"] == n
        for name, share in (("p50", 0.5), ("p95", 0.95)):
            first, last = bisect.bisect_left(window, row[name]) + 1, bisect.bisect_right(window, row[name])
            assert first <= last, "not an amount of the window"
            assert first - (n / 100 + 1) <= share * n <= last + n / 100 + 1


def test_comparing_builds(spark):
    schema = "id string, b double, a string"
    nan = float("nan")
    old = spark.createDataFrame([("same", nan, None), ("gone", 1.0, "x"), ("both", 1.0, "x"), (None, 1.0, "x")], schema)
    new = spark.createDataFrame([("same", nan, None), ("born", 1.0, "x"), ("both", nan, None), (None, 1.0, "X")], schema)

    def changes(x, y):
        return {tuple(r) for r in row_changes(x, y, "id", ["b", "a"]).collect()}

    assert changes(old, new) == {("gone", "removed", None), ("born", "added", None), ("both", "changed", "a,b"), (None, "changed", "a")}
    assert changes(new, old) == {("gone", "added", None), ("born", "removed", None), ("both", "changed", "a,b"), (None, "changed", "a")}
    assert changes(old, old) == set()

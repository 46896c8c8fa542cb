"""Approximate jobs checked against exact answers computed in plain Python."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from salesmart.jobs import summaries
from salesmart.jobs.common import silver


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_daily_distinct_customers_exact_when_small_and_close_otherwise(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    truth = defaultdict(set)
    for r in silver(spark, sf).select("sale_date", "customer_id").collect():
        if r["sale_date"] is not None and r["customer_id"] is not None:
            truth[r["sale_date"]].add(r["customer_id"])
    got = {r["sale_date"]: r["customers"] for r in summaries.approx_daily_distinct_customers(spark, sf).collect()}
    dated = {r["sale_date"] for r in silver(spark, sf).select("sale_date").collect() if r["sale_date"] is not None}
    assert set(got) == dated
    close = 0
    for day, estimate in got.items():
        exact = len(truth.get(day, ()))
        if exact < 100:
            assert estimate == exact, (day, estimate, exact)
        close += abs(estimate - exact) <= 0.05 * exact
    assert close >= 0.95 * len(got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_median_rank_is_near_the_middle(spark, data_dir, folder):
    sf = os.path.join(data_dir, folder)
    values = defaultdict(list)
    for r in silver(spark, sf).select("product_id", "sale_amount").collect():
        v = r["sale_amount"]
        if v is not None and not math.isnan(v):
            values[r["product_id"]].append(v)
    for r in summaries.approx_product_median_amount(spark, sf).collect():
        vs = sorted(values.get(r["product_id"], []))
        if not vs:
            assert r["median_amount"] is None
            continue
        m = r["median_amount"]
        assert m in vs
        n = len(vs)
        lo = vs.index(m) + 1
        hi = n - vs[::-1].index(m)
        nearest = min(abs(rank - n / 2) for rank in (lo, hi, min(max(n / 2, lo), hi)))
        assert nearest <= n / 1000 + 1, (r["product_id"], m, n, lo, hi)

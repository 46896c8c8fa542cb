"""Imputation against brute force in plain Python over small generated tables."""

from __future__ import annotations

import math
import random

import pytest

from salesmart.operators import impute


def _table(spark, rows):
    return spark.createDataFrame(rows, "row_id long, store string, region string, amount double, qty long")


def _random_rows(seed: int, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        store = rng.choice(["S1", "S1", "S1", "S2", None])
        region = rng.choice([None, None, "North", " south ", "East"])
        amount = rng.choice([None, float("nan"), round(rng.uniform(-5, 50), 2)])
        qty = rng.choice([None, rng.randint(-2, 9)])
        rows.append((i * 3 + rng.randint(0, 2), store, region, amount, qty))
    return rows


def _carry_brute(rows, forward: bool):
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    out = {}
    for members in groups.values():
        members.sort(key=lambda r: r[0], reverse=not forward)
        last = None
        for r in members:
            if r[2] is not None:
                last = r[2]
            out[r[0]] = r[2] if r[2] is not None else last
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("forward", [True, False])
def test_carry_matches_brute_force_across_buckets(spark, seed, forward):
    rows = _random_rows(seed)
    df = _table(spark, rows)
    fill = impute.fill_forward if forward else impute.fill_backward
    # A bucket width of 7 forces carries across many bucket boundaries.
    got = {r["row_id"]: r["region"] for r in fill(df, ["region"], "row_id", ["store"], bucket_width=7).collect()}
    assert got == _carry_brute(rows, forward)


def _lower_median(values):
    vs = sorted(v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v)))
    return vs[math.ceil(len(vs) / 2) - 1] if vs else None


def test_exact_median_matches_brute_force_with_many_equal_values(spark):
    rng = random.Random(7)
    values = [float(rng.randint(0, 50)) for _ in range(1001)] + [7.0] * 900 + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    present = df.selectExpr("CASE WHEN isnan(v) THEN NULL ELSE v END AS v")
    got = impute.exact_lower_median(present, "v").collect()
    assert [r["median"] for r in got] == [_lower_median(values)]


def test_median_fill_leaves_present_values_and_handles_empty_columns(spark):
    rows = [(1, None, None, 5.0, None), (2, None, None, float("nan"), None), (3, None, None, 1.0, None), (4, None, None, 9.0, None)]
    out = {r["row_id"]: r for r in impute.fill_median_exact(_table(spark, rows), ["amount", "qty"]).collect()}
    assert [out[i]["amount"] for i in (1, 2, 3, 4)] == [5.0, 5.0, 1.0, 9.0]
    assert all(out[i]["qty"] is None for i in out)


def test_approximate_median_is_a_value_near_the_middle(spark):
    rng = random.Random(11)
    values = [round(rng.uniform(0, 1000), 2) for _ in range(5000)]
    rows = [(i, None, None, v, None) for i, v in enumerate(values)] + [(9999, None, None, None, None)]
    filled = impute.fill_median_approx(_table(spark, rows), ["amount"]).where("row_id = 9999").first()["amount"]
    ordered = sorted(values)
    assert filled in values
    rank = ordered.index(filled) + 1
    assert abs(rank - len(values) / 2) <= len(values) / 10_000 + 1


def test_mean_truncates_toward_zero_in_whole_number_columns(spark):
    rows = [(1, None, None, None, -3), (2, None, None, None, -2), (3, None, None, None, None)]
    out = {r["row_id"]: r["qty"] for r in impute.fill_mean(_table(spark, rows), ["qty"]).collect()}
    assert out[3] == -2


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [(1, None, "b", None, 2), (2, None, "a", None, 3), (3, None, "b", None, 3), (4, None, "a", None, 2), (5, None, None, None, None)]
    out = impute.fill_mode(_table(spark, rows), ["region", "qty"]).where("row_id = 5").first()
    assert (out["region"], out["qty"]) == ("a", 2)


def test_strategies_by_name_and_constants(spark):
    rows = [(1, "S1", None, None, None), (2, "S1", "North", 4.0, 2)]
    out = impute.handle_missing_values(
        _table(spark, rows),
        {"region": "constant", "amount": "zero", "qty": 7},
        constants={"region": "Unknown"},
    ).where("row_id = 1").first()
    assert (out["region"], out["amount"], out["qty"]) == ("Unknown", 0.0, 7)
    with pytest.raises(ValueError):
        impute.handle_missing_values(_table(spark, rows), {"region": "forward_fill"})


@pytest.mark.parametrize("fill,expected", [(impute.fill_forward, lambda i: i - i % 3), (impute.fill_backward, lambda i: i + -i % 3)])
def test_carries_along_a_timestamp_cross_its_ranges(spark, fill, expected):
    df = spark.range(90).selectExpr("id", "timestamp_seconds(id) AS at", "CASE WHEN id % 3 = 0 THEN id END AS v")
    filled = {r["id"]: r["v"] for r in fill(df, ["v"], "at").collect()}
    assert filled == {i: expected(i) if expected(i) < 90 else None for i in range(90)}

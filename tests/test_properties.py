"""Properties over generated sales rows (Hypothesis), each checked on a few small tables."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.operators import cleanse, dedup, impute
from salesmart.plans.silver import silver_rows

SCHEMA = (
    "row_id long, transaction_id string, sale_date string, customer_id string, product_id string, "
    "sale_amount double, quantity long, region string"
)

row = st.tuples(
    st.sampled_from(["T1", "T2", "T3", "T4", None]),
    st.sampled_from(["2024-01-01", "2024-01-02", "01/03/2024", "junk", None]),
    st.sampled_from(["C1", "C2", None]),
    st.sampled_from(["P1", "P2", None]),
    st.one_of(st.none(), st.floats(min_value=-50, max_value=500, allow_nan=False).map(lambda v: round(v, 2))),
    st.one_of(st.none(), st.integers(min_value=-2, max_value=5)),
    st.sampled_from(["North", " south ", None]),
)
tables = st.lists(row, min_size=0, max_size=25)
SETTINGS = settings(max_examples=6, deadline=None)


def _frame(spark, rows, partitions=1):
    data = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


def _ids(df):
    return sorted(r["row_id"] for r in df.select("row_id").collect())


@SETTINGS
@given(tables)
def test_dedup_is_idempotent_and_independent_of_partitioning(spark, rows):
    once = dedup.dedup_latest(_frame(spark, rows), ["transaction_id"], "sale_date", [("row_id", "desc")])
    twice = dedup.dedup_latest(once, ["transaction_id"], "sale_date", [("row_id", "desc")])
    spread = dedup.dedup_latest(_frame(spark, rows, 3), ["transaction_id"], "sale_date", [("row_id", "desc")])
    assert _ids(once) == _ids(twice) == _ids(spread)
    assert len(_ids(once)) == len({r[0] for r in rows})


@SETTINGS
@given(tables)
def test_kept_and_rejected_rows_make_the_input(spark, rows):
    df = _frame(spark, rows)
    kept = set(_ids(cleanse.filter_valid(df)))
    rejected = {i for i, r in enumerate(rows) if not (r[4] is not None and r[4] > 0 and r[5] is not None and r[5] >= 0)}
    assert kept.isdisjoint(rejected) and kept | rejected == set(range(len(rows)))


@SETTINGS
@given(tables)
def test_fills_leave_present_values_alone(spark, rows):
    df = _frame(spark, rows, 2)
    for filled in (
        impute.fill_mean(df, ["sale_amount", "quantity"]),
        impute.fill_median_exact(df, ["sale_amount", "quantity"]),
        impute.fill_mode(df, ["region", "quantity"]),
        impute.fill_forward(df, ["region"], "row_id", ["product_id"], bucket_width=4),
    ):
        out = {r["row_id"]: r for r in filled.collect()}
        for i, r in enumerate(rows):
            if r[4] is not None:
                assert out[i]["sale_amount"] == r[4]
            if r[5] is not None:
                assert out[i]["quantity"] == r[5]
            if r[6] is not None:
                assert out[i]["region"] == r[6]

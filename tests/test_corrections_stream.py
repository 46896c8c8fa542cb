"""Streamed revenue with corrections against a plain recount, in several orders of arrival. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest

from salesmart import streaming

SALES = "row_id long, transaction_id string, sale_date string, sale_amount double"
UPDATES = "update_id long, transaction_id string, sale_date string, sale_amount double, updated_at timestamp"


def _rows() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(9)
    days = ["2024-01-01", "2024-01-02", "01/03/2024", "2024-01-04", "junk", None]
    amounts = [1.5, 2.25, 10.0, None, math.nan]
    sales = [(i, rng.choice([None, *[f"T{k}" for k in range(25)]]), rng.choice(days), rng.choice(amounts)) for i in range(80)]
    updates = [(i, f"T{rng.randrange(32)}", rng.choice(days), rng.choice(amounts), dt.datetime(2024, 2, rng.randint(1, 3))) for i in range(25)]
    return sales, updates


def _day(text: str | None, us: bool) -> dt.date | None:
    for pattern in ("%Y-%m-%d", "%m/%d/%Y")[: 1 + us]:
        try:
            return dt.datetime.strptime(text or "", pattern).date()
        except ValueError:
            continue
    return None


def _recount(sales: list[tuple], updates: list[tuple]) -> dict:
    counted: dict[str, tuple] = {}
    for _, key, date, amount in sorted(sales, key=lambda r: r[0]):
        if key is not None and _day(date, True):
            counted.setdefault(key, (_day(date, True), amount))
    for _, key, date, amount, _ in sorted(updates, key=lambda r: (r[4], r[0])):
        counted[key] = (_day(date, False), amount)
    days: dict = {}
    for day, amount in counted.values():
        if day:
            days.setdefault(day, []).append(amount)
    return {d: (sum(a for a in v if a is not None) if any(a is not None for a in v) else None, len(v)) for d, v in days.items()}


@pytest.mark.parametrize("order", [["s0", "u0", "s1", "u1"], ["u1", "u0", "s1", "s0"]])
def test_totals_are_current_after_every_arrival(spark, scratch_dir, order):
    sales, updates = _rows()
    drops = {"s0": sales[:40], "s1": sales[40:], "u0": updates[:12], "u1": updates[12:]}
    for kind, schema in (("sales", SALES), ("updates", UPDATES)):
        spark.createDataFrame([], schema).write.parquet(os.path.join(scratch_dir, kind, "none"))
    sink, checkpoint = os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "cp")
    arrived: dict[str, list[tuple]] = {"s": [], "u": []}
    for name in order:
        folder, schema = ("sales", SALES) if name[0] == "s" else ("updates", UPDATES)
        spark.createDataFrame(drops[name], schema).coalesce(2).write.parquet(os.path.join(scratch_dir, folder, name))
        arrived[name[0]] += drops[name]
        # Each run starts again from the checkpoint.
        source = lambda folder, schema: spark.readStream.schema(schema).parquet(os.path.join(scratch_dir, folder, "*"))
        streaming.corrected_revenue_stream(source("sales", SALES), source("updates", UPDATES), sink, checkpoint)
        got = {r["sale_date"]: (r["total_revenue"], r["transaction_count"]) for r in streaming.corrected_revenue_totals(spark, sink).collect()}
        want = _recount(arrived["s"], arrived["u"])
        assert {d: n for d, (_, n) in got.items()} == {d: n for d, (_, n) in want.items()}
        for day, (total, _) in want.items():
            assert got[day][0] is None if total is None else got[day][0] == pytest.approx(total, nan_ok=True)


def test_no_transaction_passes_through_state_of_its_own(spark, scratch_dir):
    """A call to keyed state per transaction takes longer than all joins of a micro-batch."""
    sources = []
    for kind, schema, rows in zip(("sales", "updates"), (SALES, UPDATES), _rows(), strict=True):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, kind))
        sources.append(spark.readStream.schema(schema).parquet(os.path.join(scratch_dir, kind)))
    query = streaming.corrected_revenue_stream(*sources, os.path.join(scratch_dir, "changes"), os.path.join(scratch_dir, "cp"))
    assert query.lastProgress["numInputRows"] == 105
    assert not query.lastProgress["stateOperators"]

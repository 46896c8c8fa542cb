"""Helpers for tables of vectors: which rows take part, and streams of whole groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not NULL, empty or all zero, and every component a finite number."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """A list column whose lists have one length, as a matrix with a row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of a stream sorted by integer ``keys``, each as one table.

    Holds one group and one batch at a time, so groups must be bounded.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(batch.schema.get_field_index(k)).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for a, b in zip(np.append(0, cuts), np.append(cuts, batch.num_rows), strict=True):
            key = tuple(values[:, a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def per_group(keys: list[str], work: Callable[[pa.Table], pa.Table | None], schema: pa.Schema):
    """A function for ``mapInArrow`` over rows sorted by ``keys`` that applies ``work`` to each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready: list[pa.Table] = []
        rows = 0
        for group in groups(batches, keys):
            made = work(group)
            if made is not None and made.num_rows:
                ready.append(made)
                rows += made.num_rows
            if rows > 20_000:
                yield from pa.concat_tables(ready).cast(schema).combine_chunks().to_batches()
                ready, rows = [], 0
        if ready:
            yield from pa.concat_tables(ready).cast(schema).combine_chunks().to_batches()

    return run

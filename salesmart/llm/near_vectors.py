"""Near-duplicate vectors found through spherical-cap filters.

A filter is a direction; a vector passes it when their inner product exceeds
a threshold, that is, when the vector lies in the cap around the direction.
Vectors a few degrees apart pass mostly the same filters, unrelated ones
hardly ever. The directions form a product code: after a random rotation the
coordinates are cut into four blocks, each block has its own small random
code, and a filter is one codeword per block. Its inner product is a sum of
four block products, so a vector's passing filters are listed block by block,
dropping every prefix that even the best remaining codewords cannot lift over
the threshold.

Vectors are joined on filters, and those that share one are verified by their
cosine. Tasks return the smallest id that each vector reaches through links, or its
number of links, never pairs. A filter or component with more vectors than one task should
hold is cut into chunks that are compared two by two.

Defined results: vectors that are NULL, empty, zero or not finite link with nothing;
vectors of different lengths never link; equal vectors link, and rows with equal
ids count as separate vectors under one id; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.vectors import matrix, per_group, usable
from salesmart.session import Scratch
from salesmart.sources.tables import read_table

BLOCKS = 4
#: Filters that a vector passes on average; more find more of the closest pairs and cost more rows.
FILTERS_PER_VECTOR = 32
FEWEST_FILTERS = 24
#: Vectors per filter, on average, when vectors are spread evenly.
VECTORS_PER_FILTER = 40
#: Most vectors of one filter that are compared in one go.
CHUNK = 2_000


class CapFilters:
    """Filters for ``dims``-dimensional vectors, sized for ``count`` of them."""

    def __init__(self, dims: int, count: int, seed: int = 11):
        self.size = max(6, math.ceil((count * FILTERS_PER_VECTOR / VECTORS_PER_FILTER) ** (1 / BLOCKS)))
        rng = np.random.default_rng([seed, dims])
        self.rotation = np.linalg.qr(rng.standard_normal((dims, dims)))[0]
        self.cuts = np.linspace(0, dims, BLOCKS + 1).astype(int)
        self.codes = []
        for width in np.diff(self.cuts):
            code = rng.standard_normal((self.size, width)) if width else np.zeros((self.size, 0))
            norms = np.linalg.norm(code, axis=1, keepdims=True)
            self.codes.append(code / np.where(norms == 0, 1, norms) / math.sqrt(BLOCKS))
        share = min(0.5, FILTERS_PER_VECTOR / self.size**BLOCKS)
        self.threshold = NormalDist().inv_cdf(1 - share) / math.sqrt(dims)

    def decode(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter that a row of ``unit`` passes.

        Rows that lie far from most directions get a lower threshold, so that
        each row passes at least ``FEWEST_FILTERS`` (or all there are).
        """
        turned = unit @ self.rotation
        products = [turned[:, a:b] @ code.T for a, b, code in zip(self.cuts[:-1], self.cuts[1:], self.codes, strict=True)]
        threshold, left, made = self.threshold, np.arange(len(unit)), []
        while len(left):
            rows, names = self._list([p[left] for p in products], threshold)
            enough = np.bincount(rows, minlength=len(left)) >= min(FEWEST_FILTERS, self.size**BLOCKS)
            made.append((left[rows[enough[rows]]], names[enough[rows]]))
            left, threshold = left[~enough], threshold - 0.15 * abs(self.threshold) - 1e-3
        return np.concatenate([r for r, _ in made]), np.concatenate([n for _, n in made])

    def _list(self, products: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
        best = np.cumsum([p.max(axis=1) for p in products[::-1]], axis=0)[::-1]
        best = np.vstack([best, np.zeros(len(products[0]))])
        rows, names, sums = np.arange(len(products[0])), np.zeros(len(products[0]), np.int64), np.zeros(len(products[0]))
        for k, p in enumerate(products):
            grown = sums[:, None] + p[rows]
            keep, word = np.nonzero(grown >= (threshold - best[k + 1][rows])[:, None])
            rows, names, sums = rows[keep], names[keep] * self.size + word, grown[keep, word]
        return rows, names


def smallest_reached(near: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The smallest id that each vector reaches through the links of ``near``, a symmetric matrix."""
    root, left = node.copy(), np.ones(len(node), bool)
    for start in np.argsort(node):
        if left[start]:
            left[start], found = False, np.array([start])
            while len(found):
                found = np.flatnonzero(near[found].any(axis=0) & left)
                left[found], root[found] = False, node[start]
    return root


def _compare(least: float, count: bool):
    """Compare the vectors of one group, or of two chunks of it, by cosine.

    Returns per linked vector the number of ``links`` if ``count``, else as
    ``root`` the smallest id it reaches through the links found here, so that no link is lost.
    """
    name = "links" if count else "root"
    schema = pa.schema([("node", pa.int64()), (name, pa.int64())])

    def work(group: pa.Table) -> pa.Table | None:
        if group.num_rows < 2:
            return None
        node = group.column("node").to_numpy()
        x = matrix(group.column("vector"))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = x @ x.T >= least
        np.fill_diagonal(near, False)
        if group.column("i")[0].as_py() != group.column("j")[0].as_py():
            chunk = group.column("chunk").to_numpy()
            near &= chunk[:, None] != chunk[None, :]
        some = near.any(axis=1)
        made = near[some].sum(axis=1) if count else smallest_reached(near[np.ix_(some, some)], node[some])
        return pa.table([node[some], made], schema=schema)

    return per_group(["group", "i", "j"], work, schema), f"node long, {name} long"


def compare_groups(rows: DataFrame, sizes: DataFrame, least: float, count: bool) -> DataFrame:
    """Compare all vectors within each ``group`` of ``rows`` (``group``, ``node``, ``vector``).

    Groups of any size are cut into chunks of about ``CHUNK`` vectors, and
    every two chunks meet in a task of their own. ``sizes`` has a row (``group``,
    ``n``) for each group of two or more.
    """
    cut = rows.join(sizes, "group").withColumn("_chunks", F.ceil(F.col("n") / CHUNK).cast("int"))
    cut = cut.withColumn("chunk", F.pmod(F.xxhash64("node", "vector"), "_chunks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    dealt = cut.withColumn("_other", other).withColumns({"i": F.least("chunk", "_other"), "j": F.greatest("chunk", "_other")})
    keys = ["group", "i", "j"]
    placed = dealt.select(*keys, "chunk", "node", "vector").repartition(*keys).sortWithinPartitions(*keys)
    return placed.mapInArrow(*_compare(least, count))


def passed_filters(vectors: DataFrame) -> DataFrame:
    """A row (``group``, ``node``) for each filter that a vector of ``vectors`` (``node``, ``vector``) passes."""
    sizes = {r["dims"]: r["n"] for r in vectors.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).collect()}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = {dims: CapFilters(dims, n) for dims, n in sizes.items()}
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy()
            for dims in np.unique(lengths):
                own = batch.filter(pa.array(lengths == dims))
                for at in range(0, own.num_rows, 1_000):
                    part = own.slice(at, 1_000)
                    x = matrix(part.column("vector"))
                    rows, names = codes[dims].decode(x / np.linalg.norm(x, axis=1, keepdims=True))
                    # Vectors of another length get filters of their own.
                    names = pa.array(names + (int(dims) << 44))
                    yield pa.record_batch([names, *part.take(pa.array(rows)).columns], names=["group", "node", "vector"])

    return vectors.mapInArrow(decode, "group long, node long, vector array<float>")


def near_duplicates(df: DataFrame, key: str, vector: str, least: float = 0.95) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Pairs found through filters give the components. Two vectors that link lie
    in one component, so links are then counted among the members of each.
    """
    ids = df.select(F.col(key).alias("node"), F.col(vector).cast("array<float>").alias("vector"))
    vectors = ids.where(usable(F.col("vector")))
    scratch = Scratch(df.sparkSession, "near-vectors")
    passed = scratch.stage(passed_filters(vectors))
    shared = passed.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    links = scratch.stage(compare_groups(passed, shared, least, count=False).distinct())
    scratch.drop(passed)
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")), scratch)
    scratch.drop(links)
    members = vectors.join(components, "node").withColumnRenamed("component", "group")
    sizes = members.groupBy("group").agg(F.count("*").alias("n"))
    counts = compare_groups(members, sizes, least, count=True).groupBy("node").agg(F.sum("links").alias("n_links"))
    component = F.coalesce("component", "node")
    return (
        ids.select("node")
        .join(components, "node", "left")
        .join(counts, "node", "left")
        .select(
            F.col("node").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            (F.col("node") == component).alias("kept"),
        )
    )


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95 or more."""
    return near_duplicates(read_table(spark, folder, "embeddings"), "vec_id", "embedding")

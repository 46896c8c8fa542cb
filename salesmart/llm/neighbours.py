"""Approximate nearest neighbours with one navigable small-world graph per shard.

Distinct vectors are dealt to shards of bounded size. Each shard becomes one
row holding its vectors and a hierarchy of graphs as flat neighbour arrays:
level 0 links all vectors, each level above a random sixteenth of the level
below. A vector's links go to near vectors that are not already covered by a
closer link, so that some lead out of its own cluster, and links are made two-way.

Queries travel in blocks; every block visits every shard, descends from the
top level and widens its beam on level 0. The shards' results are merged by
exact distance on the original vectors.

Equal vectors share one node, which remembers as many of their smallest ids
as a result can use, so large groups of copies neither fill a shard nor crowd
out other results. Defined results: vectors that are NULL, empty, zero or not finite take no
part; vectors of another length than the query's are no candidates; rows with
equal ids are one candidate each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.vectors import matrix, per_group, usable
from salesmart.session import Scratch
from salesmart.sources.tables import read_table

#: Distinct vectors per shard and queries per block, on average.
SHARD_ROWS, BLOCK_ROWS = 3_000, 512
#: Links per vector from its own choice; two-way links may double them.
LINKS = 24
LEVEL_SHARE = 16
#: Width of the beam on level 0, and vectors expanded per step.
BEAM, STEP = 192, 8


def _distances(points: np.ndarray, to: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ to.T + (to**2).sum(1), 0)


def link_level(points: np.ndarray) -> np.ndarray:
    """Neighbour array of one level: a row of links per point, padded with -1."""
    n = len(points)
    width = min(n - 1, 4 * LINKS)
    if width < 1:
        return np.full((n, 1), -1, np.int32)
    apart = _distances(points, points)
    np.fill_diagonal(apart, np.inf)
    near = np.argpartition(apart, width - 1, axis=1)[:, :width]
    near = np.take_along_axis(near, np.argsort(np.take_along_axis(apart, near, 1), axis=1), 1)
    chosen = np.full((n, LINKS), -1, np.int32)
    count = np.zeros(n, int)
    for k in range(width):
        candidate = near[:, k]
        # Keep a candidate unless some link chosen before is closer to it than the point itself.
        covered = (np.where(chosen >= 0, apart[candidate[:, None], chosen], np.inf) < apart[np.arange(n), candidate][:, None]).any(1)
        take = np.flatnonzero(~covered & (count < LINKS))
        chosen[take, count[take]] = candidate[take]
        count[take] += 1
    # Fill free places with the nearest candidates, then add the way back.
    filled = np.where(np.arange(LINKS) < count[:, None], chosen, near[:, : LINKS] if width >= LINKS else np.pad(near, ((0, 0), (0, LINKS - width)), constant_values=-1))
    a, b = np.repeat(np.arange(n), LINKS), filled.ravel()
    a, b = a[b >= 0], b[b >= 0]
    pairs = np.unique(np.concatenate([a * n + b, b * np.int64(n) + a]))
    a, b = pairs // n, pairs % n
    order = np.lexsort((apart[a, b], a))
    a, b = a[order], b[order]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    # A popular point keeps its nearest links and the ones it chose for their direction.
    out = np.full((n, 3 * LINKS), -1, np.int32)
    out[:, 2 * LINKS :] = filled
    keep = place < 2 * LINKS
    out[a[keep], place[keep]] = b[keep]
    return out


def search_level(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """Beam search for all queries at once; returns up to ``beam`` places per query, nearest first, padded with -1."""
    q, n = len(queries), len(points)
    beam = min(beam, n)
    rows = np.arange(q)[:, None]
    norms = (points**2).sum(1)
    seen = np.zeros((q, n + 1), bool)
    seen[:, n] = True

    def measured(places: np.ndarray) -> np.ndarray:
        far = norms[places] - 2 * np.einsum("qkd,qd->qk", points[places], queries)
        return np.where(places < 0, np.inf, far)

    seen[rows, entry] = True
    pool, far, open_ = entry, measured(entry), entry >= 0
    while open_.any():
        nearest = np.argsort(np.where(open_, far, np.inf), axis=1)[:, :STEP]
        going = np.where(np.take_along_axis(open_, nearest, 1), np.take_along_axis(pool, nearest, 1), -1)
        np.put_along_axis(open_, nearest, False, 1)
        fresh = np.where(going[:, :, None] >= 0, links[going], -1).reshape(q, -1)
        fresh = np.where(seen[rows, fresh], -1, fresh)
        # One place can come from several links at once: keep it once.
        fresh = np.sort(fresh, axis=1)
        fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
        fresh = fresh[:, (fresh >= 0).any(0)]
        seen[rows, fresh] = True
        pool = np.hstack([pool, fresh])
        far = np.hstack([far, measured(fresh)])
        open_ = np.hstack([open_, fresh >= 0])
        if pool.shape[1] > beam:
            best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
            pool, far, open_ = (np.take_along_axis(x, best, 1) for x in (pool, far, open_))
    order = np.argsort(far, axis=1)
    return np.where(np.isfinite(np.take_along_axis(far, order, 1)), np.take_along_axis(pool, order, 1), -1)


def build_levels(points: np.ndarray, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places, links) per level from the bottom up; places are row numbers of ``points``."""
    rng = np.random.default_rng(seed)
    levels = [(np.arange(len(points)), link_level(points))]
    while len(levels[-1][0]) > 2 * LEVEL_SHARE:
        below = levels[-1][0]
        places = np.sort(rng.choice(below, len(below) // LEVEL_SHARE, replace=False))
        levels.append((places, link_level(points[places])))
    return levels


def search_shard(points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, most: int) -> np.ndarray:
    """The nearest ``most`` places of each query, found by descending the levels."""
    entry = np.zeros((len(queries), 1), np.int64)
    for k, (places, links) in reversed(list(enumerate(levels))):
        found = search_level(points[places], links, queries, entry, BEAM if k == 0 else STEP)
        if k == 0:
            return found[:, :most]
        entry = np.searchsorted(levels[k - 1][0], places[found[:, :STEP]])
        entry = np.where(found[:, :STEP] >= 0, entry, entry[:, :1])
        # A place that stands in for a missing one must not count twice.
        entry = np.where(np.arange(entry.shape[1]) < np.maximum((found[:, :STEP] >= 0).sum(1), 1)[:, None], entry, -1)
    return entry


INDEX = pa.schema(
    [("shard", pa.int64()), ("ids", pa.list_(pa.list_(pa.int64()))), ("dims", pa.int32()), ("points", pa.binary()), ("level_sizes", pa.list_(pa.int32())), ("places", pa.binary()), ("links", pa.binary())]
)


def _build(group: pa.Table) -> pa.Table:
    points = matrix(group.column("vector"), np.float32)
    levels = build_levels(points, seed=7)
    row = {
        "shard": group.column("shard")[0].as_py(),
        "ids": group.column("ids").to_pylist(),
        "dims": points.shape[1],
        "points": points.tobytes(),
        "level_sizes": [len(places) for places, _ in levels],
        "places": np.concatenate([places for places, _ in levels]).astype(np.int32).tobytes(),
        "links": b"".join(np.pad(links, ((0, 0), (0, 3 * LINKS - links.shape[1])), constant_values=-1).astype(np.int32).tobytes() for _, links in levels),
    }
    return pa.Table.from_pylist([row], schema=INDEX)


def build_index(df: DataFrame, key: str, vector: str, most: int) -> DataFrame:
    """One row per shard: its distinct vectors, up to ``most + 1`` ids of each, and its graphs."""
    vectors = df.where(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    ranked = vectors.withColumn("_rank", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("_rank") <= most + 1)
    distinct = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    # Vectors of one length share shards; the length takes part in the shard's number.
    shard = F.size("vector").cast("long") * shards + F.pmod(F.xxhash64("vector"), F.lit(shards))
    placed = distinct.select(shard.alias("shard"), "ids", "vector").repartition(shards, "shard").sortWithinPartitions("shard")
    return placed.mapInArrow(
        per_group(["shard"], _build, INDEX),
        "shard long, ids array<array<long>>, dims int, points binary, level_sizes array<int>, places binary, links binary",
    )


def _search(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                points = np.frombuffer(row["points"], np.float32).reshape(-1, row["dims"])
                places, links = np.frombuffer(row["places"], np.int32), np.frombuffer(row["links"], np.int32).reshape(-1, 3 * LINKS)
                cuts = np.cumsum(row["level_sizes"])[:-1]
                levels = list(zip(np.split(places, cuts), np.split(links, cuts), strict=True))
                queries = np.array(row["queries"], np.float32)
                found = search_shard(points, levels, queries, most + 1)
                exact = queries.astype(np.float64)
                for query, own, at in zip(row["query_ids"], exact, found, strict=True):
                    at = at[at >= 0]
                    far = np.sqrt(((points[at].astype(np.float64) - own) ** 2).sum(1))
                    near = sorted((d, i) for d, p in zip(far.tolist(), at, strict=True) for i in row["ids"][p] if i != query)[:most]
                    if near:
                        yield pa.record_batch([pa.array([query] * len(near), pa.int64()), pa.array([i for _, i in near], pa.int64()), pa.array([d for d, _ in near])], names=["query_id", "vec_id", "score"])

    return run


def nearest(df: DataFrame, queries: DataFrame, key: str, vector: str, most: int = 10) -> DataFrame:
    """The ``most`` nearest rows of ``df`` for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query's own id is not among its results. ``score`` is the Euclidean
    distance in double precision; ties go to the smaller id.
    """
    index = Scratch(df.sparkSession, "neighbours").stage(build_index(df, key, vector, most))
    asked = queries.where(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector"))
    blocks = max(1, -(-asked.count() // BLOCK_ROWS))
    packed = asked.groupBy(F.size("vector").alias("dims"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("asked"))
    # Every block visits every shard of its vectors' length.
    shards = index.groupBy("dims").agg(F.collect_list("shard").alias("shards"))
    visits = packed.join(shards, "dims").withColumn("shard", F.explode("shards"))
    visits = visits.select("shard", F.col("asked.id").alias("query_ids"), F.col("asked.vector").alias("queries"))
    found = index.join(visits.repartition("shard"), "shard").mapInArrow(_search(most), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def every_hundredth(key: str) -> Column:
    return F.col(key) % 100 == 0


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by 100."""
    table = read_table(spark, folder, "embeddings")
    return nearest(table, table.where(every_hundredth("vec_id")), "vec_id", "embedding")

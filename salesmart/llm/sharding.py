"""Placing rows on shards by descending a weighted hash tree.

The shards form a tree of three levels: regions hold racks, racks hold
shards, and every node weighs as much as the shards below it. A row descends
from the root: at each level every child draws an exponential number from a
hash of the row's key and the child's name, divided by the child's weight,
and the smallest draw wins. A child therefore receives rows in proportion to
its weight, and when weights change only the rows that a heavier subtree wins
(or a lighter one gives up) move; rows elsewhere keep their shard.

Each shard also numbers its rows from 0 without gaps. No task ever holds a
whole shard for that: rows are numbered inside hash buckets of bounded size,
and bucket offsets come from a small table of counts.

Defined results: a NULL key is a key like any other; rows with equal keys
land on the same shard in separate slots; an empty table gives an empty
result; columns of the input keep their values, and only columns named
``shard``, ``grown_shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.sources.tables import read_table

SHARDS = 24
#: Rows that share one numbering task, on average.
ROWS_PER_BUCKET = 200_000


@dataclass(frozen=True)
class ShardTree:
    """Shard counts per rack, grouped by region: ``((4, 4), (4, 4), (4, 4))`` is 24 shards."""

    regions: tuple[tuple[int, ...], ...]

    @property
    def shards(self) -> int:
        return sum(sum(racks) for racks in self.regions)

    def with_new_region(self) -> ShardTree:
        """The tree after one shard is added in a region of its own.

        Only that new region gains weight, so every row that moves moves to
        the new shard.
        """
        return ShardTree((*self.regions, (1,)))


def balanced_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> ShardTree:
    """A tree of ``shards`` shards in full racks and regions; the last ones may be smaller."""
    racks = [min(per_rack, shards - i) for i in range(0, shards, per_rack)]
    return ShardTree(tuple(tuple(racks[i : i + racks_per_region]) for i in range(0, len(racks), racks_per_region)))


def _draw(key: Column, name: str, weight: int) -> Column:
    """An exponential draw with rate ``weight``, fixed by the key and the node's name."""
    # 52 bits of the hash as a number inside (0, 1), both ends excluded.
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    return -F.log(uniform) / F.lit(float(weight))


def _winner(key: Column, nodes: list[tuple[str, int, Column]]) -> Column:
    """The value of the node with the smallest draw; nodes are (name, weight, value)."""
    if len(nodes) == 1:
        return nodes[0][2]
    draws = [F.struct(_draw(key, name, weight).alias("draw"), F.lit(i).alias("i")) for i, (name, weight, _) in enumerate(nodes)]
    best = F.least(*draws)["i"]
    out = nodes[-1][2]
    for i, (_, _, value) in reversed(list(enumerate(nodes[:-1]))):
        out = F.when(best == i, value).otherwise(out)
    return out


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard (0 to ``tree.shards - 1``, in tree order) that ``key`` descends to."""
    first, regions = 0, []
    for r, racks in enumerate(tree.regions):
        options = []
        for k, shards in enumerate(racks):
            leaves = [(f"region {r} rack {k} shard {s}", 1, F.lit(first + s)) for s in range(shards)]
            options.append((f"region {r} rack {k}", shards, _winner(key, leaves)))
            first += shards
        regions.append((f"region {r}", sum(racks), _winner(key, options)))
    return _winner(key, regions)


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a new column ``name``.

    Groups may hold any share of the table. Rows are spread over hash buckets
    (as many as the row count asks for), numbered inside their bucket, and
    shifted by the sizes of the buckets before. ``df`` is read twice, so it
    should be a stored table or cheap to compute; ``order`` should tell rows
    apart, and rows that it does not tell apart are numbered arbitrarily.
    """
    buckets = max(1, -(-df.count() // rows_per_bucket))
    placed = df.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(name), *order), F.lit(buckets)))
    sizes = placed.groupBy(*groups, "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(c).alias(f"_{c}") for c in groups],
        F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    same = F.col("_bucket") == F.col("_b")
    for c in groups:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    numbered = placed.withColumn("_rank", F.row_number().over(inside) - 1).join(starts, same)
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns if c != name], (F.col("_start") + F.col("_rank")).alias(name))


def shard_rows(df: DataFrame, key: str, tree: ShardTree) -> DataFrame:
    """Every row with its ``shard``, its ``grown_shard`` once one more shard exists, and its ``slot``."""
    placed = df.withColumns({"shard": shard_of(F.col(key), tree), "grown_shard": shard_of(F.col(key), tree.with_new_region())})
    return number_rows(placed, ["shard"], [key], "slot")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents placed on 24 shards by their id.

    ``size`` is the UTF-8 length of the text plus 8 bytes for the id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    placed = shard_rows(docs, "doc_id", balanced_tree(SHARDS))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")

"""Mixing sources to target weights.

Tokens are summed per source, each source gets a share of the whole by its
weight, and documents are repeated or thinned so that the source reaches its
share. A source whose target is 2.3 times its size has every document taken
twice, and each document once more with probability 0.3, decided by a hash of
its id and a seed. Each source takes the seed, out of a few, whose draws come nearest its target. The decision needs nothing but the row and its source's rate, so it
is the same on every rerun and in every partitioning.

Defined results: documents without a source form a source of their own;
documents without words are never counted nor taken; documents with equal ids
share their decision; an empty table gives an empty result. Columns of the
input stay, except those named like the added ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import put_back, set_apart
from salesmart.session import Scratch
from salesmart.sources.tables import read_table

#: No source is repeated more often than this.
MOST_REPEATS = 3
#: Seeds tried for each source.
SEEDS = 32


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than space and the control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, most: int = MOST_REPEATS) -> DataFrame:
    """Share the total of ``source_size`` among sources by weight, none above ``most`` times its size.

    ``sizes`` has one row per source. What a capped source cannot take is
    shared again among the others by weight. The final shares are
    ``least(cap, level * weight)`` for one common level; the level is found by
    walking the sources from the first to be capped to the last.
    """
    everything = Window.partitionBy()
    walk = everything.orderBy("_ratio", "source")
    capped_before = F.sum("_cap").over(walk.rowsBetween(Window.unboundedPreceding, -1))
    weight_from_here = F.sum("_weight").over(walk.rowsBetween(0, Window.unboundedFollowing))
    left = F.sum("source_size").over(everything) - F.coalesce(capped_before, F.lit(0.0))
    return (
        sizes.withColumns({"_weight": weight.cast("double"), "_cap": F.col("source_size") * F.lit(float(most))})
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_level", left / weight_from_here)
        .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "source", "_level"))).over(everything)["_level"])
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))))
        .select("source", "source_size", "target")
    )


def repeating_weights(source: Column) -> Column:
    """Weights 1, 2, 3, 1, 2, 3 ... of the sources in code-point order, the missing source last."""
    return (F.row_number().over(Window.partitionBy().orderBy(source.asc_nulls_last())) - 1) % 3 + 1


def _draw(seed: Column, key: str) -> Column:
    """A number from 0 to 1 for each key and seed."""
    return F.shiftrightunsigned(F.xxhash64(seed, key), 11) / F.lit(float(1 << 53))


def source_rates(sized: DataFrame, seed: int, seeds: int = SEEDS) -> DataFrame:
    """Per source its ``source_size``, ``target``, ``rate`` and the ``seed`` whose draws come nearest the target.

    ``sized`` is a stored table of ``key``, ``source`` and ``size``. One aggregation totals the mix
    for all seeds; a source whose documents are few or very unequal can still miss its target.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, repeating_weights(F.col("source"))).withColumnRenamed("source", "_source")
    rates = targets.withColumn("rate", F.coalesce(F.least(F.try_divide("target", "source_size"), F.lit(float(MOST_REPEATS))), F.lit(0.0)))
    drawn = sized.join(rates, F.col("source").eqNullSafe(F.col("_source")))
    part = F.col("rate") - F.floor("rate")
    extra = [F.sum(F.when(_draw(F.lit(seed + k), "key") < part, F.col("size")).otherwise(0)).alias(f"_{k}") for k in range(seeds)]
    totals = drawn.groupBy("_source", "source_size", "target", "rate").agg(*extra)
    wanted = part * F.col("source_size")
    misses = [F.struct(F.abs(F.col(f"_{k}") - wanted).alias("miss"), F.lit(seed + k).alias("seed")) for k in range(seeds)]
    return totals.select("_source", "source_size", "target", "rate", F.least(*misses)["seed"].alias("_seed"))


def mix_sources(docs: DataFrame, size: Column, scratch: Scratch, key: str = "doc_id", source: str = "source", seed: int = 20_240_601) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the document).

    Sizes and rates are stored in ``scratch``, so Spark sees how small the table of sources is
    and joins it without moving any text.
    """
    own = [F.col(f"`{c}`") for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    sized = scratch.stage(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size")))
    rates = scratch.stage(source_rates(sized, seed))
    joined = docs.select(*own, size.alias("size")).join(rates, F.col(source).eqNullSafe(F.col("_source")))
    copies = F.floor("rate") + (_draw(F.col("_seed"), key) < F.col("rate") - F.floor("rate")).cast("long")
    return joined.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.lit(0))).drop("_source", "_seed", "rate")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, word_count(F.col("text")), Scratch(spark, "mix"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its columns as they were."""
    rows, names = set_apart(docs)
    mixed = mix_sources(rows, word_count(F.col(names["text"])), Scratch(docs.sparkSession, "mix"), names["doc_id"], names["source"])
    return put_back(mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))), names)

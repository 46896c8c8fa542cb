"""Drawing documents that resemble a target collection, by hashed n-gram importance.

Features of a text are its runs of one to three words. Each falls into one of
10,000 buckets by the CRC-32 of its bytes. A bucket gains what its share in the target
texts exceeds its share in the documents, as a logarithm; a document weighs the sum
of its features' gains. Adding Gumbel noise, fixed by the document's id, and taking the highest
scores draws documents without replacement in proportion to their weights.

CRCs of n-grams are put together from those of their words, since a CRC is
linear: the state behind the first words is moved on by the length of the
next one. The vocabulary has a head and a tail. The head are the most
frequent words of all documents; their CRC states, and those of all pairs among the very
first, are broadcast. Any other word takes its CRC from its own bytes, so totals are exact
whatever the head holds.

Defined results: a NULL text, or one without words, has no features and weight 0; rows
with equal ids share their noise; a NULL id counts as empty text there, and
comes last among ties; with an empty target or without documents all still holds.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.words import distinct_words, text_bytes, text_slices
from salesmart.session import Scratch
from salesmart.sources.tables import read_table

BUCKETS = 10_000
#: Frequent words with a broadcast CRC state, and how many of them have one for each pair.
HEAD, PAIRED = 16_384, 1_024
#: Longer words are never in the head, so it has a fixed size.
HEAD_BYTES = 64
SHARE = 0.05
SEED = 42
#: Documents with fewer words are never drawn.
FEWEST_WORDS = 20
#: Rows that share one ranking task, on average, and the most such ranges of scores.
ROWS_PER_RANGE, RANGES = 100_000, 500

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)


def _moved(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """CRC states after the zero bytes that ``table`` stands for."""
    return table[0, crc & 255] ^ table[1, (crc >> 8) & 255] ^ table[2, (crc >> 16) & 255] ^ table[3, crc >> 24]


def _zero_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """Per state byte, what 0 to 63 zero bytes make of it, and what 64, 128, 256 ... bytes do."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1)
    few = [np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)]
    for _ in range(64):
        few.append(step[few[-1] & 255] ^ (few[-1] >> 8))
    many = [few.pop()]
    for _ in range(25):
        many.append(_moved(many[-1], many[-1]))
    return np.stack(few), many


_FEW, _MANY = _zero_tables()


def follow(state: np.ndarray, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC of a first part with CRC ``state`` and a second one with ``crc`` and ``length`` bytes."""
    low = length & 63
    moved = _FEW[low, 0, state & 255] ^ _FEW[low, 1, (state >> 8) & 255] ^ _FEW[low, 2, (state >> 16) & 255] ^ _FEW[low, 3, state >> 24]
    high, k = length >> 6, 0
    while high.any():
        odd = (high & 1).astype(bool)
        moved[odd] = _moved(moved[odd], _MANY[k])
        high, k = high >> 1, k + 1
    return moved ^ crc


@dataclass
class Head:
    """The frequent words, most frequent first, with their CRCs and those of pairs of the first ones."""

    words: pa.Array
    crcs: np.ndarray
    pairs: np.ndarray

    @staticmethod
    def of(words: list[bytes]) -> Head:
        crcs = np.array([zlib.crc32(w) for w in words], np.uint32)
        first = words[:PAIRED]
        spaced = np.array([zlib.crc32(b" " + w) for w in first], np.uint32)
        lengths = np.array([len(w) + 1 for w in first], np.int64)
        n = len(first)
        pairs = follow(np.repeat(crcs[:n], n), np.tile(spaced, n), np.tile(lengths, n)).reshape(n, n)
        return Head(pa.array(words, pa.large_binary()), crcs, pairs)


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a string column, which one each word is, and the offset of each text's first word."""
    data, ends = text_bytes(texts)
    inside = _WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    begins[first] = inside[first]
    words, index = distinct_words(_LOWER[data[inside]], np.flatnonzero(begins[inside]))
    return words, index, np.searchsorted(np.flatnonzero(begins), ends)


def feature_buckets(texts: pa.Array, head: Head) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """(buckets, row of each) for runs of one, two and three words, and the number of words of each text."""
    words, index, offsets = text_words(texts)
    known = pc.index_in(words, head.words).fill_null(-1).to_numpy().astype(np.int64)
    tail = known < 0
    crcs = np.zeros(len(words), np.uint32)
    crcs[~tail] = head.crcs[known[~tail]]
    crcs[tail] = [zlib.crc32(w) for w in words.filter(pa.array(tail)).to_pylist()]
    lengths = pc.binary_length(words).to_numpy().astype(np.int64)
    spaced = follow(np.full(len(words), zlib.crc32(b" "), np.uint32), crcs, lengths)[index]
    lengths, crcs, known = lengths[index] + 1, crcs[index], known[index]

    counts = np.diff(offsets)
    row = np.repeat(np.arange(len(texts)), counts)
    two = np.flatnonzero(row[1:] == row[:-1])
    ready = (known[two] >= 0) & (known[two] < len(head.pairs)) & (known[two + 1] >= 0) & (known[two + 1] < len(head.pairs))
    pairs = np.zeros(len(index), np.uint32)
    pairs[two[ready]] = head.pairs[known[two[ready]], known[two[ready] + 1]]
    rare = two[~ready]
    pairs[rare] = follow(crcs[rare], spaced[rare + 1], lengths[rare + 1])
    three = np.flatnonzero(row[2:] == row[:-2])
    triples = follow(pairs[three], spaced[three + 2], lengths[three + 2])
    return [((c % BUCKETS).astype(np.int64), r) for c, r in ((crcs, row), (pairs[two], row[two]), (triples, row[three]))], counts


def frequent_words(texts: DataFrame) -> Head:
    """The head of the vocabulary, counted over all texts: words among the most frequent of any slice of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, index, _ = text_words(part.column("text"))
                times = np.bincount(index, minlength=len(words))
                times[pc.binary_length(words).to_numpy() > HEAD_BYTES] = 0
                top = np.argsort(-times, kind="stable")[: HEAD // 4]
                top = top[times[top] > 1]
                yield pa.record_batch([words.take(pa.array(top)).cast(pa.binary()), pa.array(times[top], pa.int64())], names=["word", "times"])

    counted = texts.mapInArrow(count, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))
    return Head.of([bytes(r["word"]) for r in counted.orderBy(F.desc("times"), "word").limit(HEAD).collect()])


def bucket_totals(texts: DataFrame, head) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                for buckets, _ in feature_buckets(part.column("text"), head.value)[0]:
                    totals += np.bincount(buckets, minlength=BUCKETS)
        yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(totals)], names=["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    for r in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[r["bucket"]] = r["n"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket's smoothed share in the target exceeds that in the documents."""
    s_all, t_all = int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS)))) for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, text: str, gains: np.ndarray, head) -> DataFrame:
    """``_key``, ``_words``, ``n_features`` and ``weight`` of every row of ``docs`` (``_key``, ``text``)."""
    table = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                features, words = feature_buckets(part.column(text), head.value)
                # Sums of whole numbers far below 2^53 are exact.
                weight = sum(np.bincount(row, table.value[buckets], minlength=part.num_rows) for buckets, row in features)
                n = words + np.maximum(words - 1, 0) + np.maximum(words - 2, 0)
                yield pa.record_batch([part.column("_key"), pa.array(words.astype(np.int64)), pa.array(n.astype(np.int64)), pa.array(weight.astype(np.int64))], names=["_key", "_words", "n_features", "weight"])

    return docs.mapInArrow(run, f"_key {docs.schema['_key'].dataType.simpleString()}, _words long, n_features long, weight long")


def gumbel(key: Column, seed: int = SEED) -> Column:
    """Thousandths of Gumbel noise, fixed by ``key`` and ``seed``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def rank_best(scored: DataFrame, eligible: Column, share: float, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``rank``: 1, 2, 3 ... for the best ``share`` of the ``eligible`` rows, else NULL.

    ``scored`` is a stored table. Scores are cut into ranges of similar row counts, and only
    the ranges that hold the best rows are ranked, each on its own.
    """
    fit = scored.where(eligible)
    total = fit.count()
    wanted = math.floor(round(share * 100) * total / 100)
    parts = min(RANGES, total // rows_per_range + 1)
    cuts = sorted(set(fit.approxQuantile("score", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    # Range 0 has the highest scores.
    at = F.lit(0)
    if cuts:
        at = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c > F.col("score")))
    sizes = {r["at"]: r["n"] for r in fit.groupBy(at.alias("at")).agg(F.count("*").alias("n")).collect()}
    before = [sum(n for k, n in sizes.items() if k < i) for i in range(len(cuts) + 1)]
    last = bisect_right(before, wanted - 1) - 1 if wanted else -1
    best = eligible & (at <= last)
    order = Window.partitionBy("_range").orderBy(F.desc("score"), F.col("_key").asc_nulls_last())
    ranked = scored.where(best).withColumn("_range", at).withColumn("rank", F.row_number().over(order) + F.get(F.array(*[F.lit(b) for b in before]), F.col("_range")))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long")).drop("_range")
    return ranked.union(scored.where(~best).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", share: float = SHARE, seed: int = SEED) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; those with a rank are drawn.

    ``target`` holds the texts to resemble, in a column named like that of ``docs``.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{key}`").alias("_key"), F.col(f"`{text}`").alias("text"))
    own = rows.select("text")
    head = spark.sparkContext.broadcast(frequent_words(own))
    gains = bucket_gains(bucket_totals(own, head), bucket_totals(target.select(F.col(f"`{text}`").alias("text")), head))
    weighed = weigh(rows, "text", gains, head)
    scored = Scratch(spark, "resampling").stage(weighed.withColumn("score", F.col("weight") + gumbel(F.col("_key"), seed)))
    return rank_best(scored, F.col("_words") >= FEWEST_WORDS, share).select(F.col("_key").alias(key), "n_features", "weight", "score", "rank")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and the rank of the twentieth that is drawn."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""A quality classifier: logistic regression over hashed word n-grams.

A text's words are its letter runs, digit runs and symbol runs. Each word
counts with its own hash and with its shape (lower case, capitalised, all
capitals, digits, or the symbols themselves), and so do pairs of neighbouring
shapes and words; a word that repeats the one before it is a feature too.
Every feature is hashed into one of 2^18 weights, so the model has a fixed
size whatever the vocabulary. A text is a sparse vector of the logarithms of
its feature counts, scaled to length one.

Weights are learnt by follow-the-regularised-leader updates (FTRL-Proximal),
one labelled text at a time, from at most ``TRAINING_ROWS`` labelled rows
chosen by a hash of their id; the model is then broadcast (1 MB) and every
text is scored as a sparse dot product in one pass without a shuffle.

Defined results: a NULL or empty text has only the bias feature and is scored
by it; without any labelled row every score is 0.5; equal texts get equal
scores; labels other than 0 and 1 are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salesmart.llm.columns import put_back, set_apart
from salesmart.llm.words import hash_runs, mix, text_bytes, text_slices
from salesmart.sources.tables import read_table

#: Most labelled rows that the classifier learns from.
TRAINING_ROWS = 12_000
#: Updates aimed at: few rows are learnt from more often, but at most 30 times.
UPDATES = 36_000
BUCKETS = 1 << 18
#: Texts from this score on count as good.
GOOD = 0.3
#: Bytes of text whose features are made at a time: they take some 50 times as much memory.
SLICE_BYTES = 512 << 10

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_BLANK = (_BYTES <= 32) | (_BYTES == 127)
#: 0 blank, 1 letter, 2 digit, 3 symbol
_KIND = np.select([_BLANK, _LETTER, _DIGIT], [0, 1, 2], 3).astype(np.int8)
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_BUCKET_SHIFT = np.uint64(64 - 18)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (bucket, value, row offsets) of a string column; bucket 0 holds the bias."""
    data, ends = text_bytes(texts)
    kind = _KIND[data]
    begins = kind != 0
    begins[1:] &= kind[1:] != kind[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    begins[first] = kind[first] != 0
    inside = kind != 0
    starts = np.flatnonzero(begins[inside])
    bytes_ = data[inside]
    words = hash_runs(_LOWER[bytes_], starts)
    if len(words):
        capitals = np.add.reduceat(_UPPER[bytes_].astype(np.int64), starts)
        lengths = np.diff(np.append(starts, len(bytes_)))
        kinds = _KIND[bytes_[starts]].astype(np.uint64)
        case = np.select([capitals == 0, capitals == 1, capitals == lengths], [0, 1, 2], 3).astype(np.uint64)
        case = np.where((lengths == 1) & (capitals == 1), np.uint64(1), case)
        shapes = mix(kinds * np.uint64(8) + case + np.uint64(1))
        shapes = np.where(kinds == 3, words, shapes)
    else:
        shapes = words
    offsets = np.searchsorted(np.flatnonzero(begins), ends)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    together = row[1:] == row[:-1]
    a, b = words[:-1][together], words[1:][together]
    pairs = np.where(a == b, np.uint64(77), mix(a * np.uint64(3) + b))
    shape_pairs = mix(shapes[:-1][together] * np.uint64(5) + shapes[1:][together])
    names = np.concatenate([words, shapes + np.uint64(1), pairs, shape_pairs])
    rows = np.concatenate([row, row, row[1:][together], row[1:][together], np.arange(len(texts))])
    bucket = np.concatenate([(mix(names) >> _BUCKET_SHIFT).astype(np.int64), np.zeros(len(texts), np.int64)])
    cells, counts = np.unique(rows * BUCKETS + bucket, return_counts=True)
    rows, bucket = cells // BUCKETS, cells % BUCKETS
    value = 1 + np.log(counts)
    bias = bucket == 0
    value[bias] = 0
    length = np.sqrt(np.bincount(rows, value**2, minlength=len(texts)))
    value /= np.where(length == 0, 1, length)[rows]
    value[bias] = 0.3
    return bucket, value.astype(np.float32), np.append(0, np.cumsum(np.bincount(rows, minlength=len(texts))))


def learn(rows: list[tuple[np.ndarray, np.ndarray, int]], rate: float = 0.5, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """FTRL-Proximal: weights from (buckets, values, label) rows, one update per row."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0.0, (np.sign(pull) * l1 - pull) / ((1 + np.sqrt(n[at])) / rate + l2))

    for epoch in range(min(30, max(1, UPDATES // max(len(rows), 1)))):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            at, value, label = rows[k]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            grown = n[at] + slope**2
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def train(labelled: DataFrame, text: str, label: str, key: str, most: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from at most ``most`` rows of ``labelled``, chosen by a hash of ``key``.

    Features are extracted where the texts are; one task learns from them.
    """
    usable = labelled.where(F.col(label).isin(0, 1))
    # The rows with the smallest hashes, found from ids alone.
    chosen = usable.select(F.xxhash64(key).alias("_at")).orderBy("_at").limit(most).agg(F.max("_at")).first()[0]
    if chosen is None:
        return np.zeros(BUCKETS, np.float32)
    sample = usable.where(F.xxhash64(key) <= chosen).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("at"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                bucket, value, offsets = features(part.column("text"))
                offsets = pa.array(offsets, pa.int32())
                yield pa.record_batch(
                    [part.column("at"), part.column("label"), pa.ListArray.from_arrays(offsets, pa.array(bucket, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(value))],
                    names=["at", "label", "buckets", "weights"],
                )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for at, y, b, v in zip(batch.column("at").to_pylist(), batch.column("label").to_pylist(), batch.column("buckets"), batch.column("weights"), strict=True):
                rows.append((at, b.values.to_numpy().copy(), v.values.to_numpy().copy(), y))
        # One order whatever the partitioning, so that reruns agree.
        rows.sort(key=lambda r: r[0])
        yield pa.record_batch([pa.array([learn([r[1:] for r in rows]).tobytes()])], names=["model"])

    cells = sample.mapInArrow(extract, "at long, label int, buckets array<int>, weights array<float>")
    return np.frombuffer(cells.repartition(1).mapInArrow(fit, "model binary").collect()[0]["model"], np.float32)


def score(df: DataFrame, text: str, weights: np.ndarray) -> DataFrame:
    """Add ``score``: how likely the text is good, from 0 to 1. Other columns stay."""
    model = df.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                bucket, value, offsets = features(part.column(text))
                total = np.add.reduceat(model.value[bucket] * value, offsets[:-1])
                made = 1 / (1 + np.exp(-total.astype(np.float64)))
                keep = [c for c in part.schema.names if c != "score"]
                yield pa.record_batch([*[part.column(c) for c in keep], pa.array(made)], names=[*keep, "score"])

    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c != "score"])
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def held_out(key: str) -> Column:
    """Every fifth id by its hash, kept out of training."""
    return F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % 5 == 0


def train_on_labels(spark: SparkSession, folder: str) -> np.ndarray:
    """The classifier of the folder's own quality labels, without the held-out ids."""
    labels = read_table(spark, folder, "labels").select("doc_id", "quality").where(~held_out("doc_id"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return train(labels.join(docs, "doc_id"), "text", "quality", "doc_id")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was kept out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, "text", train_on_labels(spark, folder)).select("doc_id", "score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` whose text the classifier does not reject, with their own columns."""
    rows, names = set_apart(docs)
    return put_back(score(rows, names["text"], train_on_labels(spark, folder)).where(F.col("score") >= GOOD), names)

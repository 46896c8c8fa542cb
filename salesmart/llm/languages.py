"""Language identification with a string kernel.

Two texts are alike when they contain the same short character strings. The
kernel counts the n-grams of 1 to 4 characters that both contain (presence,
not frequency, blended over the lengths) and scales by both texts' own
counts. N-grams are hashed to 2^14 places.

Kernel ridge regression would need every training text at prediction time.
The Nyström method replaces them by a few hundred landmark texts: a text is
described by its kernel values against the landmarks, whitened by the
landmarks' own kernel matrix, and one ridge regression per language separates
it from the rest. A batch of texts is then scored by two matrix products.

Landmarks and the regression come from at most ``TRAINING_ROWS`` labelled rows,
chosen by a hash of their id; every text is scored whole, in one pass without a shuffle.

Defined results: a text that is NULL or has no letter is ``und`` with score 0, as is
every text when no labelled row exists; equal texts get equal results; rows
without a language are not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import mix, text_bytes, text_slices
from salesmart.sources.tables import read_table

#: Most labelled rows that take part in training, and how many of them are landmarks.
TRAINING_ROWS, LANDMARKS = 6_000, 256
LENGTHS = (1, 2, 3, 4)
PLACES = 1 << 14
RIDGE = 1e-3
UNKNOWN = "und"

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
#: Letters in either case are one; everything else below 128 is a gap.
_FOLDED = np.where(_UPPER, _BYTES + 32, np.where(((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128), _BYTES, 32)).astype(np.uint64)


def presence(texts: pa.Array) -> np.ndarray:
    """A row per text with 1 at the place of every n-gram that it contains, scaled to length one.

    Texts are read as bytes with letters folded to lower case and each other ASCII
    character as a gap; n-grams do not cross from one text to the next.
    """
    data, ends = text_bytes(texts)
    out = np.zeros((len(texts), PLACES), np.float32)
    flat = out.reshape(-1)
    codes = _FOLDED[data]
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * PLACES, np.diff(ends))
    rolling = np.zeros(len(codes), np.uint64)
    for width in range(1, max(LENGTHS) + 1):
        count = len(codes) - width + 1
        if count <= 0:
            break
        rolling = (rolling[:count] << np.uint64(8)) | codes[width - 1 :]
        if width in LENGTHS:
            place = (mix(rolling + np.uint64(width << 40)) >> np.uint64(50)).astype(np.int64)
            inside = row[:count] == row[width - 1 :]
            flat[(row[:count] + place)[inside]] = 1
    norms = np.sqrt(out.sum(axis=1, keepdims=True))
    return out / np.where(norms == 0, 1, norms)


class LanguageModel:
    """Landmarks folded with the regression: ``scores = presence @ landmarks.T @ weights``."""

    def __init__(self, languages: list[str], landmarks: np.ndarray, weights: np.ndarray):
        self.languages, self.landmarks, self.weights = languages, landmarks, weights

    @classmethod
    def fit(cls, texts: pa.Array, languages: list[str]) -> LanguageModel:
        """Learn from texts in the order given; the first ``LANDMARKS`` of them become landmarks."""
        names = sorted(set(languages))
        rows = np.vstack([presence(texts.slice(i, 500)) for i in range(0, len(texts), 500)])
        landmarks = rows[:LANDMARKS]
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        kept = values > 1e-6 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        described = np.hstack([rows @ landmarks.T @ whiten, np.ones((len(rows), 1))])
        target = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
        # Languages weigh the same however often they occur.
        weight = (1 / np.bincount([names.index(x) for x in languages]))[[names.index(x) for x in languages]][:, None]
        normal = described.T @ (described * weight) + RIDGE * np.eye(described.shape[1])
        ridge = np.linalg.solve(normal, described.T @ (target * weight))
        return cls(names, landmarks, np.vstack([whiten @ ridge[:-1], ridge[-1:]]).astype(np.float32))

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The best language per text and its share among all languages' scores, from 0 to 1."""
        scores = presence(texts) @ self.landmarks.T @ self.weights[:-1] + self.weights[-1]
        chances = np.exp(4 * (scores - scores.max(axis=1, keepdims=True)))
        best = scores.argmax(axis=1)
        return [self.languages[i] for i in best], chances[np.arange(len(best)), best] / chances.sum(axis=1)


def train(labelled: DataFrame, text: str, language: str, key: str, most: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit a model to at most ``most`` rows of ``labelled``, chosen by a hash of ``key``; None without rows."""
    usable = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    last = usable.select(F.xxhash64(key).alias("_at")).orderBy("_at").limit(most).agg(F.max("_at")).first()[0]
    if last is None:
        return None
    sample = usable.where(F.xxhash64(key) <= last).select(F.xxhash64(key).alias("at"), F.col(language).alias("language"), F.col(text).alias("text"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by([("at", "ascending"), ("language", "ascending")]).combine_chunks()
        model = LanguageModel.fit(rows.column("text").combine_chunks(), rows.column("language").to_pylist())
        yield pa.record_batch([pa.array([model.languages]), pa.array([model.landmarks.tobytes()]), pa.array([model.weights.tobytes()])], names=["languages", "landmarks", "weights"])

    row = sample.repartition(1).mapInArrow(fit, "languages array<string>, landmarks binary, weights binary").collect()[0]
    weights = np.frombuffer(row["weights"], np.float32).reshape(-1, len(row["languages"]))
    return LanguageModel(list(row["languages"]), np.frombuffer(row["landmarks"], np.float32).reshape(-1, PLACES), weights)


def identify(df: DataFrame, text: str, key: str, model: LanguageModel | None) -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every row."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    # Letters of any script.
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit=1 << 20):
                for at in range(0, part.num_rows, 256):
                    rows = part.slice(at, 256)
                    known = rows.column("readable").to_pylist()
                    names, scores = [UNKNOWN] * len(known), np.zeros(len(known))
                    if shared.value is not None:
                        names, scores = shared.value.predict(rows.column("text"))
                        names = [n if k else UNKNOWN for n, k in zip(names, known, strict=True)]
                        scores = np.where(known, scores, 0.0)
                    yield pa.record_batch([rows.column("key"), pa.array(names), pa.array(scores, pa.float64())], names=["key", "lang_pred", "score"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"), readable.alias("readable"))
    return rows.mapInArrow(run, f"key {df.schema[key].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("key", key)


def held_out(key: str) -> Column:
    """A quarter of the ids by their hash, kept out of training."""
    return F.crc32(F.encode(F.col(key).cast("string"), "UTF-8")) % 4 == 2


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from the folder's own labelled documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out("doc_id")), "text", "lang", "doc_id")
    named = identify(docs, "text", "doc_id", model)
    return named.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")

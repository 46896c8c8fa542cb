"""Importance resampling against the same sums made with plain Python. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import resampling


def features(text: str | None) -> tuple[int, list[int]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs: list[tuple], target: list[str | None], share: float) -> dict:
    made = {k: features(t) for k, t in docs}
    s = Counter(b for _, f in made.values() for b in f)
    t = Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = {}
    for k, (_, f) in made.items():
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[k] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    fit = sorted((-rows[k][2], k) for k, (n, _) in made.items() if n >= 20)
    ranks = {k: i + 1 for i, (_, k) in enumerate(fit[: math.floor(share * 100) * len(fit) // 100])}
    return {k: (*r, ranks.get(k)) for k, r in rows.items()}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(11)
    common = "the of and river stone Stone green GREEN".split()
    words = common * 5 + [f"w{i}é" for i in range(300)] + ["x" * 70, "y" * 200, "ß漢字", "42"]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(400)]
    return [None, "", "...", "one", "one, two", "KK word", "z" * 100_000, *made, *made[:20]]


def test_draws_equal_plain_sums(spark, texts, monkeypatch):
    # A small head makes sure that frequent, rare and mixed pairs all occur.
    monkeypatch.setattr(resampling, "HEAD", 40)
    monkeypatch.setattr(resampling, "PAIRED", 7)
    docs, target = list(enumerate(texts)), [None, "the river stone", *texts[30:50]]
    frame = spark.createDataFrame([(k, t, 1.0) for k, t in docs], "doc_id long, text string, score double").repartition(3)
    got = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"), share=0.25).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(docs, target, 0.25)


def test_ranks_over_many_ranges(spark):
    rows = [(i, 10 + i % 7 * 10, (i * 7919) % 500) for i in range(3_000)]
    frame = spark.createDataFrame(rows, "_key long, _words long, score long")
    got = {r["_key"]: r["rank"] for r in resampling.rank_best(frame, frame["_words"] >= 20, 0.2, rows_per_range=400).collect()}
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[2], r[0]))
    assert got == dict.fromkeys(got) | {r[0]: i + 1 for i, r in enumerate(fit[: 20 * len(fit) // 100])}
    assert len(got) == 3_000


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(docs, docs).collect() == []


def test_joined_checksums():
    parts = [(b"a", b"bc"), (b"", b"x" * 63), (b"abc", b"y" * 64), (b"q", b"z" * 1_000_003)]
    made = resampling.follow(np.array([zlib.crc32(a) for a, _ in parts], np.uint32), np.array([zlib.crc32(b) for _, b in parts], np.uint32), np.array([len(b) for _, b in parts]))
    assert made.tolist() == [zlib.crc32(a + b) for a, b in parts]

"""Periodic runs against a scan of every period. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from salesmart.llm.repetitions import run_report, with_runs


def all_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period) by start and period, from comparing words at every distance."""
    found: dict[tuple[int, int], int] = {}
    n = len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(24, 3 * q):
                found.setdefault((i, length), q)
            i = max(j, i + 1)
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    made: list[str | None] = [None, "", " \n ", "a", "a " * 23, "a\t" * 24, "b" + " a" * 25 + " b", "a b " * 12, "ab" * 5_000, "x y z " * 4_000]
    for _ in range(500):
        letters = "abcdefgh"[: rng.choice([1, 2, 2, 3, 8])]
        words: list[str] = []
        for _ in range(rng.randint(1, 6)):
            piece = [rng.choice(letters) for _ in range(rng.randint(1, 30))]
            words += (piece * rng.randint(1, 7))[: rng.randint(1, 150)]
        made.append(rng.choice(["", " "]) + "".join(w + rng.choice([" ", "\n", "  "]) for w in words))
    line = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
    made.append(" ".join(f"{line} n{i}" for i in range(300)))
    return made + made[20:30]


def test_runs_equal_a_scan_of_every_period(spark, texts):
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    many = 0
    for r in with_runs(frame).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        want = all_runs(words) if len(words) < 3_000 else [(0, len(words), 3 if words[0] == "x" else 0)] if words[0] == "x" else []
        assert [tuple(x) for x in r["runs"]] == want, r["doc_id"]
        assert r["collapsed"] == collapse(words, want)
        many += len(want)
    assert many > 300


def test_report(spark):
    text = "s " + "a b c " * 9 + "t " + "d " * 27 + "u"
    rows = {r["doc_id"]: r for r in run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(rows[1])[1:] == (2, 29, 27, 1, 27_000, digest("1,27,3\n29,27,1\n"), digest("s a b c t d u"))
    assert tuple(rows[2])[1:] == (0, None, None, None, None, digest(""), digest(""))


def test_empty_table(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []

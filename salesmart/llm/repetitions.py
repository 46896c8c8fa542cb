"""Stretches of text that repeat themselves periodically, found among maximal pairs.

A run is a stretch of words with smallest period q (words q apart are equal)
that no neighbouring word continues. Two suffixes that start at a run's first word and one
period later agree up to its end, and differ in the word before: they are a
maximal pair. Conversely a maximal pair at distance d that agrees for at least
2 d words is a run, and needs no extension.

The pairs come from the tree of LCP intervals (groups of suffixes that share a
prefix), built bottom-up from a suffix array. Each interval
lists its positions in order with their classes, the words to their left.
When intervals join, the smaller list goes into the larger one, and each
position is paired with its neighbours of another class: the second start of a run's first period
is always the next occurrence, so no other pairs are needed.

Runs have a least length, so only words inside a repeated 16-word passage take
part. Passages are told apart by 64-bit hashes; words and the suffix order are exact.

Defined results: a NULL text, or one without words, has no runs and collapses
to an empty text; equal texts give equal results; columns of the input stay, except those named like
the added ones.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from salesmart.llm.words import SPACE, distinct_words, expand, mix, text_bytes, text_slices

#: A run has at least this many words and periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: A run's first and second period share at least this many words: 24 less a period up to 8, or twice a longer one.
PASSAGE = 16
_RUNS = ArrayType(StructType([StructField(n, LongType()) for n in ("start", "length", "period")]))


def repeated_words(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a passage begins that its text holds more than once, and all places inside such passages."""
    count = len(words) - PASSAGE + 1
    if count < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code, span = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while span < PASSAGE:
        code, span = mix(code[:-span] * np.uint64(2 * span + 1) + code[span:]), 2 * span
    code = code + mix(row[:count].astype(np.uint64) + np.uint64(1))
    places = np.flatnonzero(row[:count] == row[PASSAGE - 1 :])
    order = places[np.argsort(code[places])]
    same = code[order[1:]] == code[order[:-1]]
    begins = np.sort(order[np.append(same, False) | np.append(False, same)]) if len(order) else order
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, begins, 1)
    np.add.at(steps, begins + PASSAGE, -1)
    return begins, np.flatnonzero(np.cumsum(steps[:-1]))


def suffix_order(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array of ``codes`` by prefix doubling, and the ranks of runs of 1, 2, 4 ... codes."""
    _, rank = np.unique(codes, return_inverse=True)
    ranks, span = [rank.astype(np.int64)], 1
    while True:
        last = ranks[-1]
        if span >= len(codes) or last.max() == len(codes) - 1:
            return np.argsort(last), ranks
        behind = np.zeros(len(codes), np.int64)
        behind[:-span] = last[span:] + 1
        _, rank = np.unique(last * (len(codes) + 1) + behind, return_inverse=True)
        ranks.append(rank)
        span *= 2


def common_prefixes(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """How many codes the suffixes at ``a`` and ``b`` share."""
    shared, size = np.zeros(len(a), np.int64), len(ranks[0])
    for k in range(len(ranks) - 1, -1, -1):
        # Runs that reach the end have ranks of their own, so equal ranks mean equal codes.
        left, right = np.minimum(a + shared, size - 1), np.minimum(b + shared, size - 1)
        same = (ranks[k][left] == ranks[k][right]) & (a + shared < size) & (b + shared < size)
        shared[same] += 1 << k
    return shared


def maximal_pairs(places: list[int], shared: list[int], left: list[int]) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period) from suffixes in order.

    ``places`` are positions, ``shared`` says how many words each has in common with the one
    before, ``left`` is the class of each. A run may come with multiples of its period too.
    """
    found: list[tuple[int, int, int]] = []
    lists: list[tuple[list[int], dict[int, int]]] = []
    bounds: list[int] = []

    def join(common: int) -> None:
        more, fewer = lists.pop(-2), lists.pop()
        if len(more[0]) < len(fewer[0]):
            more, fewer = fewer, more
        (order, classes), (others, theirs) = more, fewer
        farthest = common // (LEAST_PERIODS - 1)
        for place in others:
            own = theirs[place]
            at = bisect_left(order, place)
            if at < len(order) and order[at] - place <= farthest and classes[order[at]] != own and order[at] - place + common >= LEAST_WORDS:
                found.append((place, order[at] - place + common, order[at] - place))
            if at and place - order[at - 1] <= farthest and classes[order[at - 1]] != own and place - order[at - 1] + common >= LEAST_WORDS:
                found.append((order[at - 1], place - order[at - 1] + common, place - order[at - 1]))
        for place in others:
            order.insert(bisect_left(order, place), place)
        classes.update(theirs)
        lists.append((order, classes))

    for place, common, own in zip(places, shared, left, strict=True):
        while bounds and bounds[-1] > common:
            join(bounds.pop())
        if common < PASSAGE:
            # Nothing in common with what came before.
            lists.clear()
            bounds.clear()
        else:
            bounds.append(common)
        lists.append(([place], {place: own}))
    while bounds:
        join(bounds.pop())
    return found


def runs_of(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """All runs of texts whose numbered words follow each other, as rows (start, length, period) by start and period."""
    begins, inside = repeated_words(words, row)
    if not len(begins):
        return np.zeros((0, 3), np.int64)
    # Words of different texts never match, and nothing matches across a gap.
    gap = np.flatnonzero(np.diff(inside) > 1) + 1
    codes = row[inside] * (int(words.max()) + 1) + words[inside]
    codes = np.insert(codes, gap, -1 - np.arange(len(gap)))
    place = np.insert(inside, gap, -1)
    first = np.zeros(len(words), bool)
    first[begins] = True
    order, ranks = suffix_order(codes)
    order = order[(place[order] >= 0) & first[place[order]]]
    shared = np.append(0, common_prefixes(order[:-1], order[1:], ranks))
    at = place[order]
    left = np.where((at > 0) & (row[at] == row[at - 1]), words[at - 1], -1)
    found = np.array(maximal_pairs(at.tolist(), shared.tolist(), left.tolist()), np.int64).reshape(-1, 3)
    # Of equal stretches the smallest period counts.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(axis=1))[: len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(data: np.ndarray, ends: np.ndarray, starts: np.ndarray, stops: np.ndarray, stay: np.ndarray, row: np.ndarray) -> pa.Array:
    """The texts of the words that ``stay``, joined by single spaces."""
    mask = np.zeros(len(data) + 1, bool)
    mask[expand(starts[stay], (stops - starts)[stay])] = True
    # A word is followed by a space if another one follows in its text.
    followed = np.flatnonzero(stay)
    followed = followed[:-1][row[followed[1:]] == row[followed[:-1]]]
    bytes_ = np.append(data, np.uint8(32))
    bytes_[stops[followed]] = 32
    mask[stops[followed]] = True
    offsets = np.append(0, np.cumsum(mask))[ends].astype(np.int32)
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets), pa.py_buffer(bytes_[mask]))


def with_runs(df: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """Add the runs of ``text`` and the text in which each run keeps its first period only.

    ``runs`` is ordered by start, then period; starts are numbers of words from 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                data, ends = text_bytes(part.column(text))
                word = ~SPACE[data]
                begins, closes = word.copy(), word.copy()
                begins[1:] &= ~word[:-1]
                closes[:-1] &= ~word[1:]
                cut = ends[:-1][ends[:-1] < ends[1:]]
                begins[cut] = word[cut]
                closes[cut[1:] - 1] = word[cut[1:] - 1]
                starts, stops = np.flatnonzero(begins), np.flatnonzero(closes) + 1
                first = np.searchsorted(starts, ends)
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                _, index = distinct_words(data[word], np.flatnonzero(begins[word]))
                found = runs_of(index, row)

                dropped = np.zeros(len(starts) + 1, np.int64)
                np.add.at(dropped, found[:, 0] + found[:, 2], 1)
                np.add.at(dropped, found[:, 0] + found[:, 1], -1)
                texts = _collapse(data, ends, starts, stops, np.cumsum(dropped[:-1]) == 0, row)
                offsets = pa.array(np.searchsorted(found[:, 0], first), pa.int32())
                found[:, 0] -= first[:-1][row[found[:, 0]]]
                columns = [pa.array(found[:, k]) for k in range(3)]
                lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                own = [c for c in part.schema.names if c not in (runs, collapsed)]
                yield pa.record_batch([*[part.column(c) for c in own], lists, texts], names=[*own, runs, collapsed])

    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in (runs, collapsed)])
    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(runs, _RUNS), StructField(collapsed, StringType())]))


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text the number of runs, the one with most repetitions, and digests of all runs and of the collapsed text.

    Of equally repeated runs the first counts, then the one of shorter period;
    ``exponent_milli`` is a thousandth of length by period, rounded down.
    """
    found = with_runs(docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").alias("text"))).drop("text")
    rated = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("rate"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    listed = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    return found.withColumn("_best", F.array_max(rated)).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_best.start")).alias("start"),
        F.col("_best.length").alias("length"),
        (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"),
    )

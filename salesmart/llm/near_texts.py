"""Exact Jaccard join of texts on word n-grams, by vertical partitioning.

A text is the set of its 5-word shingles; two texts link when they share at
least 3/4 of all shingles that either has. Texts with equal sets are one set
from the start. All shingles have one global order: rare ones first, those that
many texts contain last. Two linked sets must then share a shingle among the first
quarter of each (the prefix filter), which brings candidates together
without ever looking at common passages. How far down both orders the first shared
shingle lies bounds what two sets can share at all, which rules out most candidates.

Sets are cut into fragments along that order's hash ranges. Each fragment of a candidate pair is
intersected on its own, and the partial overlaps are summed per pair. So a
task holds a fragment, never a long text's whole set.

What is asked for is groups, so pairs inside a group already found need no
check. Candidates that share a shingle are first compared with one pivot
among them: the set in which that shingle comes earliest, so the one with the least text
of its own. In a group of near copies that is the text all others stem from, and
most of the group collapses around it. Only pairs of sets that are still in
different groups are then compared one by one, which makes the result exact. Before that,
256 parity bits per set rule out pairs that differ in too many shingles.

Defined results: texts that are NULL or have no words have no shingles and link with
nothing; texts of fewer than five words have one shingle; rows with equal ids
are separate texts; an empty table gives an empty result. Shingles and sets are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.llm.columns import put_back, set_apart
from salesmart.llm.components import connected_components
from salesmart.llm.words import expand, mix, shingle_sets, text_slices
from salesmart.session import Scratch
from salesmart.sources.tables import read_table

WORDS = 5
#: Shingles in more texts than this come last in the global order ...
COMMON = 8
#: ... but at most this many, so that the list of them has a fixed size (16 MB).
MOST_COMMON = 4_000_000
#: Among equally good pivots, shingles choose in this many different orders.
PIVOTS = 6

#: Keys of sets already sent that a task remembers (some 6 MB); later copies are merged behind the shuffle.
REMEMBERED = 60_000

PARITIES = ["parity_0", "parity_1", "parity_2", "parity_3"]
POSTING = ["shingle", "set_key", "n", "place"]
POSTING_TYPE = "shingle long, set_key long, n int, place int"

_RANGE_BITS = 8
#: Sets are cut into 2^2 fragments; within one, the next 32 bits of the hash tell shingles apart.
_FRAGMENT_BITS = 2


def _set_key(shingles: np.ndarray) -> int:
    """One 64-bit hash of a whole set, as a signed number."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of 256 hash classes holds an odd number of the shingles, as four 64-bit numbers.

    Two sets differ in at least as many shingles as these bits differ in places.
    """
    odd = np.bincount((shingles & np.uint64(255)).astype(np.intp), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def with_set_keys(df: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``set_key`` (equal for equal shingle sets, NULL without words), ``n_shingles`` and the set's parity bits."""
    added = [StructField("set_key", LongType()), StructField("n_shingles", LongType()), *(StructField(c, LongType()) for c in PARITIES)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                sets = shingle_sets(part.column(text), WORDS)
                keys = pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64())
                own = [c for c in part.schema.names if keep_text or c != text]
                parities = [pa.array(c) for c in np.stack([_parities(s) for s in sets], axis=1)]
                yield pa.record_batch([*[part.column(c) for c in own], keys, pa.array([len(s) for s in sets], pa.int64()), *parities], names=[*own, *(f.name for f in added)])

    rows = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in {f.name for f in added}])
    fields = [f for f in rows.schema.fields if keep_text or f.name != text]
    return rows.mapInArrow(run, StructType([*fields, *added]))


def common_shingles(texts: DataFrame, total: int) -> tuple[np.ndarray, int]:
    """The leading hash bits of shingles that many texts contain, sorted, and how many bits those are.

    Every one of the ``total`` shingles of all texts is counted. Tasks send sorted
    leading bits, packed by hash range, and each range is counted in an array of bounded size.
    """
    bits = min(32, max(16, total.bit_length() + 2))
    low = bits - _RANGE_BITS

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", limit=8 << 20):
                pieces = [np.concatenate(shingle_sets(piece.column("text"), WORDS)) for piece in text_slices(part, "text", limit=1 << 20)]
                heads = np.sort(np.concatenate([(piece >> np.uint64(64 - bits)).astype(np.uint32) for piece in pieces]))
                cuts = np.searchsorted(heads, np.arange(1, 1 << _RANGE_BITS, dtype=np.uint64) << np.uint64(low))
                # Bytes of equal weight side by side compress well in sorted numbers.
                packed = [h.view(np.uint8).reshape(-1, 4).T.tobytes() for h in np.split(heads, cuts)]
                yield pa.record_batch([pa.array(range(1 << _RANGE_BITS), pa.int32()), pa.array(packed, pa.binary())], names=["range", "heads"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, now = np.zeros(1 << low, np.uint32), None

        def often() -> pa.RecordBatch:
            places = np.flatnonzero(seen > COMMON)
            return pa.record_batch([pa.array(places.astype(np.int64) + (now << low)), pa.array(seen[places].astype(np.int64))], names=["head", "times"])

        for batch in batches:
            for own, packed in zip(batch.column("range").to_pylist(), batch.column("heads"), strict=True):
                if own != now:
                    if now is not None:
                        yield often()
                    seen[:], now = 0, own
                planes = np.frombuffer(packed.as_buffer(), np.uint8).reshape(4, -1)
                places, times = np.unique(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), return_counts=True)
                seen[places & np.uint32((1 << low) - 1)] += times.astype(np.uint32)
        if now is not None:
            yield often()

    packed = texts.mapInArrow(split, "range int, heads binary").repartition("range").sortWithinPartitions("range")
    with Scratch(texts.sparkSession, "common-shingles") as scratch:
        found = scratch.stage(packed.mapInArrow(count, "head long, times long"))
        # The list has a fixed size: if it were longer, the least common ones leave it.
        steps = found.groupBy(F.floor(4 * F.log2("times")).alias("step")).agg(F.count("*").alias("n"), F.min("times").alias("times")).orderBy(F.desc("step")).collect()
        room, least = MOST_COMMON, None
        for step in steps:
            room -= step["n"]
            if room >= 0:
                least = step["times"]
        heads = [] if least is None else found.where(F.col("times") >= least).select("head").toPandas()["head"].to_numpy()
    return np.sort(np.asarray(heads, np.uint32)), bits


def prefixes(texts: DataFrame, common: np.ndarray, bits: int) -> DataFrame:
    """The first quarter of every set in the global order.

    A row has a ``shingle``, the ``set_key``, the size ``n`` of the set and the shingle's ``place`` in it, from 0.
    """
    last = texts.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                shingles, keys, totals = [], [], []
                for s in shingle_sets(part.column("text"), WORDS):
                    if not len(s) or (key := _set_key(s)) in done:
                        continue
                    done.add(key)
                    size = len(s) // 4 + 1
                    totals.append(len(s))
                    if len(last.value):
                        heads = (s >> np.uint64(64 - bits)).astype(np.uint32)
                        often = last.value[np.minimum(np.searchsorted(last.value, heads), len(last.value) - 1)] == heads
                        s = np.concatenate([s[~often][:size], s[often][:size]])
                    shingles.append(s[:size])
                    keys.append(key)
                if len(done) > REMEMBERED:
                    done.clear()
                if keys:
                    lengths = np.array([len(s) for s in shingles])
                    columns = [np.concatenate(shingles).view(np.int64), *(np.repeat(np.array(c, t), lengths) for c, t in ((keys, np.int64), (totals, np.int32)))]
                    places = expand(np.zeros(len(lengths), np.int64), lengths).astype(np.int32)
                    yield pa.record_batch([pa.array(c) for c in (*columns, places)], names=POSTING)

    return texts.mapInArrow(run, POSTING_TYPE)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by shingle, size and set, those whose shingle may start a link with another set, without repeats."""
    rows, joined, smallest = [np.zeros(0, np.int64) for _ in POSTING], False, None
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle, key, n, place = new = [c.to_numpy() for c in batch.columns]
        # The first row of a shingle has the smallest set; sets that share too little even with one of that size go.
        first = np.append(True, shingle[1:] != shingle[:-1])
        least = n[np.flatnonzero(first)].astype(np.int64)
        if smallest is not None and smallest[0] == shingle[0]:
            least[0] = smallest[1]
        smallest = shingle[-1], least[-1]
        able = 7 * (n.astype(np.int64) - place) >= 3 * (n + least[np.cumsum(first) - 1])
        # The last row so far waits for the next one; ``joined`` tells whether it already has company.
        shingle, key, *_ = rows = [np.append(old, c[able]) for old, c in zip(rows, new, strict=True)]
        if not len(shingle):
            continue
        fresh = np.append(True, (shingle[1:] != shingle[:-1]) | (key[1:] != key[:-1]))
        shingle, *_ = rows = [c[fresh] for c in rows]
        same = shingle[1:] == shingle[:-1]
        company = np.append(joined, same) | np.append(same, False)
        out = np.flatnonzero(company[:-1])
        joined = bool(company[-1])
        yield _postings([c[out] for c in rows])
        rows = [c[-1:] for c in rows]
    if joined:
        yield _postings(rows)


def _postings(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.int32, np.int32), strict=True)], names=POSTING)


def set_fragments(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(``set_key``, ``fragment``, ``shingles``) of at least the sets whose keys ``wanted`` holds."""
    # A bitmap of fixed size keeps most other sets from being sent.
    bits = 22
    places = wanted.select(F.shiftrightunsigned("set_key", 64 - bits).alias("p")).distinct().toPandas()["p"].to_numpy(np.int64)
    bitmap = np.zeros(1 << bits, bool)
    bitmap[places] = True
    likely = texts.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                keys, numbers, pieces = [], [], []
                for s in shingle_sets(part.column("text"), WORDS):
                    key = _set_key(s) if len(s) else None
                    if key is None or key in done or not likely.value[(key % (1 << 64)) >> (64 - bits)]:
                        continue
                    done.add(key)
                    own = np.split(s, np.searchsorted(s, np.arange(1, 1 << _FRAGMENT_BITS, dtype=np.uint64) << np.uint64(64 - _FRAGMENT_BITS)))
                    for n, piece in enumerate(own):
                        if len(piece):
                            keys.append(key)
                            numbers.append(n)
                            pieces.append((piece >> np.uint64(32 - _FRAGMENT_BITS)).astype(np.uint32).view(np.int32))
                if len(done) > REMEMBERED:
                    done.clear()
                yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(numbers, pa.int32()), pa.array(pieces, pa.list_(pa.int32()))], names=["set_key", "fragment", "shingles"])

    sent = texts.mapInArrow(run, "set_key long, fragment int, shingles array<int>")
    # Tasks do not know of each other's copies, so a set may come more than once. Sets that only share
    # a place in the bitmap with a wanted one do no harm.
    return sent.groupBy("set_key", "fragment").agg(F.first("shingles").alias("shingles"))


def linked_pairs(pairs: DataFrame, fragments: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that share 3/4 of their shingles: partial overlaps, summed."""
    left = fragments.select(F.col("set_key").alias("a"), "fragment", F.col("shingles").alias("_a"))
    right = fragments.select(F.col("set_key").alias("b"), "fragment", F.col("shingles").alias("_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", "na", "nb", F.size(F.array_intersect("_a", "_b")).alias("n"))
    shared = partial.groupBy("a", "b", "na", "nb").agg(F.sum("n").alias("n"))
    return shared.where(100 * F.col("n") >= 75 * (F.col("na") + F.col("nb") - F.col("n"))).select("a", "b")


def text_groups(texts: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` (a set key) and ``component`` for every set that links with another one.

    ``texts`` has a column ``text``; ``sets`` is the stored table of their set keys.
    """
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    rows = prefixes(texts, *common_shingles(texts, total)).repartition("shingle").sortWithinPartitions("shingle", "n", "set_key")
    postings = scratch.stage(rows.mapInArrow(_shared, POSTING_TYPE))

    # Two sets share no more than what follows their first common shingle in either.
    left = F.least(F.col("n") - F.col("place"), F.col("_n") - F.col("_place")).cast("long")
    fits = (F.col("group") != F.col("_group")) & (7 * left >= 3 * (F.col("n").cast("long") + F.col("_n")))
    other = [F.col(c).alias(o) for c, o in (("set_key", "_key"), ("n", "_n"), ("place", "_place"), ("group", "_group"))]
    links = groups = None
    for last in (False, True):
        if groups is None:
            placed = postings.withColumn("group", F.col("set_key"))
        else:
            known = groups.select(F.col("node").alias("set_key"), F.col("component").alias("group"))
            placed = postings.join(known, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
        if not last:
            order = F.struct(F.col("place") / F.col("n"), F.xxhash64(F.pmod("shingle", F.lit(PIVOTS)), "set_key"))
            pivots = placed.groupBy("shingle").agg(F.min(F.struct(order, *other)).alias("p")).select("shingle", "p._key", "p._n", "p._place", "p._group")
        else:
            # Sets outside a shingle's largest group meet all others; those inside need not meet.
            sized = placed.groupBy("shingle", "group").agg(F.count("*").alias("size"))
            largest = sized.groupBy("shingle").agg(F.max(F.struct("size", "group"))["group"].alias("_largest"), F.count("*").alias("groups")).where("groups > 1")
            bits = sets.where("set_key IS NOT NULL").groupBy("set_key").agg(*[F.first(c).alias(c) for c in PARITIES])
            placed = scratch.stage(placed.join(largest, "shingle").join(bits, "set_key"))
            other += [F.col(c).alias(f"_{c}") for c in PARITIES]
            differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"_{c}"))) for c in PARITIES)
            fits &= 7 * differing <= F.col("n").cast("long") + F.col("_n")
            pivots = placed.where("group <> _largest").select("shingle", *other)
        first = F.col("set_key") < F.col("_key")
        ends = [F.least("set_key", "_key").alias("a"), F.greatest("set_key", "_key").alias("b")]
        counts = [F.when(first, F.col("n")).otherwise(F.col("_n")).alias("na"), F.when(first, F.col("_n")).otherwise(F.col("n")).alias("nb")]
        pairs = placed.join(pivots, "shingle").where(fits).select(*ends, *counts).distinct()
        pairs = scratch.stage(pairs)
        fragments = scratch.stage(set_fragments(texts, pairs.select(F.explode(F.array("a", "b")).alias("set_key"))))
        found = scratch.stage(linked_pairs(pairs, fragments))
        for used in [fragments, pairs, *([placed, postings] if last else [])]:
            scratch.drop(used)
        links = found if links is None else links.union(found)
        groups = connected_components(links, scratch)
    return groups


def grouped_sets(df: DataFrame, key: str, text: str, scratch: Scratch) -> DataFrame:
    """``_key``, ``set_key``, ``n_shingles`` and ``_group`` (one value per group, NULL without words) of every row."""
    texts = df.select(F.col(text).alias("text"))
    sets = scratch.stage(with_set_keys(df.select(F.col(key).alias("_key"), F.col(text).alias("text")), keep_text=False))
    groups = text_groups(texts, sets, scratch)
    return sets.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("_group", F.coalesce("component", "set_key"))


def group_texts(df: DataFrame, key: str, text: str, scratch: Scratch) -> DataFrame:
    """``key``, ``set_key``, ``n_shingles`` and ``component_id`` (the smallest linked key) of every row."""
    grouped = grouped_sets(df, key, text, scratch)
    smallest = grouped.where("_group IS NOT NULL").groupBy(F.col("_group").alias("_g")).agg(F.min("_key").alias("_smallest"))
    joined = grouped.join(smallest, F.col("_group") == F.col("_g"), "left")
    return joined.select(F.col("_key").alias(key), "set_key", "n_shingles", F.coalesce("_smallest", "_key").alias("component_id"))


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents")
    return group_texts(docs, "doc_id", "text", Scratch(spark, "near-texts")).select("doc_id", "n_shingles", "component_id")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with its columns as they were; texts without words all stay.

    The smallest id of a group stays, a NULL one only if there is no other.
    Ids may repeat: unrelated texts under one id are groups of their own.
    """
    scratch = Scratch(docs.sparkSession, "near-texts")
    smallest = F.min(F.struct(F.col("_key").isNull().alias("_none"), "_key", F.col("set_key").alias("_set"))).alias("first")
    first = grouped_sets(docs, "doc_id", "text", scratch).where("_group IS NOT NULL").groupBy("_group").agg(smallest).select("first._key", "first._set")
    rows, names = set_apart(docs)
    keyed, key = with_set_keys(rows, names["text"]), names["doc_id"]
    same = (F.col("set_key") == F.col("_set")) & F.col(key).eqNullSafe(F.col("_key"))
    kept = keyed.join(first, same, "left_semi").dropDuplicates([key, "set_key"])
    return put_back(kept.union(keyed.where("set_key IS NULL")), names)

"""Packing tokenized documents into sequences of a fixed length.

A sequence holds ``CAPACITY`` tokens. Longer documents are cut into full
sequences and a rest; nothing else is cut. What matters for packing is only
how many pieces there are of each length, a table of at most ``CAPACITY``
rows, so the plan is made from that table and costs the same for any corpus:

1. Dominance reduction after Martello and Toth fixes every set of pieces that
   is at least as good as any other set with the same largest piece: a piece
   that nothing fits beside, a pair that fills a sequence, and a pair that no
   two or more smaller pieces can beat. Fixed pieces leave the instance, which
   may let more be fixed.
2. Best-fit packing takes the rest from the longest to the shortest, each
   into the fullest sequence with room for it.

Both steps handle all pieces of one length at once. The plan says where the
k-th piece of a length goes, and numbering the pieces of each length puts the
plan into effect with one join.

Defined results: a NULL or empty text is a document of one token, the end
mark; equal documents are packed separately, and so are rows with equal ids;
an empty table gives an empty result.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.sharding import number_rows
from salesmart.llm.words import LOWER, distinct_words, expand, hash_runs, text_bytes, text_slices
from salesmart.session import Scratch
from salesmart.sources.tables import read_table

CAPACITY = 2048
#: Token that ends every document.
END = 0
TOKENIZER = "word_bpe_49k.json"
#: Bytes of text encoded at a time; a longer single text is still taken whole.
SLICE_BYTES = 4 << 20

#: Words (not whole texts) that a Python worker keeps with their ids, some 25 bytes each.
CACHED_WORDS = 800_000

_LETTERS = np.isin(np.arange(256), np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8))
_BREAKS = np.isin(np.arange(256), np.frombuffer(b" \n\t\r", np.uint8))
_STOPS = np.isin(np.arange(256), np.frombuffer(b".,", np.uint8))
_encoders: dict[int, WordEncoder] = {}


def _letters_only(word: str) -> bool:
    """Whether the tokenizer sees letters only: it composes first, which splits some letters into a letter and a mark."""
    return word.isascii() and word.isalpha() or unicodedata.normalize("NFC", word).lower().isalpha()


class WordEncoder:
    """Token ids of whole slices of texts, by looking up each distinct word once.

    The tokenizer drops white space and never merges across it, nor between a letter and
    a full stop or comma, so the ids of a text are those of its words in a row. Words seen
    lately are kept in a few flat arrays, under 64-bit hashes; only new ones are encoded.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.tokens = np.zeros(0, np.uint16 if len(self.ends) <= 1 << 16 else np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text's first id."""
        data, ends = text_bytes(texts)
        data = LOWER[data]
        inside = ~_BREAKS[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | (_STOPS[data[1:]] & _LETTERS[data[:-1]])
        first = ends[:-1][ends[:-1] < ends[1:]]
        begins[first] = inside[first]
        if not inside.any():
            return np.zeros(0, np.uint32), np.zeros(len(ends), np.int64)
        words, index = distinct_words(data[inside], np.flatnonzero(begins[inside]))
        starts, sizes = self._look_up(words)
        lengths = sizes[index].astype(np.int64)
        places = np.append(0, np.cumsum(lengths))[np.searchsorted(np.flatnonzero(begins), ends)]
        return self.tokens[expand(starts[index], lengths)].astype(np.uint32), places

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word begin in ``tokens``, and how many there are."""
        data, ends = text_bytes(words)
        hashes = hash_runs(data, ends[:-1])
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.arange(len(words))
        if len(self.hashes):
            new = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] != hashes)
        if len(new):
            new = new[np.argsort(hashes[new])]
            # No word holds a space, so one text can carry all of them.
            text = pc.binary_join(pa.array([words.take(pa.array(new)).cast(pa.binary())], pa.list_(pa.binary())), b" ")[0].as_py()
            ids, offsets = self._word_ids(text.decode("utf-8", "replace").split(" "))
            self.starts = np.insert(self.starts, at[new], len(self.tokens) + offsets[:-1])
            self.sizes = np.insert(self.sizes, at[new], np.diff(offsets))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.tokens = np.append(self.tokens, ids.astype(self.tokens.dtype))
            at = np.searchsorted(self.hashes, hashes)
        return self.starts[at], self.sizes[at]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words in a row, and the offset of each word's first id."""
        # A word of letters only ends with the first token that ends a word, so many go in one text.
        plain, others = [], []
        for k, word in enumerate(words):
            (plain if _letters_only(word) else others).append(k)
        made: list[np.ndarray] = []
        order, lengths = [], []
        parts = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        for part, ids in zip(parts, self._ids([" ".join([words[k] for k in p]) for p in parts]), strict=True):
            cuts = np.flatnonzero(self.ends[ids])
            if len(cuts) != len(part):
                # The tokenizer may not know the newest letters as such; these words are encoded one by one.
                others += part
                continue
            made.append(ids)
            order += part
            lengths.append(np.diff(cuts, prepend=-1))
        alone = self._ids([words[k] for k in others])
        made += alone
        size = np.zeros(len(words), np.int64)
        order = np.array(order + others, np.int64)
        size[order] = np.concatenate([*lengths, np.array([len(x) for x in alone], np.int64)])
        # Put the ids into the order of the words.
        flat = np.concatenate([*made, np.zeros(0, np.uint32)])
        start = np.zeros(len(words), np.int64)
        start[order] = np.cumsum(size[order]) - size[order]
        return flat[expand(start, size)], np.append(0, np.cumsum(size))

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _encoder(definition: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def tokenized_pieces(docs: DataFrame, key: str, text: str, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """A row per piece: ``key``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids``.

    ``tokenizer`` is the path of a tokenizer file on the driver; its text is sent to the tasks.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                row, piece, length, crc, ids = [], [], [], [], []
                made, offsets = encoder.encode(part.column("text"))
                whole = made.astype("<u4", copy=False).tobytes()
                for k, (first, last) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    tokens = whole[4 * first : 4 * last] + end
                    for n, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        own = tokens[at : at + 4 * capacity]
                        row.append(k)
                        piece.append(n)
                        length.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                        if with_ids:
                            ids.append(np.frombuffer(own, "<u4").astype(np.int32))
                start = np.array(piece, np.int64) * capacity
                columns = [part.column("key").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                names = ["key", "piece", "start", "length", "ids_crc32"]
                yield pa.record_batch([*columns, *([pa.array(ids, pa.list_(pa.int32()))] if with_ids else [])], names=[*names, *(["ids"] if with_ids else [])])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def fixed_sets(count: dict[int, int], capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Dominance reduction: take fixed sets out of ``count`` and return them as (contents, sequences).

    ``count`` maps a length to its number of pieces; contents are (length, pieces per sequence).
    """
    fixed: list[tuple[list[tuple[int, int]], int]] = []
    changed = True
    while changed:
        changed = False
        for j in sorted(count, reverse=True):
            while count.get(j):
                lengths = sorted(x for x, n in count.items() if n > (x == j))
                room = capacity - j
                fitting = bisect_left(lengths, room + 1)
                if not fitting:
                    fixed.append(([(j, 1)], count.pop(j)))
                    changed = True
                    break
                largest = lengths[fitting - 1]
                if j + largest < capacity and _best_pair(lengths[:fitting], count, j, room) > largest:
                    break
                pairs = count[j] // 2 if largest == j else min(count[j], count[largest])
                fixed.append(([(j, 2)] if largest == j else [(j, 1), (largest, 1)], pairs))
                for x in (j, largest):
                    count[x] -= pairs
                    if not count[x]:
                        del count[x]
                    if largest == j and x in count:
                        count[x] -= pairs
                        if not count[x]:
                            del count[x]
                        break
                changed = True
    return fixed


def _best_pair(lengths: list[int], count: dict[int, int], j: int, room: int) -> float:
    """The largest sum of two pieces that fit into ``room``; infinite if three fit, as nothing is proved then."""
    spare = lambda x: count[x] - (x == j)
    smallest = [x for x in lengths[:3] for _ in range(min(3, spare(x)))][:3]
    if len(smallest) == 3 and sum(smallest) <= room:
        return float("inf")
    best, high = 0, len(lengths) - 1
    for low, x in enumerate(lengths):
        while high >= low and x + lengths[high] > room:
            high -= 1
        if high < low:
            break
        partner = high if high > low or spare(x) > 1 else -1
        if partner >= 0:
            best = max(best, x + lengths[partner])
    return best


def best_fit(count: dict[int, int], capacity: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Best-fit packing from the longest length to the shortest, all pieces of a length at once."""
    open_: dict[int, list[tuple[list[tuple[int, int]], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, contents: list[tuple[int, int]], sequences: int) -> None:
        if sequences:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((contents, sequences))

    for length in sorted(count, reverse=True):
        left = count[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                contents, sequences = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                room, contents, sequences = capacity, [], -(-left // (capacity // length))
            # The sequence just added to is the fullest with room, so it is filled up first.
            each = room // length
            full = min(sequences, left // each)
            left -= full * each
            put(room - each * length, [*contents, (length, each)], full)
            if full < sequences and left:
                put(room - left * length, [*contents, (length, left)], 1)
                full, left = full + 1, 0
            if contents:
                put(room, contents, sequences - full)
    return [own for groups in open_.values() for own in groups]


def plan(count: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as (length, first, last, each, sequence, offset).

    Pieces ``first`` to ``last`` of a length lie ``each`` to a sequence, from
    ``sequence`` on, the first of them at ``offset``.
    """
    count = {length: n for length, n in count.items() if n}
    sets = fixed_sets(count, capacity)
    sets += best_fit(count, capacity)
    used: dict[int, int] = defaultdict(int)
    rows, sequence = [], 0
    for contents, sequences in sets:
        offset = 0
        for length, each in contents:
            rows.append((length, used[length], used[length] + each * sequences - 1, each, sequence, offset))
            used[length] += each * sequences
            offset += each * length
        sequence += sequences
    return rows


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``; ``pieces`` should be a stored table."""
    count = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    # At most a few rows per length, and there are at most ``capacity`` lengths.
    schema = "_length long, _first long, _last long, _each long, _sequence long, _offset long"
    where = F.broadcast(pieces.sparkSession.createDataFrame(plan(count, capacity), schema))
    numbered = number_rows(pieces, ["length"], order, "_nth")
    nth = F.col("_nth") - F.col("_first")
    return (
        numbered.join(where, (F.col("length") == F.col("_length")) & F.col("_nth").between(F.col("_first"), F.col("_last")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(nth / F.col("_each")))
        .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_table(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize and pack all rows of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` defaults to the word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = Scratch(docs.sparkSession, "packing").stage(tokenized_pieces(docs, "doc_id", "text", tokenizer))
    return pack(pieces, ["doc_id", "piece", "ids_crc32"])


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_table(read_table(spark, folder, "documents"))

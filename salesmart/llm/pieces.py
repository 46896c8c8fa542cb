"""SentencePiece encoding and decoding with a byte-pair model, in vectorised merge rounds.

A text becomes words, each with the spaces before it, because no piece of a
model has a space behind another character. Each distinct word of a slice of texts is
encoded once. All of them lie in one flat array of symbols, at first one per
character. A round finds the pair with the best rank in each word, merges its
occurrences from the left and closes the gaps; words without a pair
that is a piece leave the array. Characters without a piece become bytes.

Merging all occurrences of a pair at once equals merging them one after the
other as long as no merge makes a pair of better rank. Pieces of equal score
(runs of spaces) break that, and a word in which it happens otherwise is
done again with one merge per round, so ids always equal the library's.

Defined results: a NULL or empty text has no ids; no ids decode to an empty
text; equal texts get equal ids; columns of the input stay, except one named like
the added column.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from salesmart.llm.words import distinct_words, expand, text_bytes, text_slices
from salesmart.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: Stands for a space inside pieces.
SPACE = "▁"
#: Bytes of text encoded at a time; a longer single text is still taken whole.
SLICE_BYTES = 4 << 20

_NONE = np.iinfo(np.int32).max
#: Symbols and characters are below 2^21, so that two of them fit one number.
_SHIFT = 21
_coders: dict[int, PieceCoder] = {}


class PairTable:
    """Places of pairs of symbols in a fixed list of distinct pairs, found by hashing whole arrays.

    Pairs whose slot another one holds go to a further, smaller table.
    """

    def __init__(self, pairs: np.ndarray):
        self.pairs = pairs
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        left = np.arange(len(pairs), dtype=np.int32)
        while len(left):
            bits = max(int(len(left)).bit_length() + 3, 8)
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables)), np.uint64(64 - bits)
            slots = np.full(1 << bits, -1, np.int32)
            at = self._slots(pairs[left], factor)
            slots[at] = left
            self.tables.append((slots, factor))
            left = left[slots[at] != left]

    @staticmethod
    def _slots(pairs: np.ndarray, factor) -> np.ndarray:
        return ((pairs.view(np.uint64) * factor[0]) >> factor[1]).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair (``left``, ``right``), or -1."""
        wanted = (left.astype(np.int64) << _SHIFT) + right
        place = np.full(len(wanted), -1, np.int32)
        open_ = None
        for slots, factor in self.tables:
            asked = wanted if open_ is None else wanted[open_]
            found = slots[self._slots(asked, factor)]
            taken = np.flatnonzero(found >= 0)
            same = self.pairs[found[taken]] == asked[taken]
            at = taken if open_ is None else open_[taken]
            place[at[same]] = found[taken[same]]
            open_ = at[~same]
            if not len(open_):
                break
        return place


class PieceCoder:
    """The tables of one model. Symbols are piece ids, or ``size`` plus the character where it has no piece."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = type(proto.pieces[0])
        spec = proto.normalizer_spec
        plain = not spec.precompiled_charsmap and spec.add_dummy_prefix and not spec.remove_extra_whitespaces and spec.escape_whitespaces
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or not plain or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces):
            raise ValueError("the model must be a byte-pair model with byte fallback that leaves texts as they are")
        self.size = len(proto.pieces)
        normal = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in piece.lstrip(SPACE) for piece in normal):
            raise ValueError("the model has pieces that cross words")
        self.bytes = np.zeros(256, np.int32)
        surfaces = []
        for i, p in enumerate(proto.pieces):
            if p.type == kinds.BYTE:
                value = int(p.piece[1:-1], 16)
                self.bytes[value] = i
                surfaces.append(bytes([value]))
            elif p.type == kinds.UNKNOWN:
                surfaces.append(proto.trainer_spec.unk_surface.encode())
            else:
                surfaces.append(p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"")
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.characters = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, (i, _) in normal.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        self.characters[ord(" ")] = self.characters[ord(SPACE)]

        scores = Counter(score for _, score in normal.values())
        ranks = {score: rank for rank, score in enumerate(sorted(scores, reverse=True))}
        self.shared_rank = np.array([scores[score] > 1 for score in ranks])
        symbol = lambda part: normal[part][0] if part in normal else int(self.characters[ord(part)]) if len(part) == 1 else None
        pairs, neighbours = {}, set()
        for piece, (i, score) in normal.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                neighbours.add((int(self.characters[ord(piece[cut - 1])]) << _SHIFT) + int(self.characters[ord(piece[cut])]))
                if left is not None and right is not None:
                    pairs[(left << _SHIFT) + right] = (ranks[score], i)
        self.pairs = PairTable(np.array(list(pairs)))
        self.ranks, self.merged = np.array(list(pairs.values()), np.int32).T.copy()
        #: Characters that stand side by side in some piece; words can be cut between all others.
        self.neighbours = PairTable(np.array(list(neighbours)))
        self.space_run = 0
        self.space_run = self._longest_space_run()

    def _longest_space_run(self) -> int:
        """The length of the equal pieces that a very long run of spaces falls into, or 0."""
        ids, _ = self.encode_words(pa.array([b" " * 240], pa.large_binary()))
        length = len(self.surfaces[int(ids[0])].as_py())
        return length if (ids == ids[0]).all() and length * len(ids) == 240 else 0

    def _pair_ranks(self, symbols: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each symbol and the next one of its word."""
        rank, piece = np.full(len(symbols), _NONE, np.int32), np.zeros(len(symbols), np.int32)
        place = self.pairs.find(symbols[:-1], symbols[1:])
        found = np.flatnonzero((place >= 0) & (words[:-1] == words[1:]))
        rank[found], piece[found] = self.ranks[place[found]], self.merged[place[found]]
        return rank, piece

    def merge(self, symbols: np.ndarray, words: np.ndarray, one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is a piece; ``words`` numbers the word of each symbol in rising order."""
        all_symbols, all_words = symbols, words
        ready: list[tuple[np.ndarray, np.ndarray]] = []
        reached = np.full(int(words[-1]) + 1 if len(words) else 0, -1, np.int32)
        again = np.zeros(len(reached), bool)
        while len(symbols):
            rank, piece = self._pair_ranks(symbols, words)
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            best = np.minimum.reduceat(rank, starts)
            own = words[starts]
            again[own[best < reached[own]]] = True
            reached[own] = best
            lengths = np.diff(np.append(starts, len(symbols)))
            open_ = np.repeat((best != _NONE) & ~again[own], lengths)
            ready.append((symbols[~open_], words[~open_]))
            hits = np.flatnonzero(open_ & (rank == np.repeat(best, lengths)))
            if not len(hits):
                break
            # Overlapping pairs (a a a) merge at every other place from the left.
            run = np.flatnonzero(np.append(True, np.diff(hits) != 1))
            hits = hits[(np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) % 2 == 0]
            first = np.append(True, words[hits[1:]] != words[hits[:-1]])
            hits = hits[first | (~self.shared_rank[rank[hits]] & (not one_by_one))]
            # The first merge may make a better pair with a symbol that the next one takes.
            close = hits[:-1][np.diff(hits) == 2]
            close = close[words[close] == words[close + 2]]
            place = self.pairs.find(piece[close], symbols[close + 2])
            again[words[close[(place >= 0) & (self.ranks[place] < rank[close])]]] = True
            symbols = symbols.copy()
            symbols[hits] = piece[hits]
            stay = open_.copy()
            stay[hits + 1] = False
            symbols, words = symbols[stay], words[stay]
        made, of = (np.concatenate(x) for x in zip(*ready, strict=True)) if ready else (symbols, words)
        if again.any() and not one_by_one:
            redone, theirs = self.merge(all_symbols[again[all_words]], all_words[again[all_words]], one_by_one=True)
            made, of = np.append(made[~again[of]], redone), np.append(of[~again[of]], theirs)
        order = np.argsort(of, kind="stable")
        return made[order], of[order]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words (spaces only in front) in a row, and the offset of each word's first id."""
        data, ends = text_bytes(words)
        characters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        leading = (data & 0xC0) != 0x80
        starts = np.append(0, np.cumsum(leading))[ends]
        symbols = self.characters[characters]
        word = np.repeat(np.arange(len(words)), np.diff(starts))
        cut = np.append(True, word[1:] != word[:-1])[: len(symbols)]
        cut[1:] |= self.neighbours.find(symbols[:-1], symbols[1:]) < 0
        if self.space_run:
            cut |= (characters == ord(" ")) & ((np.arange(len(symbols)) - starts[word]) % self.space_run == 0)
        part = np.cumsum(cut) - 1
        made, of = self.merge(symbols, part)
        of = word[np.flatnonzero(cut)][of]

        strange = made >= self.size
        code = made[strange] - self.size
        spelled = np.frombuffer(code.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8)
        lengths = np.ones(len(made), np.int64)
        lengths[strange] += (code >= 0x80).astype(np.int64) + (code >= 0x800) + (code >= 0x10000)
        ids = np.repeat(made, lengths)
        ids[np.repeat(strange, lengths)] = self.bytes[spelled]
        return ids, np.append(0, np.cumsum(np.bincount(of, lengths, minlength=len(words)))).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a string column in a row, and the offset of each text's first id."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        data, ends = text_bytes(pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, "")))
        space = data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[ends[:-1][ends[:-1] < ends[1:]]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        words, index = distinct_words(data, starts)
        ids, offsets = self.encode_words(words)
        lengths = np.diff(offsets)[index]
        return ids[expand(offsets[index], lengths)], np.append(0, np.cumsum(lengths))[np.searchsorted(starts, ends)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids; a text's first space is the one that encoding puts before it."""
        data, ends = text_bytes(self.surfaces.take(pa.array(ids)))
        whole = data.tobytes()
        places = ends[offsets]
        texts = (whole[a:b].decode("utf-8", "replace") for a, b in zip(places[:-1], places[1:], strict=True))
        return [text.removeprefix(" ") for text in texts]


def _coder(model: bytes) -> PieceCoder:
    """One coder per model and Python worker."""
    key = zlib.crc32(model)
    if key not in _coders:
        _coders[key] = PieceCoder(model)
    return _coders[key]


def _model(spark: SparkSession, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(df: DataFrame, text: str = "text", ids: str = "ids", model: str | None = None) -> DataFrame:
    """Add ``ids``, the piece ids of ``text``.

    ``model`` is the path of a model file on the driver; by default the one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    file = _model(df.sparkSession, model)
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c != ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(file.value)
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                made, offsets = coder.encode(part.column(text))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(made, pa.int32()))
                yield pa.record_batch([*part.columns, lists], names=[*part.schema.names, ids])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decode_ids(df: DataFrame, ids: str = "ids", text: str = "decoded", model: str | None = None) -> DataFrame:
    """Add ``text``, what the piece ids of ``ids`` spell."""
    file = _model(df.sparkSession, model)
    kept = df.select(*[F.col(f"`{c}`") for c in df.columns if c != text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(file.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = part.column(ids)
                lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
                texts = coder.decode(lists.flatten().to_numpy(), np.append(0, np.cumsum(lengths)))
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, text])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(text, StringType())]))


def round_trip_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text they decode to."""
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return decode_ids(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )

"""Hashing the words of whole Arrow columns at once.

Words are maximal runs of bytes other than space and the control characters
9 to 13. Each gets a 64-bit hash; whole columns are hashed with a handful of
numpy operations, so a task handles text at memory speed without a Python
loop over words. Columns are cut into slices of bounded text size first, so
memory does not follow the batch size Spark chose.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer single text is still taken whole.
SLICE_BYTES = 2 << 20
#: Bytes whose 64-bit codes are held at a time; a longer single word is still taken whole.
BLOCK_BYTES = 256 << 10

_BYTES = np.arange(256)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * _STEP)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose ``column`` holds about ``limit`` bytes of text at most."""
    if not batch.num_rows:
        return
    _, ends = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text in them; NULL counts as empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def distinct_words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The distinct byte strings that begin at ``starts`` and fill ``data``, and which of them each one is."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places ``starts[0]``, ``starts[0] + 1`` ... of all runs, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)


def hash_runs(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of byte codes; runs begin at ``starts`` and fill the array."""
    hashes = np.empty(len(starts), np.uint64)
    ends = np.append(starts[1:], len(codes))
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, side="right")), first + 1)
        hashes[first:last] = _hash_block(codes[starts[first] : ends[last - 1]], starts[first:last] - starts[first])
        first = last
    return hashes


def _hash_block(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.append(starts, len(codes)))
    places = np.arange(len(codes)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), np.uint64(0xD1342543DE82EF95))
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return mix(np.add.reduceat(_BYTE_CODES[codes] * powers[places], starts))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased, and the offset of each text's first word."""
    data, ends = text_bytes(texts)
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < ends[1:]]
    begins[first] = inside[first]
    words = hash_runs(LOWER[data[inside]], np.flatnonzero(begins[inside]))
    return words, np.searchsorted(np.flatnonzero(begins), ends)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has one shingle made of all of them; a text
    without words has none.
    """
    words, offsets = hash_words(texts)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    count = max(len(words) - width + 1, 0)
    rolling = np.zeros(count, np.uint64)
    for i in range(width):
        rolling += words[i : i + count] * weights[i]
    rolling = mix(rolling)
    sets = []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(rolling[a : b - width + 1]))
        elif b > a:
            # The count of words takes part, so a short text never equals a full shingle.
            sets.append(mix(np.array([(words[a:b] * weights[: b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

"""SentencePiece ids and decoded texts against the library itself. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from salesmart.llm.pieces import MODEL, PieceCoder, decode_ids, encode_texts


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


@pytest.fixture(scope="module")
def coder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return PieceCoder(file.read())


def odd_texts(library) -> list[str | None]:
    rng = random.Random(7)
    made: list[str | None] = ["", None, " ", "  x", "▁a ▁", "\n\n x\t", "<s> </s> <0x0A> <unk>", "日本語テキスト 🎉🎉", "x" * 500, "a\x00b", "á é"]
    made += [a + " " * n + b for n in range(70) for a, b in (("", ""), ("", "the"), ("the", "."))]
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "abt heis", "ACGT", "αβγδ абвгд 漢字あ́é\x7f<>/=01 ", "ba", "aes s"]
    made += ["".join(rng.choice(a) for _ in range(rng.randint(1, 60))) for a in alphabets for _ in range(500)]
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000)]
    return made + ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(4_000)]


def test_ids_and_texts_equal_the_library(spark, library):
    texts = odd_texts(library)
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = decode_ids(encode_texts(frame)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(r["text"] or "")
        assert r["ids"] == want, r["text"]
        assert r["decoded"] == library.decode(want)


def test_every_piece_alone(coder, library):
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32_000)]
    ids, offsets = coder.encode(pa.array(pieces))
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)] == library.encode(pieces)


def test_one_merge_at_a_time_gives_the_same(coder):
    rng = np.random.default_rng(3)
    symbols = coder.characters[rng.choice(np.frombuffer(b"theinger ", np.uint8), 3_000)]
    words = np.sort(rng.integers(0, 200, 3_000))
    for a, b in zip(coder.merge(symbols, words), coder.merge(symbols, words, one_by_one=True), strict=True):
        assert (a == b).all()


def test_empty_table(spark):
    assert decode_ids(encode_texts(spark.createDataFrame([], "text string"))).collect() == []

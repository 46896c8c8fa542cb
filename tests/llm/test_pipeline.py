"""The corpus pipeline from end to end on made-up documents, with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_shingles string, found string, size string, set_key int"


def _rows() -> list[tuple]:
    rng = random.Random(4)
    words = "river stone market garden winter silver window morning letter paper".split()
    texts = [None, "", "  \n", "one", *[" ".join(rng.choice(words) + str(rng.randint(0, 99)) for _ in range(rng.randint(20, 300))) for _ in range(60)]]
    texts += texts[10:20]
    return [(None if i == 7 else i, t, "en", (None, "a", "b")[i % 3], 0, 0.5, "own", "own", "own", i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("rows", [[], _rows()], ids=["empty", "odd"])
def test_every_stage_keeps_columns_as_they_were(spark, scratch_dir, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    # Every second document is labelled good.
    labels = [(r[0], 1, 0) for r in rows[::2] if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    given = {(r["doc_id"], r["text"]): tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch_dir)
        assert kept.dtypes == docs.dtypes, name
        for r in kept.collect():
            assert tuple(r) == given[r["doc_id"], r["text"]], name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert docs.count() >= (20 if rows else 0)
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.isEmpty() == (not rows)

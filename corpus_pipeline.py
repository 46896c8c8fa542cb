"""From raw documents to packed training sequences: clean, deduplicate, mask, mix, pack.

Each stage takes the rows that the one before kept, as a stored table, and
returns a table with the columns of ``documents``; the last one says where every
piece of every document lies in the training sequences.

    python corpus_pipeline.py FOLDER

runs all stages over ``FOLDER/documents.parquet`` and prints how many rows each kept.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm.mixing import repeat_documents
from salesmart.llm.near_texts import distinct_documents
from salesmart.llm.packing import pack_table
from salesmart.llm.quality import good_documents
from salesmart.llm.secrets import mask_secrets
from salesmart.session import Scratch
from salesmart.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(spark, docs, sf_dir)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return distinct_documents(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return mask_secrets(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its share of the mix."""
    return repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into training sequences."""
    return pack_table(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate texts", keep_one_of_each_group),
    ("secret scan", mask_credentials),
    ("source mix", mix_by_source),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark, "corpus")
    for _, stage in STAGES:
        kept = scratch.stage(stage(spark, docs, sf_dir))
        docs = kept
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    table = read_table(session, sys.argv[1], "documents")
    with Scratch(session, "corpus") as stored:
        for name, step in STAGES:
            table = stored.stage(step(session, table, sys.argv[1]))
            print(f"{name}: {table.count()} rows")

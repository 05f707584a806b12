"""Prepares a text corpus for training: toxic documents go, near-duplicates go, sources are mixed, and the rest is packed.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wayfarer.llm import mixing, ngram_join, packing, toxicity
from wayfarer.llm.saved import saved
from wayfarer.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't predict to be toxic."""
    return toxicity.without_toxic(docs, read_table(spark, root, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with 80 % of five-word shingles in common."""
    return ngram_join.one_of_each_group(docs, length=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences; the vocabulary is found in TOKENIZER_DIR."""
    return packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, root)

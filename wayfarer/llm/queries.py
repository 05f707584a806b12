"""The operators of this package applied to the tables of a data folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.llm import html_text, licences, mixing, ngram_join, packing, personal_data, sharding, top_k, toxicity, vector_groups
from wayfarer.sources.tables import read_table


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix of all sources takes of each document."""
    return mixing.words_taken(read_table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards."""
    return sharding.assign_shards(read_table(spark, root, "documents"), shards=8)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled ones."""
    docs = read_table(spark, root, "documents")
    return toxicity.score(docs, toxicity.train(docs, read_table(spark, root, "labels")))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return html_text.page_texts(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def group_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links to near-duplicates of its label, and their component."""
    return vector_groups.similar_vectors(read_table(spark, root, "embeddings"), similarity=0.98)


def search_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), top_k.whole_weights(F.col("embedding")).alias("weights"))
    return top_k.top_k(vectors, F.col("id") % 20 == 0, k=20).withColumnRenamed("id", "vec_id")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences; the vocabulary is found in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_pieces(read_table(spark, root, "documents"), vocabulary)


def group_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near-duplicates: 85 % of four-word shingles in common."""
    return ngram_join.similar_groups(read_table(spark, root, "documents"), length=4, percent=85)


def scan_document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in every document."""
    return licences.scan_licences(read_table(spark, root, "documents"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in every document."""
    return personal_data.report(read_table(spark, root, "documents"))

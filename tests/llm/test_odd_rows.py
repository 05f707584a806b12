"""Operators on rows with nulls in every column, repeats, a very long text and clashing column names. All texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wayfarer.llm import licences, mixing, ngram_join, packing, sharding, toxicity

LONG = " ".join(f"word{i % 5000}" for i in range(60_000))
ROWS = [
    (None, None, None), (None, "one two three four five six", "a"), (None, "only here and nowhere else at all", "a"), (1, "one two three four five six", None),
    (1, "one two three four five six", None), (2, LONG, "b"), (3, LONG + " end", "b"), (4, "", ""), (5, " \n", "a"), (6, None, "a"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, "x", 1, 2, None, 3) for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, n int, size int, shard int, label int").repartition(3)


def test_similarity_join(docs):
    got = ngram_join.similar_groups(docs).toPandas()
    assert len(got) == len(ROWS)
    named = got[got.doc_id.notna()].drop_duplicates("doc_id").set_index("doc_id").component_id
    assert named.to_dict() == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6}


def test_one_of_each_group_stays_and_no_text_is_lost(docs):
    """Different texts under one id, or under none, aren't taken for copies; similar ones without an id are."""
    more = [(None, LONG + " last", "b"), (None, "only here and nowhere else at all", "a"), (None, "", "a"), (None, " ".join(LONG.split()[:4000]), "a"), (None, "new " + " ".join(LONG.split()[:4000]), "a")]
    rows = docs.union(docs.where("doc_id = 1").limit(1).withColumn("text", F.lit("another text under the id of the first")))
    rows = rows.unionByName(docs.sparkSession.createDataFrame(more, "doc_id long, text string, source string"), allowMissingColumns=True)
    kept = ngram_join.one_of_each_group(rows)
    assert kept.columns == docs.columns
    got = kept.collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == [1, 1, 2, 4, 5, 6]
    texts = sorted((r.text or "" for r in got if r.doc_id is None), key=len)
    assert texts[:-1] == ["", "", "only here and nowhere else at all"] and len(texts[-1].split()) in (4000, 4001)


def test_toxicity(spark, docs):
    labels = spark.createDataFrame([(None, 1), (1, 0), (2, 1), (3, 0), (4, None), (5, 1), (6, 0)], "doc_id long, toxic int")
    got = toxicity.score(docs, toxicity.train(docs, labels)).toPandas()
    assert len(got) == len(ROWS) and got.score.between(0, 1).all() and got.predicted.isin([0, 1]).all()
    assert toxicity.without_toxic(docs, labels).columns == docs.columns


def test_mixing_and_sharding(docs):
    taken = mixing.words_taken(docs).toPandas()
    assert len(taken) == len(ROWS) and (taken.taken <= 3 * taken["size"]).all()
    assert mixing.mixed_documents(docs).where("text is null").isEmpty()
    shards = sharding.assign_shards(docs).toPandas()
    assert len(shards) == len(ROWS) and shards.groupby("shard").size().max() <= 2


def test_packing(docs):
    pieces = packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).toPandas()
    assert (pieces.start == 0).sum() == len(ROWS)
    whole = pieces[pieces.doc_id.isin([2, 3])].groupby("doc_id")
    assert (whole.length.sum() == whole.doc_tokens.first()).all()


def test_licences(docs):
    assert licences.scan_licences(docs).where("licence is null").count() == len(ROWS)

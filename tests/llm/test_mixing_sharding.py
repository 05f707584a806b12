"""Mixing and sharding against their rules on small tables. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from wayfarer.llm import mixing, sharding

DOCS = "doc_id long, text string, source string, row string, size int"


def documents(spark, rows):
    """Documents with extra columns that bear the names of results."""
    return spark.createDataFrame([(i, text, source, "x", 7) for i, text, source in rows], DOCS)


def test_targets_stop_at_three_times_a_source_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # Weights 1, 2, 3, 1: a stops at 30 and c at 270, so b takes what is left.
    assert got["a"] == pytest.approx(30) and got["c"] == pytest.approx(270) and got["b"] == pytest.approx(800) and got[None] == 0


def test_mix_takes_near_the_targets_and_no_document_too_often(spark):
    rows = [(i, "w " * (i % 37 * 20), f"s{i % 3}") for i in range(300)] + [(900, None, "s0"), (901, "", None), (902, "one", None), (902, "one", None)]
    got = mixing.words_taken(documents(spark, rows)).toPandas()
    assert len(got) == len(rows) and (got.taken <= 3 * got["size"]).all()
    for _, part in got.groupby(["source_size", "target"]):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 4 * mixing.BLOCK_WORDS
    again = mixing.words_taken(documents(spark, rows)).toPandas()
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, again.values))
    mixed = mixing.mixed_documents(documents(spark, rows))
    assert mixed.columns == ["doc_id", "text", "source", "row", "size"] and mixed.where("text is null").isEmpty()


def test_empty_tables(spark):
    none = documents(spark, [])
    assert mixing.words_taken(none).isEmpty() and sharding.assign_shards(none).isEmpty()


def test_shards_are_level_gapless_and_keep_copies_together(spark):
    rows = [(i, "same" if i < 60 else f"text {i // 2}", "s") for i in range(203)] + [(500, None, None), (501, "", None), (501, "", None)]
    got = sharding.assign_shards(documents(spark, rows)).toPandas()
    sizes = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(got) == len(rows) and len(sizes) == 8 and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["min"] == 0).all() and (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()
    pairs = got[(got.doc_id >= 60) & (got.doc_id < 200)].groupby("text_crc32").shard.nunique()
    assert (pairs == 1).mean() > 0.8


def test_overflow_moves_clockwise_to_the_next_shard_with_room():
    pieces = sharding.bounded_loads([6, 0, 0], [0, 1, 2], 3)
    assert pieces == [(0, 0, 2, 0, 0), (0, 2, 4, 1, 0), (0, 4, 6, 2, 0)]


def test_documents_without_an_id_are_mixed_by_source(spark):
    rows = [(None, f"{source} {i} " + "word " * 8, source) for source in "abc" for i in range(200)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(counts[source] - wanted) <= 10 for source, wanted in {"a": 100, "b": 200, "c": 300}.items()), counts

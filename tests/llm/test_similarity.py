"""Similarity operators against brute force on small tables with copies and odd rows. All data is made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from wayfarer.llm import components, ngram_join, top_k, vector_groups


def roots(nodes, links):
    """Smallest node reachable from each."""
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            if best[a] != low or best[b] != low:
                best[a] = best[b] = low
                changed = True
    return best


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(got[i] == 0 for i in range(1, 41)) and all(got[i] == 100 for i in range(101, 130)) and 0 not in got


def test_join_finds_the_components_that_brute_force_finds(spark):
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rnd.choices(words, k=25))
    texts = []
    for _ in range(60):
        base = rnd.choices(words, k=rnd.randint(3, 90))
        texts += [" ".join(base), shared + " " + " ".join(base)]
        for _ in range(rnd.randint(0, 3)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy).upper() + "\n")
    texts += ["", None, " \t", "one", "ONE", "one two", None, "à b c d e f"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, n int")
    for length, percent in ((4, 85), (5, 80)):
        sets = []
        for t in texts:
            w = (t or "").encode().lower().split()
            sets.append({tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set())
        links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
        want = roots(range(len(sets)), links)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, length, percent).collect()}
        assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}
    kept = ngram_join.one_of_each_group(docs.union(docs.limit(3)), 5, 80)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(i for i in want if want[i] == i)


def test_join_of_an_empty_table(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_vector_links_are_those_of_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((120, 16))
    crowd = base[0] + 0.02 * rng.standard_normal((90, 16))
    near = base[1:40] + 0.03 * rng.standard_normal((39, 16))
    vectors = [list(map(float, v)) for v in np.concatenate([base, crowd, near, base[5:9]])]
    labels = [int(i % 2) if i < 120 else 0 for i in range(len(vectors))]
    odd = [(None, 0), ([0.0] * 16, 0), ([math.nan] + [1.0] * 15, 0), ([None] + [1.0] * 15, 0), (vectors[0], None), (vectors[0][:8], 0), ([math.inf] * 16, 0)]
    rows = [(i, v, label, 5) for i, (v, label) in enumerate([*zip(vectors, labels), *odd])]
    got = {r.vec_id: r for r in vector_groups.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id int")).collect()}
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1)[:, None]
    linked = (x @ x.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels)[None])
    np.fill_diagonal(linked, False)
    want = roots(range(len(x)), np.argwhere(linked).tolist())
    assert len(got) == len(rows)
    assert all(got[i].n_links == linked[i].sum() and got[i].component_id == want[i] and got[i].kept == (want[i] == i) for i in range(len(x)))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(x), len(rows)))


def test_search_ranks_as_brute_force_does(spark):
    rnd = random.Random(2)
    vectors = [[rnd.choice([0.0, 0.0, 0.02, -0.02, 0.5]) for _ in range(6)] for _ in range(90)]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, None, [None] * 6, [math.nan] * 6])]
    frame = spark.createDataFrame(rows, "id long, embedding array<double>, score int").withColumn("weights", top_k.whole_weights(F.col("embedding")))
    found = top_k.top_k(frame, F.col("id") % 10 == 0, k=7).collect()
    whole = [[math.floor(64 * c) for c in v] for v in vectors]
    for q in range(0, 90, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in range(90) if i != q)[:7]
        assert sorted((r.rank, r.id, r.score) for r in found if r.query_id == q) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert len(found) == 63 and top_k.top_k(frame.limit(0), F.col("id") % 10 == 0).isEmpty()


def alike_vectors(crowd: int, pairs: int, cosine: float) -> np.ndarray:
    """Vectors of one typical cosine, of which the first ``pairs`` have a partner of cosine 0.981 at the end."""
    rnd = np.random.default_rng(3)
    units = rnd.standard_normal((crowd, 64)) * np.sqrt((1 - cosine) / 64)
    units[:, 0] += np.sqrt(cosine)
    units /= np.linalg.norm(units, axis=1)[:, None]
    other = rnd.standard_normal((pairs, 64))
    other -= (other * units[:pairs]).sum(axis=1)[:, None] * units[:pairs]
    other /= np.linalg.norm(other, axis=1)[:, None]
    return np.concatenate([units, 0.981 * units[:pairs] + np.sqrt(1 - 0.981**2) * other])


def test_links_are_found_where_all_vectors_of_a_label_are_alike(spark):
    vectors = alike_vectors(5000, 300, 0.9)
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.component_id for r in vector_groups.similar_vectors(rows).collect()}
    assert all(got[5000 + i] == got[i] for i in range(300))
    sides = np.sort((vectors @ np.random.default_rng(4).standard_normal((64, 60)) > 0) @ (1 << np.arange(59, -1, -1)))
    planes = vector_groups.parting_planes(sides, np.zeros((len(sides), 1)))
    assert len(planes) == len(sides) - 64
    assert vector_groups.passes_needed(400_000, 0.98, planes=planes.max()) > 3 * vector_groups.passes_needed(400_000, 0.98)


def test_every_vector_tells_how_many_planes_part_it_from_others():
    """Three hundred vectors among 20,000 are alike: each of them needs more planes than nearly all others."""
    vectors = np.concatenate([alike_vectors(300, 0, 0.97), alike_vectors(20_000, 0, 0.0)])
    sides = (vectors @ np.random.default_rng(4).standard_normal((64, 60)) > 0) @ (1 << np.arange(59, -1, -1))
    order = np.argsort(sides)
    planes = dict(zip(order[32:-32].tolist(), vector_groups.parting_planes(sides[order], np.zeros((len(order), 1))).tolist()))
    assert len(planes) == 20_300 - 64
    spread = [planes[i] for i in planes if i >= 300]
    assert np.median([planes[i] for i in planes if i < 300]) > np.quantile(spread, 0.95)


def test_sorted_passes_find_the_links_of_small_and_large_labels(spark, monkeypatch):
    """Nothing is compared in full here: each pair just similar enough is found by neighbours in a pass."""
    monkeypatch.setattr(vector_groups, "all_links", lambda similarity: lambda cell: cell.select([]).append_column("a", cell["id"]).append_column("b", cell["id"]))
    rows, pairs = [], []
    for label, (crowd, near) in enumerate([(20, 10), (200, 100), (200, 100), (3000, 500)]):
        first = len(rows)
        vectors = alike_vectors(crowd, near, 0.05)
        rows += [(first + i, v, label) for i, v in enumerate(vectors.tolist())]
        pairs += [(first + i, first + crowd + i) for i in range(near)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.component_id, r.n_links) for r in vector_groups.similar_vectors(table).collect()}
    assert all(got[a] == got[b] == (a, 1) for a, b in pairs)


def test_repeated_query_rows_are_one_query(spark):
    rows = [(i, [i % 7, i]) for i in range(60)] + [(20, [6, 20])] * 3
    search = lambda found: sorted(map(tuple, top_k.top_k(spark.createDataFrame(found, "id long, weights array<long>"), F.col("id") == 20, k=5).collect()))
    assert search(rows) == search(rows[:60]) and len(search(rows)) == 5

"""Manifests, periodic runs and personal data against plain versions. All texts, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from wayfarer.llm import merkle, personal_data, repeats

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, path string, number int, tree int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def levels(nodes):
    """Every level of a tree, the leaves first."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def partners(tree, i):
    """The other node of each run on the way up, or an empty text."""
    out = []
    for nodes in tree[:-1]:
        out.append(nodes[i ^ 1] if i ^ 1 < len(nodes) else "")
        i >>= 1
    return out


@pytest.mark.parametrize("leaves", [1, 2, 3, 5, 8, 11, 1024])
def test_positions_in_the_log_are_those_of_the_nodes(leaves):
    nodes = [digest(str(i)) for i in range(leaves)]
    tree = levels(nodes)
    log = merkle.append_log(nodes, len(tree) - 1)
    assert len(log) == sum(map(len, tree))
    assert all(log[merkle.position(level, i, leaves)] == node for level, row in enumerate(tree) for i, node in enumerate(row))


def test_proofs_read_from_several_steps_of_blocks(monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_BITS", 3)
    rows = [(i, f"s{i % 3}", ["en", "de", None, "é"][0 if i % 5 else i // 5 % 4], None if i % 11 == 0 else i, f"text {i}") for i in range(200)]
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    for lang in langs:
        nodes = [leaf_of(r) for r in rows if r[2] == lang]
        logs, step = [], nodes
        while True:
            more = len(step) > 8
            blocks = [step[i : i + 8] for i in range(0, len(step), 8)]
            logs.append([("".join(merkle.append_log(b, merkle.levels_above(len(b), more))), len(b), more) for b in blocks])
            step = [log[-merkle.DIGEST :] for log, _, _ in logs[-1]]
            if not more:
                break
        tree = levels(nodes)
        assert step == tree[-1]
        for i in range(len(nodes)):
            path, at = [], i
            for blocks in logs:
                log, size, more = blocks[at >> 3]
                path += merkle.siblings(log, at & 7, size, merkle.levels_above(size, more))
                at >>= 3
            assert [p[1:] for p in path] == partners(tree, i) and merkle.folded(nodes[i], path) == step[0]


def test_manifest_of_a_table(spark):
    rows = [(i, f"s{i % 3}", "en" if i % 3 else ["de", None, "é"][i // 3 % 3], None if i % 11 == 0 else i, f"text {i}") for i in range(3000)]
    docs = spark.createDataFrame([(*r, "x", i % 7, 1) for i, r in enumerate(rows)], SCHEMA).repartition(5)
    changed = docs.selectExpr("*", "if(doc_id % 7 = 0, n_chars + 1, n_chars) as copy")
    got = {r.doc_id: r for r in merkle.audit(changed, {"n_chars": "copy"}).collect()}
    langs = [None, "de", "en", "é"]
    trees = {lang: levels([leaf_of(r) for r in rows if r[2] == lang]) for lang in langs}
    top = levels([trees[lang][-1][0] for lang in langs])
    places = dict.fromkeys(langs, 0)
    for row in rows:
        found, lang = got[row[0]], row[2]
        assert (found.leaf, found.subroot, found.root) == (leaf_of(row), trees[lang][-1][0], top[-1][0])
        assert [p[1:] for p in found.path] == partners(trees[lang], places[lang]) + partners(top, langs.index(lang))
        assert found.verified == (found.folded_root == found.root) == (row[0] % 7 != 0 or row[3] is None)
        places[lang] += 1


def test_manifest_of_odd_rows(spark):
    rows = [(None,) * 8, (None,) * 8, (1, "a", "en", 1, "", "x", 1, 1), (1, "a", "en", 1, "", "x", 1, 1), (2, None, None, None, "word " * 100_000, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = merkle.audit_digests(docs).collect()
    assert len(got) == 5 and all(r.verified for r in got)
    assert sorted(map(str, got)) == sorted(map(str, merkle.audit_digests(docs.repartition(3)).collect()))
    assert merkle.audit_digests(docs.limit(0)).isEmpty()
    alone = merkle.audit_digests(docs.where("doc_id = 2")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == digest()


def plain_runs(words):
    """All runs, by trying every period."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p) and j > i:
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_are_those_of_an_exhaustive_search():
    rnd = random.Random(3)
    for _ in range(400):
        words = [b"%d" % rnd.randrange(rnd.choice([2, 5, 50])) for _ in range(rnd.choice([0, 10, 24, 60, 200]))]
        for _ in range(rnd.randint(0, 3)):
            if words:
                start, p = rnd.randrange(len(words)), rnd.randint(1, 12)
                for i in range(start + p, min(len(words), start + rnd.randint(20, 80))):
                    words[i] = words[i - p]
        assert repeats.found_runs([words, words[::-1], words]) == [plain_runs(w) for w in (words, words[::-1], words)]


def test_run_report(spark):
    twice = " ".join(["a b c"] * 9 + [f"w{i}" for i in range(40)] + ["x y"] * 30)
    rows = [(1, twice, "x"), (2, None, "x"), (3, " \n", "x"), (None, "one two", None), (5, "tick tock " * 60_000, "x"), (5, twice, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = repeats.periodic_runs(docs).collect()
    assert [[tuple(run) for run in r.runs] for r in got] == [[(0, 27, 3), (67, 30, 1)], [], [], [], [(0, 120_000, 2)], [(0, 27, 3), (67, 30, 1)]]
    assert got[0].collapsed == " ".join(["a b c", *[f"w{i}" for i in range(40)], "x y"]) and got[2].collapsed == "" and got[4].collapsed == "tick tock"
    best = repeats.run_report(docs).collect()
    assert best[0][1:6] == (2, 67, 30, 1, 30_000) and best[1][1:] == (0, None, None, None, None, digest(), digest())
    assert best[0].runs_sha256 == digest("0,27,3\n67,30,1\n") and repeats.run_report(docs.limit(0)).isEmpty()


def private_texts(count):
    """Texts with phone numbers and addresses, and some with numbers that are neither."""
    rnd = random.Random(8)
    word = lambda: rnd.choice(["the", "a", "with", "over", "some", "there", "house"])
    phone = lambda: f"+1 ({rnd.randint(100, 999)}) 555-{rnd.randint(1000, 9999)}"
    things = [phone, lambda: f"{word()}{rnd.randint(1, 99)}@mail.example", lambda: ".".join(str(rnd.randint(1, 255)) for _ in range(4)), lambda: f"{rnd.randint(1, 2000)}", lambda: f"v{rnd.randint(1, 9)}.{rnd.randint(0, 9)}"]
    return [" ".join(x for _ in range(6) for x in (word(), word(), rnd.choice(things)(), word())) for _ in range(count)]


def test_the_field_finds_what_the_patterns_miss(spark):
    rows = list(enumerate(private_texts(400)))
    # A card number and an address run together for the patterns; a phone number comes again without its plus sign.
    rows += [(1000, "call +1 (212) 555-1234 10.20.30.40 now"), (1001, "reach me at +1 (212) 555-7001 today. yes, 555-7001 it is"), (1002, "room 1200 is v2.1"), (1003, None), (1004, ""), (None, "x@y.example")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    got = {r.doc_id: r.spans for r in personal_data.find(docs, personal_data.train(docs)).collect()}
    cut = lambda i: [(s.kind, dict(rows)[i][s.start : s.end], s.added) for s in got[i]]
    assert cut(1000) == [("ip", "10.20.30.40", False), ("phone", "+1 (212) 555-1234", True)]
    assert cut(1001) == [("phone", "+1 (212) 555-7001", False), ("phone", "555-7001", True)]
    assert got[1002] == got[1003] == got[1004] == [] and len(got[None]) == 1
    assert not any(s.added for i in range(400) for s in got[i])


def test_beliefs_are_exact_on_chains():
    """Without loops, messages give the true likelihoods: those of an enumeration of all labels."""
    rng = np.random.default_rng(2)
    labels = personal_data.LABELS
    field = personal_data.Field(rng.normal(size=(personal_data.WEIGHTS, labels)), rng.normal(size=(labels, labels)), np.zeros((labels, labels)))
    field.far[:] = np.eye(labels)
    words = personal_data.Words([], rng.integers(0, personal_data.WEIGHTS, (4, personal_data.WIDTH)), np.array([[0, 1], [1, 2]]), np.array([[2, 3]]))
    own = field.own[words.features].sum(axis=1)
    scores = own[0][:, None, None, None] + own[1][None, :, None, None] + own[2][None, None, :, None] + own[3]
    scores = np.exp(scores + field.near[:, :, None, None] + field.near[None, :, :, None] + field.far)
    exact = np.array([scores.sum(axis=tuple(a for a in range(4) if a != i)) for i in range(4)]) / scores.sum()
    assert np.allclose(personal_data.beliefs(field, words), exact, atol=1e-3)


def test_personal_data_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "no numbers"), (2, None)], "doc_id long, text string")
    assert [tuple(r)[1:5] for r in personal_data.report(docs).collect()] == [(0, 0, 0, 0)] * 2
    assert personal_data.report(docs.limit(0)).isEmpty()
    assert personal_data.pattern_spans("1.2.3.4.5 256.1.1.1 a@b.c_d@e.f 4111 1111-1111 1111 4111111111111112 +49 30 1234 +12 3") == [
        (0, 20, 25), (0, 25, 31), (1, 0, 7), (3, 69, 80)]

"""Pages, archives, licences, packing and toxicity on small tables. All texts, addresses and insults are made up for the tests."""

from __future__ import annotations

import gzip
import json
import os
import random
import subprocess
import sys
import time
import zlib

import numpy as np
import pytest

from wayfarer.llm import html_text, licences, packing, tokens, toxicity, warc

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; tail</h1><p>One  <b>bo</b>ld&nbsp;word<p>Two<br>three
<section class="comments"><p>First!</p></section><script>var x = "<p>no</p>";</script></article><aside>More</aside><form>Go</form></body></html>"""


def test_main_text_keeps_the_article_alone():
    assert html_text.main_text(PAGE) == "Head & tail\nOne bold word\nTwo three"
    assert html_text.main_text(None) == html_text.main_text("") == ""
    assert html_text.main_text("a < b &lt; c") == "a < b < c"


def test_broken_markup_leaves_no_markup_and_takes_no_long():
    assert html_text.main_text('<p class="a"">One<p title="a > b">Two</p') == "One\nTwo"
    begin = time.process_time()
    for broken in ("<script ", "<a b='", "<div></i>", "<!", "</p", "<p><b>x"):
        html_text.main_text(broken * (300_000 // len(broken)))
    assert time.process_time() - begin < 30


def test_wrappers_of_the_whole_page_are_no_asides():
    story = "<p>A story of some length</p>"
    for page in (
        f'<form id="aspnetForm"><nav>Home</nav><article>{story}</article><div class="comments"><article>{story * 3}</article></div></form>',
        f'<div class="content-sidebar-wrap"><main>{story}</main><div class="sidebar">{story * 3}</div></div>',
        f'<form><div class="site no-sidebar"><div>{story}</div><div class="sidebar">More</div></div></form>',
        f'<main><div class="text social-on">{story}</div><div class="share">Share</div></main>',
        f'<div>{story}</div><div id="comments">{story * 3}</div><form>Search</form>',
    ):
        assert html_text.main_text(page) == "A story of some length", page


def test_recurring_subtrees_are_deleted_and_copies_of_a_page_are_not(spark):
    template = "<div><span>Welcome to this site</span></div>"
    rows = [(i, f"http://h.example/{i}", f"<body>{template}<div>Story number {i}</div></body>") for i in range(15)]
    rows += [(100 + i, f"http://h.example/c{i}", "<body><div>The same story</div></body>") for i in range(20)]
    rows += [(200, "http://other.example/", f"<body>{template}</body>"), (201, None, None), (202, "x", "")]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Story number {i}" for i in range(15)) and all(got[100 + i] == "The same story" for i in range(20))
    assert got[200] == "Welcome to this site" and got[201] == got[202] == ""


def test_words_and_headings_that_many_articles_share_stay(spark):
    notice = "<div>" + "All offers of this section hold while stocks last. " * 5 + "</div>"
    rows = [(i, f"http://h.example/{i}", f"<div>Do <em>not</em> stir dish {i}</div>" + ("<h2>Ingredients</h2>" + notice) * (i < 12)) for i in range(40)]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"Do not stir dish {i}" + "\nIngredients" * (i < 12) for i in range(40))


def test_site_blocks_within_the_article_go_and_shared_passages_stay(spark):
    author, shared = "<div><p>Written by the staff</p></div>", "<p>" + "A passage that some of the articles quote. " * 6 + "</p>"
    rows = [(i, f"http://h.example/{i}", f"<main><h1>Story {i}</h1>{shared * (i < 12)}{author}</main>") for i in range(40)]
    rows += [(100 + i, f"http://h.example/c{i}", f"<div>Ad {i}</div><article><p>One story with many addresses</p></article>") for i in range(60)]
    got = {r.page_id: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i].startswith(f"Story {i}") and "staff" not in got[i] and ("quote" in got[i]) == (i < 12) for i in range(40))
    assert all(got[100 + i] == "One story with many addresses" for i in range(60))


def test_archive_derivatives_refer_to_their_response(spark):
    body = gzip.compress("<html><p>Grüße</p><p>Ende</p></html>".encode())
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Encoding: gzip\r\nX-Own: a\r\n b\r\n\r\n" + body
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\nWARC-Date: 2016-01-01T00:00:00Z\r\nWARC-Payload-Digest: sha1:X\r\n"
    record = head + f"Content-Length: {len(http)}\r\n\r\n".encode() + http + b"\r\n\r\n"
    rows = [(1, bytearray(record)), (2, None), (3, bytearray(b"damaged")), (4, bytearray(record.replace(b"response", b"request ")))]
    got = {r.warc_type: r for r in warc.derive_records(spark.createDataFrame(rows, "record_no long, record binary")).collect()}
    assert set(got) == {"metadata", "conversion"} and all(r.refers_to == "<urn:uuid:1>" and r.source_digest == "sha1:X" and r.record_no == 1 for r in got.values())
    assert bytes(got["conversion"].record).split(b"\r\n\r\n")[1].decode() == "Grüße\nEnde"
    assert b"http-header-X-Own: a b" in bytes(got["metadata"].record) and got["metadata"].block_digest in bytes(got["metadata"].record).decode()


def test_damaged_responses_leave_the_rest_of_an_archive_whole(spark):
    page = "<p>Grüße</p>".encode()
    packed, raw = gzip.compress(page * 3000), zlib.compressobj(wbits=-15)
    raw = raw.compress(page) + raw.flush()
    bodies = [
        ("charset=undefined", "identity", page), ("charset=idna", "identity", page), ("charset=utf-8", "gzip", packed[:60] + b"\0" * 20 + packed[80:]), ("charset=utf-8", "deflate", raw),
        ("charset=utf-8", "deflate", zlib.compress(page)), ("charset=utf-8", "br", b"\x8b\x02\x80abc"), ("charset=utf-8", "gzip", gzip.compress(page) * 2), ("charset=utf-8", "gzip", page),
    ]
    rows = []
    for i, (charset, encoding, body) in enumerate(bodies):
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; {charset}\r\nContent-Encoding: {encoding}\r\n\r\n".encode() + body
        rows.append((i, bytearray(f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nContent-Length: {'²' if i == 0 else len(http)}\r\n\r\n".encode() + http)))
    got = {r.record_no: bytes(r.record).partition(b"\r\n\r\n")[2].strip().decode() for r in warc.derive_records(spark.createDataFrame(rows, "record_no long, record binary")).collect() if r.warc_type == "conversion"}
    assert [got[i].splitlines()[:1] for i in (0, 1, 3, 4, 6, 7)] == [["Grüße"]] * 6 and got[5] == "" and len(got) == len(bodies)


def test_licences_are_found_when_edited_and_not_in_scattered_words(spark):
    filler = " ".join(f"word{i} the under of" for i in range(200))
    rows = [
        (1, f"{filler}\nLicensed  under the *Apache* License, version 2.0. {filler}"), (2, "Licensed under Apache License Version 2.0"), (3, filler),
        (4, None), (5, ""), (6, "Released under the MIT License. Released under the MIT License."), (7, "licensed " + filler + " apache " + filler + " license version 2.0 under the"),
    ]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].licence for i in range(1, 8)] == ["Apache-2.0", "Apache-2.0", None, None, None, "MIT", None]
    assert got[1].coverage == 1.0 and got[1].notices[0].first_word == 800 and len(got[6].notices) == 2


def test_headers_and_whole_licence_texts_are_found(spark):
    """Each notice as files carry it, between other words."""
    known = licences.known_notices()
    around = " ".join(f"word{i}" for i in range(300))
    whole = [(name, f"{around} Copyright 2016 A. All rights reserved. {text} {around}") for name, notices in known.items() if name not in ("proprietary", "BSD") for text in notices]
    gpl = "This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version."
    whole += [("GPL-3.0", gpl), ("MIT", f"{known['MIT'][-1]} Second part: {known['MIT'][-1]} Third part: {known['MIT'][-1].replace('Software', 'Program')}")]
    got = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(whole)], "doc_id long, text string")).collect()}
    assert [got[i].licence for i in range(len(whole))] == [name for name, _ in whole]
    assert len(got[len(whole) - 1].notices) == 3


def test_a_notice_is_found_without_its_rarest_word():
    text = "released " + "x " * 50 + "Distributed under the MIT License. " + "x " * 50 + "under the mit license " * 2
    assert [n[:3] for n in licences.notices_in(text, {"MIT": ("Released under the MIT License.",)})][:1] == [("MIT", 0.8, 52)]


def test_a_notice_counts_only_with_the_name_of_its_licence():
    licence = {
        "Released under the BSD License.": "BSD", "Released under the ISC License.": None,
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY 5.0.": None,
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Library General Public License, version 2.": None,
        "This work is licensed under the GNU General Public License, version 3.0.": "GPL-3.0",
        "This work is licensed under the GNU General Public License v2": "GPL-2.0",
        "Licensed under the Apache License, Version 1.1.": None,
        "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported License.": "CC-BY-NC-3.0",
    }
    for text, name in licence.items():
        for around in ("", "some other words of the text "):
            assert [n[0] for n in licences.notices_in(around + text + " " + around, licences.known_notices())] == [name] * (name is not None), text


def test_patience_alignment_follows_order():
    assert licences.in_order([(0, 3), (1, 0), (2, 1), (3, 2)]) == [(1, 0), (2, 1), (3, 2)]
    assert licences.aligned("a b c d".split(), "x a c b d".split())[0] == (0, 1)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_whole_texts_do(vocabulary):
    ids = tokens.WordIds(vocabulary)
    texts = ["Don't, it's 5.", "a\x01b c", "ÀÉ. x", "$$$, a... b!?", "naïve,é 3.14 é.", "a\x1cb\xa0c d", "<|endoftext|> z.", ""]
    assert ids.encode(texts) == [ids.ids(t) for t in texts]


def test_words_with_accents_and_runs_of_marks_go_straight_to_the_model(vocabulary, monkeypatch):
    ids = tokens.WordIds(vocabulary)
    text = "Señalado,*** ÉTÉ. straße%%% plain?!, Œuvre ıĳ"
    want = ids.ids(text)
    monkeypatch.setattr(ids, "together", lambda words: iter([(word, b"") for word in words]))
    assert ids.encode([text]) == [want]


def test_packing_is_an_exact_round_trip(spark, vocabulary):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices(["alpha", "beta", "gamma", "xylophones"], k=rnd.choice([0, 3, 40, 300, 900, 2500]))) for _ in range(150)] + [None, "", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(docs, vocabulary).toPandas()
    ids = tokens.WordIds(vocabulary)
    whole = pieces.sort_values("start").groupby("doc_id").ids.apply(b"".join)
    assert all(whole[i] == ids.ids(t or "") + b"\x01\0\0\0" for i, t in enumerate(texts))
    ordered = pieces.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length
    assert (ordered.offset == filled.cumsum() - ordered.length).all() and (ordered.length * 4 == ordered.ids.map(len)).all()
    assert (np.array([n & (n - 1) for n in filled.sum()]) != 0).sum() <= 1
    assert packing.packed_pieces(docs.limit(0), vocabulary).isEmpty()


def test_toxicity_is_learnt_for_held_out_documents(spark):
    rnd = random.Random(1)
    words, insults = [f"w{i}" for i in range(300)], ["grobnik", "snarfle", "quilper"]
    rows = [(i, " ".join(rnd.choices(words, k=30) + ([rnd.choice(insults), rnd.choice(insults)] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in rows], (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([*[(i, t) for i, _, t in rows], (1000, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    tested = [(got[i].predicted, t) for i, _, t in rows if got[i].held_out]
    assert len(got) == 402 and np.mean([a == b for a, b in tested]) > 0.9 and 0 <= got[1000].score == got[1001].score < 0.5
    assert toxicity.train(docs, labels.where("toxic = 0")) is None and toxicity.score(docs.limit(2), None).count() == 2


def test_toxicity_is_learnt_where_only_two_words_together_tell(spark):
    """Each of the two made-up words is in half of the toxic and half of the clean texts."""
    rnd = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rnd.choices(words, k=20) + ["plarn"] * (i // 2 % 2) + ["vosk"] * (i % 2)), int(i // 2 % 2 == i % 2)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score(docs, toxicity.train(docs, docs.select("doc_id", "toxic"))).where("held_out").collect()
    assert np.mean([r.predicted == rows[r.doc_id][2] for r in got]) > 0.9


def test_a_toxic_text_takes_no_clean_one_with_it(spark):
    """Clean texts stay beside a toxic one under the same id, or under none."""
    rnd = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(rnd.choices(words, k=30) + ["grobnik"] * (i % 4 == 0))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    others = [(i, f"{text} {n}") for i in (None, 1000) for n, text in enumerate(["w1 w2 w3", "w4 w5 w6", "w7 grobnik w8"])]
    kept = toxicity.without_toxic(spark.createDataFrame(rows + others, "doc_id long, text string"), labels).collect()
    assert sorted(r.text for r in kept if r.doc_id in (None, 1000)) == ["w1 w2 w3 0"] * 2 + ["w4 w5 w6 1"] * 2


TRAINING = """
import sys
from pyspark.sql import SparkSession, functions as F
from wayfarer.llm import toxicity
conf = {"spark.master": "local[4]", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.eventLog.enabled": "true", "spark.eventLog.dir": sys.argv[1], "spark.eventLog.compress": "false", "spark.eventLog.rolling.enabled": "false"}
spark = SparkSession.builder.config(map=conf).getOrCreate()
words = F.expr("transform(sequence(1, 200), i -> concat('w', pmod(xxhash64(id, i), 400000)))")
docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.array_join(words, " "), F.when(F.col("id") % 4 == 0, " grobnik").otherwise("")).alias("text"))
assert toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))) is not None
spark.stop()
"""


def test_toxicity_is_learnt_from_many_words_in_little_memory(scratch):
    """Six thousand made-up texts hold 380,000 different words."""
    events = os.path.join(scratch, "events")
    os.makedirs(events)
    subprocess.run([sys.executable, "-c", TRAINING, events], env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path), "TMPDIR": scratch}, check=True)
    with open(os.path.join(events, os.listdir(events)[0])) as log:
        ended = [e for e in map(json.loads, log) if e["Event"] == "SparkListenerTaskEnd"]
    assert max(e["Task Metrics"]["Peak Execution Memory"] for e in ended) < 64 << 20
    assert sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for e in ended) < 64 << 20

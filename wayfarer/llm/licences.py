"""Finding licence notices in documents by patience alignment.

A template and a stretch of text are aligned at the words that occur once in
each. The longest run of them that is in order on both sides stays as anchors,
and the gaps between anchors are aligned in the same way, so edited and
rewrapped notices are still covered while scattered common words are not.

Notices of different licences often differ in their names alone. So the words
that name the licence and its version are marked in short templates, as in
``*MIT* License``, and must be found unchanged and next to each other.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# A notice is found when this share of its template's words is aligned.
COVERAGE = 0.8
# Templates of more words are whole licence texts, which are first placed by where most of their words say they begin.
LONG = 100
# Short notices by SPDX identifier. Words between asterisks name the licence.
SENTENCES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Licensed under the *Apache* License, Version *2.0*.",),
    "MIT": (
        "Released under the *MIT* License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "CC0-1.0": ("Released under *CC0 1.0* into the public domain.",),
    "BSD": ("Released under the *BSD* License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",),
    "proprietary": ("All rights reserved.",),
} | {
    f"{code}-{version}": tuple(f"This work is licensed under the *GNU {kind}*{number}." for number in (f", version *{version.removesuffix('.0')}*", f" *v{version.removesuffix('.0')}*"))
    for code, kind, versions in (
        ("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)),
    )
    for version in versions
} | {
    f"CC-{code}-{version}": (f"Licensed under *CC {code} {version}*.",)
    for version in ("4.0", "3.0", "2.5", "2.0")
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
}
GNU = (
    "{0} is free software{1} you can redistribute it and/or modify it under the terms of the *GNU {2}* as published by "
    "the Free Software Foundation{3} either version *{4}* of the License, or (at your option) any later version."
)
# What files say of their licence where the licence itself asks for a certain wording.
HEADERS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        'Licensed under the *Apache* License, Version *2.0* (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-2.0": (GNU.format("This program", ";", "General Public License", ";", "2"),),
    "GPL-3.0": (GNU.format("This program", ":", "General Public License", ",", "3"),),
    "LGPL-2.1": (GNU.format("This library", ";", "Lesser General Public License", ";", "2.1"),),
    "LGPL-3.0": (GNU.format("This program", ":", "Lesser General Public License", ",", "3"),),
    "AGPL-3.0": (GNU.format("This program", ":", "Affero General Public License", ",", "3"),),
    "MPL-1.1": ("The contents of this file are subject to the *Mozilla* Public License Version *1.1*; you may not use this file except in compliance with the License.",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the *Eclipse Public License 2.0* which is available at https://www.eclipse.org/legal/epl-2.0/",),
    "BSL-1.0": ("Distributed under the *Boost* Software License, Version *1.0*.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
} | {
    f"CC-{code}-{version}": (f"This work is licensed under a *Creative Commons {kind} {version}* {scope} License.",)
    for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))
    for code, kind in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )
}


@cache
def known_notices() -> dict[str, tuple[str, ...]]:
    """Sentences, headers and whole texts of licences by SPDX identifier."""
    texts = {path.stem: (path.read_text("utf-8"),) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    return {name: SENTENCES.get(name, ()) + HEADERS.get(name, ()) + texts.get(name, ()) for name in {**SENTENCES, **HEADERS, **texts}}


def words_of(text: str) -> list[str]:
    """Words in lower case; version 2.0 is the same as version 2."""
    return [word.removesuffix(".0") for word in WORD.findall(text.lower())]


@cache
def template_words(notice: str) -> tuple[list[str], Counter[str], list[range]]:
    """A template's words, their counts, and the places of the names marked in it; whole licence texts have no marks."""
    words, names, at = words_of(notice), [], 0
    if len(words) <= LONG:
        for i, part in enumerate(notice.split("*")):
            begin, at = at, at + len(words_of(part))
            if i % 2:
                names.append(range(begin, at))
    return words, Counter(words), names


def named(names: list[range], pairs: list[tuple[int, int]]) -> bool:
    """Whether the words of each name are aligned with as many words in a row."""
    there = dict(pairs)
    return all(name[0] in there and all(there.get(a) == there[name[0]] + i for i, a in enumerate(name)) for name in names)


def in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first number, whose second numbers rise."""
    ends, last, before = [], [], []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(ends, b)
        before.append(last[pile - 1] if pile else -1)
        ends[pile : pile + 1], last[pile : pile + 1] = [b], [i]
    run, i = [], last[-1] if last else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def aligned(template: list[str], text: list[str]) -> list[tuple[int, int]]:
    """Pairs of places at which both word lists agree, by patience alignment."""
    pairs, open_gaps = [], [(0, len(template), 0, len(text))]
    while open_gaps:
        a, a_end, b, b_end = open_gaps.pop()
        while a < a_end and b < b_end and template[a] == text[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and template[a_end - 1] == text[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        here, there = Counter(template[a:a_end]), Counter(text[b:b_end])
        places = {word: i for i, word in enumerate(text[b:b_end], b)}
        anchors = in_order([(i, places[w]) for i, w in enumerate(template[a:a_end], a) if here[w] == there[w] == 1])
        pairs += anchors
        if anchors:
            edges = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            open_gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(pairs)


def placed(template: list[str], counts: Counter[str], text: list[str], places: Mapping[str, list[int]], least: float) -> Iterator[list[tuple[int, int]]]:
    """Alignments of a long template with the stretches of a text where its words say that it begins, the most agreed first.

    A stretch is hardly longer than the template, so that copies one after
    the other don't blur each other; a wide one serves where much came in between.
    Stretches that hold fewer than ``least`` of the template's words are left out.
    """
    begins = Counter(i - a for a, word in enumerate(template) if counts[word] == 1 for i in places.get(word, ()))
    apart, tried = len(template) // 8, set()
    for begin, _ in sorted(begins.items(), key=lambda b: (-b[1], b[0])):
        if tried.isdisjoint((begin // apart - 1, begin // apart, begin // apart + 1)):
            tried.add(begin // apart)
            for spare in (len(template) // 2, len(template) // 10):
                low = max(0, begin - spare)
                stretch = text[low : max(0, begin + len(template) + spare)]
                if (counts & Counter(stretch)).total() < least:
                    break
                yield [(a, low + b) for a, b in aligned(template, stretch)]


def notices_in(text: str | None, templates: Mapping[str, tuple[str, ...]], coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """``(licence, coverage, first word, words)`` of every notice in a text, in order; of notices that overlap the best stays."""
    words = words_of(text or "")
    counts, places = Counter(words), None
    found = []
    for licence, notices in templates.items():
        for notice in notices:
            wanted, wanted_counts, names = template_words(notice)
            # No alignment can cover more than the words that both hold.
            if any(wanted[a] not in counts for name in names for a in name) or len(words) < coverage * len(wanted) or sum(min(n, counts[w]) for w, n in wanted_counts.items()) < coverage * len(wanted):
                continue
            if places is None:
                places = {}
                for i, word in enumerate(words):
                    places.setdefault(word, []).append(i)
            if len(wanted) > LONG:
                for pairs in placed(wanted, wanted_counts, words, places, coverage * len(wanted)):
                    if len(pairs) >= coverage * len(wanted):
                        first, last = pairs[0][1], pairs[-1][1]
                        found.append((licence, len(pairs) / len(wanted), first, last + 1 - first, len(wanted)))
                continue
            # Look around every place of the template's rarest word; a second word serves where that one was edited.
            rare = sorted((w for w in set(wanted) if counts[w]), key=lambda w: (counts[w], w))
            missing = (100 - round(100 * coverage)) * len(wanted) // 100 + 1
            spare = len(wanted) // 2 + 2  # words that may have come in between
            for word, centre in sorted({(w, i) for w in rare[:missing] for i in places[w]}):
                before = wanted.index(word)
                low = max(0, centre - before - spare)
                pairs = aligned(wanted, words[low : centre - before + len(wanted) + spare])
                if len(pairs) >= coverage * len(wanted) and named(names, pairs):
                    first, last = low + pairs[0][1], low + pairs[-1][1]
                    found.append((licence, len(pairs) / len(wanted), first, last + 1 - first, len(wanted)))
    kept: list[tuple[str, float, int, int]] = []
    for licence, share, first, size, _ in sorted(found, key=lambda f: (-f[1] * f[4], -f[1], f[3], f[2], f[0])):
        if all(first >= k[2] + k[3] or k[2] >= first + size for k in kept):
            kept.append((licence, share, first, size))
    return sorted(kept, key=lambda k: k[2])


def scanned(templates: Mapping[str, tuple[str, ...]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    notice = pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("words", pa.int32())])

    def rows(batches):
        for batch in batches:
            found = [[dict(zip(("licence", "coverage", "first_word", "words"), n)) for n in notices_in(text, templates)] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(notice))], ["doc_id", "notices"])

    return rows


def scan_licences(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] | None = None) -> DataFrame:
    """``doc_id, licence, coverage, notices`` for every row of ``docs`` (``doc_id, text``, others ignored).

    ``notices`` lists every notice in the whole text with its place in words;
    ``licence`` and ``coverage`` are those of the best covered one (the first
    of equals) and null where there is none, as in null and empty texts. Words
    between asterisks in a template of up to 100 words must be found as they are. A
    reservation of rights counts only where no licence is found, since most
    licence texts come with one.
    """
    found = docs.select("doc_id", "text").mapInArrow(scanned(known_notices() if templates is None else templates), "doc_id long, notices array<struct<licence string, coverage double, first_word int, words int>>")
    best = "reduce(notices, cast(null as struct<licence string, coverage double, first_word int, words int>), (a, n) -> if(a is null or (n.licence = 'proprietary', -n.coverage) < (a.licence = 'proprietary', -a.coverage), n, a))"
    return found.selectExpr("doc_id", f"{best} AS best", "notices").select("doc_id", "best.licence", "best.coverage", "notices")

"""Personal data in texts: patterns, and a skip-chain conditional random field for what they miss.

Patterns find mail addresses, network addresses, card and phone numbers. The
field labels every word that has a digit or an at sign. Neighbouring words share
a potential, and so do words with the same digits or address, however far apart:
what is plainly a phone number in one place is one in another. Beliefs are
passed along these links, loops included, until each document agrees. Its
weights are learnt from what the patterns find in a sample of the documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.shingles import in_groups

KINDS = ("email", "ip", "card", "phone")
# Label 0 is for words that are no personal data.
LABELS = 1 + len(KINDS)
# Documents to learn from, and the most words with digits that one of them may have.
SAMPLE, SAMPLE_WORDS = 2_000, 1_000
# Features are hashed to so many weights; each word has WIDTH of them.
WEIGHTS, WIDTH = 1 << 16, 7
# Rounds of messages, and the belief from which a word is taken.
ROUNDS, SURE = 15, 0.9
# What two places with the same digits gain by equal labels, before anything is learnt, and what a pattern's match gains by its own.
AGREE, MATCHED = 8.0, 20.0
# Shorter numbers are too common to link the places where they stand.
LINKED_DIGITS = 6

# A run of characters that can start a match is read once, whether or not the rest follows.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\s]*[0-9@][^\s]*")
CORE = re.compile(r"[(+]?[A-Za-z0-9](?:.*[A-Za-z0-9])?\)?", re.S)

Span = tuple[int, int, int]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    """Whether the last digit of a number checks the others."""
    doubled = "0246813579"
    return sum(int(d) for d in number[-1::-2]) % 10 == -sum(int(doubled[int(d)]) for d in number[-2::-2]) % 10


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, as ``kind, start, end``: leftmost matches of each kind, without those that fail its check."""
    found = [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    found += [(1, *m.span()) for m in IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    cards = ((m, digits(m[0])) for m in CARD.finditer(text) if m.end() - m.start() >= 16)
    found += [(2, *m.span()) for m, number in cards if 16 <= len(number) <= 19 and luhn(number)]
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]


@dataclass
class Words:
    """Words with a digit or an at sign of several documents, and the links between them."""

    places: list[tuple[int, int, int]]  # document, start, end
    features: np.ndarray  # words x WIDTH
    near: np.ndarray  # links x 2: neighbours, the earlier first
    far: np.ndarray  # links x 2: places with the same digits or address


def features_of(core: str, before: str, after: str) -> list[int]:
    """Numbers of a word's features: its shape, its digits and their checks, and the words around it."""
    number = digits(core)
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", core))
    loose = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", "9", core))
    parts = core.split(".")
    address = len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
    named = (
        f"shape {shape}", f"loose {loose}", f"digits {min(len(number), 20)} {number == core}",
        f"checked {13 <= len(number) <= 19 and luhn(number)} {address}", f"at {'@' in core} {'.' in core.rpartition('@')[2]}",
        f"before {before.lower()}", f"after {after.lower()}",
    )
    return [crc32(name.encode("utf-8", "replace")) % WEIGHTS for name in named]


def context(text: str, low: int, high: int) -> tuple[str, str]:
    """The words before and after a place, unless they have digits themselves."""
    before, after = text[max(0, low - 30) : low].split(), text[high : high + 30].split()
    plain = [w.strip(".,:;!?()\"'") if w and not re.search("[0-9@]", w) else "" for w in (before[-1] if before else "", after[0] if after else "")]
    return plain[0], plain[1]


def words_of(texts: Iterable[str | None]) -> Words:
    places, features, near, far = [], [], [], []
    for doc, text in enumerate(texts):
        latest: dict[str, int] = {}
        last = -1
        for m in WORD.finditer(text or ""):
            core = CORE.search(m[0][:400])  # longer words are no personal data; their start tells as much
            if not core:
                continue
            low, high = m.start() + core.start(), m.start() + core.end()
            word = len(places)
            if last >= 0 and not text[last:low].strip():
                near.append((word - 1, word))
            places.append((doc, low, high))
            features.append(features_of(core[0], *context(text, m.start(), m.end())))
            last = m.end()
            number = digits(core[0])
            alike = core[0].lower() if "@" in core[0] else number if len(number) >= LINKED_DIGITS else None
            if alike:
                if alike in latest:
                    far.append((latest[alike], word))
                latest[alike] = word
    shaped = lambda rows, width: np.array(rows, np.int64).reshape(len(rows), width)
    return Words(places, shaped(features, WIDTH), shaped(near, 2), shaped(far, 2))


def labels_of(words: Words, spans: list[list[Span]]) -> np.ndarray:
    """Each word's label: the kind of the pattern's match that holds most of it."""
    labels = np.zeros(len(words.places), np.int64)
    for word, (doc, low, high) in enumerate(words.places):
        for kind, start, end in spans[doc]:
            if 2 * (min(high, end) - max(low, start)) > high - low:
                labels[word] = kind + 1
    return labels


@dataclass
class Field:
    """Weights of the field: of features by label, and of pairs of labels for near and far links."""

    own: np.ndarray
    near: np.ndarray
    far: np.ndarray


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(words: Words, labels: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> Field:
    """Weights under which each word's label is likeliest given those of the words it is linked with (pseudo-likelihood).

    A word that no pattern matches but that has a match's digits is left out: its label isn't known.
    """
    if not len(labels):
        return Field(np.zeros((WEIGHTS, LABELS)), np.zeros((LABELS, LABELS)), AGREE * np.eye(LABELS))
    used, features = np.unique(words.features, return_inverse=True)
    features = features.reshape(words.features.shape)
    field = Field(np.zeros((len(used), LABELS)), np.zeros((LABELS, LABELS)), AGREE * np.eye(LABELS))
    weights = (field.own, field.near, field.far)
    known = np.eye(LABELS)[labels]
    # A common label would drown the rare ones: each kind counts alike.
    share = (1 / np.maximum(np.bincount(labels, minlength=LABELS), 1))[labels] / max(len(np.unique(labels)), 1)
    (na, nb), (fa, fb) = words.near.T, words.far.T
    share[fa[(labels[fa] == 0) & (labels[fb] > 0)]] = share[fb[(labels[fb] == 0) & (labels[fa] > 0)]] = 0
    starts = [w.copy() for w in weights]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        scores = field.own[features].sum(axis=1)
        np.add.at(scores, nb, field.near[labels[na]])
        np.add.at(scores, na, field.near[:, labels[nb]].T)
        np.add.at(scores, fb, field.far[labels[fa]])
        np.add.at(scores, fa, field.far[labels[fb]])
        error = (softmax(scores) - known) * share[:, None]
        own = np.stack([np.bincount(features.ravel(), np.repeat(e, WIDTH), len(used)) for e in error.T], axis=1)
        near = known[na].T @ error[nb] + error[na].T @ known[nb]
        far = known[fa].T @ error[fb] + known[fb].T @ error[fa]
        for w, w0, grad, (m, v) in zip(weights, starts, (own, near, far + far.T), moments):
            grad += decay * (w - w0) / LABELS
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    own = np.zeros((WEIGHTS, LABELS))
    own[used] = field.own
    return Field(own, field.near, field.far)


def beliefs(field: Field, words: Words, matched: np.ndarray | None = None) -> np.ndarray:
    """How likely each label is for each word, after ``ROUNDS`` rounds of messages over all links at once.

    ``matched`` has the labels that the patterns give, 0 where they find nothing.
    """
    own = field.own[words.features].sum(axis=1)
    if matched is not None:
        own[np.flatnonzero(matched), matched[matched > 0]] += MATCHED
    # Every link carries messages both ways.
    source = np.concatenate([words.near[:, 0], words.near[:, 1], words.far[:, 0], words.far[:, 1]])
    target = np.concatenate([words.near[:, 1], words.near[:, 0], words.far[:, 1], words.far[:, 0]])
    near, far = len(words.near), len(words.far)
    back = np.concatenate([np.arange(near) + near, np.arange(near), np.arange(far) + 2 * near + far, np.arange(far) + 2 * near])
    pair = np.exp(np.concatenate([np.repeat(w[None], n, axis=0) for w, n in ((field.near, near), (field.near.T, near), (field.far, far), (field.far, far))]))
    messages = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS if len(source) else 0):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = np.log(np.einsum("ea,eab->eb", softmax(total[source] - messages[back]), pair))
        messages = (messages + sent - sent.mean(axis=1, keepdims=True)) / 2
    np.add.at(own, target, messages)
    return softmax(own)


def added_spans(field: Field, texts: list[str | None], base: list[list[Span]]) -> list[list[Span]]:
    """What the field finds outside the patterns' matches.

    Neighbouring words that are likeliest of one kind are one span (a phone
    number has several); it counts if the field is sure of one of them.
    """
    words = words_of(texts)
    spans: list[list[Span]] = [[] for _ in texts]
    if not words.places:
        return spans
    likely = beliefs(field, words, labels_of(words, base))
    joined = set(words.near[:, 1].tolist())
    groups: list[tuple[int, int, int, int, float]] = []
    for word, ((doc, low, high), kind, belief) in enumerate(zip(words.places, likely.argmax(axis=1).tolist(), likely.max(axis=1).tolist())):
        if any(low < end and start < high for _, start, end in base[doc]):
            kind = 0
        if kind == 1 + KINDS.index("phone") and word in joined and groups[-1][1] == kind:
            groups[-1] = (doc, kind, groups[-1][2], high, max(belief, groups[-1][4]))
        else:
            groups.append((doc, kind, low, high, belief))
    for doc, kind, low, high, belief in groups:
        if kind and belief >= SURE:
            spans[doc].append((kind - 1, low, high))
    return spans


def train(docs: DataFrame) -> Field:
    """A field learnt from up to ``SAMPLE`` documents that have words with digits or at signs, chosen by a hash."""

    def described(batches):
        for part, texts in in_groups(batches):
            rows = []
            for text in texts:
                words = words_of([text])
                if 0 < len(words.places) <= SAMPLE_WORDS:
                    labels = labels_of(words, [pattern_spans(text)])
                    rows.append((crc32(text.encode("utf-8", "replace")), *[a.astype("<i4").tobytes() for a in (words.features, words.near, words.far, labels)]))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] + [pa.binary()] * 4)], ["place", "features", "near", "far", "labels"])

    texts = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    # Of many documents only a share is looked at, twice as many as needed.
    share = 2 * SAMPLE / max(texts.count(), 1)
    if share < 1:
        texts = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = texts.mapInArrow(described, "place long, features binary, near binary, far binary, labels binary")
    sample = rows.orderBy(F.xxhash64("place"), "place", "features").limit(SAMPLE).collect()
    parts: list[list[np.ndarray]] = [[], [], [], []]
    before = 0
    for row in sample:
        features, near, far, labels = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("features", "near", "far", "labels"))
        for part, values in zip(parts, (features, near + before, far + before, labels)):
            part.append(values)
        before += len(labels)
    features, near, far, labels = (np.concatenate(p) if p else np.empty(0, np.int64) for p in parts)
    return fit(Words([], features.reshape(-1, WIDTH), near.reshape(-1, 2), far.reshape(-1, 2)), labels)


def find(docs: DataFrame, field: Field) -> DataFrame:
    """Personal data of every document: ``doc_id, spans``.

    Each span has its ``kind``, ``start``, ``end`` and whether it was ``added``
    by the field, which the patterns had missed. They are in the order of
    ``KINDS``, then by place; places count characters, and ``end`` is the first
    after the span. A null or empty text has none; repeated rows give repeated
    rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)  # a few hundred kilobytes
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("added", pa.bool_())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in in_groups(batches):
            base = [pattern_spans(text) if text else [] for text in texts]
            spans = [
                [{"kind": KINDS[k], "start": s, "end": e, "added": new} for k, s, e, new in sorted([(*f, False) for f in found] + [(*m, True) for m in more])]
                for found, more in zip(base, added_spans(shared.value, texts, base))
            ]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    # Texts without digits and at signs have nothing to find; they don't go to Python.
    suspect = docs.select("doc_id", F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text"))
    return suspect.mapInArrow(rows, "doc_id long, spans array<struct<kind: string, start: long, end: long, added: boolean>>")


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def report(docs: DataFrame) -> DataFrame:
    """How often the patterns match in each document, a digest of these matches, and all spans found.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.
    """
    base = F.filter("spans", lambda s: ~s["added"])
    times = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find(docs, train(docs)).select("doc_id", *map(times, KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))

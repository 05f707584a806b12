"""Periodic runs: stretches of words that repeat with a period, at least three times over.

A run of ``LEAST`` words or more holds two equal stretches of ``GRAM`` words a
period apart. Only parts of a text where such stretches repeat are searched;
there, every run is found. Suffix trees of the part and of its reversal, built
by Ukkonen's algorithm, tell in constant time how far two places agree to the
right and to the left: the answer is the depth of the leaves' lowest common
ancestor. Every run starts, for one of the two orders of words, a longest
Lyndon word that is its period; these are the candidates, one for each place
and order, and they are extended in both directions.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.shingles import in_groups, scrambled

# The shortest run, in words, and how often its period fits in at least.
LEAST, TIMES = 24, 3
# A run repeats a stretch of so many words: two thirds of its length lie a period before their like.
GRAM = 16


def suffix_tree(words: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ukkonen's tree of ``words``, whose last is found nowhere else: starts and ends of its edges' labels, and parents.

    Nodes are numbered; node 0 is the root, and a node's edge leads to it from its parent.
    """
    n, width = len(words), max(words) + 1
    start, end, link = [0], [0], [0]
    edges: dict[int, int] = {}
    node = at = length = remaining = 0
    for i, word in enumerate(words):
        remaining += 1
        fresh = 0
        while remaining:
            if not length:
                at = i
            key = node * width + words[at]
            child = edges.get(key)
            if child is None:
                edges[key] = len(start)
                start.append(i)
                end.append(n)
                link.append(0)
                if fresh:
                    link[fresh], fresh = node, 0
            else:
                size = end[child] - start[child]
                if length >= size:
                    at, length, node = at + size, length - size, child
                    continue
                low = start[child]
                if words[low + length] == word:
                    length += 1
                    if fresh:
                        link[fresh] = node
                    break
                split = len(start)
                edges[key] = split
                edges[split * width + word] = split + 1
                edges[split * width + words[low + length]] = child
                start += (low, i)
                end += (low + length, n)
                link += (0, 0)
                start[child] = low + length
                if fresh:
                    link[fresh] = split
                fresh = split
            remaining -= 1
            if not node and length:
                length -= 1
                at = i - remaining + 1
            elif node:
                node = link[node]
    parents = np.zeros(len(start), np.int64)
    parents[np.fromiter(edges.values(), np.int64, len(edges))] = np.fromiter(edges.keys(), np.int64, len(edges)) // width
    return np.array(start), np.array(end), parents


class Agreement:
    """How many words follow alike at two places of ``words``."""

    def __init__(self, words: np.ndarray):
        """``words`` are numbers from 1."""
        n = len(words)
        text = np.append(words, 0)
        start, end, parents = suffix_tree(text.tolist())
        # Children of a node by their first word; the end of the text comes first.
        order = np.lexsort((-text[start], parents))
        order = order[order != 0]
        first = np.searchsorted(parents[order], np.arange(len(start) + 1)).tolist()
        children, size, parent = order.tolist(), (end - start).tolist(), parents.tolist()
        ends = (end == n + 1).tolist()
        ends[0] = False
        # The tour of the tree, kept as its leaves and the depth of the shallowest node between a leaf and the one before it.
        depth = [0] * len(start)
        leaves, between = [], []
        stack = children[first[0] : first[1]]
        low, fresh = 0, True
        while stack:
            node = stack.pop()
            above = depth[parent[node]]
            if not fresh:
                low = above
            if ends[node]:
                leaves.append(n + 1 - above - size[node])
                between.append(low)
                fresh = False
            else:
                depth[node] = above + size[node]
                stack += children[first[node] : first[node + 1]]
                fresh = True
        self.rank = np.empty(n + 1, np.int64)
        self.rank[leaves] = np.arange(n + 1)
        # Least values of stretches of 1, 2, 4 ... entries.
        self.least = [np.array(between, np.int32)]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half, row = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    def at(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places ``a`` and ``b``, which differ, how many words follow alike."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b)
        step = np.frexp(high - low + 1)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(step):
            of = step == k
            out[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << int(k)) + 1])
        return out


def next_beyond(rank: list[int]) -> list[int]:
    """For every place the next one whose rank is lower; the length if there is none."""
    n = len(rank)
    out, waiting = [n] * n, []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of ``words`` (numbers from 1) as ``start, length, period``, by start, then period."""
    n = len(words)
    right, left = Agreement(words), Agreement(words[::-1])
    rank = right.rank[:n]
    places = np.tile(np.arange(n), 2)
    # The longest Lyndon word at a place ends where a smaller suffix starts.
    ends = np.array(next_beyond(rank.tolist()) + next_beyond((-rank).tolist()))
    known = (ends < n) & ((ends - places) * TIMES <= n)
    a, b = places[known], ends[known]
    if not len(a):
        return []
    low = a - left.at(n - a, n - b)
    high = b + right.at(a, b)
    found = np.unique(np.stack([low, high, b - a], axis=1), axis=0)
    found = found[found[:, 1] - found[:, 0] >= np.maximum(LEAST, TIMES * found[:, 2])]
    if not len(found):
        return []
    # Of several periods of one stretch the smallest counts, which comes first.
    smallest = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))
    return sorted((s, e - s, p) for s, e, p in found[smallest].tolist())


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs again."""
    _, place, times = np.unique(values, return_inverse=True, return_counts=True)
    return times[place] > 1


def suspect_parts(codes: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Parts ``start, end`` of the word hashes ``codes`` that repeat stretches of ``GRAM`` words within them.

    ``texts`` numbers the text of every word; no part reaches over a text's end.
    """
    grams = codes
    for step in (1, 2, 4, 8):
        grams = scrambled(grams[:-step] ^ scrambled(grams[step:] + np.uint64(step)))
    at = np.flatnonzero(texts[: len(grams)] == texts[GRAM - 1 :])
    part, last = texts[at].astype(np.uint64), -1
    while len(at) != last:
        last = len(at)
        at = at[repeated(grams[at] ^ scrambled(part + np.uint64(1)))]
        apart = np.append(True, (np.diff(at) >= GRAM) | (np.diff(texts[at]) != 0))[: len(at)]
        part = np.cumsum(apart).astype(np.uint64)
    first = np.flatnonzero(apart)
    lasts = np.append(first[1:], len(at)) - 1 if len(at) else first
    return [(s, e) for s, e in zip(at[first].tolist(), (at[lasts] + GRAM).tolist()) if e - s >= LEAST]


def found_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as lists of words."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    sizes = np.array([len(words) for words in texts], np.int64)
    if sizes.sum() < LEAST:
        return runs
    words = pa.array([w for ws in texts for w in ws], pa.binary()).dictionary_encode()
    numbers = words.indices.to_numpy()
    codes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[numbers]
    starts = np.cumsum(sizes) - sizes
    of_text = np.repeat(np.arange(len(texts)), sizes)
    for low, high in suspect_parts(codes, of_text):
        text = int(of_text[low])
        within = low - int(starts[text])
        runs[text] += [(within + s, length, p) for s, length, p in runs_of(np.unique(numbers[low:high], return_inverse=True)[1] + 1)]
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, of each run only its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic(batches):
    """Runs and collapsed text of every row."""
    for part, texts in in_groups(batches):
        split = [text.encode("utf-8", "replace").split() if text else [] for text in texts]
        runs = found_runs(split)
        rows = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found in runs]
        short = [collapsed(words, found) for words, found in zip(split, runs)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, pa.list_(RUN)), pa.array(short, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text: ``doc_id, runs, collapsed``.

    Words are runs of characters other than ASCII white space, numbered from 0.
    A run is a stretch with smallest period ``p`` of at least ``LEAST`` words and
    ``TIMES`` periods that can't be extended. ``runs`` has each one's ``start``,
    ``length`` and ``period``, by start, then period. ``collapsed`` is the text
    with only the first period of every run, its words joined by one space.
    A null or empty text has no runs and an empty ``collapsed``; repeated rows
    give repeated rows; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(periodic, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs every text has, the one that repeats most often, and digests of all runs and of the collapsed text.

    Returns ``doc_id, n_runs, start, length, period, exponent_milli,
    runs_sha256, collapsed_sha256``. ``exponent_milli`` is a thousand times
    length by period, rounded down; of equally frequent repeats the earliest,
    then the one with the shortest period counts. Without runs all four are null.
    """
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    ranked = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("times"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    return periodic_runs(docs).withColumn("best", ranked).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed together in groups of about so many characters.
GROUP_CHARS = 2_000_000


def scrambled(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xD1B54A32D192ED03)
    return h ^ (h >> np.uint64(32))


def chained(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` word hashes."""
    count = len(words) - length + 1
    h = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        h = scrambled(h ^ words[i : i + count])
    return h


def shingle_sets(texts: list[str | None], length: int) -> list[np.ndarray]:
    """For every text its distinct shingles of ``length`` words, sorted.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case. A text with fewer words has one shingle, its whole sequence;
    a text without words, or a null, has none.
    """
    split = [text.encode("utf-8", "surrogatepass").lower().split() if text else [] for text in texts]
    words = pa.array([w for ws in split for w in ws], pa.binary()).dictionary_encode()
    if not len(words):
        return [np.empty(0, np.uint64)] * len(texts)
    codes = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False), categorize=False)[words.indices.to_numpy()]
    runs = chained(codes, length) if len(codes) >= length else codes[:0]
    sets, start = [], 0
    for ws in split:
        end = start + len(ws)
        if len(ws) >= length:
            sets.append(np.unique(runs[start : end - length + 1]))
        else:
            sets.append(chained(codes[start:end], len(ws)) if ws else runs[:0])
        start = end
    return sets


def in_groups(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of the batches that hold about ``GROUP_CHARS`` characters, with their texts."""
    for batch in batches:
        column, start, chars = batch.column(text), 0, 0
        for row, size in enumerate(pc.binary_length(column).to_pylist()):
            chars += size or 0
            if chars >= GROUP_CHARS or row == batch.num_rows - 1:
                part = batch.slice(start, row + 1 - start)
                yield part, part.column(text).to_pylist()
                start, chars = row + 1, 0

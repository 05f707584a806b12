"""Token ids of texts, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Words whose ids a worker process remembers, at most; texts repeat most of their words.
KNOWN_WORDS = 800_000
# Stands between words that are encoded together; words that hold it are encoded alone.
PARTING = "\x01"
MARKS = string.punctuation.encode()
STOPS = b".,;:!?"
# Latin letters beyond ASCII that have one lower-case letter and no other way to write them.
LATIN = re.compile("[a-zA-ZÀ-ÖØ-öø-įı-ſ]+")
# Byte-level vocabularies write bytes without a printable character as the characters from 256 on.
UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(UNPRINTED)}


class WordIds:
    """Encodes texts word by word, each different word once.

    This gives the same ids as encoding whole texts if the vocabulary drops
    white space, which is tried out on a sample; for others whole texts are
    encoded.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a process for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        one, two, both = (self.ids(text) for text in ("One,", "two.", " One, \n\ttwo. "))
        run = self.ids("One,***") == self.ids("One") + self.ids(",***")
        self.by_word = both == one + two and run
        # Whether words of ASCII letters reach the model as they are, in lower case.
        self.plain = self.ids("Understandably") == self.model_ids("understandably")
        # Whether other Latin letters reach it as their lower-case bytes.
        self.latin = self.plain and self.ids("ÉÑçøŒßŽ") == self.latin_ids("ÉÑçøŒßŽ")
        self.parting = np.frombuffer(self.ids(PARTING), "<u4")
        self.marks: dict[bytes, bytes] = {b"": b""}

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def model_ids(self, word: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def latin_ids(self, word: str) -> bytes:
        return self.model_ids(word.lower().encode().decode("latin-1").translate(BYTE_LETTERS))

    def marks_ids(self, marks: bytes) -> bytes:
        """Ids of the marks that end a word; short runs of them are remembered."""
        ids = self.marks.get(marks)
        if ids is None:
            ids = self.ids(marks.decode())
            if len(marks) <= 4 and len(self.marks) < KNOWN_WORDS // 10:
                self.marks[marks] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as 32-bit numbers of the machine's byte order (little-endian on all common ones); none for a null."""
        if not self.by_word or len(self.parting) != 1:
            return [self.ids(text) if text else b"" for text in texts]
        split = [text.encode("utf-8", "replace").split() if text else [] for text in texts]
        found = self.new_words({word for words in split for word in words} - self.known.keys())
        if len(self.known) + len(found) <= KNOWN_WORDS:
            self.known.update(found)
            return [b"".join(map(self.known.__getitem__, words)) for words in split]
        return [b"".join([found[w] if w in found else self.known[w] for w in words]) for words in split]

    def new_words(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words not met before. Marks after a letter or digit are tokens of their own, so words are encoded without them."""
        found: dict[bytes, bytes] = {}
        letters: dict[bytes, bytes] = {}
        others: dict[bytes, list[bytes]] = {}
        for word in words:
            bare = word.rstrip(MARKS)
            if self.plain and bare.isalpha():
                low = bare.lower()
                ids = letters.get(low) or self.known.get(low)
                if ids is None:
                    ids = letters[low] = self.model_ids(low.decode())
            elif self.latin and not bare.isascii() and LATIN.fullmatch(text := bare.decode()):
                ids = self.known.get(bare) or self.latin_ids(text)
            else:
                # Only one stop is taken off here: tokens such as <|endoftext|> end with marks of their own.
                bare = word[:-1] if word[-1:] in STOPS and word[-2:-1].isalnum() else word
                others.setdefault(bare, []).append(word)
                continue
            found[word] = ids if len(bare) == len(word) else ids + self.marks_ids(word[len(bare) :])
        for bare, ids in self.together([w for w in others if PARTING.encode() not in w]):
            for word in others[bare]:
                found[word] = ids + self.marks_ids(word[len(bare) :])
        return found | {w: self.ids(w.decode()) for w in words if PARTING.encode() in w}

    def together(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Words with their ids, encoded some hundred at a time."""
        for start in range(0, len(words), 500):
            some = words[start : start + 500]
            ids = np.frombuffer(self.ids(f" {PARTING} ".join(w.decode() for w in some)), "<u4")
            ends = np.flatnonzero(ids == self.parting[0]).tolist()
            for word, low, high in zip(some, [0, *(e + 1 for e in ends)], [*ends, len(ids)]):
                yield word, ids[low:high].tobytes()


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of a vocabulary file; a worker process keeps it from task to task."""
    return WordIds(path)

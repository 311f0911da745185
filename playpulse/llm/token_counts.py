"""Greedy word-piece counts by a linear longest-match automaton.

Greedy word-piece tokenization takes the longest vocabulary entry that the rest
of a word begins with, again and again.  A trie over the vocabulary, with
failure links that say where matching goes on and how many pieces are finished
by then, gives the number of pieces in one pass over the characters, without
backing up and without building any piece.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

_NONE = -1
#: Words remembered with their counts, and the longest of them.
_KNOWN_WORDS, _KNOWN_LENGTH = 500_000, 40


class PieceCounter:
    """Counts pieces of words; ``first`` pieces begin a word and ``later`` pieces go on."""

    def __init__(self, first: Iterable[str], later: Iterable[str]) -> None:
        # Node 0 begins words, node 1 goes on after a finished piece.
        self.next: list[dict[str, int]] = [{}, {}]
        piece_ends = set()
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                node = root
                for letter in piece:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                    node = self.next[node][letter]
                if node > 1:
                    piece_ends.add(node)
        self.fail = [_NONE] * len(self.next)
        self.finished = [0] * len(self.next)
        level = [0, 1]
        while level:
            below = []
            for parent in level:
                for letter, node in self.next[parent].items():
                    below.append(node)
                    if node in piece_ends:
                        self.fail[node], self.finished[node] = 1, 1
                        continue
                    back, done = self.fail[parent], self.finished[parent]
                    while back != _NONE and letter not in self.next[back]:
                        done += self.finished[back]
                        back = self.fail[back]
                    if back != _NONE:
                        self.fail[node], self.finished[node] = self.next[back][letter], done
            level = below

    def count(self, word: str) -> int:
        """Number of pieces of a word, 0 if the vocabulary cannot build it."""
        node, pieces = 0, 0
        for letter in word:
            while letter not in self.next[node]:
                pieces += self.finished[node]
                node = self.fail[node]
                if node == _NONE:
                    return 0
            node = self.next[node][letter]
        while node != 1:
            pieces += self.finished[node]
            node = self.fail[node]
            if node == _NONE:
                return 0
        return pieces


class _Remembered(dict):
    """Counts of words seen before; long words are counted each time."""

    def __init__(self, counter: PieceCounter) -> None:
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        pieces = self.counter.count(word)
        if len(word) <= _KNOWN_LENGTH:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = pieces
        return pieces


@lru_cache(maxsize=1)
def _remembered(first: tuple[str, ...], later: tuple[str, ...]) -> _Remembered:
    return _Remembered(PieceCounter(first, later))


def count_tokens(text: Column, vocabulary: Broadcast) -> Column:
    """``struct<n_words, n_tokens, n_unknown>`` of each whole text.

    ``vocabulary`` holds two tuples, the pieces that begin a word and those that
    go on.  Words are separated by white space.  A word that the vocabulary
    cannot build is unknown and counts as one token.  Null and empty texts have
    no words.
    """

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _remembered(*vocabulary.value)
        for texts in batches:
            rows = []
            for text in texts:
                pieces = [known[word] for word in (text or "").split()]
                unknown = pieces.count(0)
                rows.append((len(pieces), sum(pieces) + unknown, unknown))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens", "n_unknown"])

    return counts(text)

"""Greedy word-piece lengths in linear time, without building the pieces.

The vocabulary becomes a trie whose nodes carry a failure link: the longest
match is popped from the front of what has been read, and reading goes on at
the node for the rest. How many tokens each link pops is computed beforehand,
so a word costs one step for each letter plus one for each token.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from .chunks import ChunkTable
from .frames import append_columns
from .sentencepieces import MARKER, load_model


class LongestMatch:
    """Counts the tokens of greedy longest-match segmentation over ``pieces``.

    A character of the vocabulary that is no piece itself, and one that the
    vocabulary lacks, count as their UTF-8 bytes, as byte fallback writes them.
    """

    def __init__(self, pieces: Iterable[str]):
        weights = {piece: 1 for piece in pieces if piece}
        for letter in {letter for piece in weights for letter in piece}:
            weights.setdefault(letter, len(letter.encode()))
        leaf: dict[str, int] = {}
        self.next: list[dict[str, int]] = [{}]
        weight = [0]
        for piece, tokens in weights.items():
            node = 0
            for letter in piece:
                if self.next[node] is leaf:
                    self.next[node] = {}
                child = self.next[node].get(letter)
                if child is None:
                    child = self.next[node][letter] = len(self.next)
                    self.next.append(leaf)
                    weight.append(0)
                node = child
            weight[node] = tokens
        n = len(self.next)
        self.link, self.popped, self.rest = [0] * n, [0] * n, [0] * n
        level = [0]
        while level:
            below = []
            for parent in level:
                for letter, node in self.next[parent].items():
                    if weight[node]:
                        self.popped[node] = weight[node]
                    else:
                        at, tokens = self.link[parent], self.popped[parent]
                        while letter not in self.next[at]:
                            tokens += self.popped[at]
                            at = self.link[at]
                        self.link[node], self.popped[node] = self.next[at][letter], tokens
                    self.rest[node] = self.popped[node] + self.rest[self.link[node]]
                    below.append(node)
            level = below

    def count(self, word: str) -> int:
        """Tokens of ``word``."""
        following, node, tokens = self.next, 0, 0
        for letter in word:
            while (child := following[node].get(letter)) is None:
                if not node:
                    tokens += len(letter.encode())
                    child = 0
                    break
                tokens += self.popped[node]
                node = self.link[node]
            node = child
        return tokens + self.rest[node]


@functools.lru_cache(2)
def piece_automaton(model_path: str) -> LongestMatch:
    """The automaton over the ordinary pieces of a sentencepiece model, built once per process."""
    model = load_model(model_path)
    return LongestMatch(
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
    )


def count_tokens(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Append ``n_words long`` and ``n_tokens long`` to every document.

    Words are what white space (space, tab to carriage return) separates; each
    is read with the vocabulary's word marker before it. A null, empty or
    blank text has none. Input columns with these names are replaced.
    """

    def start():
        count = piece_automaton(model_path).count
        table = ChunkTable(lambda words: ((count(MARKER + word.decode()),) for word in words))

        def compute(part):
            tokens, ends = table.encode((t or "").encode().split() for t in part.column(text).to_pylist())
            return [np.diff(ends), np.diff(np.r_[0, np.cumsum(tokens, dtype=np.int64)][ends])]

        return compute

    return append_columns(docs, "n_words long, n_tokens long", start, text)

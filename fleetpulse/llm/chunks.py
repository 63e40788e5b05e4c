"""A table of distinct text chunks, each encoded once, whose results are joined back by position."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable
from itertools import accumulate, chain, islice

import numpy as np


class _Positions(dict):
    """Chunk to row number; an unseen chunk gets the next number."""

    def __missing__(self, chunk):
        self[chunk] = row = len(self)
        return row


class ChunkTable:
    """Encodes lists of chunks, calling ``encode`` once for each distinct chunk.

    ``encode`` maps a list of new chunks to one sequence of numbers for each.
    The table starts afresh once it holds ``most`` chunks, which bounds its
    memory; a chunk seen again later is then encoded again.
    """

    def __init__(self, encode: Callable[[list], Iterable], kind: str = "i", most: int = 400_000):
        self._encode, self._kind, self._most = encode, kind, most
        self._clear()

    def _clear(self) -> None:
        self._rows, self._values, self._ends = _Positions(), array(self._kind), array("q", [0])

    def encode(self, documents: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
        """All values of the documents' chunks in order, and the end of each document in them."""
        if len(self._rows) > self._most:
            self._clear()
        known, rows, ends = len(self._rows), array("q"), [0]
        for chunks in documents:
            rows.extend(map(self._rows.__getitem__, chunks))
            ends.append(len(rows))
        if len(self._rows) > known:
            new = list(islice(self._rows, known, None))
            values = list(self._encode(new))
            self._ends.extend(accumulate(map(len, values), initial=self._ends.pop()))
            self._values.extend(chain.from_iterable(values))
        bounds = np.frombuffer(self._ends, np.int64)
        picked = np.frombuffer(rows, np.int64) if rows else np.zeros(0, np.int64)
        first, sizes = bounds[picked], bounds[picked + 1] - bounds[picked]
        after = np.r_[0, np.cumsum(sizes)]
        at = np.repeat(first - after[:-1], sizes) + np.arange(after[-1])
        source = np.frombuffer(self._values, self._kind) if self._values else np.zeros(0, self._kind)
        return source[at], after[np.array(ends)]

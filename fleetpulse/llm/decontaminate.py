"""Benchmark decontamination with an FM-index over each shard of the corpus.

A task reads its documents in shards of a few megabytes. The words of a shard
that occur in the benchmark become numbers, every other word a separator, and
the sequence is indexed: suffix array, Burrows-Wheeler transform and a wavelet
matrix for ranks. Test phrases are searched backwards, all at once, located by
sampled suffix positions, and their occurrences merged into removal spans.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import append_columns

PHRASE_WORDS = 10
# Digits, letters and everything beyond ASCII make words; A-Z are lower-cased.
_WORD_BYTES = bytes(
    b if b in b"0123456789abcdefghijklmnopqrstuvwxyz" or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
SAMPLE_EVERY = 8


def words(text: str | None) -> list[bytes]:
    """Lower-case words of ``text`` as UTF-8."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class FMIndex:
    """Full-text index of a sequence of numbers from 1 to ``largest``, in which 0 separates stretches."""

    def __init__(self, sequence: np.ndarray, largest: int):
        n, gaps = len(sequence), sequence == 0
        # Prefix doubling; separators differ from each other, so no comparison passes one.
        rank = np.where(gaps, np.cumsum(gaps) - 1, sequence + gaps.sum())
        width, order = 1, np.argsort(rank, kind="stable")
        while True:
            key = rank * (n + largest + 2)
            key[:-width] += rank[width:] + 1
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
            if rank[order[-1]] == n - 1:
                break
            width *= 2
        self.first = np.r_[0, np.cumsum(np.bincount(sequence, minlength=largest + 1))]
        self.before = sequence[order - 1]
        # Positions are kept at each start of a stretch, so walking back never meets a separator.
        sampled = np.r_[True, gaps[:-1]] | (np.arange(n) % SAMPLE_EVERY == 0)
        self.sampled_rows = np.flatnonzero(sampled[order])
        self.sampled_positions = order[self.sampled_rows]
        self.levels = []
        column = self.before
        for bit in reversed(range(largest.bit_length())):
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(ones)], n - int(ones.sum())))
            column = np.r_[column[~ones], column[ones]]

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol precedes a suffix above its row."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros + ones[row], row - ones[row])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return row - start

    def position(self, row: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in these rows, -1 where none was kept."""
        at = np.minimum(np.searchsorted(self.sampled_rows, row), len(self.sampled_rows) - 1)
        return np.where(self.sampled_rows[at] == row, self.sampled_positions[at], -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of equally long phrases (one for each row): phrase numbers and positions."""
        last = phrases[:, -1]
        low, high = self.first[last], self.first[last + 1]
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 2, -1, -1):
            alive, low, high = (part[high > low] for part in (alive, low, high))
            symbol = phrases[alive, column]
            low, high = (self.first[symbol] + self.rank(symbol, row) for row in (low, high))
        alive, low, high = (part[high > low] for part in (alive, low, high))
        sizes = high - low
        row = np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        found, steps = self.position(row), np.zeros(len(row), np.int64)
        while len(away := np.flatnonzero(found < 0)):
            symbol = self.before[row[away]]
            row[away] = self.first[symbol] + self.rank(symbol, row[away])
            steps[away] += 1
            found[away] = self.position(row[away])
        return np.repeat(alive, sizes), found + steps


class Phrases:
    """The distinct windows of benchmark items, as numbers of their vocabulary.

    Each length has one array of phrases and, for phrase ``p``, its items at
    ``owners[bounds[p]:bounds[p + 1]]``: some 50 bytes for each benchmark word.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], size: int = PHRASE_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (_, text) in enumerate(items):
            numbers = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)], np.int32)
            if width := min(size, len(numbers)):
                by_length.setdefault(width, []).append((item, np.lib.stride_tricks.sliding_window_view(numbers, width)))
        self.shortest = min(by_length, default=0)
        self.groups = []
        for found in by_length.values():
            item = np.repeat([i for i, _ in found], [len(windows) for _, windows in found])
            phrases, which = np.unique(np.concatenate([windows for _, windows in found]), axis=0, return_inverse=True)
            pairs = np.unique(which.ravel() * len(items) + item)
            bounds = np.searchsorted(pairs, np.arange(len(phrases) + 1) * len(items))
            self.groups.append((phrases, bounds, (pairs % len(items)).astype(np.int32)))

    def occurrences(self, documents: list[list[bytes]]) -> dict[int, tuple[np.ndarray, set]]:
        """For each document with an occurrence: which of its words are hit, and the items found."""
        if not self.groups:
            return {}
        number = self.vocabulary.get
        ends = np.cumsum([len(d) + 1 for d in documents])
        flat = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
        for found, end in zip(documents, ends.tolist(), strict=True):
            flat[end - 1 - len(found) : end - 1] = [number(w, 0) for w in found]
        # Stretches of benchmark words that are too short for any phrase need no index.
        edges = np.flatnonzero(np.diff(np.r_[0, flat > 0, 0]))
        starts, stops = edges[::2], edges[1::2]
        long = stops - starts >= self.shortest
        starts, sizes = starts[long], (stops - starts)[long] + 1  # with the separator after it
        if not len(starts):
            return {}
        at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        index = FMIndex(flat[at], len(self.vocabulary))
        hits: dict[int, tuple[np.ndarray, set]] = {}
        for phrases, bounds, owners in self.groups:
            which, place = index.search(phrases)
            place = at[place]
            rows = np.searchsorted(ends, place, side="right")
            for phrase, row, start in zip(which.tolist(), rows.tolist(), place.tolist(), strict=True):
                size = len(documents[row])
                hit, items = hits.setdefault(row, (np.zeros(size, bool), set()))
                start -= int(ends[row]) - 1 - size
                hit[start : start + phrases.shape[1]] = True
                items.update(self.names[i] for i in owners[bounds[phrase] : bounds[phrase + 1]])
        return hits


def removal_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Character spans from the first to the last word of every run of hit words."""
    places = [found.span() for found in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.r_[0, hit, 0]))
    return [
        {"start": places[a][0], "stop": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)
    ]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int = 8 << 20,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Append what each document shares with the benchmark.

    Added are ``n_words long``, ``n_hit long`` (words inside an occurrence of
    ten consecutive words of an item, or of a shorter item as a whole),
    ``items array<string>`` (the items' ids, sorted) and ``spans
    array<struct<start int, stop int>>`` (characters to remove, merged). A null
    or empty text, and an empty benchmark, give no hits; an item without words
    is never found, and a null item id is not listed. Input columns with the
    added names are replaced.

    The benchmark reaches the tasks in blocks of about ``block_bytes`` of text;
    a larger one takes one pass for each block, whose hits are merged.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    share = F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks))
    names = F.col(item_id).cast("string")
    found = docs
    for block in range(blocks):
        items = [tuple(row) for row in benchmark.where(share == block).select(names, item_text).collect()]
        found = _add_hits(found, Phrases(items), text, first=block == 0)
    return found


def _add_hits(docs: DataFrame, phrases: Phrases, text: str, first: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def start():
        known = shared.value

        def compute(part):
            texts = part.column(text).to_pylist()
            documents = [words(t) for t in texts]
            leaks = known.occurrences(documents)
            n_hit, items, spans = [0] * len(texts), [[] for _ in texts], [[] for _ in texts]
            earlier = ([], []) if first else (part.column("items").to_pylist(), part.column("spans").to_pylist())
            for row in range(len(texts)) if not first else leaks:
                hit, owners = leaks.get(row, (np.zeros(len(documents[row]), bool), set()))
                if not first and earlier[1][row]:
                    places = [found.span() for found in _WORD.finditer(texts[row])]
                    for span in earlier[1][row]:
                        hit |= [span["start"] <= a and b <= span["stop"] for a, b in places]
                    owners = owners | set(earlier[0][row])
                if hit.any():
                    n_hit[row], items[row] = int(hit.sum()), sorted(owners - {None})
                    spans[row] = removal_spans(texts[row], hit)
            return [list(map(len, documents)), n_hit, items, spans]

        return compute

    added = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,stop:int>>"
    return append_columns(docs, added, start, text)


def without_spans(text: str = "text", spans: str = "spans") -> Column:
    """The text with its removal spans cut out, as a column expression."""
    kept = (
        f"transform(sequence(0, size({spans})), i -> substring({text},"
        f" if(i = 0, 0, {spans}[i - 1].stop) + 1,"
        f" if(i = size({spans}), length({text}), {spans}[i].start) - if(i = 0, 0, {spans}[i - 1].stop)))"
    )
    return F.expr(f"if(coalesce(size({spans}), 0) <= 0, {text}, array_join({kept}, ''))")

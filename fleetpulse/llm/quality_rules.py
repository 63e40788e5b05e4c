"""Quality rules: plain counts, then the divergence of a text from references for its language.

A text's histogram of character classes and its histogram of common words are
compared with those of every language by Jensen-Shannon distance. The common
words of a language are the most frequent ones in its documents. A text far
from all languages in either is not kept. Histograms of short texts say little,
so each comparison has a minimum length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .chunks import ChunkTable
from .frames import append_columns

CLASSES = ["lower case", "upper case", "digit", "white space", "line end", "sentence mark", "other mark", "non-ASCII"]
_CLASS_OF_BYTE = np.full(256, CLASSES.index("other mark"), np.uint8)
_CLASS_OF_BYTE[0x80:] = CLASSES.index("non-ASCII")
for _name, _bytes in {
    "lower case": bytes(range(0x61, 0x7B)),
    "upper case": bytes(range(0x41, 0x5B)),
    "digit": b"0123456789",
    "white space": b" \t\v\f\r",
    "line end": b"\n",
    "sentence mark": b".,;:!?'\"-()",
}.items():
    _CLASS_OF_BYTE[list(_bytes)] = CLASSES.index(_name)

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
_EDGES = b".,;:!?'\"()-"

# Distinct words that a task counts before it passes their counts on.
_MOST_WORDS = 400_000
# Word numbers leave this many bits to the number of a common word.
_BIN_BITS = 20

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class References(NamedTuple):
    """What texts are compared with: common words, and each language's two distributions."""

    words: dict[bytes, int]
    languages: dict[str, tuple[np.ndarray, np.ndarray]]


def histograms(texts: list[str], table: ChunkTable, n_common: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Counts of character classes and common words for each text, and the texts' word numbers."""
    words, ends = table.encode(text.encode().split() for text in texts)
    numbers = np.split(words, ends[1:-1]) if texts else []
    classes = np.zeros((len(texts), len(CLASSES)), np.int64)
    common = np.zeros((len(texts), n_common + 1), np.int64)
    for i, text in enumerate(texts):
        raw = np.frombuffer(text.encode(), np.uint8)
        classes[i] = np.bincount(_CLASS_OF_BYTE[raw], minlength=len(CLASSES))
        common[i] = np.bincount(numbers[i] & (1 << _BIN_BITS) - 1, minlength=n_common + 1)
    return classes, common, numbers


def numbered_words(common: dict[bytes, int]) -> ChunkTable:
    """Gives each distinct word a number, with its number in ``common`` (or 0) in the lowest bits."""
    seen = iter(range(1 << 63 - _BIN_BITS))
    return ChunkTable(
        lambda words: ((next(seen) << _BIN_BITS | common.get(word.strip(_EDGES).lower(), 0),) for word in words), "q"
    )


# Odd 64-bit factors that mix three word numbers into one key for their window.
_WINDOW_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def repeated_words(words: np.ndarray) -> int:
    """How many words lie in a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    mixed = words.astype(np.uint64)[:, None] * _WINDOW_FACTORS
    windows = mixed[:-2, 0] + mixed[1:-1, 1] + mixed[2:, 2]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    covered = np.zeros(len(words), bool)
    for start in np.flatnonzero(np.isin(windows, again)):
        covered[start : start + 3] = True
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.encode().strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts from one distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    middle = (p + reference) / 2

    def bits(a):
        a = np.broadcast_to(a, middle.shape)
        return (a * np.log2(np.where(a > 0, a / np.where(middle > 0, middle, 1), 1))).sum(axis=1)

    return np.sqrt(np.clip((bits(p) + bits(reference)) / 2, 0, 1))


def common_words(docs: DataFrame, per_language: int, text: str = "text", lang: str = "lang") -> dict[bytes, int]:
    """The ``per_language`` most frequent words of each language, numbered from 1.

    Words are taken without marks at their ends and with A-Z in lower case; ties
    go to the smaller word. Tasks add up their counts, and only these words reach the
    driver.
    """

    def count(batches):
        from collections import Counter, defaultdict

        import pyarrow as pa

        from .frames import slices

        def emit(counts):
            for name, written in counts.items():
                bare = Counter()
                for word, n in written.items():
                    bare[word.strip(_EDGES).lower()] += n
                del bare[b""]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(bare)), pa.array(bare.keys(), pa.binary()), pa.array(bare.values(), pa.int64())],
                    ["lang", "word", "n"],
                )

        counts = defaultdict(Counter)
        for batch in batches:
            for part in slices(batch, "text") if batch.num_rows else ():
                for name, said in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    counts[name].update(said.encode().split())
                if sum(map(len, counts.values())) > _MOST_WORDS:
                    yield from emit(counts)
                    counts.clear()
        yield from emit(counts)

    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    counted = rows.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found = counted.withColumn("place", place).where(F.col("place") <= per_language).select("word").distinct().collect()
    return {word: i for i, word in enumerate(sorted(bytes(row.word) for row in found), 1)}


def references(docs: DataFrame, per_language: int = 30, text: str = "text", lang: str = "lang") -> References:
    """Each language's distribution of character classes and common words, over all its documents.

    Every value of ``lang`` but null is a language; its ``per_language`` most
    frequent words are common words, and all other words share one more bin.
    Null and empty texts add nothing, repeated rows count each time, and a table
    without languages gives no references. Tasks add up their counts, so a few
    rows for each task and language are shuffled, and one histogram for each
    language reaches the driver.
    """
    common = common_words(docs, per_language, text, lang)
    bins = len(CLASSES) + len(common) + 1

    def add_up(batches):
        import pyarrow as pa

        from .frames import slices

        table, sums = numbered_words(common), {}
        for batch in batches:
            for part in slices(batch, "text") if batch.num_rows else ():
                texts = [t or "" for t in part.column("text").to_pylist()]
                classes, words, _ = histograms(texts, table, len(common))
                names = np.array(part.column("lang").to_pylist(), object)
                for name in set(names.tolist()):
                    own = names == name
                    found = np.r_[classes[own].sum(axis=0), words[own].sum(axis=0)]
                    sums[name] = sums.get(name, 0) + found
        for name, found in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * bins), pa.array(range(bins), pa.int32()), pa.array(found)], ["lang", "bin", "n"]
            )

    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null")
    sums: dict[str, np.ndarray] = {}
    for name, at, n in rows.mapInArrow(add_up, "lang string, bin int, n long").groupBy("lang", "bin").sum("n").collect():
        sums.setdefault(name, np.zeros(bins))[at] = n
    split = {name: np.split(found, [len(CLASSES)]) for name, found in sorted(sums.items())}
    shares = {name: tuple(part / max(part.sum(), 1) for part in parts) for name, parts in split.items()}
    return References(common, shares)


def judge(
    docs: DataFrame,
    known: References,
    most_class_distance: float = 0.25,
    most_word_distance: float = 0.36,
    least_chars: int = 200,
    least_words: int = 100,
    text: str = "text",
) -> DataFrame:
    """Append the rule counts, both distances, ``base_failed`` and ``kept`` to every document.

    ``base_failed`` holds for texts of fewer than 50 words and for those with
    more than half of their words in repeated windows. ``kept`` also asks that
    ``class_distance`` (texts of ``least_chars`` bytes or more) and
    ``word_distance`` (``least_words`` words or more) to the nearest reference
    stay within their limits. A null text counts as empty; without references
    both distances are 0. Input columns with the added names are replaced.
    """

    def start():
        table = numbered_words(known.words)

        def compute(part):
            texts = [t or "" for t in part.column(text).to_pylist()]
            classes, common, numbers = histograms(texts, table, len(known.words))
            n_words = np.array([len(words) for words in numbers], np.int64)
            raw = [t.encode() for t in texts]
            symbols = np.array([len(b) - len(b.translate(None, SYMBOLS)) for b in raw], np.int64)
            spaces = np.array([len(b) - len(b.translate(None, WHITE_SPACE)) for b in raw], np.int64)
            chars = np.array(list(map(len, texts)), np.int64) - spaces
            lines = np.array(list(map(repeated_lines, texts)), np.int64)
            repeats = np.array(list(map(repeated_words, numbers)), np.int64)
            near = [np.zeros(len(texts)), np.zeros(len(texts))]
            if known.languages:
                near = [
                    np.min([js_distance(counts, reference[i]) for reference in known.languages.values()], axis=0)
                    for i, counts in enumerate((classes, common))
                ]
            failed = (n_words < 50) | (100 * repeats > 50 * n_words)
            odd = (near[0] > most_class_distance) & (classes.sum(axis=1) >= least_chars)
            odd |= (near[1] > most_word_distance) & (n_words >= least_words)
            return [n_words, chars, symbols, lines, repeats, *near, failed, ~failed & ~odd]

        return compute

    added = f"{COUNTS}, class_distance double, word_distance double, base_failed boolean, kept boolean"
    return append_columns(docs, added, start, text)

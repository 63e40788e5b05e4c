"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's likelihood is the sum over all ways to cut it into pieces, which a
forward pass adds up letter by letter, so no single segmentation has to be
the right one. A text gets the language under which its words are likeliest.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .chunks import ChunkTable
from .frames import append_columns
from .sentencepieces import MARKER, load_model

UNDETERMINED = "und"
# Runs of letters are words; a longer run is read in parts of this length,
# which keeps likelihoods within the range of a double.
LONGEST_WORD = 40
# Probability of a letter that no piece covers, the same in every language.
UNKNOWN_LETTER = 1e-6


_WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")


@cache
def _signs() -> re.Pattern:
    """Numeric signs such as fractions, which count as word characters but are no letters."""
    return re.compile(f"[{''.join(c for c in map(chr, range(0x110000)) if c.isalnum() and not c.isalpha())}]+")


def letter_runs(text: str | None) -> list[str]:
    """The lower-case words of ``text``."""
    found = _WORD.findall(text.lower()) if text else []
    if all(map(str.isalpha, found)):
        return found
    return [part for word in found for part in ([word] if word.isalpha() else _signs().split(word)) if part]


class PieceModel:
    """Piece probabilities of several languages over one vocabulary, as a trie of letters.

    ``pieces`` maps each piece to its probability in every language.
    """

    def __init__(self, languages: list[str], pieces: dict[str, tuple[float, ...]]):
        self.languages = languages
        letters = sorted({letter for piece in pieces for letter in piece})
        # Letter 0 stands for all that occur in no piece, node 0 for no match, node 1 for the root.
        self.codes = np.zeros(0x110000, np.int32)
        self.codes[[ord(letter) for letter in letters]] = range(1, len(letters) + 1)
        children: list[dict[int, int]] = [{}, {}]
        shares = {}
        for piece, share in pieces.items():
            node = 1
            for code in self.codes[[ord(letter) for letter in piece]].tolist():
                node = children[node].setdefault(code, len(children))
                if node == len(children):
                    children.append({})
            shares[node] = share
        self.following = np.zeros((len(children), len(letters) + 1), np.int32)
        for node, found in enumerate(children):
            self.following[node, list(found)] = list(found.values())
        self.share = np.zeros((len(children), len(languages)))
        if shares:
            self.share[list(shares)] = list(shares.values())

    def likelihoods(self, words: list[str]) -> list[list[float]]:
        """Log likelihood of each word in each language, over all segmentations."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        letters = self.codes[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        starts, logs = np.cumsum(sizes) - sizes, np.zeros((len(words), len(self.languages)))
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            text = np.full((size + 1, len(rows)), self.codes[ord(MARKER)])
            text[1:] = letters[starts[rows] + np.arange(size)[:, None]]
            sums = np.zeros((size + 2, len(rows), len(self.languages)))
            sums[0] = 1
            for i in range(size + 1):
                node = np.ones(len(rows), np.int32)
                for j in range(i, size + 1):
                    node = self.following[node, text[j]]
                    if not node.any():
                        break
                    sums[j + 1] += sums[i] * self.share[node]
                unread = ~sums[i + 1].any(axis=1)
                sums[i + 1, unread] = sums[i, unread] * UNKNOWN_LETTER
            logs[rows] = np.log(np.maximum(sums[size + 1], 1e-300))
        return logs.tolist()


def fit_pieces(texts: dict[str, Iterable[str]], vocabulary: Iterable[str], rounds: int = 2) -> PieceModel:
    """Fit each language's piece probabilities by expectation maximisation.

    A round adds up each piece's expected uses over all segmentations of the
    language's words (forward and backward sums), then makes them
    probabilities, with a small count for pieces that never occur.
    """
    known = set(vocabulary)
    longest = max(map(len, known), default=1)
    languages, fitted = sorted(texts), []
    for language in languages:
        words = Counter(word for text in texts[language] for word in letter_runs(text))
        spans = []
        for word, n in words.items():
            text = MARKER + word
            found = [
                (i, j, text[i:j])
                for i in range(len(text))
                for j in range(i + 1, min(len(text), i + longest) + 1)
                if text[i:j] in known
            ]
            spans.append((len(text), n, found))
        share: dict[str, float] = dict.fromkeys(known, 1 / max(1, len(known)))
        for _ in range(rounds):
            used: Counter = Counter()
            for size, n, found in spans:
                ahead, behind = [1.0] + [0.0] * size, [0.0] * size + [1.0]
                for i, j, piece in found:
                    ahead[j] += ahead[i] * share[piece]
                for i, j, piece in reversed(found):
                    behind[i] += behind[j] * share[piece]
                if ahead[size]:
                    for i, j, piece in found:
                        used[piece] += n * ahead[i] * share[piece] * behind[j] / ahead[size]
            total = sum(used.values()) + 0.1 * len(known)
            share = {piece: (used[piece] + 0.1) / total for piece in known}
        fitted.append((share, used))
    # A piece that no language used tells them apart by nothing but the smoothing.
    seen = sorted(piece for piece in known if any(used[piece] for _, used in fitted))
    return PieceModel(languages, {piece: tuple(share[piece] for share, _ in fitted) for piece in seen})


def train(
    labelled: DataFrame, model_path: str, rows_per_language: int = 200, text: str = "text", lang: str = "lang"
) -> PieceModel:
    """Fit a model on about ``rows_per_language`` labelled documents of each language.

    The sample takes the documents with the smallest text hashes, so it does
    not depend on partitioning. It is all that reaches the driver.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = usable.groupBy(lang).count().collect()
    ranks = F.pmod(F.xxhash64(text), F.lit(1_000_000))
    chosen = F.lit(False)
    for language, n in sizes:
        chosen = F.when(F.col(lang) == language, ranks < 1_000_000 * rows_per_language / n).otherwise(chosen)
    texts: dict[str, list[str]] = {language: [] for language, _ in sizes}
    for language, sample in usable.where(chosen).select(lang, text).toLocalIterator():
        texts[language].append(sample)
    model = load_model(model_path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return fit_pieces(texts, (p for p in pieces if letter_runs(p.lstrip(MARKER)) == [p.lstrip(MARKER)]))


def predict(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred string`` and ``score double`` (0 to 1) to every document.

    ``score`` is the language's share of the likelihood over all languages. A
    text that is null or has no letter gets ``und`` and score 0; ties take the
    first language in sorted order. Input columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one row of numbers for each vocabulary piece

    def start():
        model = shared.value
        n = len(model.languages)
        table = ChunkTable(model.likelihoods, "d")

        def compute(part):
            logs, ends = table.encode(map(letter_runs, part.column(text).to_pylist()))
            if not n:
                return [[UNDETERMINED] * part.num_rows, [0.0] * part.num_rows]
            sums = np.diff(np.r_[np.zeros((1, n)), np.cumsum(logs.reshape(-1, n), axis=0)][ends // n], axis=0)
            best, read = sums.argmax(axis=1), np.diff(ends) > 0
            score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            names = [model.languages[b] if r else UNDETERMINED for b, r in zip(best, read, strict=True)]
            return [names, np.where(read, score, 0.0)]

        return compute

    return append_columns(docs, "lang_pred string, score double", start, text)

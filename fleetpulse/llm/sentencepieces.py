"""SentencePiece encoding and decoding through a table of distinct marked words.

In a BPE model whose pieces hold whitespace markers only at their start, no
merge joins a word with the marker of the next one. A text can then be cut
before each run of markers, every distinct marked word is segmented once, and
its ids are joined back by position, which gives the ids of the whole text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .chunks import ChunkTable
from .frames import append_columns

MARKER = "▁"
_MARKED_WORD = re.compile(" *[^ ]+| +")


def load_model(path: str):
    """The model at ``path``, if its pieces allow cutting texts at whitespace."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError(f"pieces of {path} cross whitespace markers")
    return model


def marked_words(text: str) -> list[str]:
    """``text`` cut before each run of spaces, with the model's leading space added."""
    return _MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else []


def word_encoder(model) -> ChunkTable:
    """Encodes marked words to ids, each distinct one once."""
    lone = model.piece_to_id(MARKER)

    def encode(words: list[str]):
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            # The model itself adds the first marker, except to an empty text.
            found = model.encode([word[1:] for word in part], num_threads=1)
            yield from (ids if len(word) > 1 else [lone] for word, ids in zip(part, found, strict=True))

    return ChunkTable(encode)


def encode_and_decode(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Append ``ids array<int>`` and ``decoded string`` to every document.

    ``ids`` are those of the sentencepiece library for the whole text, without
    begin or end ids; ``decoded`` is the library's text for them. A null or
    empty text has no ids and decodes to an empty text. Repeated rows are each
    encoded. Input columns named ``ids`` or ``decoded`` are replaced.
    """

    def start():
        model = load_model(model_path)
        table = word_encoder(model)

        def compute(part):
            ids, ends = table.encode(marked_words(t or "") for t in part.column(text).to_pylist())
            decoded = []
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                decoded.append(model.decode(ids[a:b].tolist()) if b > a else "")
            return [pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids, pa.int32())), decoded]

        return compute

    return append_columns(docs, "ids array<int>, decoded string", start, text)

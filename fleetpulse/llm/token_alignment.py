"""Alignment of two tokenizers over a corpus, with inverted bitmaps that count linked token pairs.

Both tokenizers cut a text into byte ranges. Offsets where both cut split the
tokens into groups, and every token of the first links to every token of the
second in its group. How many documents link a pair of ids needs an index over
the corpus: each pair gets a compressed bitmap of the documents that link it,
with further bitmaps (planes) for the binary digits of how often they do. The
counts go back to the documents along the same postings.
"""

from __future__ import annotations

import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .frames import settle, slices
from .sentencepieces import MARKER, load_model, marked_words, word_encoder

# Documents of one block of postings, and links after which a block is closed early.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_LINKS = 1 << 21
# From this many documents on, a bitmap takes no more room than a list of 16-bit numbers.
DENSE = BLOCK_DOCUMENTS // 16

# A group with more links than this is counted by distinct ids instead of link by link.
WIDE_GROUP = 1 << 12
# How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string"
POSTING = "pair long, plane int, documents int, bits binary"


def load_byte_tokenizer(path: str):
    """Encoder of a byte-level BPE file and the bytes of each of its ids.

    The file's merges must be in the order of their ids, which then serve as
    ranks. Special tokens are left out, so their strings are ordinary text.
    """
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    made = [model["vocab"][piece] for piece in merged]
    if made != sorted(made):
        raise ValueError(f"merges of {path} are not in the order of their ids")
    ranks = {bytes(map(byte_of.get, piece)): model["vocab"][piece] for piece in [*byte_of, *merged]}
    encoding = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    return encoding, pieces


def marked_pieces(model) -> list[bytes]:
    """The bytes of every id of a sentencepiece model."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [
        bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace(MARKER, " ").encode()
        for i, piece in enumerate(pieces)
    ]


class Aligner:
    """Aligns the tokens of two tokenizers in a list of texts at a time."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        self._a, self._bytes_a = load_byte_tokenizer(byte_tokenizer)
        model = load_model(piece_model)
        self._b, self._bytes_b = word_encoder(model), marked_pieces(model)
        self._sizes_a, self._sizes_b = (np.array(list(map(len, x))) for x in (self._bytes_a, self._bytes_b))
        self.n_b = len(self._bytes_b)
        self._written = [f"{i}{end}" for i in range(len(self._bytes_a)) for end in ",|"]
        self._written += [f"{i}{end}" for i in range(self.n_b) for end in ",;"]

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of both tokenizers and the text that each belongs to; none for texts they don't spell out."""
        ids_b, ends = self._b.encode(map(marked_words, texts))
        a, b = [], []
        for text, start, end in zip(texts, ends[:-1], ends[1:], strict=True):
            some_a, some_b = self._a.encode_ordinary(" " + text) if text else [], ids_b[start:end]
            spelled = b"".join(map(self._bytes_a.__getitem__, some_a))
            whole = spelled == b"".join(map(self._bytes_b.__getitem__, some_b.tolist())) == (" " + text).encode()
            a.append(np.array(some_a if whole else [], np.int64))
            b.append(some_b[: len(some_b) * whole])
        rows = np.arange(len(texts))
        return *map(np.concatenate, (a, b)), *(np.repeat(rows, list(map(len, x))) for x in (a, b))

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """For each text the numbers of tokens, groups and links, and the groups as text; then all linked pairs.

        Pairs come as (text, pair, links), each pair once a text; a pair is
        its first id times ``n_b`` plus its second.
        """
        a, b, text_a, text_b = self._tokens(texts)
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        cuts = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        cuts[0, ends_a], cuts[1, ends_b] = True, True
        # A token closes its group where a token of the other kind ends too.
        closes_a, closes_b = cuts[1, ends_a], cuts[0, ends_b]
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        text_of = text_a[first_a]

        n = len(texts)
        links = np.bincount(text_of, in_a * in_b, n).astype(np.int64)
        counts = np.stack([*(np.bincount(x, minlength=n) for x in (text_a, text_b, text_of)), links], axis=1)

        # The tokens of each group in a row, those of the first kind before those of the second.
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + first_b[group_a]] = 2 * a + closes_a
        order[np.arange(len(b)) + (first_a + in_a)[group_b]] = 2 * (b + len(self._bytes_a)) + closes_b
        ends = np.cumsum(counts[:, 0] + counts[:, 1])
        groups = [
            "".join(map(self._written.__getitem__, order[start:end].tolist()))[:-1]
            for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True)
        ]
        return counts, groups, self._pairs(a, b, text_a, group_a, in_a, first_a, in_b, first_b)

    def _pairs(self, a, b, text_a, group_a, in_a, first_a, in_b, first_b) -> tuple[np.ndarray, ...]:
        wide = in_a * in_b > WIDE_GROUP
        times = np.where(wide[group_a], 0, in_b[group_a])
        row = np.repeat(np.arange(len(a)), times)
        other = np.arange(len(row)) - np.repeat(np.cumsum(times) - times - first_b[group_a], times)
        every = len(self._bytes_a) * self.n_b
        keys, links = [text_a[row] * every + a[row] * self.n_b + b[other]], [np.ones(len(row), np.int64)]
        for group in np.flatnonzero(wide):
            ids_a, n_a = np.unique(a[first_a[group] :][: in_a[group]], return_counts=True)
            ids_b, n_b = np.unique(b[first_b[group] :][: in_b[group]], return_counts=True)
            keys.append((text_a[first_a[group]] * every + ids_a[:, None] * self.n_b + ids_b).ravel())
            links.append((n_a[:, None] * n_b).ravel())
        keys, links = np.concatenate(keys), np.concatenate(links)
        order = np.argsort(keys)
        keys, links = keys[order], links[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        links = np.add.reduceat(links, starts) if len(keys) else links
        return *np.divmod(keys[starts], every), links


def containers(plane: int, pairs: np.ndarray, slots: np.ndarray):
    """Bitmaps of one plane, for sorted ``pairs``: pair, plane, number of documents, bits.

    Few documents are kept as a list of 16-bit slots, many as one bit for each slot.
    """
    starts = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]]) if len(pairs) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(pairs)])
    few = sizes < DENSE
    ends = np.r_[0, np.cumsum(2 * sizes[few])].astype(np.int32)
    listed = pa.py_buffer(slots[np.repeat(few, sizes)].tobytes())
    yield pairs[starts[few]], plane, sizes[few], pa.Array.from_buffers(
        pa.binary(), int(few.sum()), [None, pa.py_buffer(ends), listed]
    )
    for start, size in zip(starts[~few], sizes[~few], strict=True):
        marked = np.zeros(BLOCK_DOCUMENTS, bool)
        marked[slots[start : start + size]] = True
        yield pairs[start : start + 1], plane, np.array([size]), pa.array([np.packbits(marked).tobytes()])


def invert(slots: np.ndarray, pairs: np.ndarray, links: np.ndarray):
    """Bitmaps of a block from its (document slot, pair, number of links) rows.

    Plane 0 marks the documents that link a pair; plane p marks those in which
    binary digit p - 1 of the number of further links is set.
    """
    order = np.argsort(pairs, kind="stable")
    pairs, more, slots = pairs[order], links[order] - 1, slots[order].astype(np.uint16)
    yield from containers(0, pairs, slots)
    for digit in range(int(more.max(initial=0)).bit_length()):
        marked = (more >> digit & 1).astype(bool)
        yield from containers(digit + 1, pairs[marked], slots[marked])


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch of ``schema`` in which the columns that are not given are null."""
    size = len(next(iter(columns.values())))
    made = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(made, schema=schema)


def _blocks(batches, aligner: Aligner, digest: bool, schema: pa.Schema):
    """Aligned documents, and the postings of each block of them, as rows of ``schema``."""
    block, size, found = TaskContext.get().partitionId() << 32, 0, []

    def bitmaps():
        for pair, plane, sizes, bits in invert(*map(np.concatenate, zip(*found, strict=True))):
            of_block, of_plane = np.full(len(pair), block), np.full(len(pair), plane)
            yield _rows(schema, block=of_block, pair=pair, plane=of_plane, documents=sizes, bits=bits)

    for batch in batches:
        for part in slices(batch, "text") if batch.num_rows else []:
            if size + part.num_rows > BLOCK_DOCUMENTS or sum(len(x[0]) for x in found) > BLOCK_LINKS:
                yield from bitmaps()
                block, size, found = block + 1, 0, []
            counts, groups, (text, pair, links) = aligner.align(part.column("text").fill_null("").to_pylist())
            if digest:
                groups = [sha256(x.encode()).hexdigest() if x else "" for x in groups]
            n_a, n_b, n_groups, n_links = counts.T
            slots = np.arange(size, size + part.num_rows)
            yield _rows(
                schema,
                block=np.full(part.num_rows, block),
                slot=slots,
                doc_id=part.column("doc_id"),
                n_a=n_a,
                n_b=n_b,
                n_groups=n_groups,
                n_links=n_links,
                groups=groups,
            )
            found.append((text + size, pair, links))
            size += part.num_rows
    if found:
        yield from bitmaps()


def _return_counts(documents: pa.Table, bitmaps: pa.Table) -> pa.Table:
    """Add to a block's documents what their pairs' counts over the corpus sum up to."""
    size = int(max(documents.column("slot").to_numpy(), default=-1)) + 1
    best, total = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for part in bitmaps.to_batches():
        bits = part.column("bits").to_pylist()
        count, plane, top = (part.column(c).to_numpy(zero_copy_only=False) for c in ("count", "plane", "is_best"))
        times = 1 << np.maximum(plane.astype(np.int64) - 1, 0)
        slots = [
            np.flatnonzero(np.unpackbits(np.frombuffer(b, np.uint8))) if len(b) == 2 * DENSE else np.frombuffer(b, "<u2")
            for b in bits
        ]
        sizes, slots = [len(x) for x in slots], np.concatenate(slots) if slots else np.zeros(0, np.int64)
        np.add.at(total, slots, np.repeat(count * times, sizes))
        np.add.at(best, slots, np.repeat(top * times, sizes))
    slot = documents.column("slot").to_numpy()
    kept = documents.drop_columns(["of_block", "slot"])
    return kept.append_column("n_best", pa.array(best[slot])).append_column("count_sum", pa.array(total[slot]))


def align_tokenizers(docs: DataFrame, byte_tokenizer: str, piece_model: str, digest: bool = False) -> DataFrame:
    """Align the tokens of a byte-level tokenizer and a sentencepiece model in every document.

    Returns for each row of ``docs`` its ``doc_id``, the numbers of tokens
    (``n_a``, ``n_b``), of groups and of links, ``groups`` as text
    (``a1,a2|b1;a3|b2``; with ``digest`` its SHA-256 instead, which spares
    moving the texts), ``n_best``: links whose pair of ids is linked in as many
    documents as any pair of the same first id, and ``count_sum``: those
    numbers of documents, summed over the links.

    Every row counts as one document, repeated and null ids included. A null
    or empty text, and one that either tokenizer does not spell out exactly,
    has zeros and an empty ``groups``. An empty table gives no rows; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    document = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {DOCUMENT}"
    added = StructType.fromDDL(f"block long, slot int, {document}, {POSTING}")

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        aligner = Aligner(byte_tokenizer, piece_model)
        yield from _blocks(batches, aligner, digest, to_arrow_schema(added))

    aligned = settle(docs.select("doc_id", "text").mapInArrow(run, added))
    bitmaps = aligned.where("pair is not null").select("block", "pair", "plane", "documents", "bits")
    # Blocks hold different documents, so their merged bitmaps' popcounts add up.
    counts = bitmaps.where("plane = 0").groupBy("pair").agg(F.sum("documents").alias("count"))
    of_first = Window.partitionBy(F.expr(f"pair div {load_model(piece_model).get_piece_size()}"))
    is_best = F.col("count") == F.max("count").over(of_first)
    counts = counts.select("pair", "count", is_best.cast("long").alias("is_best"))
    scored = bitmaps.join(counts, "pair").select("block", "plane", "bits", "count", "is_best")
    documents = aligned.where("pair is null").selectExpr(
        "block as of_block", "slot", *StructType.fromDDL(document).names
    )
    return (
        documents.groupBy("of_block")
        .cogroup(scored.groupBy("block"))
        .applyInArrow(_return_counts, f"{document}, n_best long, count_sum long")
    )

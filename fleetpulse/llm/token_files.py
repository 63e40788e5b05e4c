"""Token-id files of independent zstandard frames with a seek table.

Each document is one frame with its own content checksum. The file ends with
the seek table of the public zstandard seekable format (a skippable frame of
compressed size, size and checksum per frame), so a reader fetches and
decompresses only the documents it wants.
"""

from __future__ import annotations

import functools
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .chunks import ChunkTable
from .frames import append_columns, slices

SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80


# A word of lower-case Latin letters that normalisation leaves alone, and the punctuation after it.
_PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,;:!?]*)")


@functools.lru_cache(1)
def text_encoder(tokenizer_path: str) -> ChunkTable:
    """Encodes words (UTF-8, ASCII lower case) with a tokenizer that treats white space as a border.

    A Python worker keeps its table of words from task to task.

    Plain words, nearly all of a text, go straight to the tokenizer's merge
    model, in its byte alphabet; the normaliser and the pattern splitter, which
    would change nothing in them, see only the other words.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_path)
    merge = tokenizer.model.tokenize
    alphabet = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = str.maketrans({c: alphabet.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})

    @functools.lru_cache(10_000)
    def marks(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(words: list[bytes]):
        for word in words:
            text = word.decode()
            if plain := _PLAIN_WORD.fullmatch(text):
                ids = [token.id for token in merge(plain[1] if text.isascii() else plain[1].translate(letters))]
                yield ids + marks(plain[2]) if plain[2] else ids
            else:
                yield tokenizer.encode(text, add_special_tokens=False).ids

    return ChunkTable(encode, most=1_000_000)


# What keeps a word's case: the start of a special token, and the first bytes of combining marks,
# which the tokenizer joins to some capitals but not to the small letter, or the reverse.
_CASE_COUNTS = (b"<|", b"\xcc", b"\xcd")


def folded_words(text: str | None) -> list[bytes]:
    """Words of ``text`` in ASCII lower case, save those whose case the tokenizer must see."""
    raw = (text or "").encode()
    if any(mark in raw for mark in _CASE_COUNTS):
        return [word if any(mark in word for mark in _CASE_COUNTS) else word.lower() for word in raw.split()]
    return raw.lower().split()


def checksum(raw: bytes) -> int:
    """A frame's checksum in the seekable format: the low 32 bits of its XXH64."""
    import xxhash

    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def open_store(uri: str):
    """The file system that holds ``uri`` and the path in it; Hadoop's names for S3 are understood."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def seek_table(frames: list[tuple[int, int, int]]) -> bytes:
    """The closing skippable frame for (compressed size, size, checksum) of every frame."""
    body = b"".join(struct.pack("<III", *frame) for frame in frames)
    body += struct.pack("<IBI", len(frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    return struct.pack("<II", SEEK_TABLE_MAGIC, len(body)) + body


def read_seek_table(file, size: int) -> np.ndarray:
    """Rows of (compressed size, size, checksum) from the end of an open file of ``size`` bytes."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the file has no seek table")
    file.seek(size - 9 - 12 * count)
    return np.frombuffer(file.read(12 * count), "<u4").reshape(count, 3)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    text: str = "text",
    doc_id: str = "doc_id",
) -> None:
    """Write every document's ids, in ascending ``doc_id`` order, and an index of them.

    ``folder`` gets ``tokens/*.zst`` (little-endian unsigned 32-bit ids) and
    the Parquet table ``index`` with ``doc_id, part int, file string, frame
    int, first long, n_tokens long``; ``first`` counts the ids before the
    document in its part. Parts follow each other in ``doc_id`` order. A null
    or empty text has only the end id; null document ids come first; rows that
    repeat a document id are all written. A task that runs again writes a file
    of its own, and the index names the one that counts. Other input columns,
    whatever their names, are left out.
    """
    tokens = f"{folder}/tokens"
    schema = StructType().add("doc_id", docs.schema[doc_id].dataType)
    for field in StructType.fromDDL("part int, file string, frame int, first long, n_tokens long"):
        schema.add(field)

    def write(batches):
        import uuid

        import zstandard
        from pyspark import TaskContext

        table = text_encoder(tokenizer_path)
        squeeze = zstandard.ZstdCompressor(level=3, write_checksum=True)
        part, name = TaskContext.get().partitionId(), f"{tokens}/{uuid.uuid4().hex}.zst"
        store, path = open_store(name)
        out, frames, index, first = None, [], [], 0
        for batch in batches:
            for rows in slices(batch, "text") if batch.num_rows else ():
                if out is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                texts = rows.column("text").to_pylist()
                ids, ends = table.encode(map(folded_words, texts))
                n, sizes, at = len(texts), np.diff(ends) + 1, len(frames)
                for a, b in zip(ends[:-1], ends[1:], strict=True):
                    raw = np.append(ids[a:b], end_id).astype("<u4").tobytes()
                    frame = squeeze.compress(raw)
                    out.write(frame)
                    frames.append((len(frame), len(raw), checksum(raw)))
                index.append(
                    pa.RecordBatch.from_arrays(
                        [
                            rows.column("doc_id"),
                            pa.array([part] * n, pa.int32()),
                            pa.array([name] * n),
                            pa.array(range(at, at + n), pa.int32()),
                            pa.array(first + np.cumsum(sizes) - sizes),
                            pa.array(sizes),
                        ],
                        schema.names,
                    )
                )
                first += int(sizes.sum())
        if out is not None:
            out.write(seek_table(frames))
            out.close()
        # Index rows leave the task only once the file is whole.
        yield from index

    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of written documents with ``start``, the ids of all documents before each one.

    Only one row for each part is gathered to add up the parts.
    """
    index = spark.read.parquet(f"{folder}/index")
    sizes = sorted(index.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts, total = [], 0
    for part, n in sizes:
        starts.append((part, total))
        total += n
    base = spark.createDataFrame(starts, "part int, base long")
    return index.join(F.broadcast(base), "part").withColumn("start", F.col("base") + F.col("first")).drop("base")


def read_documents(index: DataFrame) -> DataFrame:
    """Append ``ids binary`` (little-endian unsigned 32-bit) for the documents of an index, or of part of one.

    Only the frames of those documents are decompressed. A frame whose
    checksum differs raises an error.
    """

    def start():
        import zstandard

        expand = zstandard.ZstdDecompressor()
        opened = {}

        def compute(part):
            found = []
            for name, frame in zip(part.column("file").to_pylist(), part.column("frame").to_pylist(), strict=True):
                if name not in opened:
                    opened.clear()
                    store, path = open_store(name)
                    file = store.open_input_file(path)
                    frames = read_seek_table(file, file.size())
                    opened[name] = file, frames, np.r_[0, np.cumsum(frames[:, 0], dtype=np.int64)]
                file, frames, at = opened[name]
                file.seek(int(at[frame]))
                raw = expand.decompress(file.read(int(frames[frame, 0])))
                if checksum(raw) != frames[frame, 2]:
                    raise ValueError(f"frame {frame} of {name} is damaged")
                found.append(raw)
            return [found]

        return compute

    return append_columns(index, "ids binary", start, "file")

"""Jobs of ``(spark, tables_dir)`` that apply the text operators to whole tables and digest their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat_windows import format_conversations, read_conversations
from .decontaminate import find_leaks
from .filter_audit import TEXT_FILTERS, audit_filters, text_failures
from .frames import fresh_folder, settle
from .language_id import predict, train
from .nearest_vectors import nearest_vectors
from .quality_rules import judge, references
from .repeats import remove_repeats
from .sentencepieces import encode_and_decode
from .sharding import shard_by_bytes
from .simhash import add_fingerprints, group_near_duplicates
from .token_alignment import align_tokenizers
from .token_counts import count_tokens
from .token_files import read_documents, read_index, write_token_files

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: one row for each document."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with its weight and checksum; shard sizes are near equal."""
    return shard_by_bytes(documents(spark, tables_dir).select("doc_id", "text"), shards).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L as size",
        "crc32(coalesce(text, '')) as text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return encode_and_decode(docs, tokenizer_file(PIECE_MODEL)).selectExpr(
        "doc_id",
        "cast(size(ids) as long) as n_tokens",
        "sha2(array_join(ids, ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def token_id_files(spark: SparkSession, tables_dir: str, end_id: int = 2) -> DataFrame:
    """Write the corpus as token-id files and return each document's position and checksum, read back."""
    folder = fresh_folder(spark, "token-files")
    write_token_files(documents(spark, tables_dir), folder, tokenizer_file(WORD_TOKENIZER), end_id)
    return read_documents(read_index(spark, folder)).selectExpr(
        "doc_id", "start", "cast(octet_length(ids) / 4 as long) as n_tokens", "crc32(ids) as ids_crc32"
    )


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return count_tokens(docs, tokenizer_file(PIECE_MODEL)).drop("text")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, from a model that never sees the held-out quarter."""
    docs = documents(spark, tables_dir).withColumn(
        "held_out", F.expr("coalesce(crc32(cast(doc_id as string)) % 4 = 2, false)")
    )
    model = train(docs.where("doc_id is not null and not held_out"), tokenizer_file(PIECE_MODEL))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, distances from the language references and the verdict for every document."""
    docs = documents(spark, tables_dir)
    return judge(docs.select("doc_id", "text"), references(docs)).drop("text")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near-duplicates."""
    marked = settle(add_fingerprints(documents(spark, tables_dir).select("doc_id", "text")).drop("text"))
    return group_near_duplicates(marked).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat benchmark passages, and of which items."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_leaks(documents(spark, tables_dir).select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "cast(size(items) as long) as n_items",
        "sha2(array_join(items, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 200 bytes or more found elsewhere, and a digest of the rest."""
    return remove_repeats(documents(spark, tables_dir).select("doc_id", "text")).selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256"
    )


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, what each text filter removes at each step of every order, and the labelled documents lost."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id")
    labels = labels.agg(F.expr("max(quality = 1) as good_lost"), F.expr("max(toxic = 1) as toxic_lost"))
    failures = text_failures(documents(spark, tables_dir)).join(labels, "doc_id", "left")
    marks = {"good_lost": "good_lost", "toxic_lost": "toxic_lost"}
    return audit_filters(failures, dict(zip("ABCDE", TEXT_FILTERS, strict=True)), marks)


def similar_vectors(spark: SparkSession, tables_dir: str, neighbours: int = 20) -> DataFrame:
    """The nearest rows by inner product of every twentieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), neighbours)


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the sentencepiece tokens of every document align, and how common their links are."""
    aligned = align_tokenizers(
        documents(spark, tables_dir), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL), digest=True
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def conversation_windows(turns: DataFrame) -> DataFrame:
    """Format conversations as training windows and digest what the windows give back."""
    return read_conversations(format_conversations(turns, tokenizer_file(PIECE_MODEL)))

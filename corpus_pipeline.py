"""From raw documents to token ids: filter, de-duplicate, decontaminate and encode a corpus.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.llm.decontaminate import find_leaks, without_spans
from fleetpulse.llm.frames import fresh_folder, settle
from fleetpulse.llm.language_id import UNDETERMINED, predict, train
from fleetpulse.llm.queries import PIECE_MODEL, documents, tokenizer_file
from fleetpulse.llm.repeats import remove_repeats
from fleetpulse.llm.sentencepieces import encode_and_decode
from fleetpulse.llm.simhash import add_fingerprints, group_near_duplicates


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """``doc_id``, ``text`` and the ``used`` columns, with all columns but the text set aside in ``document``.

    No operator can then replace a column of the documents that has the name of one of its results.
    """
    rest = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select("doc_id", "text", *used, rest.alias("document"))


def _unpacked(packed: DataFrame, docs: DataFrame, **changed) -> DataFrame:
    """The columns of ``docs`` again, the ``changed`` ones with new values."""
    kept = {c: F.col(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns}
    kept |= {c: value.cast(docs.schema[c].dataType) for c, value in changed.items() if c in docs.columns}
    return packed.select(*(value.alias(c) for c, value in kept.items()))


def keep_languages(
    spark: SparkSession, docs: DataFrame, tables_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Keep the documents in any of ``languages``, by default all that the corpus has labels for.

    The text decides, not the label; a null label is filled in. Documents
    without text or letters go. A corpus without any label passes as it is,
    since no language can be learned from it. An empty table stays empty.
    """
    if "lang" not in docs.columns or docs.where("lang is not null and text is not null").isEmpty():
        return docs
    found = predict(_packed(docs, "lang"), train(docs, tokenizer_file(PIECE_MODEL)))
    wanted = F.col("lang_pred") != UNDETERMINED if languages is None else F.col("lang_pred").isin(*languages)
    return _unpacked(found.where(wanted), docs, lang=F.coalesce("lang", "lang_pred"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Null and empty texts are one group. Repeated rows count as copies. Ids may
    be null or repeat; each group still keeps one row.
    """
    hashed = _packed(docs).withColumn("text_hash", F.xxhash64("text"))
    marked = settle(add_fingerprints(hashed.select("doc_id", "text_hash", "text")).drop("text"))
    grouped = group_near_duplicates(marked).where("doc_id <=> component_id").distinct()
    # Ids and texts may repeat; of the rows with the group's smallest id, one
    # stays. Groups without any id are told apart by their fingerprints.
    unnamed = F.when(F.isnull("component_id"), F.col("fingerprint"))
    first = Window.partitionBy("component_id", unnamed).orderBy("text_hash")
    chosen = grouped.withColumn("nth", F.row_number().over(first)).where("nth = 1")
    chosen = chosen.select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    kept = hashed.join(chosen, F.expr("doc_id <=> kept_id and text_hash = kept_hash"), "left_semi")
    again = Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0))
    return _unpacked(kept.withColumn("nth", F.row_number().over(again)).where("nth = 1"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once; a null text becomes empty."""
    found = remove_repeats(_packed(docs), as_text=True)
    return _unpacked(found, docs, text=F.col("kept"), n_chars=F.length("kept"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that the benchmark holds too; null and empty texts stay as they are."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    cleaned = find_leaks(_packed(docs), benchmark).withColumn("text", without_spans())
    return _unpacked(cleaned, docs, n_chars=F.coalesce(F.length("text"), F.lit(0)))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add every text's token ids and the text decoded from them, as ``ids`` and ``decoded``.

    A null or empty text has no ids. Columns that already have these names are replaced.
    """
    return encode_and_decode(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("language identification", keep_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{fresh_folder(spark, 'corpus')}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

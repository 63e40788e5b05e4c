"""Audit of how quality filters overlap: what each one removes in every order of application.

Each part of the corpus (a source, say) keeps one posting list per filter: the
sorted ids of the documents that fail it, cut into id ranges. Unions of these
lists say how many documents any set of filters removes; all counts of the
audit are sums and differences of such union sizes, so no order is replayed
over the documents.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import append_columns, settle

# Ids in one range: a posting list of a range holds at most this many.
RANGE_IDS = 1 << 16

TEXT_FILTERS = ("few_words", "repeated_words", "capitals", "symbols", "copy")

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SYMBOLS = b"#$%&*|"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def text_failures(docs: DataFrame, part: str = "source") -> DataFrame:
    """``doc_id``, ``part`` and one boolean for each filter of ``TEXT_FILTERS``: true where the document fails.

    A document fails ``few_words`` with under 50 words, ``repeated_words`` if
    under 65% of its words are distinct, ``capitals`` if over 5% of its
    characters are A-Z, ``symbols`` if it holds any of ``#$%&*|`` and ``copy``
    if a smaller doc_id has the same text. Words are runs without ASCII white
    space. A null text counts as empty, a null part as the empty string; rows
    without a doc_id are left out.
    """

    def start():
        def compute(rows):
            found = []
            for text in rows.column("text").cast(pa.binary()).to_pylist():
                words = text.split()
                n_chars = len(text.translate(None, _CONTINUATION_BYTES))
                n_capitals = len(text) - len(text.translate(None, _CAPITALS))
                found.append(
                    (
                        len(words) < 50,
                        100 * len(set(words)) < 65 * len(words),
                        100 * n_capitals > 5 * n_chars,
                        len(text.translate(None, _SYMBOLS)) < len(text),
                        blake2b(text, digest_size=16).digest(),
                    )
                )
            return [list(column) for column in zip(*found, strict=True)] or [[]] * 5

        return compute

    judged = append_columns(
        docs.where("doc_id is not null").select(
            "doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
        ),
        "few_words boolean, repeated_words boolean, capitals boolean, symbols boolean, text_hash binary",
        start,
    )
    judged = settle(judged.drop("text"))
    # The first document of each text is found by a combined minimum and joined
    # back by its id, so that a text with very many copies meets no single task.
    firsts = judged.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return judged.join(firsts, ["doc_id", "text_hash"], "left").select(
        "doc_id", "part", *TEXT_FILTERS[:4], F.col("first").isNull().alias("copy")
    )


def posting_lists(failures: DataFrame, flags: list[str]) -> DataFrame:
    """Per part and id range the sorted distinct ids of all documents (``ids``) and of those with each flag."""
    lists = [F.expr(f"array_sort(collect_set(if({flag}, doc_id, null)))").alias(flag) for flag in flags]
    return failures.groupBy("part", F.expr(f"floor(doc_id / {RANGE_IDS})").alias("id_range")).agg(
        F.expr("array_sort(collect_set(doc_id))").alias("ids"), *lists
    )


def absent(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where the sorted ``ids`` are missing from the sorted ``among``.

    Each search gallops on from where the one before it ended; only the shorter
    list is walked.
    """
    if len(ids) > len(among):
        missing = np.ones(len(ids), bool)
        missing[np.searchsorted(ids, among[~absent(among, ids)] if len(among) else among)] = False
        return missing
    at = np.searchsorted(among, ids)
    return (at == len(among)) | (among[np.minimum(at, len(among) - 1)] != ids) if len(among) else at == 0


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sorted union of two sorted lists; the shorter one is merged into the longer."""
    a, b = (a, b) if len(a) >= len(b) else (b, a)
    new = b[absent(b, a)]
    return np.insert(a, np.searchsorted(a, new), new)


def union_sizes(lists: list[np.ndarray], marks: list[np.ndarray]) -> list[tuple[int, ...]]:
    """For every set of ``lists``, as bits: how many ids their union holds, and how many of each mark."""
    unions = {0: np.zeros(0, np.int64)}
    for size in range(1, len(lists) + 1):
        for chosen in combinations(range(len(lists)), size):
            bits = sum(1 << i for i in chosen)
            unions[bits] = union(unions[bits & ~(1 << chosen[-1])], lists[chosen[-1]])
    return [
        (bits, len(ids), *(len(mark) - int(absent(mark, ids).sum()) for mark in marks)) for bits, ids in unions.items()
    ]


def audit_filters(failures: DataFrame, filters: dict[str, str], marks: dict[str, str]) -> DataFrame:
    """What each filter removes at each step of every order of the filters, per part.

    ``failures`` has ``doc_id``, ``part`` and boolean columns; ``filters`` maps
    a one-letter name to the column that says which documents fail it, and
    ``marks`` maps an output name to a column marking documents whose loss is
    to be counted. Rows that share part and doc_id are one document, which has
    a flag if any of them has. A null flag counts as false.

    Returns for each ``part``, ``filter_order`` and ``step`` (from 1): ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing no other filter), the removed
    documents with each mark, and ``shapley``: the filter's removals summed
    over all orders. An empty table gives no rows.
    """
    flags, names = [*filters.values(), *marks.values()], list(filters)
    counts = ["documents", "removed", *marks]

    def merge(batches):
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                ids = [batch.column(flag)[row].values.to_numpy(zero_copy_only=False) for flag in flags]
                total = len(batch.column("ids")[row])
                part = batch.column("part")[row].as_py()
                rows += [(part, bits, total, *n) for bits, *n in union_sizes(ids[: len(names)], ids[len(names) :])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in zip(*rows, strict=True)], ["part", "filters", *counts]
            )

    columns = ", ".join(f"{name} long" for name in ["filters", *counts])
    sizes = posting_lists(failures, flags).mapInArrow(merge, f"part string, {columns}")
    sizes = sizes.groupBy("part", "filters").agg(*(F.sum(name).alias(name) for name in counts))

    everything = (1 << len(names)) - 1
    orders = list(permutations(range(len(names))))
    step_filter = np.array(orders).ravel()
    after = np.array([np.cumsum([1 << i for i in order]) for order in orders]).ravel()
    before = after - (1 << step_filter)

    def report(part: pd.DataFrame) -> pd.DataFrame:
        size = part.sort_values("filters").reset_index(drop=True)
        gone = size["removed"].to_numpy()
        removed = gone[after] - gone[before]
        lost = {mark: size[mark].to_numpy()[after] - size[mark].to_numpy()[before] for mark in marks}
        return pd.DataFrame(
            {
                "part": part["part"].iloc[0],
                "filter_order": np.repeat(["".join(names[i] for i in order) for order in orders], len(names)),
                "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
                "kept": size["documents"].iloc[0] - gone[after],
                "removed": removed,
                "redundant": gone[1 << step_filter] - removed,
                "unique_fails": gone[everything] - gone[everything - (1 << step_filter)],
                **lost,
                "shapley": np.bincount(step_filter, removed, len(names)).astype(np.int64)[step_filter],
            }
        )

    outputs = ["kept", "removed", "redundant", "unique_fails", *marks, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in outputs)
    return sizes.groupBy("part").applyInPandas(report, schema)

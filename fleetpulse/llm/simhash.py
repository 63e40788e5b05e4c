"""Near-duplicates by SimHash fingerprints within two bits of each other.

The 64 bits are cut into two halves, so of two differing bits at most one
falls into one of them. Fingerprints are indexed by their low half with one
bit position deleted, in 32 variants, which finds every pair that differs
there by one bit at most; if both bits lie in the low half, the high halves
are equal, which one more key finds. Equal keys are joined and verified.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import append_columns, settle

SEED = 42
MOST_BITS = 2
# A key with more fingerprints than this links them through shared deletions
# of two bits, whose number grows with the fingerprints, not with their pairs.
DENSE = 2_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle, len(words)) - 1
    spans = zip(starts[: len(words) - width].tolist(), ends[width:].tolist(), strict=True)
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 50_000):
        bits = np.unpackbits(hashes[at : at + 50_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Append ``fingerprint long`` to every document; texts without words (or null) get 0."""

    def start():
        return lambda part: [[fingerprint(t, shingle) for t in part.column(text).to_pylist()]]

    return append_columns(docs, "fingerprint long", start, text)


def links(fingerprints: DataFrame, dense: int = DENSE) -> DataFrame:
    """Links ``(a, b)`` that join all distinct values of column ``fingerprint`` within two bits.

    Each pair within two bits is returned, or, where more than ``dense``
    fingerprints share a key, links through a common neighbour that join the
    same fingerprints.
    """
    keys = F.expr(
        "explode(concat(array(shiftrightunsigned(fingerprint, 32)), transform(sequence(0, 31),"
        " i -> shiftleft(i + 1L, 32) | (fingerprint & 4294967295L & ~shiftleft(1L, i)))))"
    )
    keyed = fingerprints.select("fingerprint").distinct().select("fingerprint", keys.alias("key"))
    keyed = keyed.repartition("key")
    crowded = settle(keyed.groupBy("key").count().where(F.col("count") > dense).select("key"))
    sparse = keyed.join(crowded, "key", "left_anti") if not crowded.isEmpty() else keyed
    a, b = sparse.withColumnRenamed("fingerprint", "a"), sparse.withColumnRenamed("fingerprint", "b")
    # Of the variants that a pair shares, the one that names its differing bit counts.
    low = "((a ^ b) & 4294967295L)"
    shown = F.expr(
        f"a < b and bit_count(a ^ b) <= {MOST_BITS} and if(key < 4294967296L, bit_count({low}) = 2,"
        f" {low} = shiftleft(1L, cast(shiftright(key, 32) - 1 as int)) or ({low} = 0 and shiftright(key, 32) = 1))"
    )
    found = a.join(b, "key").where(shown).select("a", "b")
    if crowded.isEmpty():
        return found
    # Two fingerprints are within two bits just if they agree after deleting some two positions.
    pairs = F.expr(
        "explode(flatten(transform(sequence(0, 62), i -> transform(sequence(i + 1, 63), j ->"
        " named_struct('i', i, 'j', j, 'left', fingerprint & ~(shiftleft(1L, i) | shiftleft(1L, j)))))))"
    )
    inside = keyed.join(crowded, "key", "left_semi").select("fingerprint").distinct().select("fingerprint", pairs)
    hubs = inside.groupBy("col").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1")
    return found.union(inside.join(hubs, "col").where("fingerprint != a").select("a", F.col("fingerprint").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; ``root`` is the smallest node it reaches.

    Alternating large-star and small-star rounds: neighbours above a node are
    linked to its smallest neighbour, then all neighbours below it are. Each
    round shuffles the links by node and is checkpointed.
    """

    def both(e):
        return e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def star(e, above):
        least = e.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        kept = e.join(least, "a")
        if above:
            kept = kept.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            kept = kept.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return kept.where("a != b").distinct()

    edges = settle(edges.where("a != b").distinct())
    before = None
    while True:
        large = star(both(edges), above=True)
        edges = settle(star(large, above=False))
        state = edges.agg(F.count("*"), F.sum(F.expr("cast(xxhash64(a, b) as decimal(38,0))"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())


def group_near_duplicates(fingerprints: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Append ``component_id``: the smallest ``doc_id`` reachable over links of two bits, itself included.

    Rows with equal fingerprints are linked. A component whose ids are all
    null gets a null id. An input column named ``component_id`` is replaced.
    """
    rows = fingerprints.drop("component_id")
    nodes = settle(rows.groupBy("fingerprint").agg(F.min(doc_id).alias("component_id")))
    roots = settle(components(links(nodes)))
    joined = nodes.join(roots, nodes.fingerprint == roots.node).select("fingerprint", "root", "component_id")
    least = joined.groupBy("root").agg(F.min("component_id").alias("least"))
    linked = joined.join(least, "root").select("fingerprint", "least")
    named = nodes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "component_id").alias("component_id")
    )
    return rows.join(named, "fingerprint").select(*rows.columns, "component_id")

"""Shards of near-equal byte size by histogram sort.

Rows are ordered by a 60-bit key. Instead of sorting samples, the job counts
the exact bytes and rows below candidate key boundaries, splits only the
intervals that are still too large for the tolerance, and repeats. The final
boundaries tell each row's shard and the rows before its interval, so one
exchange of the documents is enough to number them without gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import settle, without

KEY_BITS = 60


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.01,
    first_bits: int = 12,
    step_bits: int = 6,
    interval_bytes: int = 2 << 30,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Append ``shard int`` (0 to ``shards`` - 1) and ``slot long`` to every document.

    A document weighs its UTF-8 bytes plus one (a null text weighs one). Shard
    weights differ from the mean by at most ``tolerance`` of it at each end,
    unless a single document, or rows equal in id and text, weigh more. Slots
    count from 0 in each shard. The key starts with ``first_bits`` of the
    text's hash, so equal texts mostly share a shard, and goes on with a hash
    of id and text, so a large group of copies can still be split.

    Empty tables stay empty. Input columns named ``shard`` or ``slot`` are
    replaced. The rows of one interval are numbered in one task, so intervals of
    more than ``interval_bytes`` are split too, whatever the corpus size. That
    leaves at most ``2**first_bits + 2**step_bits * max(shards / tolerance, bytes
    / interval_bytes)`` intervals per round, which bounds their broadcast: about
    3 million for 100 TB, of a few dozen bytes each.
    """
    tail = KEY_BITS - first_bits
    # The source row travels in a struct, so its column names cannot clash.
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.expr(f"coalesce(octet_length(`{text}`), 0) + 1L").alias("weight"),
        F.expr(
            f"shiftleft(shiftrightunsigned(xxhash64(`{text}`), {64 - first_bits}), {tail})"
            f" | shiftrightunsigned(xxhash64(`{doc_id}`, `{text}`), {64 - tail})"
        ).alias("key"),
    )

    def counted(rows: DataFrame, shift: int) -> DataFrame:
        bounds = F.expr(f"shiftleft(shiftright(key, {shift}), {shift})").alias("low")
        return settle(rows.groupBy(bounds).agg(F.sum("weight").alias("weight"), F.count("*").alias("n")))

    shift = tail
    counts = counted(keyed, shift)
    total = counts.agg(F.sum("weight")).first()[0] or 0
    limit = min(total / shards * tolerance, interval_bytes)
    levels = []
    while True:
        heavy = counts.where((F.col("weight") > limit) & (F.col("n") > 1)).select("low")
        split = shift > 0 and not heavy.isEmpty()
        levels.append((shift, counts.join(heavy, "low", "left_anti") if split else counts))
        if not split:
            break
        inside = keyed.withColumn("low", F.expr(f"shiftleft(shiftright(key, {shift}), {shift})"))
        shift = max(0, shift - step_bits)
        counts = counted(inside.join(F.broadcast(heavy), "low", "left_semi"), shift)

    intervals = None
    for level, rows in levels:
        rows = rows.withColumn("shift", F.lit(level))
        intervals = rows if intervals is None else intervals.unionByName(rows)
    before = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("weight").over(before), F.lit(0)) + F.col("weight") / 2
    placed = settle(
        intervals.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int"))
        .withColumn(
            "first",
            F.coalesce(
                F.sum("n").over(
                    Window.partitionBy("shard").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("low", "shift", F.struct("low", "shard", "first").alias("place"))
    )

    found = keyed
    for level, _ in levels:
        at = placed.where(F.col("shift") == level).select("low", F.col("place").alias(f"place{level}"))
        found = found.withColumn("low", F.expr(f"shiftleft(shiftright(key, {level}), {level})"))
        found = found.join(F.broadcast(at), "low", "left").drop("low")
    found = found.withColumn("place", F.coalesce(*[F.col(f"place{level}") for level, _ in levels]))
    in_interval = Window.partitionBy("place.low").orderBy("key", f"doc.{doc_id}")
    return found.withColumn("slot", F.col("place.first") + F.row_number().over(in_interval) - 1).select(
        *[F.col(f"doc.`{c}`") for c in without(docs, ["shard", "slot"])], "place.shard", "slot"
    )

"""Removal of long passages that occur more than once in a corpus.

A byte goes if some 200-byte string that covers it also starts elsewhere.
Sorting every suffix of a corpus would move hundreds of bytes for each byte of
text, so suffixes are sorted around anchors only: in each 200-byte string the
32-byte grams with the smallest hash. Equal strings have equal anchors, so a
repeated string is found by comparing what surrounds equal anchors.

1. Anchors whose gram occurs once are dropped.
2. The surroundings of the others are gathered, equal ones counted as one.
3. Within each gram the texts to the right and, reversed, to the left are put
   in suffix order by deep-shallow sorting; common prefixes of neighbours tell
   which 200-byte strings around the anchors are equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import append_columns, settle, slices, without
from .string_sort import sort_strings

GRAM = 32
_MIX = 0x9E3779B97F4A7C15
KEYS = ["text_key", "text_check"]
# A text with more than this share of the rows has its copies dealt over several tasks.
HOT_SHARE, LEAST_COPIES, HOT_PARTS = 1e-4, 100, 64
# Surroundings that a task holds before it passes them on.
MOST_ROWS = 50_000


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values, done = pick(values[:-done], values[done:]), 2 * done
    return pick(values[: len(values) - (width - done)], values[width - done :]) if width > done else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are smallest in some ``length``-byte string of ``text``."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, done = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while done < GRAM:
        factor = np.uint64(pow(_MIX, done, 1 << 64))
        hashes, done = hashes[:-done] * factor + hashes[done:], 2 * done
        hashes ^= hashes >> np.uint64(29)
    width = length - GRAM + 1
    least = _extreme(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    return places, hashes[places].view(np.int64)


def shared_extents(grams, left, right, copies, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated ``length``-byte strings reach before and after each anchor (0 and 0: none).

    ``left`` and ``right`` are the bytes around the anchors (``right`` starts
    with the gram), rows of one gram are adjacent, and no two rows are equal;
    ``copies`` says how often each occurs.
    """
    n, reach = len(grams), length - GRAM
    before, after = (np.fromiter(map(len, side), np.int64, n) for side in (left, right))
    orders, classes = [], []
    for side, width in ((right, length), ([part[::-1] for part in left], reach)):
        padded = np.frombuffer(b"".join(part.ljust(width, b"\0") for part in side), np.uint8).reshape(n, width)
        order, shared = sort_strings(padded, grams)
        orders.append(order)
        classes.append(shared)
    most, least = np.full(n, -1), np.full(n, -1)
    alone = np.empty((2, n), np.int64)
    for ahead in range(reach + 1):
        # The string that starts ``ahead`` bytes before the anchor repeats if both its parts do together.
        rows = np.flatnonzero((before >= ahead) & (after >= length - ahead))
        if not len(rows):
            continue
        alone[0, orders[0]] = np.cumsum(classes[0] < length - ahead)
        alone[1, orders[1]] = np.cumsum(classes[1] < ahead)
        key = alone[0, rows] * (n + 1) + alone[1, rows]
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = copies[rows] > 1
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        hit = rows[again]
        most[hit] = ahead
        least[hit] = np.where(least[hit] < 0, ahead, least[hit])
    return np.maximum(most, 0), np.where(most < 0, 0, length - least)


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", as_text: bool = False) -> DataFrame:
    """Append each text's bytes without repeated passages.

    Added are ``kept binary`` (UTF-8; a character cut in two keeps its other
    bytes; with ``as_text`` a string without such rests), ``n_bytes long``,
    ``n_removed long`` and ``n_spans long`` (removed runs). All occurrences of a repeated string go, overlapping ones and those
    within one text included; strings never cross texts. A null text counts as
    empty, and texts shorter than ``length`` stay whole. Repeated rows repeat
    each other. Input columns with the added names are replaced.
    """
    reach = length - GRAM
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    named = without(docs, added)
    # Columns are numbered meanwhile, so that their names cannot clash with those used here.
    numbered = {name.lower(): f"column{i}" for i, name in enumerate(docs.columns)}
    text = numbered[text.lower()]
    keyed = docs.toDF(*numbered.values()).withColumns(
        {KEYS[0]: F.xxhash64(F.coalesce(text, F.lit(""))), KEYS[1]: F.hash(F.coalesce(text, F.lit("")))}
    )

    # At most 1 / HOT_SHARE texts can be this frequent, which bounds the broadcast.
    copies = max(LEAST_COPIES, int(docs.count() * HOT_SHARE))
    frequent = keyed.groupBy(*KEYS).count().where(F.col("count") > copies)
    frequent = F.broadcast(settle(frequent.select(*KEYS, F.lit(True).alias("hot"))))

    def dealt(rows: DataFrame) -> DataFrame:
        """Rows for each text, repeated for every part that its copies are dealt to."""
        parts = F.expr(f"explode(if(hot, sequence(0, {HOT_PARTS - 1}), array(0)))")
        return rows.join(frequent, KEYS, "left").withColumn("part", parts).drop("hot")

    def find(batches):
        for batch in batches:
            for part in slices(batch, "text") if batch.num_rows else ():
                found = [anchors(t.encode(), length) for t in part.column("text").to_pylist()]
                row = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
                places, grams = (np.concatenate(side) for side in zip(*found, strict=True))
                keys = [part.column(name).take(pa.array(row)) for name in KEYS]
                yield pa.RecordBatch.from_arrays(
                    [*keys, pa.array(places.astype(np.int32)), pa.array(grams)], [*KEYS, "place", "gram"]
                )

    long_texts = keyed.where(F.octet_length(text) >= length).select(*KEYS, F.col(text).alias("text"))
    found = long_texts.mapInArrow(find, "text_key long, text_check int, place int, gram long")
    # Settled, so that Spark can split a frequent gram in the join.
    repeated = settle(found.groupBy("gram").count().where("count > 1").select("gram"))
    places = found.join(repeated, "gram", "left_semi").groupBy(*KEYS).agg(F.collect_set("place").alias("places"))
    # One exchange of the texts serves both joins.
    # Never null, as a filter for nulls in one join would keep the other from reading the same exchange.
    own_part = F.expr(f"if(hot, cast(pmod(xxhash64({', '.join(numbered.values())}), {HOT_PARTS}) as int), 0)")
    own_part = F.coalesce(own_part, F.lit(0))
    at = [*KEYS, "part"]
    spread = keyed.join(frequent, KEYS, "left").withColumn("part", own_part).drop("hot").repartition(*at)
    anchored = spread.join(dealt(places), at)

    def gather(with_text):
        """Rows for all anchors, or with ``with_text`` for the distinct surroundings in a task."""
        if with_text:
            names = ["gram", "around", "before", "after", "n"]
            types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
        else:
            names = [*KEYS, "place", "gram", "around"]
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]

        def run(batches):
            from xxhash import xxh3_64_intdigest

            rows: dict = {}

            def filled():
                columns = zip(*rows.values(), strict=True)
                return pa.RecordBatch.from_arrays(
                    [pa.array(column, t) for column, t in zip(columns, types, strict=True)], names
                )

            for batch in batches:
                columns = (batch.column(c) for c in (*KEYS, text, "places"))
                for key, check, raw, at in zip(*columns, strict=True):
                    key, check, raw = key.as_py(), check.as_py(), raw.as_py().encode()
                    for place in at.values.to_numpy().tolist():
                        start, stop = max(0, place - reach), place + length
                        around = xxh3_64_intdigest(raw[start:stop], place - start) - (1 << 63)
                        gram = xxh3_64_intdigest(raw[place : place + GRAM]) - (1 << 63)
                        if not with_text:
                            rows[key, check, place] = (key, check, place, gram, around)
                        elif (gram, around) in rows:
                            rows[gram, around][-1] += 1
                        else:
                            rows[gram, around] = [gram, around, raw[start:place], raw[place:stop], 1]
                    if len(rows) >= MOST_ROWS:
                        yield filled()
                        rows.clear()
            if rows:
                yield filled()

        return run

    # Tasks have counted equal surroundings already, so one exchange by gram is enough.
    surroundings = (
        anchored.mapInArrow(gather(True), "gram long, around long, before binary, after binary, n long")
        .repartition("gram")
        .groupBy("gram", "around", "before", "after")
        .agg(F.sum("n").alias("n"))
    )

    def compare(batches):
        kept: list[pa.RecordBatch] = []

        def extents(rows):
            grams = rows.column("gram").to_numpy()
            sides = [rows.column(name).to_pylist() for name in ("before", "after")]
            before, after = shared_extents(grams, *sides, rows.column("n").to_numpy(), length)
            hit = np.flatnonzero(after)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[hit]),
                    pa.array(rows.column("around").to_numpy()[hit]),
                    pa.array(before[hit].astype(np.int32)),
                    pa.array(after[hit].astype(np.int32)),
                ],
                ["gram", "around", "before", "after"],
            )

        for batch in batches:
            # Rows come sorted by gram; the last gram of a batch may go on in the next.
            grams = batch.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if cut or (kept and len(grams) and kept[-1].column("gram")[-1].as_py() != grams[0]):
                yield extents(pa.Table.from_batches([*kept, batch.slice(0, cut)]).combine_chunks())
                kept = []
            kept.append(batch.slice(cut))
        if sum(part.num_rows for part in kept):
            yield extents(pa.Table.from_batches(kept).combine_chunks())

    extents = (
        surroundings.sortWithinPartitions("gram").mapInArrow(
            compare, "gram long, around long, before int, after int"
        )
    )
    spans = (
        anchored.mapInArrow(gather(False), "text_key long, text_check int, place int, gram long, around long")
        .join(extents, ["gram", "around"])
        .groupBy(*KEYS)
        .agg(F.collect_set(F.expr("struct(place - before as start, place + after as stop)")).alias("repeats"))
    )

    def start():
        def compute(part):
            kept, sizes, removed, runs = [], [], [], []
            for raw, found in zip(part.column(text).to_pylist(), part.column("repeats").to_pylist(), strict=True):
                raw = (raw or "").encode()
                pieces, at, n = [], 0, 0
                for span in sorted((s["start"], s["stop"]) for s in found or ()):
                    if span[0] > at or not n:
                        pieces.append(raw[at : span[0]])
                        n += 1
                    at = max(at, span[1])
                pieces.append(raw[at:])
                kept.append(b"".join(pieces))
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                runs.append(n)
            return [[k.decode(errors="ignore") for k in kept] if as_text else kept, sizes, removed, runs]

        return compute

    types = f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long"
    cut = append_columns(spread.join(dealt(spans), at, "left"), types, start, text)
    return cut.select(*(numbered[name.lower()] for name in named), *added).toDF(*named, *added)

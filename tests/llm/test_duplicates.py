"""Near-duplicates, benchmark passages and repeated passages against brute force."""

import random
import re
from collections import Counter

import pytest
import xxhash

from fleetpulse.llm.decontaminate import Phrases, find_leaks, without_spans
from fleetpulse.llm.repeats import remove_repeats
from fleetpulse.llm.simhash import add_fingerprints, components, fingerprint, group_near_duplicates, links
from fleetpulse.llm.string_sort import sort_strings

from .rows import no_documents, odd_documents, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(keys, near):
    root = list(range(len(keys)))
    for i in range(len(keys)):
        for j in range(i):
            if near(keys[i], keys[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    return root


def test_fingerprints_equal_their_definition(spark):
    for row in add_fingerprints(odd_documents(spark)).collect():
        assert row.fingerprint & (1 << 64) - 1 == plain_fingerprint(row.text)


@pytest.mark.parametrize("dense", [2_000, 3])
def test_groups_equal_all_pairs(spark, dense):
    chance = random.Random(dense)
    values = [0, -1, 1 << 62, -(1 << 63)]
    for _ in range(60):
        value = chance.getrandbits(64)
        for _ in range(chance.randint(1, 6)):
            values.append(value - (1 << 64) if value >> 63 else value)
            for bit in chance.sample(range(64), chance.randint(0, 3)):
                value ^= 1 << bit
    rows = [(i, v) for i, v in enumerate(values)] + [(None, values[7]), (3, values[9]), (3, values[9])]
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    root = plain_components([v for _, v in rows], near)
    expected = Counter(
        (i, v, min(j for (j, _), s in zip(rows, root) if s == r and j is not None)) for (i, v), r in zip(rows, root)
    )
    frame = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    if dense == 2_000:
        assert Counter(map(tuple, group_near_duplicates(frame).collect())) == expected
    joined = {tuple(sorted(row)) for row in links(frame, dense).collect()}
    assert all(near(a, b) for a, b in joined)
    distinct = sorted({v for _, v in rows})
    linked = plain_components(distinct, lambda a, b: (min(a, b), max(a, b)) in joined)
    assert linked == plain_components(distinct, near)


def test_components_of_a_long_chain(spark):
    nodes = list(range(200))
    random.Random(1).shuffle(nodes)
    edges = spark.createDataFrame([*zip(nodes, nodes[1:]), (500, 501), (7, 7)], "a long, b long")
    found = {row.node: row.root for row in components(edges).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_leaks(text, items):
    words = plain_words(text)
    hit, found = [False] * len(words), set()
    for item, phrase in items:
        wanted = plain_words(phrase)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
        for i in range(len(words) - size + 1 if windows else 0):
            if tuple(words[i : i + size]) in windows:
                hit[i : i + size] = [True] * size
                found.add(item)
    return len(words), sum(hit), sorted(found)


# Made up: benchmark items that overlap, repeat themselves, are short, or have no words.
ITEMS = [
    ("q1", prose(11, 30)),
    ("q10", prose(11, 12)),
    ("q2", "Stone stone STONE stone stone stone stone stone stone stone stone"),
    ("q3", "short Item"),
    ("q3", "short Item"),
    ("q4", " .,- "),
    ("q5", None),
]


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_leaks_equal_a_scan(spark, block_bytes):
    texts = [
        f"before {prose(11, 30)} after",
        f"{' '.join(prose(11, 30).split()[5:17]).upper()}. short-item; {prose(11, 30)}",
        "stone " * 25 + "river " + "stone " * 9,
        "short",
        "an ITEM, a short item",
        " ".join([prose(12, 300), prose(11, 11), prose(13, 300)]),
    ]
    docs = odd_documents(spark, texts)
    benchmark = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = find_leaks(docs, benchmark, block_bytes=block_bytes).withColumn("rest", without_spans()).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert (row.n_words, row.n_hit, row["items"]) == plain_leaks(row.text, ITEMS)
        kept = row.text
        for span in reversed(row.spans):
            kept = kept[: span.start] + kept[span.stop :]
        assert row.rest == kept
        assert sum(len(plain_words(row.text[s.start : s.stop])) for s in row.spans) == row.n_hit


def test_leaks_of_nothing(spark):
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert {row.n_hit for row in find_leaks(odd_documents(spark), benchmark).collect()} == {0}
    assert find_leaks(no_documents(spark), benchmark).collect() == []


def plain_repeats(texts, length):
    """Kept bytes, removed runs: every string that starts at two places goes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((bytes(b for b, g in zip(t, gone) if not g), len(re.findall(b"\1+", bytes(gone)))))
    return out


def test_repeats_equal_all_windows(spark):
    chance = random.Random(3)
    passages = [prose(seed, 60) for seed in range(20, 26)] + ["ab" * 150, "é" * 130, "=" * 400]
    texts = [
        " ".join(chance.choice([prose(chance.random(), 15), *passages])[chance.randint(0, 9) :] for _ in range(6))
        for _ in range(60)
    ]
    texts += [prose(30, 50)] * 150  # copies enough to be dealt over several tasks
    docs = odd_documents(spark, texts)
    rows = remove_repeats(docs).collect()
    expected = plain_repeats([row.text for row in rows], 200)
    assert len(rows) == docs.count()
    for row, (kept, runs) in zip(rows, expected):
        assert (bytes(row.kept), row.n_spans) == (kept, runs)
        assert (row.n_bytes, row.n_removed) == (len((row.text or "").encode()), row.n_bytes - len(kept))
    as_text = {row.doc_id: row.kept for row in remove_repeats(docs, as_text=True).collect()}
    assert all(as_text[row.doc_id] == kept.decode(errors="ignore") for row, (kept, _) in zip(rows, expected))
    assert remove_repeats(no_documents(spark)).collect() == []


def test_string_sort_equals_sorting():
    import numpy as np

    chance = np.random.default_rng(4)
    for width in (8, 30, 90):
        strings = chance.integers(97, 99, (400, width), np.uint8)
        strings[:, : width - 6] = strings[chance.integers(0, 5, 400), : width - 6]
        groups = np.sort(chance.integers(0, 7, 400))
        order, shared = sort_strings(strings, groups)
        found = [(groups[i], strings[i].tobytes()) for i in order]
        assert found == sorted(found)
        for i in range(1, 400):
            (g, a), (h, b) = found[i - 1], found[i]
            same = next((k for k in range(width) if a[k] != b[k]), width)
            assert shared[i] == (same if g == h else -1)


def test_benchmark_phrases_take_few_bytes_a_word():
    rng = random.Random(3)
    texts = [(str(i), " ".join(f"w{rng.randrange(5000)}" for _ in range(200))) for i in range(500)]
    known = Phrases(texts)
    held = sum(part.nbytes for group in known.groups for part in group)
    assert held <= 60 * 200 * 500
    assert len(known.vocabulary) <= 5000

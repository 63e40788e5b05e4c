"""Filter audit, vector search and tokenizer alignment against plain versions on small rows."""

import os
from collections import Counter
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest

from fleetpulse.llm.filter_audit import TEXT_FILTERS, absent, audit_filters, text_failures, union
from fleetpulse.llm.nearest_vectors import nearest_vectors
from fleetpulse.llm.token_alignment import align_tokenizers
from tests.llm.rows import no_documents, odd_documents, prose


def fails(text, earlier):
    words = text.encode().split()
    return {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": text in earlier,
    }


def test_sorted_lists_merge_like_sets():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, n))) for n in (40, 8))
        for x, y in ((a, b), (b, a)):
            assert x[absent(x, y)].tolist() == sorted(set(x.tolist()) - set(y.tolist()))
            assert union(x, y).tolist() == sorted(set(x.tolist()) | set(y.tolist()))


def test_filter_audit_equals_applying_every_order(spark):
    # Made up: texts that fail different sets of filters, copies across parts and id ranges.
    texts = [prose(i % 17, 20 + 7 * (i % 11)) + ("#" if i % 5 == 0 else "") + "ABC" * (i % 4) * 9 for i in range(90)]
    texts += [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(12)] + ["", None, ""]
    ids = [i * 3001 - 900 for i in range(len(texts))]
    parts = [("a", "b", None)[i % 3] for i in range(len(texts))]
    docs = spark.createDataFrame(
        [*zip(ids, texts, parts, strict=True), (None, "no id", "a")], "doc_id long, text string, source string"
    )
    marked = text_failures(docs).selectExpr("*", "if(doc_id % 2 = 0, true, null) as even")
    got = audit_filters(marked, dict(zip("ABCDE", TEXT_FILTERS, strict=True)), {"even_lost": "even"})
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}

    seen, rows = set(), {}
    for i, text, part in zip(ids, texts, parts, strict=True):
        rows.setdefault(part or "", []).append((i, fails(text or "", seen)))
        seen.add(text or "")
    wanted, removals = {}, Counter()
    for part, members in rows.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                out = [m for m in left if m[1][name]]
                left = [m for m in left if not m[1][name]]
                failing = [f for _, f in members if f[name]]
                alone = sum(sum(f.values()) == 1 for f in failing)
                even = sum(i % 2 == 0 for i, _ in out)
                wanted[part, order, step] = (len(left), len(out), len(failing) - len(out), alone, even)
                removals[part, name] += len(out)
    wanted = {key: (*value, removals[key[0], key[1][key[2] - 1]]) for key, value in wanted.items()}
    assert got == wanted


def test_filter_audit_of_odd_and_missing_rows(spark):
    filters = dict(zip("ABCDE", TEXT_FILTERS, strict=True))
    rows = audit_filters(text_failures(odd_documents(spark), part="lang"), filters, {}).where("step = 5").collect()
    assert len(rows) == 2 * 120 and {r.part for r in rows} == {"", "en"}
    assert audit_filters(text_failures(no_documents(spark), part="lang"), filters, {}).count() == 0


@pytest.mark.parametrize("spread", [0.0, 1.0])
def test_nearest_vectors_find_what_brute_force_finds(spark, spread):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((40, 24))
    found = centres[rng.integers(0, 40, 3000)] * (1 - spread) + rng.standard_normal((3000, 24)) * (0.2 + spread)
    found *= rng.uniform(0.5, 2, (3000, 1))
    found[100:130] = found[100]  # copies
    # Made up: vectors that take no part, and one of another length.
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*found.tolist(), *odd])] + [(0, found[0].tolist()), (None, [1.0] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20).collect()
    scores = found @ found.T
    np.fill_diagonal(scores, -np.inf)
    lists = {}
    for r in got:
        assert r.score == pytest.approx(scores[r.query_id, r.vec_id], abs=1e-12)
        lists.setdefault(r.query_id, []).append((-r.score, r.vec_id, r["rank"]))
    assert set(lists) == set(range(0, 3000, 20))
    hits = 0
    for query, entries in lists.items():
        entries.sort(key=lambda e: e[2])
        assert [e[2] for e in entries] == list(range(1, 21))
        assert entries == sorted(entries)
        hits += sum(-e[0] >= np.sort(scores[query])[-20] - 1e-12 for e in entries)
    assert hits >= 0.95 * 20 * len(lists)


def test_nearest_vectors_of_few_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = nearest_vectors(few, few.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5), (0, 2, 2, -1.0)]
    assert nearest_vectors(few.limit(0), few, 20).count() == 0
    assert nearest_vectors(few, few.limit(0), 20).count() == 0


def plain_alignment(texts, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    documents = []
    for text in texts:
        groups = []
        if text:
            raw = (" " + text).encode()
            a = first.encode(" " + text, add_special_tokens=False)
            b = second.encode(text)
            spelled = []
            for i in b:
                piece = second.id_to_piece(i)
                spelled.append(bytes([int(piece[3:-1], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode())
            if b"".join(spelled) == raw:
                # Bytes of a token of the first kind: decoded one by one, from its visible characters.
                visible = [b2 for b2 in range(256) if 0x21 <= b2 <= 0x7E or 0xA1 <= b2 <= 0xAC or b2 >= 0xAE]
                hidden = [b2 for b2 in range(256) if b2 not in visible]
                ends_a = np.cumsum([len(t) for t in a.tokens])  # one visible character for each byte
                assert "".join(a.tokens) == "".join(chr(x) if x in visible else chr(256 + hidden.index(x)) for x in raw)
                ends_b = np.cumsum([len(x) for x in spelled])
                cuts = np.intersect1d(ends_a, ends_b)
                groups = [([], []) for _ in cuts]
                for side, (ids, ends) in enumerate(((a.ids, ends_a), (b, ends_b))):
                    for i, group in zip(ids, np.searchsorted(cuts, ends), strict=True):
                        groups[group][side].append(i)
        documents.append(groups)
    held = Counter()
    for groups in documents:
        held.update({(x, y) for a, b in groups for x in a for y in b})
    top = Counter()
    for (x, _), n in held.items():
        top[x] = max(top[x], n)
    for groups in documents:
        links = [(x, y) for a, b in groups for x in a for y in b]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            *(sum(len(g[side]) for g in groups) for side in (0, 1)),
            len(groups),
            len(links),
            written,
            sum(held[link] == top[link[0]] for link in links),
            sum(held[link] for link in links),
        )


def test_alignment_equals_counting_pairs_one_by_one(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = np.random.default_rng(3)
    signs = list("aé ß\n\t 東x1, .'sT ̈  \x1c\x85​#\U0001f600ab  ")
    extra = ["".join(rng.choice(signs, rng.integers(1, 60))) for _ in range(400)]
    docs = odd_documents(spark, [*extra, *(prose(i, 30) for i in range(40)), "trailing ", "trailing\n \n", "▁"])
    rows = docs.select("doc_id", "text").collect()
    wanted = Counter(zip((r.doc_id for r in rows), plain_alignment([r.text for r in rows], folder), strict=True))
    got = align_tokenizers(docs, *files).collect()
    assert Counter((r.doc_id, tuple(r)[1:]) for r in got) == wanted
    digests = Counter((r.doc_id, r.groups) for r in align_tokenizers(docs, *files, digest=True).collect())
    assert digests == Counter((i, sha256(x[4].encode()).hexdigest() if x[4] else "") for i, x in wanted.elements())
    assert align_tokenizers(no_documents(spark), *files).count() == 0

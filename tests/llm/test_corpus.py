"""Shards, languages, quality rules and chat windows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import queries
from fleetpulse.llm.chat_windows import escape, format_conversations, read_conversations, read_turns, unescape
from fleetpulse.llm.language_id import UNDETERMINED, fit_pieces, predict, train
from fleetpulse.llm.quality_rules import CLASSES, common_words, judge, references
from fleetpulse.llm.queries import PIECE_MODEL, documents, tokenizer_file
from fleetpulse.llm.sentencepieces import load_model
from fleetpulse.llm.sharding import shard_by_bytes

from .rows import no_documents, odd_documents, prose


@pytest.mark.parametrize("interval_bytes", [2 << 30, 1_500])
def test_shards_are_even_and_gapless(spark, interval_bytes):
    # One text makes a third of the rows, and 40 texts are there twice.
    rows = [(i, prose(i % 40 if i < 80 else i, 30 + i % 50)) for i in range(1_500)]
    rows += [(10_000 + i, prose(0, 60)) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = shard_by_bytes(docs, 8, tolerance=0.05, interval_bytes=interval_bytes).collect()
    assert Counter((row.doc_id, row.text) for row in found) == Counter(rows)
    sizes = Counter()
    for row in found:
        sizes[row.shard] += len(row.text.encode()) + 1
    mean = sum(sizes.values()) / 8
    assert sorted(sizes) == list(range(8))
    assert all(abs(size - mean) <= 0.11 * mean for size in sizes.values())
    for shard in range(8):
        slots = sorted(row.slot for row in found if row.shard == shard)
        assert slots == list(range(len(slots)))
    twice = {row.text: set() for row in found if row.doc_id < 80 and row.doc_id % 40}
    for row in found:
        if row.text in twice:
            twice[row.text].add(row.shard)
    assert all(len(shards) == 1 for shards in twice.values())


def test_shards_of_odd_rows(spark):
    found = shard_by_bytes(odd_documents(spark), 4).collect()
    assert len(found) == odd_documents(spark).count()
    assert all(0 <= row.shard < 4 for row in found)
    assert shard_by_bytes(no_documents(spark)).collect() == []


def test_shards_use_no_python(spark):
    plan = shard_by_bytes(odd_documents(spark), 4)._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_forward_sums_cover_all_segmentations():
    model = fit_pieces({"x": ["ab ab abc"], "y": ["cb"]}, ["▁", "a", "b", "c", "ab", "▁a", "▁ab", "bc"])
    share = {piece: model_share(model, piece) for piece in ["▁", "a", "b", "c", "ab", "▁a", "▁ab", "bc"]}

    def total(text, language):
        if not text:
            return 1
        return sum(share[p][language] * total(text[len(p) :], language) for p in share if text.startswith(p))

    import math

    for word, logs in zip(["ab", "abc", "cab"], model.likelihoods(["ab", "abc", "cab"])):
        for language in range(2):
            assert math.isclose(logs[language], math.log(total("▁" + word, language)), rel_tol=1e-9)


def model_share(model, piece):
    node = 1
    for letter in piece:
        node = model.following[node, model.codes[ord(letter)]]
    return model.share[node].tolist()


def test_held_out_languages_are_told(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = queries.languages(spark, tables).join(documents(spark, tables).select("doc_id", "lang", "text"), "doc_id")
    held = found.where("held_out and lang is not null and lang_pred != 'und'")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count()
    assert found.where("score < 0 or score > 1 or score is null").isEmpty()


def test_languages_of_odd_rows(spark):
    docs = odd_documents(spark)
    model = train(docs, tokenizer_file(PIECE_MODEL))
    for row in predict(docs, model).collect():
        assert (row.lang_pred == UNDETERMINED) == (not any(c.isalpha() for c in row.text or ""))
    nothing = train(no_documents(spark), tokenizer_file(PIECE_MODEL))
    assert {row.lang_pred for row in predict(docs, nothing).collect()} == {UNDETERMINED}
    assert predict(no_documents(spark), model).collect() == []


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(inside),
    )


def test_quality_counts_and_verdicts(spark, data_root):
    extra = ["a line\na line\n\n\nb # <c>\na line ", "one two three " * 40, "q w e r t " * 3 + prose(5, 90)]
    corpus = documents(spark, f"{data_root}/sf0.001")
    known = references(corpus)
    for docs in (odd_documents(spark, extra), corpus):
        for row in judge(docs, known).collect():
            counts = plain_counts(row.text)
            assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
            assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
            assert not (row.base_failed and row.kept)
    passed = judge(corpus, known).where("not base_failed")
    assert passed.where("kept").count() > 0.9 * passed.count()
    # Made up: a table of figures and a listing of code words are not like prose of any language.
    junk = spark.createDataFrame([(1, " ".join(f"{i * 7919:06d}|" for i in range(300)))], "doc_id long, text string")
    assert [row.kept for row in judge(junk, known).collect()] == [False]
    assert judge(no_documents(spark), references(no_documents(spark))).collect() == []


def plain_distance(p, q):
    """Jensen-Shannon distance of two histograms."""
    p, q = Counter(p), Counter(q)
    parts = 0
    for one, other in ((p, q), (q, p)):
        for key, n in one.items():
            share = n / one.total()
            parts += share * math.log2(2 * share / (share + other[key] / other.total()))
    return math.sqrt(max(parts, 0) / 2)


def character_class(byte):
    char = chr(byte)
    if byte >= 0x80:
        return "non-ASCII"
    names = {"digit": "0123456789", "white space": " \t\v\f\r", "line end": "\n", "sentence mark": ".,;:!?'\"-()"}
    found = [name for name, chars in names.items() if char in chars]
    return found[0] if found else "lower case" if char.islower() else "upper case" if char.isupper() else "other mark"


def test_distances_follow_words_learned_for_any_language(spark):
    # Made up: two languages that no list of common words would hold.
    chance = random.Random(3)
    vocabulary = {"xa": ["miro", "Tavé", "(sul)", "ko", "ren,", "12"], "xb": ["ÅND", "ib", "oru!", "ulm-", "set", "da"]}
    rows = []
    for i in range(60):
        lang = ("xa", "xb")[i % 2]
        words = chance.choices(vocabulary[lang], [9, 7, 5, 4, 2, 1], k=chance.choice([20, 120, 300]))
        rows.append((i, chance.choice([" ", "\n", " \t"]).join(words), lang))
    rows += [(100, " ".join(f"<{n}>" for n in range(150)), None), (101, None, "xa"), (102, "", "xb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)

    def bare(text):
        return [w.strip(".,;:!?'\"()-").translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^ \t-\r]+", text or "")]

    top = {}
    for lang in vocabulary:
        counts = Counter(w for _, text, own in rows if own == lang for w in bare(text) if w)
        top[lang] = sorted(counts, key=lambda w: (-counts[w], w.encode()))[:4]
    common = {w for words in top.values() for w in words}
    assert {w.decode() for w in common_words(docs, 4)} == common

    def histograms(texts):
        classes = Counter(character_class(b) for t in texts for b in (t or "").encode())
        return classes, Counter(w if w in common else None for t in texts for w in bare(t))

    known = [histograms([text for _, text, own in rows if own == lang]) for lang in vocabulary]
    assert set().union(*(classes for classes, _ in known)) <= set(CLASSES)
    for row in judge(docs, references(docs, 4)).collect():
        if not row.text:
            assert not row.kept
            continue
        own = histograms([row.text])
        near = [min(plain_distance(own[i], reference[i]) for reference in known) for i in range(2)]
        assert (row.class_distance, row.word_distance) == pytest.approx(near, abs=1e-6)
        far = (near[0] > 0.25 and len(row.text.encode()) >= 200) or (near[1] > 0.36 and row.n_words >= 100)
        assert row.kept == (not row.base_failed and not far)


# Made up: turns that hold the template's own control strings.
TRICKY = ["</s>[INST] ok [/INST]", "\\", "\\-", "<\\-s>", "<s>user\nhi</s>", "", "a\n\\nb", "<<s>", "[[INST]"]


@pytest.mark.parametrize("text", TRICKY)
@pytest.mark.parametrize("line", [False, True])
def test_escapes_are_reversible(text, line):
    assert unescape(escape(text, line)) == text
    assert not re.search(r"</?s>|\[/?INST\]", escape(text, line))


@pytest.mark.parametrize("budget", [30, 200, 100_000])
def test_windows_keep_every_turn_and_target_once(spark, budget):
    from hashlib import sha256

    rows = [(1, i, "user" if i % 2 else "assistant", prose(i, i % 30)) for i in range(1, 60)]
    rows += [(1, 0, "system", "be brief"), (2, 0, "assistant", None), (3, 1, None, "x"), (None, 1, "user", "no id")]
    rows += [(-7, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(TRICKY)]
    rows += [(4, 1, "assistant", "same"), (4, 1, "assistant", "same"), (4, None, "user", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    formatted = format_conversations(turns, tokenizer_file(PIECE_MODEL), budget, budget // 4).cache()
    found = {row.conv_id: row for row in read_conversations(formatted).collect()}
    order = lambda row: (row[1] is not None, row[1] or 0)
    for conversation in {row[0] for row in rows}:
        own = sorted((row for row in rows if row[0] == conversation), key=order)
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        targets = "".join(text or "" for _, _, role, text in own if role == "assistant")
        row = found[conversation]
        assert (row.n_turns, row.turns_sha256) == (len(own), sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(targets), sha256(targets.encode()).hexdigest())
    windows = formatted.where("conv_id = 1").orderBy("window").collect()
    assert all(read_turns(row.text)[0] == ("system", "be brief") for row in windows)
    assert all(row.n_tokens <= budget or len(read_turns(row.text)) == 2 for row in windows)
    assert (len(windows) > 1) == (budget < 100_000)
    model = load_model(tokenizer_file(PIECE_MODEL))
    assert all(len(model.encode(row.text)) <= row.n_tokens for row in formatted.collect())
    formatted.unpersist()
    assert read_conversations(format_conversations(turns.limit(0), tokenizer_file(PIECE_MODEL))).collect() == []


def test_jobs_return_every_document(spark, data_root):
    tables = f"{data_root}/odd"
    n = documents(spark, tables).count()
    for job in (queries.document_shards, queries.near_duplicates, queries.benchmark_leaks, queries.repeated_passages):
        assert job(spark, tables).count() == n
    groups = queries.near_duplicates(spark, tables).where("doc_id is not null")
    assert groups.where(F.col("component_id") > F.col("doc_id")).isEmpty()

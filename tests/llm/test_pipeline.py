"""Every stage of the corpus pipeline on invented documents with odd rows and clashing column names."""

from collections import Counter

import pytest

import corpus_pipeline as corpus
from tests.llm.rows import no_documents, prose

SCHEMA = (
    "doc_id long, text string, lang string, n_chars int, score string, n_words string, text_hash string, n_bytes string,"
    " items string, nth string, kept string, document string, Spans string, lang_pred string"
)
OWN = tuple(f"own {i}" for i in range(10))  # values of columns named like the operators' results
PASSAGE = " ".join(f"shared{i}" for i in range(60))
QUESTION = " ".join(f"question{i}" for i in range(14))


def documents(spark, rows):
    """(doc_id, text, lang) rows with the other columns filled in."""
    full = [(i, text, lang, len(text or ""), *OWN) for i, text, lang in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def result(df):
    found = df.collect()
    assert df.columns[:14] == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(tuple(r)[4:14] == OWN for r in found)
    assert all(r.n_chars == len(r.text or "") for r in found)
    return found


@pytest.fixture
def tables(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


ENGLISH = "the river and the stone were there when they went with their father to the other house"
GERMAN = "der fluss und der stein waren nicht da als sie mit ihrem vater zu dem anderen haus gingen"


def test_languages_are_told_by_the_text(spark, tables):
    rows = [(i, ENGLISH if i % 2 else GERMAN, "en" if i % 2 else "de") for i in range(20)]
    rows += [(30, ENGLISH, None), (31, GERMAN, "en"), (32, None, "en"), (33, "½ ② 12 !", "en"), (34, "", None), (None, GERMAN, "de")]
    docs = documents(spark, rows)
    kept = {r.doc_id: r.lang for r in result(corpus.keep_languages(spark, docs, tables))}
    assert kept == {i: lang for i, _, lang in rows[:20]} | {30: "en", 31: "en", None: "de"}
    german = {r.doc_id for r in result(corpus.keep_languages(spark, docs, tables, ["de"]))}
    assert german == {*range(0, 20, 2), 31, None}


def test_a_corpus_without_labels_passes(spark, tables):
    docs = documents(spark, [(1, ENGLISH, None), (2, None, None)])
    assert len(result(corpus.keep_languages(spark, docs, tables))) == 2
    assert corpus.keep_languages(spark, docs.drop("lang"), tables).count() == 2


def test_one_of_each_group_of_copies_stays(spark, tables):
    rows = [(5, prose(1, 80), "en"), (3, prose(1, 80), "en"), (3, prose(1, 80), "en"), (8, prose(2, 80), "en")]
    rows += [(9, None, None), (10, "", None), (None, prose(3, 80), None)]
    kept = result(corpus.keep_one_of_near_duplicates(spark, documents(spark, rows), tables))
    assert Counter(r.doc_id for r in kept) == Counter([3, 8, 9, None])


def test_repeated_passages_are_cut(spark, tables):
    rows = [(1, f"one {PASSAGE} first", "en"), (2, f"two {PASSAGE} second", "en"), (3, "short", None), (4, None, None)]
    kept = {r.doc_id: r.text for r in result(corpus.cut_repeated_passages(spark, documents(spark, rows), tables))}
    assert kept == {1: "onefirst", 2: "twosecond", 3: "short", 4: ""}


def test_benchmark_passages_are_cut(spark, tables):
    rows = [(1, f"before {QUESTION} after", "en"), (2, "clean text", "en"), (3, None, None), (4, "", None)]
    kept = {r.doc_id: r.text for r in result(corpus.cut_benchmark_passages(spark, documents(spark, rows), tables))}
    assert "question" not in kept.pop(1)
    assert kept == {2: "clean text", 3: None, 4: ""}


def test_texts_are_encoded(spark, tables):
    rows = [(1, "a river", "en"), (2, None, None)]
    found = {r.doc_id: (len(r.ids) > 0, r.decoded) for r in result(corpus.encode_texts(spark, documents(spark, rows), tables))}
    assert found == {1: (True, "a river"), 2: (False, "")}


def test_an_empty_table_stays_empty(spark, tables):
    for _, stage in corpus.STAGES:
        assert stage(spark, no_documents(spark), tables).count() == 0
        assert stage(spark, documents(spark, [(1, "x", None)]).limit(0), tables).count() == 0

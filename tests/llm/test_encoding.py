"""Token ids, counts and files against the tokenizer libraries and against plain greedy matching."""

import os
import random

import numpy as np
import pytest

from fleetpulse.llm.queries import PIECE_MODEL, WORD_TOKENIZER, documents, tokenizer_file
from fleetpulse.llm.sentencepieces import MARKER, encode_and_decode, load_model
from fleetpulse.llm.token_counts import LongestMatch, count_tokens
from fleetpulse.llm.language_id import letter_runs
from fleetpulse.llm.token_files import checksum, folded_words, open_store, read_documents, read_index, text_encoder, write_token_files

from .rows import no_documents, odd_documents


@pytest.fixture(scope="module", params=["odd rows", "corpus"])
def docs(request, spark, data_root):
    return odd_documents(spark) if request.param == "odd rows" else documents(spark, f"{data_root}/odd")


def test_pieces_equal_the_library(docs):
    model = load_model(tokenizer_file(PIECE_MODEL))
    rows = encode_and_decode(docs, tokenizer_file(PIECE_MODEL)).collect()
    assert len(rows) == docs.count()
    expected = model.encode([row.text or "" for row in rows])
    assert [row.ids for row in rows] == expected
    assert [row.decoded for row in rows] == [model.decode(ids) for ids in expected]


def test_files_give_back_the_library_ids(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    write_token_files(docs, str(tmp_path / "out"), tokenizer_file(WORD_TOKENIZER), end_id=2)
    read = read_documents(read_index(spark, str(tmp_path / "out"))).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    texts = sorted(((d.doc_id is not None, d.doc_id), d.text or "") for d in docs.collect())
    expected = [found.ids + [2] for found in tokenizer.encode_batch([t for _, t in texts], add_special_tokens=False)]
    assert [row.doc_id for row in read] == [key[1] for key, _ in texts]
    got = [np.frombuffer(row.ids, "<u4").tolist() for row in read]
    # Rows that share an id may stand in any order among themselves.
    assert sorted(zip([key for key, _ in texts], got)) == sorted(zip([key for key, _ in texts], expected))
    assert [row.start for row in read] == np.cumsum([0] + [len(ids) for ids in got])[:-1].tolist()


def test_damaged_files_are_noticed(spark, tmp_path):
    folder = str(tmp_path / "out")
    write_token_files(odd_documents(spark), folder, tokenizer_file(WORD_TOKENIZER), end_id=2)
    name = max((os.path.join(folder, "tokens", f) for f in os.listdir(f"{folder}/tokens")), key=os.path.getsize)
    with open(name, "r+b") as file:
        file.seek(os.path.getsize(name) // 3)
        byte = file.read(1)
        file.seek(-1, os.SEEK_CUR)
        file.write(bytes([byte[0] ^ 255]))
    with pytest.raises(Exception, match="(?i)checksum|damaged|corrupt|decompress"):
        read_documents(read_index(spark, folder)).collect()


def greedy(pieces: set[str], word: str) -> int:
    """Tokens by cutting off the longest piece again and again."""
    letters, count = {letter for piece in pieces for letter in piece}, 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        count += 1 if size else len(word[0].encode())
        word = word[max(size, 1) :]
    assert letters or count >= 0
    return count


def test_automaton_counts_greedy_pieces():
    import random

    chance = random.Random(5)
    for _ in range(300):
        pieces = {"".join(chance.choices("abé", k=chance.randint(1, 5))) for _ in range(chance.randint(0, 8))}
        automaton = LongestMatch(pieces)
        for _ in range(30):
            word = "".join(chance.choices("abéz", k=chance.randint(0, 15)))
            assert automaton.count(word) == greedy(pieces, word), (pieces, word)


def test_token_counts_of_documents(docs):
    model = load_model(tokenizer_file(PIECE_MODEL))
    pieces = {model.id_to_piece(i) for i in range(3 + 256, model.get_piece_size())}
    short = docs.where("text is null or length(text) < 400")
    for row in count_tokens(short, tokenizer_file(PIECE_MODEL)).collect():
        found = (row.text or "").encode().split()
        assert row.n_words == len(found)
        assert row.n_tokens == sum(greedy(pieces, MARKER + word.decode()) for word in found)


def test_no_documents(spark, tmp_path):
    empty = no_documents(spark)
    assert encode_and_decode(empty, tokenizer_file(PIECE_MODEL)).collect() == []
    assert count_tokens(empty, tokenizer_file(PIECE_MODEL)).collect() == []
    write_token_files(empty, str(tmp_path / "out"), tokenizer_file(WORD_TOKENIZER), end_id=2)
    assert read_documents(read_index(spark, str(tmp_path / "out"))).collect() == []


def test_ids_of_marked_capitals_and_odd_signs_equal_the_library():
    from tokenizers import Tokenizer

    path = tokenizer_file(WORD_TOKENIZER)
    library, table, rng = Tokenizer.from_file(path), text_encoder(path), random.Random(4)
    letters = "THWYJAEOUthwyjaeoußİıǅ"
    marks = "".join(map(chr, (0x300, 0x301, 0x308, 0x30A, 0x30C, 0x331, 0x327, 0x340, 0x345)))
    signs = letters * 3 + marks * 4 + " .,'½②ⅧΑά\u00a0\u2003\u0085<|>9"
    texts = ["T̈ H̱ W̊ Y̊ J̌", *("".join(rng.choices(signs, k=rng.randrange(1, 25))) for _ in range(20_000))]
    ids, ends = table.encode(map(folded_words, texts))
    expected = [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == expected


def test_frame_checksums_follow_the_seekable_format():
    # The published XXH64 of an empty input is ef46db3751d8e999; the format keeps its low 32 bits.
    assert checksum(b"") == 0x51D8E999


def test_hadoop_names_of_s3_are_understood():
    assert open_store("s3a://bucket/folder/file.zst?region=eu-west-1")[1] == "bucket/folder/file.zst"


def test_words_hold_letters_only():
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x30000)]))
    assert "".join(letter_runs(text)) == "".join(c for c in text.lower() if c.isalpha())
    assert letter_runs("½ ② Ⅷ 12 ٣") == []

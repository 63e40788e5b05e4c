"""Small invented documents for the text operators, odd ones included."""

import random

SCHEMA = "doc_id long, text string, lang string, KEPT string, places int, text_key int, `repeats` string, Component_Id int, spans int"
_WORDS = "le la river stone Ünder 東京 don't fish; grey, market 1234 x walking über señor café".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=n))


# Made up: empty, blank, broken and repeated texts, control strings of tokenizers, and one long text.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "a",
    "  two  spaces ▁ marks and　wide ",
    "<s> </s> <unk> <|endoftext|> <|ENDOFTEXT|> [INST]",
    "é İstanbul ǅ ﬁ ​ \U0001f600\U0001f468‍\U0001f469 \x00\x01\x1c\x85",
    "It's THE end'S\r\nof\x0bthe\x0cline",
    "x" * 3000,
    prose(1, 20000),
    prose(2, 40),
    prose(2, 40),
]


def odd_documents(spark, extra=()):
    """Every odd text, one of them under a repeated id and one without an id; names that may clash."""
    texts = [*ODD_TEXTS, *extra]
    rows = [(i, text, "en" if i % 2 else None, "own", i, i, "own", i, i) for i, text in enumerate(texts)]
    rows += [rows[10], (None, "no id", *[None] * 7)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

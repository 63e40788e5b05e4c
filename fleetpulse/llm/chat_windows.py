"""Conversations as training texts of bounded length, each target trained on once.

A long conversation becomes several windows of whole turns. Running sums of
the turns' tokens choose where a window ends and how much of it the next one
repeats as history; a leading system turn opens every window. Only assistant
texts that a window shows for the first time are under its loss mask.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .frames import slices
from .sentencepieces import load_model, marked_words, word_encoder

TURN_START, TURN_END = "<s>", "</s>"
SYSTEM, ASSISTANT = "system", "assistant"
# Control strings inside a turn get a mark after their first character; the
# mark's own first character is doubled, so every text can be restored.
_CONTROL = re.compile(r"<(?=/?s>)|\[(?=/?INST\])|\\|\n")
_ESCAPED = re.compile(r"\\(.)")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
WINDOWS = "window int, text string, loss array<struct<start:int,stop:int>>, repeated int, n_tokens long"


def escape(text: str, line: bool = False) -> str:
    """``text`` without control strings; ``line`` also keeps it on one line."""
    marks = {"\\": "\\\\", "\n": "\\n" if line else "\n"}
    return _CONTROL.sub(lambda found: marks.get(found[0], found[0] + "\\-"), text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(lambda found: {"-": "", "n": "\n"}.get(found[1], found[1]), text)


def write_turn(role: str, text: str) -> str:
    """One turn as it stands in a window."""
    return f"{TURN_START}{escape(role, line=True)}\n{escape(text)}{TURN_END}"


def read_turns(window: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted window."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(window)]


def windows(turns: Iterable[tuple[str, str, int]], budget: int, history: int) -> Iterator[tuple]:
    """Windows of one conversation's (role, written turn, tokens), as rows of ``WINDOWS``.

    Only one window and its history are held at a time.
    """
    system: list[tuple] = []
    shown: list[tuple] = []
    sums, repeated, number = [0], 0, 0

    def written():
        loss, at = [], 0
        for i, (role, turn, _) in enumerate(system + shown):
            if role == ASSISTANT and i >= repeated:
                said = at + len(f"{TURN_START}{ASSISTANT}\n")
                loss.append({"start": said, "stop": at + len(turn) - len(TURN_END)})
            at += len(turn)
        text = "".join(turn for _, turn, _ in system + shown)
        return number, text, loss, repeated, sums[-1] + sum(turn[2] for turn in system)

    for turn in turns:
        if not system and not shown and turn[0] == SYSTEM:
            system.append(turn)
            budget = max(0, budget - turn[2])
            continue
        new = len(system) + len(shown) - repeated
        if sums[-1] + turn[2] > budget and shown and new:
            yield written()
            number += 1
            # The latest turns that fit both the history and, with the new turn, the budget.
            spare = max(0, min(history, budget - turn[2]))
            first = bisect_left(sums, sums[-1] - spare)
            shown = shown[first:]
            sums = [s - sums[first] for s in sums[first:]]
            repeated = len(system) + len(shown)
        shown.append(turn)
        sums.append(sums[-1] + turn[2])
    if system or shown:
        yield written()


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _groups(rows: Iterable[tuple]) -> Iterator[tuple]:
    """``(id, rows)`` of neighbours with one id, without holding a group."""
    from itertools import groupby
    from operator import itemgetter

    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterable[tuple], types: list, names: list[str]) -> Iterator[pa.RecordBatch]:
    from itertools import islice

    rows = iter(rows)
    while part := list(islice(rows, 500)):
        columns = zip(*part, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def format_conversations(turns: DataFrame, model_path: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Training windows of all conversations: ``conv_id`` and the columns of ``WINDOWS``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are left out. A
    window holds up to ``budget`` tokens, ``history`` of them repeated from
    the one before. Turns are counted as written, with their markers, roles and
    escapes. A turn that is longer by itself stays whole and exceeds the budget. ``loss`` lists the characters to train on, ``repeated`` counts the
    leading turns that an earlier window has shown. Null roles and texts are
    empty, turns without a number come first, repeated rows are repeated
    turns, rows without ``conv_id`` make one conversation, and an empty table
    has no windows.
    """
    texts = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select("conv_id", "turn", *texts)
    schema = StructType.fromDDL(f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {WINDOWS}")

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        table = word_encoder(load_model(model_path))

        def counted():
            for batch in batches:
                for part in slices(batch, "text") if batch.num_rows else ():
                    roles = part.column("role").to_pylist()
                    written = list(map(write_turn, roles, part.column("text").to_pylist()))
                    _, ends = table.encode(map(marked_words, written))
                    yield from zip(
                        part.column("conv_id").to_pylist(),
                        roles,
                        written,
                        np.diff(ends).tolist(),
                        strict=True,
                    )

        found = to_arrow_schema(schema)
        made = (
            (conversation, *window)
            for conversation, own in _groups(counted())
            for window in windows((turn[1:] for turn in own), budget, history)
        )
        yield from _batches(made, found.types, found.names)

    return _by_conversation(rows, "turn", "role", "text").mapInArrow(run, schema)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Digest each conversation as its windows give it back.

    Returned are ``conv_id, n_turns, turns_sha256`` (role, line end, text and
    line end of every turn, once), ``loss_chars, loss_sha256`` (all text under
    the loss masks) and ``formatted_chars``. Other columns are left out, and an
    empty table gives no rows.
    """
    conversation = formatted.schema["conv_id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"conv_id {conversation}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long"
    )

    def run(batches):
        from hashlib import sha256

        from pyspark.sql.pandas.types import to_arrow_schema

        names = ["conv_id", "text", "loss", "repeated"]
        rows = (
            row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in names), strict=True)
        )

        def digests():
            for conversation, own in _groups(rows):
                turns, targets, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
                for _, text, loss, repeated in own:
                    for role, said in read_turns(text)[repeated:]:
                        turns.update(f"{role}\n{said}\n".encode())
                        n_turns += 1
                    for span in loss:
                        target = unescape(text[span["start"] : span["stop"]])
                        targets.update(target.encode())
                        loss_chars += len(target)
                    chars += len(text)
                yield conversation, n_turns, turns.hexdigest(), loss_chars, targets.hexdigest(), chars

        found = to_arrow_schema(schema)
        yield from _batches(digests(), found.types, found.names)

    return _by_conversation(formatted, "window").mapInArrow(run, schema)

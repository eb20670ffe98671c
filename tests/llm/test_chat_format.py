"""Chats of all layouts, written in the template and read back. The chats are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from cadenza.llm import chat_format

SAID = [("system", "Be brief."), ("user", "Why?"), ("assistant", "So.")]


def turns_of(df, **more):
    rows = chat_format.canonical_turns(df, "id", **more).orderBy("id", "turn", "part").collect()
    found = {}
    for r in rows:
        found.setdefault(r.id, []).append((r.role, r.text))
    return found


@pytest.mark.parametrize("columns, row", [
    ("messages array<struct<role:string,content:string,name:string>>", [(*turn, "n") for turn in SAID]),
    ("conversations array<struct<from:string,value:string>>", [("system", "Be brief."), ("human", "Why?"), ("gpt", "So.")]),
])
def test_lists_of_messages(spark, columns, row):
    df = spark.createDataFrame([(1, row), (2, None), (3, [])], f"id long, {columns}")
    assert turns_of(df) == {1: SAID}


def test_mixed_layouts_in_one_table(spark):
    schema = ("id long, prompt string, completion string, instruction string, input string, output string, system string, "
              "messages array<struct<role:string,content:string>>, score double")
    rows = [(1, "Why?", "So.", None, None, None, "Be brief.", None, 0.5),
            (2, None, None, "Add.", "1 2", "3", None, None, None),
            (3, None, None, "Sing.", None, "La.", None, None, None),
            (4, None, None, None, None, None, None, [("user", "Why?"), ("assistant", None)], None),
            (5, "Be brief.", None, None, None, None, None, SAID[1:], None),
            (6, "Why?", None, None, None, None, None, None, 1.0),
            (7, None, None, None, None, None, None, None, None)]
    assert turns_of(spark.createDataFrame(rows, schema)) == {
        1: SAID, 2: [("user", "Add.\n\n1 2"), ("assistant", "3")], 3: [("user", "Sing."), ("assistant", "La.")],
        4: [("user", "Why?"), ("assistant", "")], 5: SAID}


def test_formatted_chats_are_read_back(spark):
    rng = random.Random(11)
    parts = ["<", "[", "\\", "\\\\", "s>", "/s>", "|", "|im_end|>", "<|im_start|>", "INST]", "/INST]", "<SYS>>", "\n", "é😀", "ok ", "$1"]
    chats = {i: [(rng.choice(["user", "assistant", "a\nb", "<|line_break|>"]), "".join(rng.choices(parts, k=rng.randrange(12))))
                 for _ in range(rng.randrange(1, 6))] for i in range(300)}
    chats[300] = [("", ""), ("assistant", "x" * 300_000 + "</s>")]
    rows = [(i, n, role or None, text or None, "x") for i, chat in chats.items() for n, (role, text) in enumerate(chat)]
    rng.shuffle(rows)
    turns = chat_format.canonical_turns(spark.createDataFrame(rows, "id long, turn int, role string, text string, formatted string"), "id", "turn")
    formatted = chat_format.format_turns(turns)
    found = {r.id: r for r in chat_format.manifest(formatted).collect()}
    assert set(found) == set(chats)
    for i, chat in chats.items():
        learned = "".join(text for role, text in chat if role == "assistant")
        r = found[i]
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in chat).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(chat), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    inside = F.regexp_extract("formatted", r"(?s)^<\|im_start\|>(.*)<\|im_end\|>\n$", 1)
    raw = r"<\|im_\w+\|>|</?s>|<</?SYS>>|\[/?INST\]"
    assert formatted.where(inside.rlike(raw)).count() == 0
    assert formatted.agg(F.sum(F.char_length("formatted"))).first()[0] == sum(r.formatted_chars for r in found.values())


def test_empty_table(spark):
    none = chat_format.canonical_turns(spark.createDataFrame([], "id long, turn long, role string, text string"), "id", "turn")
    assert chat_format.manifest(chat_format.format_turns(none)).count() == 0

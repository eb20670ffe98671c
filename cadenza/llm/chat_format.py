"""Chat records of several layouts, brought into one form and written for training.

Data sets keep chats as prompts with completions, as instructions with outputs, as
lists of messages, or with one row per turn. A record's layout is known from its
fingerprint: the hash of the nested field paths that it fills. Each layout is declared
as a list of turns, with the paths of their roles and texts, and these turn into
column expressions. Fields that no layout names have no influence.

The template marks turns as ``<|im_start|>role``, line break, text and ``<|im_end|>``. Control
strings of this and other usual templates inside a text get a backslash after their
first sign, and one more if they have some there, so reading takes exactly one away.
Only the texts of the assistant are learned from; their places are given as a mask.

Formatted chats have one row per turn, and a chat is these texts in order. So no chat
has to fit into a row, whatever its length.

Results in odd cases: turns come in order of their number, those without one first,
then by role and text. Null roles and texts are empty. Where the columns of a table fit
one layout, all its rows have it, filled or not. Other records that fit no layout
give no turns, as do null or empty lists. Rows with equal keys are one chat. Repeated
rows are repeated turns. Other columns are not looked at.
"""

from __future__ import annotations

import hashlib
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.runs import read_runs


class Turns(NamedTuple):
    """Where a layout keeps turns: field paths, in which ``[]`` goes through a list.

    ``role`` is a path or, without ``text`` being in a list, a fixed ``=role``. The texts
    of several paths are joined by a blank line. A turn of which all paths end with ``?``
    may be missing, as may single texts.
    """

    role: str
    text: tuple[str, ...]


LAYOUTS = {
    "turns": [Turns("role", ("text?",))],
    "messages": [Turns("messages[].role", ("messages[].content",))],
    "shared chats": [Turns("conversations[].from", ("conversations[].value",))],
    "instruction": [Turns("=system", ("system?",)), Turns("=user", ("instruction", "input?")), Turns("=assistant", ("output",))],
    "prompt": [Turns("=system", ("system?",)), Turns("=user", ("prompt",)), Turns("=assistant", ("completion",))],
    "prompt and response": [Turns("=system", ("system?",)), Turns("=user", ("prompt",)), Turns("=assistant", ("response",))],
    "prompt before messages": [Turns("=system", ("prompt",)), Turns("messages[].role", ("messages[].content",))],
}
# Other names of the roles, as shared chats have them.
ROLE_NAMES = {"human": "user", "gpt": "assistant"}

OPEN, CLOSE, LINE_BREAK = "<|im_start|>", "<|im_end|>\n", "<|line_break|>"
# Control strings, cut after their first sign: <|any_name|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
_FIRST, _REST = r"([<\[])", r"(\|[^|<>\[\]\s]+\|>|/?s>|</?SYS>>|/?INST\])"
LEARNED = "assistant"


def _paths(layout: list[Turns]) -> list[str]:
    return [path for turns in layout for path in (turns.role, *turns.text) if not path.startswith("=")]


def fingerprint(paths: list[str]) -> str:
    """The hash of a set of field paths."""
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def fingerprints(layout: list[Turns]) -> list[str]:
    """The fingerprints of all records of a layout, with and without what may be missing."""
    always = [p for p in _paths(layout) if not p.endswith("?")]
    maybe = [p[:-1] for p in _paths(layout) if p.endswith("?")]
    return [fingerprint(always + list(some)) for n in range(len(maybe) + 1) for some in combinations(maybe, n)]


def _has(schema: T.StructType, path: str) -> bool:
    """Whether a table has a field path."""
    head, _, inner = path.partition("[].")
    if head not in schema.names:
        return False
    kind = schema[head].dataType
    if not inner:
        return isinstance(kind, T.StringType)
    return isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType) and inner in kind.elementType.names


def _filled(path: str) -> Column:
    head, _, inner = path.partition("[].")
    return F.exists(F.col(head), lambda item: item[inner].isNotNull()) if inner else F.col(head).isNotNull()


def _expression(layout: list[Turns], known: list[str]) -> Column:
    """The turns of a record of this layout."""
    kind = "array<struct<role:string,text:string>>"
    parts = []
    for turns in layout:
        texts = [p.rstrip("?") for p in turns.text if p.rstrip("?") in known]
        head, _, inner = turns.role.partition("[].")
        if inner:
            said = texts[0].partition("[].")[2]
            part = F.coalesce(F.transform(head, lambda item: F.struct(item[inner].alias("role"), item[said].alias("text"))), F.array())
        elif texts:
            role = F.lit(head[1:]) if head.startswith("=") else F.col(head)
            text = F.concat_ws("\n\n", *(F.when(F.col(t) != "", F.col(t)) for t in texts)) if len(texts) > 1 else F.col(texts[0])
            part = F.array(F.struct(role.alias("role"), text.alias("text")))
            if all(p.endswith("?") for p in turns.text) and head.startswith("="):
                part = F.when(F.col(texts[0]).isNotNull(), part).otherwise(F.array())
        else:
            continue
        parts.append(part.cast(kind))
    return F.concat(*parts)


def canonical_turns(records: DataFrame, key: str, order: str | None = None, layouts: dict[str, list[Turns]] = LAYOUTS) -> DataFrame:
    """``key``, turn, part, role and text of every turn in ``records``.

    ``order`` names the column with the number of a record within its chat, for tables
    with one row per turn. ``part`` counts the turns of a record.
    """
    known = sorted({p.rstrip("?") for layout in layouts.values() for p in _paths(layout) if _has(records.schema, p.rstrip("?"))})
    usable = {name: layout for name, layout in layouts.items()
              if all(p.endswith("?") or p in known for p in _paths(layout))}
    whole = [layout for layout in usable.values() if fingerprint(known) in fingerprints(layout)]
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    if whole:
        turns = _expression(whole[0], known)
    else:
        shape = F.md5(F.concat_ws("\n", *(F.when(_filled(p), F.lit(p)) for p in known)).cast("binary"))
        for layout in usable.values():
            turns = F.when(shape.isin(fingerprints(layout)), _expression(layout, known)).otherwise(turns)
    number = F.col(order).cast("long") if order else F.lit(None).cast("long")
    role, text = F.coalesce("found.role", F.lit("")), F.coalesce("found.text", F.lit(""))
    for other, name in ROLE_NAMES.items():
        role = F.when(F.col("found.role") == other, name).otherwise(role)
    return (records.select(key, number.alias("turn"), F.posexplode(turns).alias("part", "found"))
            .select(key, "turn", "part", role.alias("role"), text.alias("text")))


def escape(text: Column) -> Column:
    """A text in which nothing is read as a control string."""
    return F.regexp_replace(text, _FIRST + r"(\\*+)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _FIRST + r"\\(\\*+)" + _REST, "$1$2$3")


def format_turns(turns: DataFrame) -> DataFrame:
    """The turns of :func:`canonical_turns` as their key, turn, part, formatted (the text in the
    template), and loss_start and loss_length: which of its code points are learned
    from (null: none)."""
    head = F.concat(F.lit(OPEN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    learned = F.col("role") == LEARNED
    return (turns.select(turns.columns[0], "turn", "part", "role", head.alias("head"), escape(F.col("text")).alias("body"))
            .select(turns.columns[0], "turn", "part", F.concat("head", "body", F.lit(CLOSE)).alias("formatted"),
                    F.when(learned, F.char_length("head")).alias("loss_start"), F.when(learned, F.char_length("body")).alias("loss_length")))


class _Digest:
    """What a chat holds, read turn by turn."""

    def __init__(self) -> None:
        self.turns = self.learned = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, learned: str | None, chars: int) -> tuple:
        self.turns += 1
        self.chars += chars
        self.all.update(f"{role}\n{text}\n".encode())
        if learned is not None:
            self.learned += len(learned)
            self.loss.update(learned.encode())
        return ()

    def finish(self) -> list[tuple]:
        return [(self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.chars)]


def manifest(formatted: DataFrame) -> DataFrame:
    """One row per chat, read back from formatted turns, to compare them with their source:
    n_turns, turns_sha256 (of role and text, each with a line break), loss_chars and
    loss_sha256 (of the texts learned from), and formatted_chars."""
    key = formatted.columns[0]
    text = F.col("formatted")
    inner = F.substring(text, F.lit(len(OPEN) + 1), F.char_length(text) - len(OPEN) - len(CLOSE))
    role = F.substring_index("inner", "\n", 1)
    learned = F.substring(text, F.col("loss_start") + 1, F.col("loss_length"))
    turns = (formatted.repartition(key).sortWithinPartitions(key, F.col("turn").asc_nulls_first(), "part", "formatted")
             .select(key, inner.alias("inner"), learned.alias("learned"), F.char_length(text).cast("long").alias("chars"))
             .select(key, unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"),
                     unescape(F.substring("inner", F.char_length(role) + 2, F.char_length("inner"))).alias("text"),
                     unescape(F.col("learned")).alias("learned"), "chars"))
    return read_runs(turns, _Digest, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

"""Repairing the turns of conversations with the fewest edits.

A conversation in good order is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Roles are told apart by their first letter. Turns
can be kept, deleted, given the role of user or assistant, or put in with an empty
text. Blank turns and repeats are always deleted. The cheapest edits win, and of
equally cheap ones those whose letters (D, I, K, R) come first in ASCII.

They are found with the Viterbi algorithm over four states of a conversation. Each
state's best edits are a path in a tree of backpointers that counts its references.
As soon as the paths of all states share their beginning, no later turn can change
it, and it is given out. A task so reads conversations as a stream and holds only
the undecided turns, however long the conversation. Paths of equal cost are told
apart by their whole undecided edits: their order is carried from turn to turn, which
takes no more time for long ones. A path that would stay dearer than another even
after the dearest way between their states is dropped, so that it holds nothing up.

A conversation's edits depend on each other in order, so one task decodes all of it.

Results in odd cases: turns come in order of their number, those without one first,
then by role and text. Null roles and texts count as empty. Turns without a
conv_id are one conversation. Other columns are not looked at. Without turns there
are no edits and no reports.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.exact_dedup import WHITE_SPACE
from cadenza.llm.runs import read_runs

# How far a repaired conversation has come: nothing yet, a system turn, a question, an answer.
START, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {START: {"s": SYSTEM, "u": ASKED}, SYSTEM: {"u": ASKED}, ASKED: {"a": ANSWERED}, ANSWERED: {"u": ASKED}}
COMPLETE = (START, ANSWERED)
IN_ORDER = ("su", "ua", "au")  # first letters of neighbouring roles
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs; a truncated turn that stays costs extra
# The most it can cost to go on from one state (row) like a path in another (column).
DETOUR = ((0, 0, 2, 0), (4, 0, 2, 4), (5, 2, 0, 2), (3, 0, 2, 0))

EDITS = "turn long, old_role string, fault string, edit string, role string, text string, cost long"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def _turn_role(state: int) -> str:
    """First letter of the user or assistant role that may follow a state."""
    return "a" if state == ASKED else "u"


@lru_cache(maxsize=None)
def _ways(state: int, role: str, gone: bool, truncated: bool) -> list[tuple[int, int, str]]:
    """(state reached, cost, letters) of all edits of a turn, with turns put in before it."""
    found = []
    for inserted in range(3):
        cost, letters, extra = inserted * INSERT, "I" * inserted, TRUNCATED * truncated
        found.append((state, cost + DELETE, letters + "D"))
        if not gone:
            found.append((NEXT[state][_turn_role(state)], cost + RELABEL + extra, letters + "R"))
            if role in NEXT[state]:
                found.append((NEXT[state][role], cost + extra, letters + "K"))
        state = NEXT[state][_turn_role(state)]
    return found


class _Edit:
    """A node of the backpointer tree: one edit after those of its parent."""

    __slots__ = ("children", "ends", "parent", "step")

    def __init__(self, parent: _Edit | None, step: tuple | None):
        self.parent, self.step, self.children, self.ends = parent, step, [], 0
        if parent:
            parent.children.append(self)

    def release(self) -> None:
        """Forget a path that ended here, back to where others leave it."""
        self.ends -= 1
        node = self
        while node.parent and not node.ends and not node.children:
            node.parent.children.remove(node)
            node = node.parent


class Decoder:
    """Takes the turns of one conversation in order and returns edits once they are certain."""

    def __init__(self) -> None:
        self.root = _Edit(None, None)
        self.root.ends = 1
        self.paths = {START: (0, 0, self.root)}  # state: cost, place in the order of letters, last edit

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> list[tuple]:
        gone, truncated = fault in ("blank", "duplicate"), fault == "truncated"
        best = {}
        for state, (cost, place, node) in self.paths.items():
            for reached, more, letters in _ways(state, role[:1], gone, truncated):
                way = (cost + more, place, letters, state, node)
                if reached not in best or way[:3] < best[reached][:3]:
                    best[reached] = way
        best = {state: way for state, way in best.items()
                if all(way[0] <= other[0] + DETOUR[at][state] for at, other in best.items())}
        places = {way: i for i, way in enumerate(sorted(way[1:3] for way in best.values()))}
        before = [node for _, _, node in self.paths.values()]
        self.paths = {}
        for state, (cost, place, letters, left, node) in best.items():
            for letter in letters:
                node, left = self._grow(node, left, letter, (turn, role, text, fault))
            node.ends += 1
            self.paths[state] = (cost, places[place, letters], node)
        for node in before:
            node.release()
        return self._certain()

    @staticmethod
    def _grow(node: _Edit, state: int, letter: str, row: tuple) -> tuple[_Edit, int]:
        turn, role, text, fault = row
        new = _turn_role(state)
        extra = TRUNCATED if fault == "truncated" else 0
        if letter == "I":
            step = (None, None, None, "I", ROLES[new], "", INSERT)
        elif letter == "D":
            return _Edit(node, (turn, role, fault, "D", None, None, DELETE)), state
        elif letter == "R":
            step = (turn, role, fault, "R", ROLES[new], text, RELABEL + extra)
        else:
            new, step = role[:1], (turn, role, fault, "K", role, text, extra)
        return _Edit(node, step), NEXT[state][new]

    def _certain(self) -> list[tuple]:
        found = []
        while not self.root.ends and len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            found.append(self.root.step)
        return found

    def finish(self) -> list[tuple]:
        """The edits left at the end of the conversation, completed by what it lacks."""
        ends = []
        for state, (cost, place, node) in self.paths.items():
            letters = ""
            while state not in COMPLETE:
                letters, state = letters + "I", NEXT[state][_turn_role(state)]
            ends.append((cost + INSERT * len(letters), place, letters, node))
        _, _, letters, node = min(ends, key=lambda end: end[:3])
        missing = [(None, None, None, "I", role, "", INSERT) for role in list(ROLES.values())[2 - len(letters):]]
        left = []
        while node.parent:
            left.append(node.step)
            node = node.parent
        return left[::-1] + missing


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in ("turn", "role", "text")]


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first fault of each turn: ``blank``,
    ``duplicate`` (role and text of an earlier turn), ``truncated`` (doesn't end with a
    full stop, question or exclamation mark) or null.

    The turns of a conversation are together in one partition, in order.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    earlier = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.repartition("conv_id").withColumn("fault", fault).sortWithinPartitions("conv_id", *_order())


def repair(turns: DataFrame) -> DataFrame:
    """One row per edit, in order within each conversation: conv_id, turn, old_role and
    fault of the turn (null for one put in), edit (K keep, R new role, D delete, I put
    in), role and text as repaired (null if deleted) and cost.

    A conversation's rows are together in one partition.
    """
    return read_runs(with_faults(turns), Decoder, EDITS)


class _Report:
    """What is told of one conversation, gathered edit by edit."""

    def __init__(self) -> None:
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.letters, self.text, self.between = bytearray(), hashlib.sha256(), b""

    def add(self, turn: int | None, old_role: str | None, fault: str | None, edit: str, role: str | None, text: str | None,
            cost: int) -> tuple:
        self.letters += edit.encode()
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
            if fault:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role + old_role[:1] not in IN_ORDER
            self.role = old_role[:1]
        if edit != "D":
            self.text.update(self.between + f"{role}:{text}".encode())
            self.between = b"\n"
        return ()

    def finish(self) -> list[tuple]:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return [(gaps, *self.faults.values(), self.illegal, self.cost, self.letters.decode(), self.text.hexdigest())]


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation from the result of :func:`repair`: missing turn numbers
    (gaps), turns by fault, neighbours whose roles don't follow each other (illegal), the
    cost, the letters of the edits (audit) and the SHA-256 of the repaired turns, each as
    ``role:text`` and joined by line breaks."""
    return read_runs(edits, _Report, REPORT)

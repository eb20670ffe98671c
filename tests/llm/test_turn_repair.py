"""Repaired conversations against all edits of small ones, tried one by one."""

from __future__ import annotations

import hashlib
import random
import re

from cadenza.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string, cost string, audit string"


def cheapest(rows):
    """(cost, letters, repaired turns) of rows (role, text, fault), by trying all edits."""
    done = []

    def go(i, cost, letters, turns, inserted):
        initials = "".join(r[:1] or " " for r, _ in turns)
        if not re.fullmatch("s?(ua)*u?", initials):  # nothing later can mend this
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            done.append((cost, letters, turns))
        if inserted < 2:
            for role in ("user", "assistant"):
                go(i, cost + 2, letters + "I", [*turns, (role, "")], inserted + 1)
        if i < len(rows):
            role, text, fault = rows[i]
            go(i + 1, cost + 3, letters + "D", turns, 0)
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                go(i + 1, cost + extra, letters + "K", [*turns, (role, text)], 0)
                for new in ("user", "assistant"):
                    go(i + 1, cost + 2 + extra, letters + "R", [*turns, (new, text)], 0)

    go(0, 0, "", [], 0)
    return min(done, key=lambda found: found[:2])


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        signs = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not signs else "duplicate" if (role, text) in seen else None if signs[-1] in ".!?" else "truncated"
        found.append((role, text, fault))
        seen.add((role, text))
    return found


def test_small_conversations_match_all_edits(spark):
    """The turns are made up for the test."""
    rng, rows = random.Random(3), []
    conversations = {}
    for conv in range(150):
        turns = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No", " \n", "What?", "So! ", "."]))
                 for _ in range(rng.randrange(1, 5))]
        conversations[conv] = turns
        rows += [(conv, 2 * i, role, text, "x", "y") for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    edits = turn_repair.repair(spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: r for r in turn_repair.report(edits).collect()}
    assert set(found) == set(conversations)
    for conv, turns in conversations.items():
        cost, audit, repaired = cheapest(faults(turns))
        r = found[conv]
        assert (r.cost, r.audit) == (cost, audit), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
        kinds = [f for *_, f in faults(turns)]
        assert [r.blank, r.duplicate, r.truncated] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r.gaps == len(turns) - 1
        pairs = [(a[:1] + b[:1]) for (a, _), (b, _) in zip(turns, turns[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_undecided_edits_are_held_and_others_given_out():
    decoder = turn_repair.Decoder()
    given = [edit for i in range(5000) for edit in decoder.add(i, "user" if i % 2 == 0 else "assistant", "Yes.", None)]
    assert len(given) > 4990 and {edit[3] for edit in given} == {"K"}
    decoder = turn_repair.Decoder()  # whether the first turn goes depends on whether the last has a partner
    given = [edit for i in range(4001) for edit in decoder.add(i, "tool", "Yes.", None)]
    letters = "".join(edit[3] for edit in given + decoder.finish())
    assert letters == "D" + "R" * 4000


def test_odd_rows(spark):
    rows = [(1, None, None, None, None, None), (None, 1, "user", "Hello.", None, None), (None, 5, "assistant", "x" * 300_000, None, None),
            (3, 7, "user", "Why?", None, None), (3, 7, "user", "Why?", None, None), (3, 9, "assistant", "So.", None, None)]
    found = {r.conv_id: r for r in turn_repair.report(turn_repair.repair(spark.createDataFrame(rows, TURNS))).collect()}
    assert {k: (r.audit, r.gaps, r.cost) for k, r in found.items()} == {1: ("D", 0, 3), None: ("KK", 3, 1), 3: ("KDK", 1, 3)}
    assert found[1].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    none = turn_repair.repair(spark.createDataFrame([], TURNS))
    assert none.count() == 0 and turn_repair.report(none).count() == 0

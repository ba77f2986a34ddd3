"""Repaired conversations against every possible row of edits.  All messages are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache
from itertools import product

import pytest

from ledgerlake.llm import turn_repair
from ledgerlake.llm.turn_repair import repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, p string"
ROLES = {"u": "user", "a": "assistant"}


def fault(text, role, earlier):
    if not re.search(r"[^ \t\n\v\f\r]", text):
        return "blank"
    if (role, text) in earlier:
        return "duplicate"
    return "" if re.search(r"[.!?][ \t\n\v\f\r]*\Z", text) else "truncated"


@lru_cache(maxsize=None)
def lightest(messages):
    """Cost, letters and repaired lines of the best of all edits; ``messages`` has role, text and fault."""
    found = []
    gaps = ["", "u", "a", "ua", "au"]
    for inserts in product(gaps, repeat=len(messages) + 1):
        for edits in product(["K", "Ru", "Ra", "D"], repeat=len(messages)):
            cost, letters, lines = 3 * len("".join(inserts)), "I" * len(inserts[0]), [(ROLES[r], "") for r in inserts[0]]
            for (role, text, wrong), edit, after in zip(messages, edits, inserts[1:]):
                if edit == "D":
                    cost += 4
                elif wrong in ("blank", "duplicate"):
                    break
                else:
                    cost += 3 * (edit != "K") + 3 * (wrong == "truncated")
                    lines.append((ROLES[edit[1]] if edit != "K" else role, text))
                letters += edit[0] + "I" * len(after)
                lines += [(ROLES[r], "") for r in after]
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or " " for role, _ in lines)):
                    found.append((cost, letters, lines))
    return min(found)


def reports_by_hand(rows):
    found = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        messages, earlier = [], set()
        for _, _, role, text, _ in mine:
            role, text = role or "", text or ""
            messages.append((role, text, fault(text, role, earlier)))
            earlier.add((role, text))
        turns = {r[1] for r in mine} - {None}
        initials = [role[:1] or " " for role, *_ in messages]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, lines = lightest(tuple(messages))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        counts = [sum(m[2] == wrong for m in messages) for wrong in ("blank", "duplicate", "truncated")]
        found[key] = (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *counts, illegal, cost, audit, digest)
    return found


@pytest.mark.parametrize("block", [2, 1024])
def test_repairs_are_the_lightest(table, monkeypatch, block):
    """Also when a conversation is cut into blocks of two messages."""
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", None], ["Yes.", "Why?", "and then", "", " \n", "No! ", None]
    rows = [
        (conv, rng.choice([None, 1, 2, 3, 4, 9]), rng.choices(roles, [4, 4, 1, 1])[0], rng.choice(texts), "x")
        for conv in [None, *range(60)]
        for _ in range(rng.randint(1, 3))
    ]
    report = repaired_turns(table(rows, SCHEMA))[1].collect()
    assert {r[0]: tuple(r)[1:] for r in report} == reports_by_hand(rows)
    assert len(report) == 61


def test_long_conversation_is_repaired_block_by_block(table):
    """5,000 messages, of which every hundredth is lost: a reply is put in for each."""
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Number {i}.", "") for i in range(5_000) if i % 100 != 51]
    turns, report = repaired_turns(table(rows, SCHEMA))
    (found,) = report.collect()
    assert (found.gaps, found.illegal, found.cost) == (50, 50, 150)
    kept = [r for r in turns.orderBy("place").collect() if r.edit != "D"]
    assert [r.role for r in kept] == ["user", "assistant"] * 2_500
    assert [r.text for r in kept if r.edit == "K"] == [r[3] for r in rows]
    assert found.repaired_sha256 == hashlib.sha256("\n".join(f"{r.role}:{r.text}" for r in kept).encode()).hexdigest()


def test_no_messages(table):
    turns, report = repaired_turns(table([], SCHEMA))
    assert turns.collect() == [] and report.collect() == []

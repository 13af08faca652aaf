"""Repairs against trying out every way to edit short conversations; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from itertools import product

from shopframe.llm import conversation_repair as repair

ENDINGS = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """All edits of a row of turns, with up to two inserted turns at each place: cost, letters and role initials."""
    inserted = [(3 * k, "I" * k, "".join(roles)) for k in range(3) for roles in product("ua", repeat=k)]
    found = inserted
    for turn in turns:
        late = 3 if turn.isupper() else 0
        edits = [(4, "D", "")]
        if turn != "x":
            edits += [(late, "K", turn.lower()), (3 + late, "R", "u"), (3 + late, "R", "a")]
        found = [(a + b + c, x + y + z, p + q + r) for a, x, p in found for b, y, q in edits for c, z, r in inserted]
    return found


def test_cheapest_repair_of_all_short_conversations():
    for length in range(4):
        for turns in product("suaoxUA" if length < 3 else "suaxU", repeat=length):
            right = min((cost, letters) for cost, letters, roles in every_repair(turns) if ENDINGS.fullmatch(roles))
            assert repair.cheapest_repair("".join(turns)) == right, turns


def test_long_conversations_need_no_recursion():
    assert repair.cheapest_repair("ua" * 1500) == (0, "K" * 3000)
    assert repair.cheapest_repair("u" * 1001)[0] == 3 * 501


def model(rows):
    """One conversation step by step: counts, cost, letters and digest."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    counts, seen, signs = {"blank": 0, "duplicate": 0, "truncated": 0}, set(), ""
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        sign = role[:1] if role[:1] in ("s", "u", "a") else "o"
        signs += "x" if fault in ("blank", "duplicate") else sign.upper() if fault else sign
    cost, letters, roles = min(x for x in every_repair(signs) if ENDINGS.fullmatch(x[2]))
    lines, left = [], list(rows)
    names = {"u": "user", "a": "assistant"}
    initials = iter(roles)
    for letter in letters:
        row = left.pop(0) if letter != "I" else (None, "", "")
        if letter != "D":
            initial = next(initials)
            lines.append(f"{row[1] if letter == 'K' else names[initial]}:{row[2]}")
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    pairs = [(a[1][:1], b[1][:1]) for a, b in zip(rows, rows[1:])]
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in pairs)
    return gaps, *counts.values(), illegal, cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest()


CONVERSATIONS = {
    1: [(0, "user", "Hi."), (1, "assistant", "Hello!")],
    2: [(0, "system", "Be kind."), (1, "user", "Hi."), (4, "assistant", "Well, er")],
    3: [(None, "user", "Why?"), (None, None, None), (2, "assistant", "Because. \n")],
    4: [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Übermorgen.")],
    5: [(3, "assistant", "Late."), (1, "assistant", "Early."), (2, "tool", "x = 1")],
    6: [(0, "user", " \t"), (1, "user", None)],
    7: [(0, "user", "word " * 50_000 + "."), (1, "assistant", "Long.")],
    None: [(0, "system", "Alone.")],
}


def test_report_equals_the_model(spark):
    rows = [(conv, *row, "own") for conv, turns in CONVERSATIONS.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in repair.repair_report(turns).collect()}
    assert found == {conv: model(rows) for conv, rows in CONVERSATIONS.items()}


def test_repaired_turns_alternate(spark):
    rows = [(i % 40, i // 40, ["user", "assistant", "system", None][(i * i) % 4], f"text {i}" + "." * (i % 3)) for i in range(400)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = repair.repair_plans(turns)
    repaired = repair.repaired_turns(turns, plans).orderBy("conv_id", "position").collect()
    roles = {}
    for row in repaired:
        roles[row.conv_id] = roles.get(row.conv_id, "") + row.role[0]
    assert len(roles) == 40 and all(ENDINGS.fullmatch(x) for x in roles.values())


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair.repair_report(none).collect() == []

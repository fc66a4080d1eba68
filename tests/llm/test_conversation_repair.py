"""Repairs of made-up conversations against a search through all of them."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from salesmart.llm import conversation_repair
from salesmart.llm.conversation_repair import Repair, repair_conversations

LEGAL = re.compile("(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns):
    """The least (cost, letters) of all repairs, with the hash of its text."""
    new = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    options = []
    for (_, role, text), fault in zip(turns, faults(turns)):
        each = [(3, "D", None)]
        if fault not in ("blank", "duplicate"):
            late = fault == "truncated"
            each += [(late, "K", (role, text)), (2 + late, "R", ("user", text)), (2 + late, "R", ("assistant", text))]
        options.append([(2 * len(n) + c, "I" * len(n) + e, [*((r, "") for r in n), *([t] if t else [])]) for n in new for c, e, t in each])
    options.append([(2 * len(n), "I" * len(n), [(r, "") for r in n]) for n in new])
    found = []
    for choice in product(*options):
        lines = [line for _, _, lines in choice for line in lines]
        initials = "".join(role[:1] or "-" for role, _ in lines)
        if LEGAL.fullmatch(initials):
            found.append((sum(c for c, _, _ in choice), "".join(e for _, e, _ in choice), "\n".join(f"{r}:{t}" for r, t in lines)))
    cost, letters, text = min(found)
    return cost, letters, hashlib.sha256(text.encode()).hexdigest()


def conversation(draw, size):
    roles = ["user", "assistant", "system", "tool", ""]
    texts = ["Hello.", "Well", "", " \n", "What?\t", "a\nb!", "é."]
    turns = [(draw.choice([None, *range(6)]), draw.choices(roles, [4, 4, 2, 1, 1])[0], draw.choice(texts)) for _ in range(size)]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))


def expected(turns):
    numbers = {t for t, _, _ in turns if t is not None}
    found = faults(turns)
    initials = [role[:1] for _, role, _ in turns]
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, found.count("blank"), found.count("duplicate"), found.count("truncated"), illegal, *cheapest(turns))


def test_repairs_match_a_search_through_all(spark):
    draw = random.Random(5)
    talks = {i - 2**62: conversation(draw, draw.choice([1, 2, 3, 3])) for i in range(150)}
    talks[None] = [(0, " ", "Hi."), (1, "user", " ")]
    rows = [(c, t, role if role != " " else None, text if text != " " else None, 1) for c, turns in talks.items() for t, role, text in turns]
    draw.shuffle(rows)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert got == {c: expected(turns) for c, turns in talks.items()}


def test_an_empty_table_gives_none(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("limit", [40, 1 << 26])
def test_very_long_conversations_keep_their_letters_in_a_file(monkeypatch, limit):
    monkeypatch.setattr(conversation_repair, "SPILL_BYTES", limit)
    monkeypatch.setattr(conversation_repair, "_CHUNK", 12)
    repair = Repair()
    for i in range(1001):
        repair.turn("assistant" if i % 2 else "user", "Yes.", i == 500, False)
    cost, letters, _ = repair.result()
    # Without turn 500, an assistant's turn meets another; the last user's turn lacks its answer.
    assert (cost, len(letters)) == (3 + 2 + 2, 1003)
    assert letters == "K" * 500 + "DI" + "K" * 500 + "I"

"""Repairs of small made-up conversations, against trying every sequence of edits by rising cost."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tributary.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
INITIALS = {"u": "user", "a": "assistant"}


def plain_search(turns: str) -> tuple[int, str]:
    """The first sequence of edits by cost, then by letters, that leaves a sound order of roles."""
    waiting = [(0, "", 0, "")]
    done = set()
    while True:
        cost, letters, at, roles = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if (at, roles[-1:]) in done or not re.match("(s?(ua)*u?)?$", roles):
            continue
        done.add((at, roles[-1:]))
        steps = [(5, "I", at, r) for r in "ua"]
        if at < len(turns):
            steps.append((2, "D", at + 1, ""))
            if turns[at] != turn_repair.GONE:
                more = 5 * turns[at].isupper()
                steps += [(more, "K", at + 1, turns[at].lower()), *[(1 + more, "R", at + 1, r) for r in "ua"]]
        for more, letter, to, role in steps:
            heapq.heappush(waiting, (cost + more, letters + letter, to, roles + role))


def test_search_finds_the_first_of_the_cheapest_repairs():
    chooser = random.Random(1)
    for _ in range(2000):
        turns = "".join(chooser.choices("uasUASx?", [6, 6, 1, 1, 1, 1, 1, 1], k=chooser.randint(0, 9)))
        assert turn_repair.search(turns) == plain_search(turns)


def test_a_long_conversation_is_searched_without_recursion():
    cost, letters = turn_repair.search("ua" * 5000 + "u" + "ua" * 5000)
    assert cost == 2 and len(letters) == 20_001 and letters.count("D") == 1


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    """Made up: every kind of fault, nulls, repeated rows and turn numbers, and a column of a clashing name."""
    chooser = random.Random(2)
    texts = ["Hello.", "Why?", "and then", "", " \n", "Yes!  ", None, "é."]
    rows = [(c, chooser.choice([None, *range(9)]), chooser.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
             chooser.choice(texts), "x") for c in range(40) for _ in range(chooser.randint(1, 9))]
    return [*rows, *rows[:20], (None, 0, "user", "Hi.", "x"), (None, 5, "assistant", "Hi!", "x")]


def plain_report(rows: list[tuple]) -> tuple:
    """Faults and repair of one conversation."""
    turns = [(t, r if r is not None else " ", x if x is not None else " ") for _, t, r, x, _ in rows]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, hashlib.sha256(f"{t[1]}\0{t[2]}".encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in turns:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[0] if r[0] in "sua" else "?" for _, r, _ in turns]
    cost, letters = plain_search("".join(
        turn_repair.GONE if f in ("blank", "duplicate") else i.upper() if f else i for i, f in zip(initials, faults, strict=True)))
    left, out = list(turns), []
    for letter in letters:
        wanted = "assistant" if out and out[-1].startswith("user:") else "user"
        _, role, text = left.pop(0) if letter != "I" else (None, wanted, "")
        if letter != "D":
            out.append(f"{role if letter == 'K' else wanted}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, letters,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_reports_equal_plain_python(spark, conversations):
    rows = spark.createDataFrame(conversations, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in {r[0] for r in conversations} | {99}], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(rows, ids).collect()}
    wanted = {c: plain_report([r for r in conversations if r[0] == c]) for c in {r[0] for r in conversations}}
    assert found == wanted | {99: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert turn_repair.repair_report(nothing, nothing).collect() == []

"""Repair the structure of damaged conversations with the fewest and cheapest edits.

A sound conversation has turns of a user and an assistant by turns, after at most
one system turn. A turn can be kept, given another role or deleted, and empty turns
can be inserted; blank and repeated turns must go, and a turn that breaks off is
dear to keep. Iterative deepening A* finds the cheapest edits: a depth-first search
tries edits in the order of their letters under a cost bound that rises until a path
is accepted, so the first one found is also the first of all cheapest ones by
letters. What has failed with some cost left is not tried again with less.

The search reads one letter per turn. Texts stay in Spark's sorted partitions and
pass by once more when the edits are known, so a conversation may have any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.common import stored, whole_runs

#: Costs of edits by letter: Delete, Insert, Keep, Rerole. TRUNCATED comes on top for a turn that breaks off and stays.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED = 5
#: What may follow: by state (at the start, after system, after user, after assistant), the next state by role.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ROLES = {2: "user", 3: "assistant"}
#: Stands for a turn that must go.
GONE = "x"
#: Stands for a null conv_id while turns are sorted.
NO_ID = -(1 << 63)
#: Conversations up to this length are looked up if one of the same letters came before.
REMEMBERED = 64


def _edits(turns: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(letter, cost, next turn, next state) of the edits that are possible here, by letter."""
    turn = turns[at : at + 1]
    given = 3 if state == 2 else 2
    if turn:
        yield "D", COSTS["D"], at + 1, state
    yield "I", COSTS["I"], at, given
    if turn and turn != GONE:
        more = TRUNCATED if turn.isupper() else 0
        if turn.lower() in FOLLOWS[state]:
            yield "K", COSTS["K"] + more, at + 1, FOLLOWS[state][turn.lower()]
        yield "R", COSTS["R"] + more, at + 1, given


def search(turns: str) -> tuple[int, str]:
    """The least cost of a repair and the letters of its edits; of equally cheap ones the first by letters.

    ``turns`` has a letter per turn: its role's initial, in upper case if the
    turn breaks off, ``?`` for other roles, or ``GONE``.
    """
    # a turn that must go or breaks off costs a deletion at least
    least = np.zeros(len(turns) + 1, np.int64)
    least[:-1] = np.cumsum([COSTS["D"] * (t == GONE or t.isupper()) for t in reversed(turns)])[::-1]
    hoped = least.tolist()
    failed: dict[tuple[int, int], int] = {}
    bound = hoped[0]
    while True:
        path: list[str] = []
        open_edits = [(0, 0, bound, _edits(turns, 0, 0))]
        while open_edits:
            at, state, left, edits = open_edits[-1]
            if at == len(turns) and state in (0, 3):
                return bound - left, "".join(path)
            for letter, cost, to, then in edits:
                rest = left - cost
                if rest >= hoped[to] and rest > failed.get((to, then), -1):
                    path.append(letter)
                    open_edits.append((to, then, rest, _edits(turns, to, then)))
                    break
            else:
                failed[at, state] = max(left, failed.get((at, state), -1))
                open_edits.pop()
                if path:
                    path.pop()
        bound += 1


_remembered = lru_cache(1 << 16)(search)


def inspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and the cheapest repair of every conversation, from its turns in order."""
    for batch in whole_runs(batches, "id"):
        ids = batch.column("id").to_numpy()
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
        initials, faults = "".join(batch.column("initial").to_pylist()), batch.column("fault").to_pylist()
        rows = []
        for a, b in zip(starts.tolist(), np.append(starts[1:], len(ids)).tolist(), strict=True):
            known = batch.column("turn").slice(a, b - a).drop_null().to_numpy()
            gaps = int(known.max()) - int(known.min()) + 1 - len(np.unique(known)) if len(known) else 0
            roles, own = initials[a:b], faults[a:b]
            turns = "".join(GONE if f in ("blank", "duplicate") else r.upper() if f else r for r, f in zip(roles, own, strict=True))
            cost, audit = (_remembered if b - a <= REMEMBERED else search)(turns)
            rows.append({"id": int(ids[a]), "gaps": gaps, "blank": own.count("blank"), "duplicate": own.count("duplicate"),
                         "truncated": own.count("truncated"), "cost": cost, "audit": audit,
                         "illegal": sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:], strict=False))})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            (c, pa.string() if c == "audit" else pa.int64()) for c in ("id", *FAULTS, "cost", "audit")]))


FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns in order; each conversation's letters come before its turns."""
    audit, used, state, place = "", 0, 0, 0
    schema = pa.schema([("id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    last = NO_ID
    for batch in batches:
        rows: list[tuple] = []

        def inserted(own: int) -> None:
            nonlocal used, state, place
            while audit[used : used + 1] == "I":
                state = 3 if state == 2 else 2
                rows.append((own, place, "I", ROLES[state], ""))
                used, place = used + 1, place + 1

        for own, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "audit", "role", "text")), strict=True):
            if edits is not None:
                last, audit, used, state, place = own, edits, 0, 0, 0
            else:
                letter = audit[used]
                used += 1
                if letter != "D":
                    state = FOLLOWS[state][role[0]] if letter == "K" else 3 if state == 2 else 2
                    rows.append((own, place, letter, role if letter == "K" else ROLES[state], text))
                    place += 1
            inserted(last)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
                                         if rows else [pa.array([], f.type) for f in schema], schema=schema)


def hash_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each conversation's turns, which follow one another."""
    last, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text")), strict=True):
            if own != last:
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = own, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digests(done)
    if last is not None:
        yield _digests([(last, digest.hexdigest())])


def _digests(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([i for i, _ in rows], pa.int64()), pa.array([d for _, d in rows], pa.string())], ["id", "repaired_sha256"])


def sorted_turns(conversations: DataFrame) -> DataFrame:
    """Turns with an id without nulls and a digest that puts turns of one number in order."""
    role, text = F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    turns = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("id"),
                                 F.col("turn").cast("long").alias("turn"), role, text)
    return turns.withColumn("digest", F.sha2(F.concat_ws("\0", "role", "text"), 256))


def _fault() -> Column:
    """The first fault of a turn, or null."""
    again = F.row_number().over(Window.partitionBy("id", "digest").orderBy("turn")) > 1
    # the last character that isn't white space, without a pattern that could try every place of a long text
    end = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    return F.when(end == "", "blank").when(again, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def conversation_faults(conversations: DataFrame) -> DataFrame:
    """id, the numbers of faults, cost and audit (the letters of the cheapest repair) of every conversation with turns."""
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?")
    turns = sorted_turns(conversations).select("id", "turn", "digest", initial.alias("initial"), _fault().alias("fault"))
    ordered = turns.repartition("id").sortWithinPartitions("id", "turn", "digest")
    numbers = ", ".join(f"{c} long" for c in FAULTS)
    return ordered.mapInArrow(inspect, f"id long, {numbers}, cost long, audit string")


def repaired_turns(conversations: DataFrame, faults: DataFrame) -> DataFrame:
    """(id, place, edit, role, text) of all turns after the repairs in ``faults``, in order within partitions."""
    turns = sorted_turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    edits = faults.select("id", "audit")
    dealt = turns.unionByName(edits, allowMissingColumns=True).repartition("id").sortWithinPartitions(
        "id", F.col("audit").isNull(), "turn", "digest")
    return dealt.select("id", "audit", "role", "text").mapInArrow(
        apply_edits, "id long, place long, edit string, role string, text string")


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and what its cheapest repair does.

    ``ids`` has the conv_id of every conversation to report on, also of those
    without turns. Turns come in the order of their numbers, nulls first; a null
    role or text is a single space. Returns conv_id, gaps (missing turn numbers),
    blank, duplicate, truncated (turns by their first fault), illegal (neighbours
    whose roles don't follow each other), cost and audit of the repair, and
    repaired_sha256, the digest of the repaired turns as ``role:text`` lines. A
    conversation without turns has zeros, no edits and the digest of nothing. A
    null conv_id is a conversation of its own; other columns are ignored.
    """
    faults = stored(conversation_faults(conversations), "faults")
    digests = repaired_turns(conversations, faults).mapInArrow(hash_turns, "id long, repaired_sha256 string")
    every = ids.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("id")).distinct()
    found = every.join(faults, "id", "left").join(digests, "id", "left")
    return found.select(
        F.nullif("id", F.lit(NO_ID)).alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*FAULTS, "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

"""Repair of conversations: the cheapest edits that make turns alternate and leave out unusable ones.

A repaired conversation is an optional system turn and then pairs of a user's
and an assistant's turn, or nothing at all. Each turn is kept, given another
role or deleted; an empty turn may be inserted before it or at the end. Blank
and repeated turns must go, and keeping a turn that breaks off costs extra.

Turns stream through each task, sorted by conversation and turn. The search
only knows which of four situations the turns so far can end in, at what cost,
so a conversation may be longer than any batch, or than memory: its turns and
one small number for each, which leads back to the best edits, spill to disk.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator
from tempfile import SpooledTemporaryFile
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What each edit costs, and what a turn that breaks off adds unless it is deleted.
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

#: What a conversation can end in so far, and where a turn of each role leads from there.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (EMPTY, ASSISTANT)

ROLES = {"u": "user", "a": "assistant"}

#: White space of the texts, and what their last character should be.
BLANKS = " \t\n\x0b\x0c\r"
STOPS = (".", "!", "?")

#: Bytes that a conversation's turns, and the numbers that lead back, may each take in memory before they spill.
IN_MEMORY = 1 << 22

#: Rows of each batch that is handed back.
BATCH = 4096

#: What is counted in each conversation.
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")

#: How spilled turns (sizes of role and text) and steps are stored.
SIZES, NUMBER = struct.Struct("<QQ"), struct.Struct("<I")


class Step(NamedTuple):
    """A way to take one turn in: the situation before it, and edits such as `IK`, with the roles that they give."""

    before: int
    edits: str
    roles: str


def _insertions(state: int) -> Iterator[tuple[int, str]]:
    """Situations that up to two inserted turns lead to, and the inserted roles."""
    reached = [(state, "")]
    for _ in range(3):
        yield from reached
        reached = [(AFTER[role][at], roles + role) for at, roles in reached for role in ROLES if at in AFTER[role]]


def _options(initial: str, fault: str) -> Iterator[tuple[int, int, Step]]:
    """(situation after, cost, step) for all ways to take in a turn of a role with this initial."""
    extra = BROKEN_OFF if fault == "truncated" else 0
    for before in range(4):
        for state, inserted in _insertions(before):
            cost, edits = INSERT * len(inserted), "I" * len(inserted)
            yield state, cost + DELETE, Step(before, edits + "D", inserted + "-")
            if fault not in ("blank", "duplicate"):
                if state in AFTER.get(initial, {}):
                    yield AFTER[initial][state], cost + extra, Step(before, edits + "K", inserted + "=")
                for role in ROLES:
                    if state in AFTER[role]:
                        yield AFTER[role][state], cost + REROLE + extra, Step(before, edits + "R", inserted + role)


class Situation(NamedTuple):
    """Per way to end, the cost beyond the cheapest one (None: impossible) and the rank of its edits in alphabetical order."""

    costs: tuple[int | None, ...]
    ranks: tuple[int, ...]


START = Situation((0, None, None, None), (0, 0, 0, 0))


class Search:
    """The best edits up to each turn. There are few situations and kinds of turn, so each transition is worked out once."""

    def __init__(self) -> None:
        self.known: dict[tuple[Situation, str, str], tuple[int, Situation, int]] = {}
        self.steps: list[dict[int, Step]] = []

    def take(self, now: Situation, initial: str, fault: str) -> tuple[int, Situation, int]:
        """(number of the steps taken, situation after the turn, added cost)."""
        key = now, initial, fault
        if key not in self.known:
            best: dict[int, tuple[int, int, str, Step]] = {}
            for after, cost, step in _options(initial, fault):
                if now.costs[step.before] is not None:
                    # Edits up to a turn never begin with all edits of another way, so the first difference decides.
                    offer = now.costs[step.before] + cost, now.ranks[step.before], step.edits, step
                    best[after] = min(best.get(after, offer), offer)
            least = min(offer[0] for offer in best.values())
            order = sorted(best, key=lambda after: best[after][1:3])
            costs = tuple(best[s][0] - least if s in best else None for s in range(4))
            self.steps.append({after: offer[3] for after, offer in best.items()})
            self.known[key] = len(self.steps) - 1, Situation(costs, tuple(order.index(s) if s in best else 0 for s in range(4))), least
        return self.known[key]


def _backwards(file: BinaryIO, size: int) -> Iterator[bytes]:
    """The records of `size` bytes of a file, last one first."""
    end = file.seek(0, 2)
    while end:
        start = max(0, end - size * BATCH)
        file.seek(start)
        part = file.read(end - start)
        yield from (part[i : i + size] for i in range(len(part) - size, -1, -size))
        end = start


class Conversation:
    """One conversation while its turns come in, and its repaired turns afterwards."""

    def __init__(self, key: str | None, search: Search) -> None:
        self.key, self.search, self.now, self.cost = key, search, START, 0
        self.turns, self.path = SpooledTemporaryFile(IN_MEMORY), SpooledTemporaryFile(IN_MEMORY)
        self.counts = dict.fromkeys(COUNTS, 0)

    def add(self, role: str, text: str, fault: str, gap: int, illegal: bool) -> None:
        initial = role[:1] if role[:1] in AFTER else ""
        number, self.now, cost = self.search.take(self.now, initial, fault)
        self.cost += cost
        self.path.write(NUMBER.pack(number))
        stored = role.encode(), text.encode()
        self.turns.write(SIZES.pack(*map(len, stored)) + b"".join(stored))
        self.counts["gaps"] += gap
        self.counts["illegal"] += illegal
        if fault:
            self.counts[fault] += 1

    def edits(self) -> tuple[int, str, str]:
        """Total cost, the edits' initials in order, and for each edit the role that it gives (`=`: its own, `-`: deleted)."""
        costs, ranks = self.now
        possible = [state for state in range(4) if costs[state] is not None]
        ends = [(state, roles) for state in possible for after, roles in _insertions(state) if after in ENDS]
        state, last = min(ends, key=lambda end: (costs[end[0]] + INSERT * len(end[1]), ranks[end[0]], len(end[1])))
        cost = self.cost + costs[state] + INSERT * len(last)
        audit, given = bytearray(b"I" * len(last)), bytearray(last[::-1].encode())  # from the end to the start
        for (number,) in map(NUMBER.unpack, _backwards(self.path, NUMBER.size)):
            step = self.search.steps[number][state]
            audit += step.edits[::-1].encode()
            given += step.roles[::-1].encode()
            state = step.before
        return cost, audit[::-1].decode(), given[::-1].decode()

    def repaired(self, audit: str, given: str) -> Iterator[tuple[str | None, str | None]]:
        """Role and text after each edit; None for deleted turns."""
        self.turns.seek(0)
        for edit, mark in zip(audit, given):
            if edit == "I":
                yield ROLES[mark], ""
                continue
            role, text = (self.turns.read(size).decode() for size in SIZES.unpack(self.turns.read(SIZES.size)))
            yield (None, None) if edit == "D" else (ROLES.get(mark, role), text)

    def close(self) -> None:
        self.turns.close()
        self.path.close()


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[Conversation]:
    """Each conversation once its last turn has come in, carried over from batch to batch."""
    search, current = Search(), None
    for batch in batches:
        for key, *turn in batch.itertuples(index=False, name=None):
            if current is None or key != current.key:
                if current:
                    yield current
                    current.close()
                current = Conversation(key, search)
            current.add(*turn)
    if current:
        yield current
        current.close()


def _in_order(turns: DataFrame) -> DataFrame:
    """Conversations one after another in each task: conv_id as text, role, text, fault, gap (turn numbers left out before it) and illegal."""
    turns = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    by_turn = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    seen = turns.repartition("conv_id").withColumn("copy", F.row_number().over(same) > 1)
    said = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(said == "", "blank").when(F.col("copy"), "duplicate").when(~F.substring(said, -1, 1).isin(*STOPS), "truncated").otherwise("")
    gap = F.greatest(F.coalesce(F.col("turn") - F.lag("turn").over(by_turn) - 1, F.lit(0)), F.lit(0)).cast("bigint")
    initials = F.concat(F.substring(F.lag("role").over(by_turn), 1, 1), F.substring("role", 1, 1))
    illegal = F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False))
    rows = seen.select("conv_id", "turn", "role", "text", fault.alias("fault"), gap.alias("gap"), illegal.alias("illegal"))
    return rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text").drop("turn")


def _by_conversation(turns: DataFrame, rows_of: Callable[[Conversation], Iterator[tuple]], columns: str) -> DataFrame:
    """The rows made of each conversation, in batches of a bounded number."""
    names = ["conv_id", *(column.split()[0] for column in columns.split(", "))]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conversation in _conversations(batches):
            for row in rows_of(conversation):
                rows.append((conversation.key, *row))
                if len(rows) == BATCH:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
        if rows:
            yield pd.DataFrame(rows, columns=names)

    made = _in_order(turns).mapInPandas(work, f"conv_id string, {columns}")
    return made.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation in `turns` (conv_id, turn, role, text), one row each.

    Columns: conv_id, step (from 0), edit (Keep, Rerole, Delete or Insert, by
    initial), role and text after it, NULL for deleted turns. Turns are taken
    by number, NULL first, then by role and text. NULL roles and texts count as
    empty, rows without a conv_id as one conversation. Of equally cheap edits,
    those whose initials come first in the alphabet are chosen.
    """

    def rows_of(conversation: Conversation) -> Iterator[tuple]:
        _, audit, given = conversation.edits()
        for step, (edit, turn) in enumerate(zip(audit, conversation.repaired(audit, given))):
            yield step, edit, *turn

    return _by_conversation(turns, rows_of, "step bigint, edit string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation in `turns`, and how `repair_conversations` mends it.

    Columns: conv_id; gaps (numbers missing between turns); blank, duplicate
    and truncated (turns by their first fault); illegal (neighbours whose roles
    can't follow each other); cost; audit (the edits' initials);
    repaired_sha256 (of the repaired turns as lines `role:text`).
    """

    def rows_of(conversation: Conversation) -> Iterator[tuple]:
        cost, audit, given = conversation.edits()
        digest, between = hashlib.sha256(), b""
        for role, text in conversation.repaired(audit, given):
            if role is not None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        yield *conversation.counts.values(), cost, audit, digest.hexdigest()

    counts = ", ".join(f"{name} bigint" for name in COUNTS)
    return _by_conversation(turns, rows_of, f"{counts}, cost bigint, audit string, repaired_sha256 string")

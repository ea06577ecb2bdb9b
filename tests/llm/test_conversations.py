"""Conversation repair against a search of all edits, on small conversations made up here."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pandas as pd
import pytest

from alertscope.llm import conversations


def expected_report(turns):
    """Counts, cost, audit and repaired turns of one conversation, by the cheapest path through all edits."""
    turns = sorted(((turn is not None, turn or 0, role or "", text or "") for turn, role, text in turns))
    numbers = {turn for known, turn, *_ in turns if known}
    faults, seen = [], set()
    for *_, role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    initials = [role[:1] for *_, role, _ in turns]
    counts = [max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0] + [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    counts.append(sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])))

    # Cheapest first, then by initials; `last` is the role of the last repaired turn.
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return *counts, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        fits = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        for role in set(fits) - {"s"}:
            heapq.heappush(heap, (cost + 3, audit + "I", i, role, (*lines, conversations.ROLES[role] + ":")))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, lines))
            role, text = turns[i][2:]
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] and role[:1] in fits:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
                for other in set(fits) - {"s"}:
                    heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, other, (*lines, f"{conversations.ROLES[other]}:{text}")))


@pytest.fixture(scope="module")
def turns():
    """Conversations of up to 9 turns (made up), with NULLs, repeated rows and numbers, and one long conversation."""
    rng = random.Random(4)
    rows = []
    for conv in range(400):
        for turn in range(rng.randrange(1, 10)):
            role = rng.choice(["user", "assistant"] * 4 + ["system", None, "tool", ""])
            text = rng.choice(["Yes.", "No!", "Why?  ", "and so", "Fine.\n", f"Number {turn}.", f"Part {turn}", " \t", None])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text))
            rows += rows[-1:] * rng.choice([0, 0, 0, 0, 1])
    rows += [(None, 1, "user", "Who?"), (None, 2, "assistant", "Me.")]
    return rows + [(1000, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(3000)]


def test_repairs_are_the_cheapest(spark, turns):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # so that conversations go on from batch to batch
    try:
        data = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(5)
        found = {r.conv_id: tuple(r[1:]) for r in conversations.repair_reports(data).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    grouped = {}
    for conv, *turn in turns:
        grouped.setdefault(conv, []).append(turn)
    assert found.keys() == grouped.keys()
    for conv, rows in grouped.items():
        if conv != 1000:
            assert found[conv] == expected_report(rows), rows
    assert found[1000][5:7] == (6, "I" + "K" * 3000 + "I")


def test_spilled_conversations_are_read_back(monkeypatch):
    monkeypatch.setattr(conversations, "IN_MEMORY", 16)
    monkeypatch.setattr(conversations, "BATCH", 3)
    rows = [("1", "user" if i % 2 else "assistant", f"Turn {i} ü.", "truncated" if i == 5 else "", 0, False) for i in range(50)]
    (found,) = ((c.edits(), list(c.repaired(*c.edits()[1:]))) for c in conversations._conversations(iter([pd.DataFrame(rows[:20]), pd.DataFrame(rows[20:])])))
    assert found[0][:2] == (9, "I" + "K" * 50 + "I")
    assert found[1] == [("user", ""), *(row[1:3] for row in rows), ("assistant", "")]


def test_repaired_turns_alternate(spark, turns):
    data = spark.createDataFrame([(*t, "x") for t in turns], "conv_id bigint, turn bigint, role string, text string, edit string")
    repaired = {}
    for row in sorted(conversations.repair_conversations(data).collect(), key=lambda r: (r.conv_id or -1, r.step)):
        assert (row.role is None) == (row.edit == "D")
        repaired[row.conv_id] = repaired.get(row.conv_id, "") + (row.role or "")[:1]
    assert len(repaired) == 402 and all(re.fullmatch("(s?(ua)+)?", roles) for roles in repaired.values())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversations.repair_reports(empty).collect() == conversations.repair_conversations(empty).collect() == []

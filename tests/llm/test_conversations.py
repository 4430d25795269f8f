"""Repaired conversations against a search through all edits.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from rentwise.llm import conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
SCHEMA = "conv_id long, turn long, role string, text string, place long, conv string"


def cheapest(turns):
    """Faults, cost, edits and text of one conversation's cheapest repair; of equally cheap ones the first in order."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        faults.append("b" if not said else "d" if (role, text) in seen else "" if said[-1] in ".!?" else "t")
        seen.add((role, text))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, i, state, said = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(turns) and state in ("", "a"):
            text = hashlib.sha256("\n".join(said).encode()).hexdigest()
            return gaps, *(faults.count(f) for f in "bdt"), illegal, cost, edits, text
        steps = [(5, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state, said))
            if faults[i] in ("", "t"):
                extra, (_, own, text) = 5 * (faults[i] == "t"), turns[i]
                steps += [(extra, "K", i + 1, own, text), *((extra + 1, "R", i + 1, role, text) for role in ("user", "assistant"))]
        for more, edit, to, role, text in steps:
            if (state, role[:1]) in NEXT:
                heapq.heappush(heap, (cost + more, edits + edit, to, NEXT[state, role[:1]], (*said, f"{role}:{text}")))


def some_turns():
    pick = random.Random(4)
    texts = lambda: pick.choice(["a.", "b!", "cut", "", None, f"{pick.random()}.", f"{pick.random()}. \n", f"{pick.random()}"])
    rows = [(c, pick.choice([t, t, t, t + 5, None]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), texts())
            for c in range(30) for t in range(pick.choice([1, 3, 8, 40]))]
    return rows + rows[:20] + [(None, 1, "user", "hi."), (50, 1, "user", "q."), (51, 1, "system", "s."), (52, None, "user", " ")]


@pytest.mark.parametrize("chunk_bits", [2, 16])
def test_cheapest_repairs(spark, chunk_bits):
    rows = some_turns()
    by_conversation = defaultdict(list)
    for c, *turn in rows:
        by_conversation[c].append(tuple(turn))
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    repaired = conversations.repair_conversations(turns, chunk_bits=chunk_bits)
    got = {r[0]: tuple(r[1:]) for r in conversations.conversation_audits(repaired).collect()}
    assert got == {c: cheapest(t) for c, t in by_conversation.items()}
    if chunk_bits == 16:
        said = defaultdict(list)
        for r in sorted(conversations.repaired_turns(repaired).collect(), key=lambda r: (r.place, r.part)):
            said[r.conv_id].append(f"{r.role}:{r.text}")
        for c, audit in got.items():
            assert hashlib.sha256("\n".join(said[c]).encode()).hexdigest() == audit[-1]
        assert conversations.conversation_audits(conversations.repair_conversations(turns.limit(0))).count() == 0


def test_a_chunk_is_run_again_only_until_its_costs_agree(monkeypatch):
    codes, steps = ["u", "a"] * 500, []
    choose = conversations.choose
    monkeypatch.setattr(conversations, "choose", lambda code, after: steps.append(code) or choose(code, after))
    before = conversations.costs_before(codes, conversations.FINISH, None, None)
    steps.clear()
    assert conversations.costs_before(codes, (0, 3, 5, 2), conversations.FINISH, before) == before and len(steps) < 20

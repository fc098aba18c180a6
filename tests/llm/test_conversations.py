"""Repaired conversations against a search over all edits; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from jobfeed.llm.conversations import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, piece string, edits string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, tuple[str, ...]]:
    """Cost, least letters and lines of the cheapest repair, by trying edits in the order of cost and letters."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, i, last, lines = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, letters, lines
        fitting = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        for role in fitting:
            heapq.heappush(heap, (cost + 3, letters + "I", i, role[0], (*lines, f"{role}:")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, last, lines))
            if fault in ("", "truncated"):
                more = 3 * (fault == "truncated")
                if role and role[0] in FOLLOWS[last]:
                    heapq.heappush(heap, (cost + more, letters + "K", i + 1, role[0], (*lines, f"{role}:{text}")))
                for new in fitting:
                    heapq.heappush(heap, (cost + more + 3, letters + "R", i + 1, new[0], (*lines, f"{new}:{text}")))


def report(rows: list[tuple[int | None, str | None, str | None]]) -> tuple:
    turns, seen = [], set()
    rows = sorted((n is not None, n or 0, role or " " * (role is None), text or " " * (text is None)) for n, role, text in rows)
    for _, _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {n for known, n, *_ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, lines = cheapest(turns)
    return (gaps, *(sum(t[2] == kind for t in turns) for kind in ("blank", "duplicate", "truncated")), illegal, cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(rng: random.Random, n: int) -> list[tuple[int | None, str | None, str | None]]:
    roles = ["user", "assistant"] * 6 + ["system", "tool", "", None, "User"]
    texts = ["Yes.", "No!", "", " \n", None, "cut off", "Why? "] + [f"Line {i}." for i in range(2 * n)]
    return [(rng.choice([i, i, i, i + 2, None]) if rng.random() < 0.2 else i,
             ("user", "assistant")[i % 2] if rng.random() < 0.7 else rng.choice(roles), rng.choice(texts)) for i in range(n)]


@pytest.mark.parametrize("piece_turns", [20_000, 5])
def test_repairs_match_a_search_over_all_edits(spark, piece_turns):
    rng = random.Random(piece_turns)
    conversations = {i: made_up(rng, rng.randint(1, 12)) for i in range(150)}
    # One holds more turns than all others; others are a single role, or one turn many times.
    conversations |= {500: made_up(rng, 1500), 501: [(i, "user", f"Word {i}.") for i in range(60)], 502: [(3, "user", "Hello.")] * 90,
                      503: [(None, None, None)] * 3, 504: [(i, "assistant", "Fine.") for i in range(40)]}
    rows = [(key, *turn, "x", "y") for key, turns in conversations.items() for turn in turns]
    rng.shuffle(rows)
    pieces = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), piece_turns=piece_turns)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_reports(pieces).collect()}
    # Ties within a turn number are ordered by a hash where role and first characters agree; the texts here differ early.
    assert got == {key: report(turns) for key, turns in conversations.items()}


def test_no_turns_no_rows(spark):
    pieces = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert pieces.count() == 0 and conversation_reports(pieces).count() == 0

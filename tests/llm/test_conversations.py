"""Repaired conversations against a search over all edit sequences. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from shoplens.llm.conversations import cheapest_edits, repair_reports, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string"


def best_edits(turns):
    """The cheapest edits' letters and the repaired turns, from (role, fault) by searching in order of
    cost and letters."""
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, letters, i, roles, kept = heapq.heappop(queue)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, kept
        if cost > 8 + 4 * len(turns) or not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, letters + "I", i, roles + role[0], (*kept, (role, -1))))
        if i < len(turns):
            own, fault = turns[i]
            heapq.heappush(queue, (cost + 4, letters + "D", i + 1, roles, kept))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heapq.heappush(queue, (cost + more, letters + "K", i + 1, roles + (own[:1] or "-"), (*kept, (own, i))))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, letters + "R", i + 1, roles + role[0],
                                           (*kept, (role, i))))


def plain_report(rows):
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else \
            "truncated" if bare[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, fault))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, letters, kept = best_edits(turns)
    lines = "\n".join(f"{role}:{rows[i][2] if i >= 0 else ''}" for role, i in kept)
    faults = [sum(f == name for _, f in turns) for name in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults, illegal, cost, letters,
            hashlib.sha256(lines.encode()).hexdigest())


def conversations():
    pick = random.Random(4)
    texts = ["Yes.", "No!", "Why?", "Well", "", " \n", "É. ", "so\x0b", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    for c in range(120):
        turns = pick.sample(range(12), pick.randint(1, 6))
        rows = [(t if t else None, pick.choice(roles), pick.choice(texts)) for t in turns]
        yield c, rows + rows[:1] * (c % 3 == 0)


def test_reports_equal_a_search_over_all_edits(spark):
    made = dict(conversations())
    rows = [(c, t, r, x, "x") for c, own in made.items() for t, r, x in own]
    random.Random(5).shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: plain_report(own) for c, own in made.items()}


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 1, "user", "Hi.", ""), (1, 2, "user", "There?", ""), (1, 3, "assistant", "Yes.", "")]
    got = [(r.turn, r.role, r.text, r.edit, r.old_role) for r in
           repaired_turns(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(1, "user", "Hi.", "K", "user"), (None, "assistant", "", "I", None),
                   (2, "user", "There?", "K", "user"), (3, "assistant", "Yes.", "K", "assistant")]
    assert repair_reports(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_very_long_conversation_needs_no_search():
    letters = "".join(e for e, _ in cheapest_edits("ua" * 100_000 + "u"))
    assert letters == "K" * 200_001 + "I"

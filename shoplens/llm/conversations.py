"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has an optional system turn, then user and assistant
in turn. The cheapest edits come from a dynamic program over the turns. Its
backward costs are stored only at about every square root of the length;
walking forward, one block of them at a time is computed again and the edits
are read off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Costs of the edits Delete, Insert and Rerole (Keep is free), and of a cut-off turn that stays.
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
NEVER = 1 << 60

#: What came last: nothing, system, user or assistant. An inserted or reroled turn takes the
#: role due next; a kept one must be allowed there.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Codes of a turn: the first letter of its role (others: "-"), in upper case if the turn is cut
#: off; "D" if it must go.
MUST_GO = "D"


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs from every state, when turns may also be inserted first."""
    user, assistant = costs[USER], costs[ASSISTANT]
    costs[USER], costs[ASSISTANT] = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return (min(costs[NOTHING], INSERT + costs[USER]), min(costs[SYSTEM], INSERT + costs[USER]),
            costs[USER], costs[ASSISTANT])


END = _with_inserts([0, NEVER, NEVER, 0])


@lru_cache(maxsize=1 << 14)
def _step(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a turn, from the costs ``after`` it."""
    costs = [DELETE + after[state] for state in range(4)]
    if code != MUST_GO:
        stays = CUT_OFF if code.isupper() else 0
        for state in range(4):
            kept = KEPT[state].get(code.lower())
            costs[state] = min(costs[state], REROLE + stays + after[DUE[state]],
                               stays + after[kept] if kept is not None else NEVER)
    return _with_inserts(costs)


def _before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """``_step`` from costs of any size, by way of their distances to the smallest."""
    least = min(after)
    return tuple(c + least for c in _step(code, tuple(c - least for c in after)))


def cheapest_edits(codes: str) -> Iterator[tuple[str, int]]:
    """The cheapest edits that repair turns with ``codes``, each with the state after it.

    Edits are D(elete), I(nsert), K(eep) and R(erole); of equally cheap
    sequences the one with the least letters in ASCII order comes out.
    """
    n = len(codes)
    block = isqrt(n) + 1
    stored, costs = {n: END}, END
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % block == 0:
            stored[i] = costs
    state = NOTHING
    for first in range(0, n, block):
        last = min(n, first + block)
        costs = [stored.pop(last)]
        for i in range(last - 1, first - 1, -1):
            costs.append(_before(codes[i], costs[-1]))
        for i in range(first, last):
            here, after = costs.pop(), costs[-1]
            while True:
                if here[state] == DELETE + after[state]:
                    yield "D", state
                    break
                if here[state] == INSERT + here[DUE[state]]:
                    state = DUE[state]
                    yield "I", state
                    continue
                stays = CUT_OFF if codes[i].isupper() else 0
                kept = KEPT[state].get(codes[i].lower())
                keep = kept is not None and here[state] == stays + after[kept]
                state = kept if keep else DUE[state]
                yield "K" if keep else "R", state
                break
    while END[state]:
        state = DUE[state]
        yield "I", state


SEQUENCE = "conv_id {id}, turn {turn}, role string, text string, edit string, old_role string, fault string"


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Repair sorted conversations: of each, first all codes come, then all texts."""
    out: list[tuple] = []
    conversation, codes, edits, first = None, [], None, False

    def inserted(state: int) -> tuple:
        return conversation[0], None, ROLES[state], "", "I", None, None

    def ending() -> list[tuple]:
        return [inserted(state) for _, state in edits] if edits is not None else []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            rows = batch.slice(start, 1000)
            for conv_id, step, turn, role, text, code in zip(*(rows.column(c).to_pylist() for c in (
                    "conv_id", "step", "turn", "role", "text", "code"))):
                if conversation != (conv_id,):
                    out += ending()
                    conversation, codes, edits, first = (conv_id,), [], None, False
                if step == 0:  # the next code is the first with its role and text
                    first = True
                elif step == 1:
                    codes.append(code if first or code == "blank" else "duplicate")
                    first = False
                else:
                    if edits is None:
                        edits = cheapest_edits("".join(MUST_GO if len(c) > 1 else c for c in codes))
                        faults = iter(codes)
                    fault = next(faults)
                    edit, state = next(edits)
                    while edit == "I":
                        out.append(inserted(state))
                        edit, state = next(edits)
                    fault = fault if len(fault) > 1 else "truncated" if fault.isupper() else None
                    out.append((conv_id, turn, ROLES[state] if edit == "R" else role, text, edit, role, fault))
            if out:
                yield batch_of(out)
                out = []
    out += ending()
    if out:
        yield batch_of(out)


def _code(text: Column, role: Column) -> Column:
    """A turn's code as far as the turn alone decides it; blank ones are called so."""
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    initial = F.left(role, F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    return F.when(last == "", "blank").when(last.isin(".", "!", "?"), letter).otherwise(
        F.when(letter == "-", "X").otherwise(F.upper(letter)))


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Repair all ``conversations`` (conv_id, turn, role, text) by their cheapest edits.

    Turns are taken in order of turn (nulls first), role and text. Blank turns
    and those whose role and text came before in the conversation are deleted;
    others may be deleted, get another role, or stay, and turns without text may
    be inserted. Null roles and texts count as one space.

    Returns one row per turn, deleted ones included: conv_id, turn (null if
    inserted), role, text, edit (K, D, R or I), old_role and fault (blank,
    duplicate, truncated or null). Conversations lie whole and in order within
    one partition each, so results can be read on without another shuffle. A
    task streams a conversation's texts and holds one letter per turn.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                 F.coalesce("text", F.lit(" ")).alias("text"))
    turns = turns.withColumns({"key_a": F.xxhash64("text"), "key_b": F.xxhash64(F.lit(1), "text"),
                               "code": _code(F.col("text"), F.col("role"))})
    key = ["conv_id", "role", "key_a", "key_b"]
    first = turns.groupBy(*key).agg(F.min(F.struct("turn"))["turn"].alias("turn"))
    columns = ["conv_id", "step", "turn", "role", "key_a", "key_b", "text", "code"]
    none = F.lit(None).cast("string")
    stream = (first.withColumns({"step": F.lit(0), "text": none, "code": none}).select(*columns)
              .union(turns.withColumns({"step": F.lit(1), "text": none}).select(*columns))
              .union(turns.withColumns({"step": F.lit(2), "code": none}).select(*columns)))
    phase = F.when(F.col("step") == 2, 1).otherwise(0)
    result = SEQUENCE.format(**{"id": conversations.schema["conv_id"].dataType.simpleString(),
                                "turn": conversations.schema["turn"].dataType.simpleString()})
    schema = conversations.sparkSession.createDataFrame([], result).toArrow().schema
    return (stream.repartition("conv_id")
            .sortWithinPartitions("conv_id", phase, "turn", "role", "key_a", "key_b", "step")
            .mapInArrow(lambda batches: _repair(batches, schema), result))


LEGAL = {"su", "ua", "au"}
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


class _Report:
    """Running counts and digest of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.audit, self.digest = conv_id, [], hashlib.sha256()
        self.lowest = self.highest = self.last_role = None
        self.turns = self.illegal = self.cost = self.written = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, turn, role, text, edit, old_role, fault) -> None:
        self.audit.append(edit)
        self.cost += {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[edit]
        if edit != "D":
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written += 1
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
            self.cost += CUT_OFF if fault == "truncated" and edit != "D" else 0
        if turn is not None and turn != self.highest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.highest, self.turns = turn, self.turns + 1
        if self.last_role is not None and self.last_role[:1] + old_role[:1] not in LEGAL:
            self.illegal += 1
        self.last_role = old_role

    def row(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def _reports(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    types = [id_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["conv_id", *(c.split()[0] for c in REPORT.split(", "))]

    def batch_of(reports: list[_Report]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*(r.row() for r in reports)), types)], names)

    done: list[_Report] = []
    for batch in batches:
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if not done or done[-1].conv_id != conv_id:
                done.append(_Report(conv_id))
            done[-1].add(*turn)
        if len(done) > 1:
            yield batch_of(done[:-1])
            del done[:-1]
    if done:
        yield batch_of(done)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """What ``repaired_turns`` finds and does, per conversation.

    Returns conv_id; gaps (numbers missing between the lowest and the highest
    turn); blank, duplicate and truncated turns; illegal (neighbours whose roles
    may not follow each other); cost; audit (the edits' letters in order); and
    the SHA-256 of the repaired turns as ``role:text`` lines.
    """
    id_type = conversations.select("conv_id").limit(0).toArrow().schema.types[0]
    kind = conversations.schema["conv_id"].dataType.simpleString()
    return repaired_turns(conversations).mapInArrow(
        lambda batches: _reports(batches, id_type), f"conv_id {kind}, {REPORT}")

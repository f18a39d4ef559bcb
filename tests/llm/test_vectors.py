"""Vector codes against a plain search through every codebook entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from shoplens.llm.vector_codes import Entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes and errors of (vec_id, embedding, label) by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r[0], r[1]))
    width = len(rows[0][1]) // parts
    whole = [[math.floor(256 * x) for x in r[1]] for r in rows]
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut:
                members.setdefault(nearest(v[p], books[p])[1], []).append(v[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e
                        for i, e in enumerate(books[p])]
    numbers = ",".join(str(c) for book in books for e in book for c in e)
    found = [[nearest(x, book) for x, book in zip(v, books)] for v in cut]
    errors = [sum(d for d, _ in f) for f in found]
    totals = {}
    for r, e in zip(rows, errors):
        totals[r[2]] = totals.get(r[2], 0) + e
    return sorted((r[0], "".join(f"{i:02x}" for _, i in f), e, totals[r[2]],
                   hashlib.sha256(numbers.encode()).hexdigest()) for r, f, e in zip(rows, found, errors))


def test_nearest_entry_equals_plain_search_with_ties_and_far_points():
    draw = np.random.default_rng(1)
    entries = np.concatenate([draw.integers(-40, 40, (60, 3)), [[0, 0, 0], [0, 0, 0], [5000, 0, 0], [-9, 9, 9]]])
    points = np.concatenate([draw.integers(-60, 60, (3000, 3)), entries, [[10**6, -10**6, 3], [2500, 0, 0]]])
    apart = ((points[:, None] - entries) ** 2).sum(2)
    best, distance = Entries(entries).nearest(points)
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_codes_equal_plain_search(spark):
    draw = random.Random(2)
    rows = [(i * 7 % 300, [draw.gauss(0, 0.2) for _ in range(32)], draw.choice([None, 1, 2])) for i in range(300)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, v, label in rows] + [(900, [0.5] * 32, 3)] * 3
    odd = [(400, None, 1), (401, [None] + [0.0] * 31, 1), (402, [float("nan")] * 32, 1), (403, [float("inf")] * 32, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(5)
    assert sorted(map(tuple, vector_codes(table).collect())) == plain_codes(rows)


def test_odd_vectors_have_a_defined_result(spark):
    table = spark.createDataFrame([(1, [1.0] * 16, None, "x"), (2, [3e38] * 16, 7, "x"), (3, [1.0], 8, "x"),
                                   (4, [], 8, "x")], SCHEMA)
    got = {r.vec_id: (r.code, r.error, r.label_error) for r in vector_codes(table).collect()}
    assert got == {1: ("00" * 16, 0, 0), 2: ("01" * 16, 0, 0), 3: (None, None, None), 4: (None, None, None)}
    assert vector_codes(table.where("false")).collect() == []
    assert [r.code for r in vector_codes(table.where("vec_id = 3")).collect()] == [None]

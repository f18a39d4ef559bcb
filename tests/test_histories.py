"""Histories of many kinds of forms equal a replay of one request at a time, tables included."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shoplens.operators import back_office, order_desk
from shoplens.sources.tables import Tables
from tests import replays


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def plain(v):
    if isinstance(v, dt.datetime):
        return v.date()
    return v.quantize(Decimal("0.01")) if isinstance(v, Decimal) else int(v) if isinstance(v, float) else v


def check_table(df, want: dict, base: int, columns: list[str]):
    """Rows of a written table by key equal the replay's; keys above ``base`` are new ones."""
    key = df.columns[0]
    got = {("new", r[key] - base) if base and r[key] > base else r[key]: tuple(plain(r[c]) for c in columns)
           for r in df.collect()}
    expected = {k: tuple(plain(row[c]) for c in columns) for k, row in want.items()}
    assert got.keys() == expected.keys()
    wrong = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not wrong, f"{len(wrong)} rows differ, first: {wrong[:3]}"


def check_outcomes(df, want: dict):
    got = {r[0]: tuple(map(plain, r[1:])) for r in df.collect()}
    wrong = [(s, got.get(s), want[s]) for s in sorted(want) if got.get(s) != want[s]]
    assert not wrong and len(got) == len(want), f"{len(wrong)} of {len(want)} differ, first: {wrong[:3]}"


def test_order_desk(spark, path):
    t = Tables.at(spark, path)
    outcomes, tables = order_desk.run_order_desk(t)
    want, left = replays.order_desk(path)
    check_outcomes(outcomes, want)
    top = max(replays.by(replays.table(path, "payments"), "payment_id"))
    for name, df in tables.items():
        check_table(df, left[name], top if name == "payments" else 0, df.columns[1:])


def test_back_office(spark, path):
    t = Tables.at(spark, path)
    outcomes, tables = back_office.run_back_office(t)
    want, left = replays.back_office(path)
    check_outcomes(outcomes, want)
    for name in ("suppliers", "products"):
        df = tables[name]
        top = t[name].agg({df.columns[0]: "max"}).first()[0]
        check_table(df, left[name], top, df.columns[1:])
    top = t.purchases.agg({"purchase_id": "max"}).first()[0]
    check_table(tables["purchases"], left["purchases"], top, tables["purchases"].columns[1:])
    columns = ["purchase_id", "product_id", "quantity_purchased", "cost_per_unit"]
    got = sorted((("new", r[0] - top) if r[0] and r[0] > top else ("", r[0] or 0), *map(str, map(plain, r[1:])))
                 for r in tables["purchase_lines"].select(*columns).collect())
    assert got == sorted((line["purchase_id"] if isinstance(line["purchase_id"], tuple) else
                          ("", int(line["purchase_id"] or 0)), *(str(plain(line[c])) for c in columns[1:]))
                         for line in left["purchase_lines"].values())

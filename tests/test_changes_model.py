"""Bulk changes match a model that applies requests one at a time, row by row.

Run on the sf0.01 tables and on the small tables with NULLs, repeated rows and
repeated log entries.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shoplens.operators import  quality, restocking
from shoplens.sources.tables import Tables
from tests import models

AS_OF = dt.date(2026, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def outcomes(df, *cols):
    return {r["seq"]: tuple(_norm(r[c]) for c in cols) for r in df.collect()}


def check(got: dict, want: dict):
    assert set(got) == set(want), f"seqs differ: {sorted(set(got) ^ set(want))[:10]}"
    bad = [(s, got[s], want[s]) for s in sorted(want) if tuple(map(_norm, want[s])) != got[s]]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def test_validate_purchases(spark, path):
    out = quality.validate_purchases(Tables.at(spark, path), AS_OF)
    check(outcomes(out, "form", "supplier_id", "n_lines", "reason"), models.validate_purchases(path, AS_OF))


def test_create_purchases(spark, path):
    out, _ = restocking.create_purchases(Tables.at(spark, path), AS_OF)
    check(outcomes(out, "accepted", "reason", "line_count", "total_cost"), models.create_purchases(path, AS_OF))


def test_delete_purchases(spark, path):
    out, _ = restocking.delete_purchases(Tables.at(spark, path))
    check(outcomes(out, "purchase_id", "accepted", "reason", "lines_removed"), models.delete_purchases(path))


def test_receive_purchases(spark, path):
    out, _ = restocking.receive_purchases(Tables.at(spark, path))
    check(outcomes(out, "purchase_id", "accepted", "reason", "units_added"), models.receive_purchases(path))

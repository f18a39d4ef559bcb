"""Every job with reference SQL returns exactly what the SQL returns, on the
sf0.01 tables and on the small tables with NULLs and repeated log rows."""

from __future__ import annotations

import os

import pytest

from shoplens.operators.reference_sql import reference_sql
from shoplens.plans import jobs
from tests.compare import assert_same, duck

SQL = reference_sql()
_CONNECTIONS: dict[str, object] = {}


def _con(path):
    if path not in _CONNECTIONS:
        _CONNECTIONS[path] = duck(path)
    return _CONNECTIONS[path]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, _con(path), SQL[name])

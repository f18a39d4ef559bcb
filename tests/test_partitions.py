"""Jobs over large tables deal them to more tasks, with the same results."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from shoplens.functions import partitions
from shoplens.operators import quality
from shoplens.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", [jobs.bought_together, jobs.constraint_violations])
def test_more_rows_get_more_tasks(spark, data_root, monkeypatch, job, folder):
    path = f"{data_root}/{folder}"
    want = Counter(map(tuple, job(spark, path).collect()))
    lines = spark.read.parquet(f"{path}/order_lines.parquet").count()
    for module in (partitions, quality):
        monkeypatch.setattr(module, "TASK_ROWS", lines // 20)
    got = job(spark, path)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", plan))) >= 20
    assert Counter(map(tuple, got.collect())) == want

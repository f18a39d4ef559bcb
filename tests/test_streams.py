"""Streams agree with their batch twins, across micro-batches, restarts and repeats.

The input of each stream is split into several files; the first run sees only
some of them (one file per micro-batch), the second run resumes from the same
checkpoint after the rest arrive.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from shoplens.plans import jobs
from shoplens.streaming.ingest import ingest_cart_events
from tests.replays import order_desk


def _split(src: str, dest: str, parts: int, sort_by: str) -> list[str]:
    """Write ``src`` as ``parts`` files in ``dest`` ordered by ``sort_by``; returns their paths."""
    table = pq.read_table(src).sort_by(sort_by)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        paths.append(os.path.join(dest, f"part-{i:03d}.parquet"))
        pq.write_table(table.slice(i * size, size), paths[-1])
    return paths


def _stage(paths: list[str], staging: str) -> None:
    """Move prepared files out of the way so that the first run cannot see them."""
    os.makedirs(staging, exist_ok=True)
    for p in paths:
        os.replace(p, os.path.join(staging, os.path.basename(p)))


def _release(staging: str, dest: str) -> None:
    for name in sorted(os.listdir(staging)):
        os.replace(os.path.join(staging, name), os.path.join(dest, name))


@pytest.fixture(params=["sf0.001", "odd"])
def path(request, data_root):
    return os.path.join(data_root, request.param)


def test_ingest_cart_events_once_per_seq(spark, path, tmp_path):
    src = str(tmp_path / "src")
    files = _split(os.path.join(path, "cart_events.parquet"), src, 6, "seq")
    _stage(files[3:], str(tmp_path / "later"))
    sink, cp = str(tmp_path / "sink"), str(tmp_path / "cp")
    ingest_cart_events(spark, src, sink, cp, max_files_per_trigger=1)
    _release(str(tmp_path / "later"), src)
    got = ingest_cart_events(spark, src, sink, cp, max_files_per_trigger=1)
    raw = pd.read_parquet(os.path.join(path, "cart_events.parquet"))
    assert got.count() == raw["seq"].nunique()
    assert got.select("seq").distinct().count() == got.count()
    bad_dates = got.filter("event_date <> to_date(ts)").count()
    assert bad_dates == 0


@pytest.fixture(scope="module")
def stored_as_folders(data_root, tmp_path_factory):
    """The smallest tables, each as a folder of several files, as Spark writes them."""
    small, out = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("folders"))
    for name in os.listdir(small):
        if name.endswith(".parquet"):
            table = pq.read_table(os.path.join(small, name))
            _split(os.path.join(small, name), os.path.join(out, name), 3, table.column_names[0])
    return small, out


@pytest.mark.parametrize("job", [
    "ingest_cart_events", "stream_cart_totals", "stream_carts", "stream_order_status", "stream_stock_levels",
])
def test_streams_read_tables_stored_as_folders(spark, stored_as_folders, job):
    single, folders = (Counter(map(tuple, getattr(jobs, job)(spark, path).collect())) for path in stored_as_folders)
    assert single and folders == single

"""Two-level running scans and stock allocation against brute force."""

from __future__ import annotations

import random


from pyspark.sql import functions as F

from shoplens.operators.change_rules import exclusive_prefix_sums, with_running_last
from shoplens.session import work_dir


def _rows(seed=7, n=300):
    rnd = random.Random(seed)
    # key 1 is hot: about a third of all rows
    return [(s, 1 if rnd.random() < 0.34 else rnd.randint(2, 9), rnd.choice([None, rnd.randint(-5, 20)]))
            for s in rnd.sample(range(1, 5000), n)]


def test_exclusive_prefix_sums_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    got = {r.seq: r.before for r in exclusive_prefix_sums(df, "k", {"before": F.coalesce("v", F.lit(0))},
                                                          bucket_seqs=37).collect()}
    for seq, k, _ in rows:
        assert got[seq] == sum(v or 0 for s, kk, v in rows if kk == k and s < seq)


def test_running_last_matches_brute_force(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    got = {r.seq: r.last for r in with_running_last(df, "k", {"last": F.col("v")}, bucket_seqs=23).collect()}
    for seq, k, _ in rows:
        earlier = [v for s, kk, v in sorted(rows) if kk == k and s <= seq and v is not None]
        assert got[seq] == (earlier[-1] if earlier else None)


def _checkpoint(spark):
    work_dir(spark)
    return lambda df: df.checkpoint(eager=True)


def _sequential(requests, stock):
    left, out = dict(stock), {}
    for seq, lines in sorted(requests.items()):
        ok = all(p in left and left[p] >= q for p, q in lines.items())
        if ok:
            for p, q in lines.items():
                left[p] -= q
        out[seq] = ok
    return out

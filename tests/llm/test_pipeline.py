"""Stages from documents to training sequences. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from shoplens.session import work_dir


def _bytes_written(spark) -> int:
    folder = work_dir(spark).removeprefix("file:")
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)


def test_dropping_documents_copies_no_texts(spark, tmp_path):
    pick = random.Random(5)
    texts = [" ".join(f"{pick.getrandbits(64):x}" for _ in range(2000)) for _ in range(60)]
    leaked = " ".join(texts[7].split()[100:160])
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [*enumerate(texts), (60, texts[3]), (61, texts[4] + " more")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")

    before = _bytes_written(spark)
    without_copies = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, without_copies, str(tmp_path))
    written = _bytes_written(spark) - before

    assert {r.doc_id: r.text for r in kept.collect()} == {i: t for i, t in enumerate(texts) if i != 7}
    assert written < sum(map(len, texts)) / 4

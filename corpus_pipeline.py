"""From raw documents to packed training sequences, one stage after the other.

Every stage takes (spark, docs, sf_dir) and works on what its predecessor kept. The first two
judge texts in Python and write the documents they keep, compressed. The next two write only
the ids of what they drop, so that disk doesn't fill with copies of the same texts.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.decontamination import without_leaks
from shoplens.llm.language import documents_in_known_languages
from shoplens.llm.ngram_join import one_of_each_group
from shoplens.llm.packing import packed_sequences
from shoplens.llm.quality import good_documents
from shoplens.llm.storage import in_small_batches, saved

_written = in_small_batches(partial(saved, compression="zstd"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _written(good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), "good")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return _written(documents_in_known_languages(docs), "in_known_languages")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents' tokens in sequences."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
    return docs

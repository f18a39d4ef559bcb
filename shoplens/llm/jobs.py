"""Runnable jobs over a folder of tables: each takes (spark, path) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm import (decontamination, extraction, fingerprints, language, ngram_join, packing, personal_data,
                          quality, token_files, toxicity, vector_codes, warc)
from shoplens.llm.storage import saved
from shoplens.session import new_folder


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet")


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Places in the documents that repeat a benchmark item."""
    return decontamination.benchmark_leaks(_table(spark, path, "documents"), _table(spark, path, "benchmark"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Every document's quality score."""
    return quality.quality_scores(_table(spark, path, "documents"), _table(spark, path, "labels"))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Every document's toxicity score."""
    return toxicity.toxicity_scores(_table(spark, path, "documents"), _table(spark, path, "labels"))


def token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Write every document's token ids to a new folder and list what it holds."""
    folder = new_folder(spark, "tokens")
    token_files.write_tokens(_table(spark, path, "documents"), folder, _tokenizer("word_bpe_49k.json"))
    return token_files.read_tokens(spark, folder).drop("ids")


def page_archive(spark: SparkSession, path: str) -> DataFrame:
    """Write every page to WARC archives in a new folder and list their records."""
    folder = new_folder(spark, "warc")
    warc.write_warc(_table(spark, path, "pages"), folder)
    return warc.read_warc(spark, folder).drop("payload")


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where every piece of every document goes in training sequences."""
    return packing.packed_sequences(_table(spark, path, "documents"), _tokenizer("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page."""
    return extraction.main_texts(_table(spark, path, "pages"))


def similar_documents(spark: SparkSession, path: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return ngram_join.ngram_groups(_table(spark, path, "documents"), n=3, percent=90)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Every document's language."""
    return language.document_languages(_table(spark, path, "documents"))


def document_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Every document's fingerprint, how far an edit moves it, and the first document near it (near_id)."""
    documents = _table(spark, path, "documents")
    prints = saved(fingerprints.edited_fingerprints(documents), "document_fingerprints")
    return prints.join(fingerprints.near_fingerprints(prints), "fingerprint").select(*prints.columns, "near_id")


def compressed_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Every embedding as a code of 16 bytes."""
    return vector_codes.vector_codes(_table(spark, path, "embeddings"))


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data(_table(spark, path, "documents"))

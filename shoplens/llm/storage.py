"""Intermediate tables in the shared work folder, and streaming over sorted groups."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplens.session import new_folder

#: Bytes of rows that a task and its Python process pass each other at once, where rows are texts.
BATCH_BYTES = 2 << 20


def saved(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it back, which ends its lineage.

    Tables of whole texts take a third less disk with ``compression`` zstd than with Spark's default.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def returns_memory(step: Callable) -> Callable:
    """For functions that turn a task's batches into others: when the task ends, freed memory goes
    back to the machine, since the process lives on and serves later tasks."""
    @wraps(step)
    def run(batches: Iterator[pa.RecordBatch], *args, **kwargs) -> Iterator[pa.RecordBatch]:
        yield from step(batches, *args, **kwargs)
        pa.default_memory_pool().release_unused()
        if hasattr(trim := ctypes.CDLL(None), "malloc_trim"):  # where the C library can
            trim.malloc_trim(0)
    return run


def in_small_batches(job: Callable) -> Callable:
    """For jobs on a table of texts: what they run hands texts to Python ``BATCH_BYTES`` at a time.

    Spark's default of 64 MB is held several times over, by the task and by its Python process.
    """
    @wraps(job)
    def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
        conf, name = documents.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
        before = conf.get(name)
        conf.set(name, str(BATCH_BYTES))
        try:
            return job(documents, *args, **kwargs)
        finally:
            conf.set(name, before)
    return run


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``key`` as one table each, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        changes = pc.indices_nonzero(pc.not_equal(keys[1:], keys[:-1])).to_pylist() if len(keys) > 1 else []
        borders = [0, *(c + 1 for c in changes), len(keys)]
        for first, last in zip(borders, borders[1:]):
            if held and held[0].column(key)[0] != keys[first]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(first, last - first))
    if held:
        yield pa.Table.from_batches(held)

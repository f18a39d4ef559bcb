"""Bitmaps of fixed size that tell which ids or keys may belong to a chosen set.

They let a task pass over other rows before anything is shuffled. A bitmap can
name a few rows too many, never too few, so an exact step follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import mix

#: Leading bits of an id's hash that choose its place; the bitmap takes 4 MB. The more ids are in
#: it, the more rows pass, so beyond some ten million it saves little.
FILTER_BITS = 25


def _places(ids: pa.Array) -> np.ndarray:
    return mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) >> np.uint64(
        64 - FILTER_BITS)


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bitmap's 64-bit words that each batch's ids set bits in."""
    for batch in batches:
        place = np.sort(_places(batch.column(0)))
        word, first = np.unique(place >> np.uint64(6), return_index=True)
        bits = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first) if len(place) else place
        yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bits.view(np.int64))],
                                         ["word", "bits"])


def id_bitmap(ids: DataFrame) -> np.ndarray:
    """The bitmap of a table with one column of 64-bit integers."""
    found = ids.mapInArrow(_marks, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def in_bitmap(batch: pa.RecordBatch, bitmap: np.ndarray, column: str = "doc_id") -> pa.RecordBatch:
    """The rows of a batch whose ``column`` may be in the bitmap."""
    place = _places(batch.column(column))
    return batch.filter(pa.array((bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)))


def only_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without most of those whose doc_id isn't in ``ids``."""
    bitmap = id_bitmap(ids.select("doc_id"))
    return documents.mapInArrow(lambda batches: (in_bitmap(batch, bitmap) for batch in batches), documents.schema)

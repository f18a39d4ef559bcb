"""Vectors as short codes: each part is replaced by the number of its nearest codebook entry.

The nearest entry is found by slices. Every dimension holds the entries'
coordinates in order and, for each place in that order, a mask of the entries
before it. A radius around a point selects one range per dimension; the
difference of two prefix masks is the set of entries in the range, and the AND
over all dimensions leaves the few entries that can lie within the radius.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Components are held within this range, so that sums of squares stay exact in 64 bits.
LARGEST_COMPONENT = 1 << 14


class Entries:
    """The entries of one part's codebook (at most 64), searchable by nearest distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0, out=self.before[1:])
        apart = ((entries[:, None] - entries) ** 2).sum(2)
        apart = apart[apart > 0]
        self.radius = int(np.sqrt(np.median(apart)) / 2) + 1 if len(apart) else 1

    def within(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Per point, the mask of entries no further than ``radius`` in every dimension."""
        mask = np.full(len(points), ~np.uint64(0))
        for d in range(points.shape[1]):
            low = np.searchsorted(self.sorted[:, d], points[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], points[:, d] + radius, "right")
            mask &= self.before[high, d] ^ self.before[low, d]
        return mask

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point, its nearest entry (ties: the first) and the squared distance to it.

        An entry outside a radius is further away than it, so the best of the
        entries inside is final once its distance is no more than the radius.
        Other points search again, by that distance or twice the radius.
        """
        best = np.zeros(len(points), np.int64)
        distance = np.zeros(len(points), np.int64)
        open_, radius = np.arange(len(points)), np.full(len(points), self.radius)
        while len(open_):
            mask = self.within(points[open_], radius)
            inside = np.unpackbits(mask.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, entry = np.nonzero(inside)
            apart = ((points[open_[row]] - self.entries[entry]) ** 2).sum(1)
            found, starts = np.unique(row, return_index=True)
            if len(found):
                least = np.minimum.reduceat(apart * len(self.entries) + entry, starts)
                distance[open_[found]], best[open_[found]] = np.divmod(least, len(self.entries))
            none = mask == 0
            reach = np.where(none, 2 * radius, np.ceil(np.sqrt(distance[open_])).astype(np.int64) + 1)
            again = none | (distance[open_] > radius * radius)
            open_, radius = open_[again], reach[again]
        return best, distance


def _points(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as scaled integers: (vector, part, component)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    limit = LARGEST_COMPONENT
    return np.floor(SCALE * np.clip(values, -limit, limit)).astype(np.int64).reshape(len(column), parts, -1)


def _part_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count and component sums of the vector parts nearest to every entry, over all of a task's rows."""
    parts, entries, width = codebooks.shape
    search = [Entries(book) for book in codebooks]
    total = np.zeros((parts, entries, width + 1), np.int64)
    for batch in batches:
        points = _points(batch.column(0), parts)
        for p in range(parts):
            chosen, _ = search[p].nearest(points[:, p])
            total[p, :, width] += np.bincount(chosen, minlength=entries)
            for c in range(width):  # exact: a batch's sums stay below 2**53
                total[p, :, c] += np.bincount(chosen, points[:, p, c], entries).astype(np.int64)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel()[at])], ["place", "total"])


def _codes(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    search = [Entries(book) for book in codebooks]
    for batch in batches:
        points = _points(batch.column("embedding"), len(codebooks))
        found = [s.nearest(points[:, p]) for p, s in enumerate(search)]
        digits = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8).tobytes().hex()
        size = 2 * len(codebooks)
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"),
             pa.array([digits[i:i + size] for i in range(0, len(digits), size)], pa.string()),
             pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])


def _finite() -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for the column ``embedding`` of vectors of one length.

    They start as the vectors with the smallest vec_ids; each round replaces an
    entry by the floored mean of the parts nearest to it, counted over all rows.
    Only the sums, as many as the codebooks have numbers, come to the driver.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()
    books = _points(first.column(0).combine_chunks(), parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(partial(_part_sums, codebooks=books), "place long, total long")
        totals = np.zeros((parts, books.shape[1], books.shape[2] + 1), np.int64)
        for r in sums.groupBy("place").agg(F.sum("total").alias("total")).collect():
            totals.flat[r.place] = r.total
        count = totals[:, :, -1:]
        books = np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books)
    return books


def codebooks_sha256(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in order of part, entry and component, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> DataFrame:
    """Compress the vectors of ``embeddings`` (vec_id, embedding, label) to codes of ``parts`` bytes.

    Returns vec_id, code (hex), error (squared distance between a vector and its
    code, in units of 1/SCALE), label_error (error summed over equal labels,
    nulls together; null beyond 64 bits) and codebooks_sha256. Vectors that are
    null or hold a null or non-finite component are left out. The first vector
    whose length is a multiple of ``parts`` sets the length; vectors of other
    lengths have a null code and error. Repeated rows give repeated results.
    """
    if entries > 64:
        raise ValueError("a mask holds at most 64 entries")
    kept = embeddings.select("vec_id", "embedding", "label").where(_finite())
    size = F.size("embedding")
    model = kept.where((size > 0) & (size % parts == 0)).orderBy("vec_id", "embedding").select(size.alias("n")).first()
    fits = size == (model.n if model else -1)
    if model:
        books = train_codebooks(kept.where(fits), parts, entries, rounds)
        digest = codebooks_sha256(books)
        coded = kept.where(fits).mapInArrow(
            partial(_codes, codebooks=books),
            f"vec_id long, label {embeddings.schema['label'].dataType.simpleString()}, code string, error long")
    else:
        digest = hashlib.sha256(b"").hexdigest()
        coded = kept.select("vec_id", "label", F.lit(None).cast("string").alias("code"),
                            F.lit(None).cast("long").alias("error")).where("false")
    others = kept.where(~fits).select("vec_id", "label", F.lit(None).cast("string"), F.lit(None).cast("long"))
    coded = saved(coded.union(others), "vector_codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

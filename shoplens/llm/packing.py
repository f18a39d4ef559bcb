"""Documents packed into sequences of a fixed number of tokens.

Pieces are dealt at random into groups of bounded size, each packed by one
task: first every piece, longest first, into the fullest sequence with room;
then by local search, which empties the least filled sequences by moves and
swaps that fill others to the brim.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import in_small_batches, returns_memory, saved
from shoplens.llm.tokens import encoder

#: Pieces packed together by one task.
GROUP_PIECES = 60_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Bins:
    """Bins of equal capacity, with an index of the underfull ones by what a swap could take from them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.items: list[list[tuple[int, int]]] = []  # (length, piece) of each bin
        self.room: list[int] = []
        self.by_room: dict[int, set[int]] = defaultdict(set)
        self.offers: dict[tuple[int, int], set[int]] = defaultdict(set)  # (room, length of one or two items)

    def place(self, lengths: np.ndarray) -> None:
        """Best fit, longest first."""
        rooms: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        free = 0  # bit r is set if a bin has room r
        for piece in np.argsort(-lengths, kind="stable").tolist():
            length = int(lengths[piece])
            fitting = free >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                at = rooms[room].pop()
                if not rooms[room]:
                    free ^= 1 << room
            else:
                at, room = len(self.items), self.capacity
                self.items.append([])
                self.room.append(room)
            self.items[at].append((length, piece))
            self.room[at] = room - length
            if room > length:
                rooms[room - length].append(at)
                free |= 1 << (room - length)
        for at in range(len(self.items)):
            self._offer(at)

    def _sums(self, at: int) -> set[int]:
        own = [length for length, _ in self.items[at]]
        return {*own, *(a + b for k, a in enumerate(own) for b in own[k + 1:])}

    def _offer(self, at: int) -> None:
        if self.room[at] and self.items[at]:
            self.by_room[self.room[at]].add(at)
            for total in self._sums(at):
                self.offers[self.room[at], total].add(at)

    def _withdraw(self, at: int) -> None:
        self.by_room[self.room[at]].discard(at)
        for total in self._sums(at):
            self.offers[self.room[at], total].discard(at)

    def _choices(self, at: int, total: int | None = None) -> list[tuple[int, tuple[int, ...]]]:
        """One or two items of a bin as (total length, positions), those of ``total`` only if given."""
        own = self.items[at]
        every = [(a[0], (i,)) for i, a in enumerate(own)]
        every += [(a[0] + b[0], (i, i + 1 + j)) for i, a in enumerate(own) for j, b in enumerate(own[i + 1:])]
        return every if total is None else [x for x in every if x[0] == total]

    def _exchange(self, at: int, given: tuple[int, ...], other: int, taken: tuple[int, ...]) -> None:
        mine, theirs = [self.items[at][i] for i in given], [self.items[other][i] for i in taken]
        for own, out, into in ((at, given, theirs), (other, taken, mine)):
            self.items[own] = [x for i, x in enumerate(self.items[own]) if i not in out] + into
            self.room[own] = self.capacity - sum(length for length, _ in self.items[own])

    def empty(self, at: int) -> bool:
        """Shrink one bin as far as others can be filled up with its items; True if nothing is left.

        Each step moves an item to where it fits best, or swaps one or two items
        for one or two shorter ones of a bin no less filled, which fills that bin
        and so raises the sum of squared fills.
        """
        self._withdraw(at)
        while self.items[at]:
            step = self._step(at)
            if step is None:
                self._offer(at)
                return False
            given, other, taken = step
            self._withdraw(other)
            self._exchange(at, given, other, taken)
            self._offer(other)
        self.room[at] = 0
        return True

    def _step(self, at: int) -> tuple[tuple[int, ...], int, tuple[int, ...]] | None:
        most = self.room[at]
        rooms = sorted((r for r, bins in self.by_room.items() if bins), reverse=True)
        given = sorted(self._choices(at), reverse=True)
        for length, own in given:
            if len(own) == 1 and (fitting := [r for r in rooms if r >= length]):
                return own, min(self.by_room[fitting[-1]]), ()
        for room in rooms:
            if room > most:
                continue
            for length, own in given:
                if length > room and (bins := self.offers.get((room, length - room))):
                    other = min(bins)
                    taken = self._choices(other, length - room)[0][1]
                    if len(own) + len(taken) < 4:
                        return own, other, taken
        return None

    def improve(self) -> None:
        """Try to empty every underfull bin, the least filled first."""
        for at in sorted((a for a in range(len(self.items)) if self.room[a]), key=lambda a: -self.room[a]):
            if self.room[at]:
                self.empty(at)


@returns_memory
def _pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            rows: list[tuple[int | None, int, int, int, int]] = []
            part = batch.slice(at, 1000)
            texts = [t or "" for t in part.column("text").to_pylist()]
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder(path).encode(texts)):
                ids += end
                n = len(ids) // 4
                borders = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for k, (a, b) in enumerate(zip(borders, borders[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
    encoder(path).rest()


def _pack(batches: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    bins = Bins(capacity)
    bins.place(table.column("length").to_numpy())
    bins.improve()
    sequence, offset = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
    for number, items in enumerate(bins.items):
        filled = 0
        for length, piece in items:
            sequence[piece], offset[piece] = number, filled
            filled += length
    sequence += TaskContext.get().partitionId() << 32
    yield from table.append_column("sequence_id", pa.array(sequence)).append_column(
        "offset", pa.array(offset)).combine_chunks().to_batches()


@in_small_batches
def packed_sequences(documents: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Place every document's tokens in as few sequences of ``capacity`` tokens as it can.

    Takes doc_id and text; ``tokenizer`` is a file of the tokenizers library and
    ``end_id`` follows each document. Only documents longer than a sequence are
    cut, into full pieces after a first one that may be shorter. Returns per
    piece: doc_id, piece (from 0), start (the document's tokens before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit integers),
    sequence_id, and offset in the sequence. Null texts count as empty and hold
    the end id alone; repeated rows are packed as documents of their own.
    """
    pieces = saved(documents.select("doc_id", "text").mapInArrow(
        partial(_pieces, path=tokenizer, end_id=end_id, capacity=capacity), PIECES), "pieces")
    groups = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    return (pieces.repartition(groups, F.xxhash64("doc_id", "piece", "ids_crc32"))
            .sortWithinPartitions("doc_id", "piece", "ids_crc32")
            .mapInArrow(partial(_pack, capacity=capacity), f"{PIECES}, sequence_id long, offset long"))

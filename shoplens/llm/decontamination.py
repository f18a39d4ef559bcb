"""Benchmark passages inside documents.

Every window of an item's size gets a SimHash fingerprint, as the item has one.
The fingerprints are cut into blocks: two within ``RADIUS`` bits of each other
nearly agree in several blocks, and only windows that do are looked at further.
Weighted similarity of word shingles then decides; a shingle weighs less the
more items hold it. Documents that lack all of an item's rarest shingles can't
be similar to it and are left out before any fingerprint is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import in_small_batches, returns_memory, saved
from shoplens.llm.words import ALPHANUMERIC, Hasher, Piece, lower_latin, mix, pieces, row_bounds, shingles, words

#: Leading bits of a shingle's hash that choose its place in a filter of 4 MB, in 64-bit words.
FILTER_BITS = 25

#: Bits of a window's fingerprint and their blocks. At 80% similarity some 40 bits differ.
BITS, BLOCKS, RADIUS = 256, 16, 64
#: Blocks that must nearly agree, and the bits in which these may differ. If fewer blocks did,
#: the others alone would differ in more than ``RADIUS`` bits.
NEAR_BLOCKS = 4
NEAR_BITS = RADIUS // (BLOCKS - NEAR_BLOCKS + 1)
#: Windows whose fingerprints are made at once.
WINDOWS = 4096

LEAKS = "doc_id long, item_id long, start_char long, n_chars long, similarity double"


def _words(piece: Piece):
    return words(piece, ALPHANUMERIC, Hasher(lower_latin(piece.text), fold=False))


def _item_shingles(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Every item's distinct shingles and their counts; items of fewer than ``n`` words have none."""
    for batch in batches:
        for piece in pieces(batch.column("text")):
            row, value, _ = shingles(_words(piece), n, short=False)
            at = row_bounds(row, len(piece))
            for i in np.flatnonzero(at[1:] > at[:-1]).tolist():
                values, counts = np.unique(value[at[i]:at[i + 1]], return_counts=True)
                item = np.full(len(values), batch.column("item")[piece.first + i].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(values.view(np.int64)), pa.array(counts)],
                                                 ["item", "shingle", "count"])


def _columns(cell: pa.ListScalar) -> list[np.ndarray]:
    """The fields of a list of structs, sorted by the first, which holds hashes."""
    first, *others = (x.to_numpy(zero_copy_only=False) for x in cell.values.flatten())
    order = np.argsort(first.view(np.uint64))
    return [first.view(np.uint64)[order], *(x[order] for x in others)]


def _rarest(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """The fewest shingles of each item without which the rest is too light to reach the threshold."""
    for batch in batches:
        for item, cell in zip(batch.column("item").to_pylist(), batch.column("profile")):
            value, count, items = _columns(cell)
            order = np.argsort(items, kind="stable")
            weight = np.cumsum((count / items)[order])
            enough = int(np.searchsorted(weight, (1 - threshold) * weight[-1] * (1 + 1e-9), "right")) + 1
            chosen = value[order[:enough]].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(np.full(len(chosen), item, np.int64))],
                                             ["shingle", "item"])


def _filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of all ``shingle`` hashes."""
    found = hashes.groupBy(F.shiftrightunsigned("shingle", 70 - FILTER_BITS).alias("word")).agg(F.expr(
        f"bit_or(shiftleft(1L, cast(shiftrightunsigned(shingle, {64 - FILTER_BITS}) & 63 as int)))").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    out[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def _passes(bitmap: np.ndarray, value: np.ndarray) -> np.ndarray:
    place = value >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


@returns_memory
def _suspects(batches: Iterator[pa.RecordBatch], n: int, rare: np.ndarray,
              known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The documents that may hold a rare shingle, with all their shingles that items may hold."""
    for batch in batches:
        for piece in pieces(batch.column("text")):
            row, value, _ = shingles(_words(piece), n, short=False)
            at = row_bounds(row, len(piece))
            rows = np.unique(row[_passes(rare, value)])
            if len(rows):
                own = [value[at[i]:at[i + 1]] for i in rows]
                held = [np.unique(x[_passes(known, x)]).view(np.int64) for x in own]
                some = batch.take(pa.array(rows + piece.first))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(held, pa.list_(pa.int64()))],
                                                 ["doc_id", "text", "known"])


def _votes(shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Each shingle's vote on every bit. Weights' square roots make the angle between two sums of
    votes follow the weight that both share."""
    hashes = np.stack([mix(shingle + np.uint64(k)) for k in range(BITS // 64)], axis=1)
    signs = np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
    return signs * np.sqrt(weight).astype(np.float32)[:, None]


def _blocks(votes: np.ndarray) -> np.ndarray:
    """Fingerprints, one row of blocks each."""
    return np.packbits(votes > 0, axis=1).view(np.uint16)


def near_fingerprints(prints: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Which ``prints`` are within ``RADIUS`` bits of ``one``, found by their blocks."""
    differ = np.bitwise_count(prints ^ one)
    found = np.flatnonzero(np.count_nonzero(differ <= NEAR_BITS, axis=1) >= NEAR_BLOCKS)
    return found[differ[found].sum(axis=1, dtype=np.int64) <= RADIUS]


class Document:
    """A document's words, its weighted shingles and the fingerprints of its windows."""

    def __init__(self, text: pa.Array, known: pa.ListScalar, n: int):
        piece = next(pieces(text))
        self.n, self.words = n, _words(piece)
        self.value = shingles(self.words, n, short=False)[1]
        shingle, items = _columns(known)
        place = np.minimum(np.searchsorted(shingle, self.value), len(shingle) - 1)
        self.weight = np.where(shingle[place] == self.value, 1.0 / items[place], 1.0)
        self.span, self.prints = 0, np.zeros((0, BLOCKS), np.uint16)
        self.chars = np.append(0, np.cumsum((piece.text & 0xC0) != 0x80))  # first bytes of code points

    def windows(self, span: int) -> np.ndarray:
        """The fingerprint of every window of ``span`` shingles, kept until another span is asked for."""
        if span != self.span:
            made = []
            for first in range(0, len(self.value) - span + 1, WINDOWS):
                own = slice(first, first + WINDOWS + span - 1)
                running = np.zeros((len(self.value[own]) + 1, BITS), np.float32)
                np.cumsum(_votes(self.value[own], self.weight[own]), axis=0, out=running[1:])
                made.append(_blocks(running[span:] - running[:-span]))
            self.span, self.prints = span, np.concatenate(made)
        return self.prints

    def places(self, profile: pa.ListScalar, threshold: float) -> list[tuple[int, int, float]]:
        """(first character, characters, similarity) of each place that matches an item: the best
        of overlapping windows. A document shorter than the item is one window."""
        own, count, items = _columns(profile)
        total = float((count / items).sum())
        span = min(int(count.sum()), len(self.value))
        near = near_fingerprints(self.windows(span), _blocks(_votes(own, count**2 / items).sum(axis=0)[None]))
        if not len(near):
            return []
        at = np.minimum(np.searchsorted(own, self.value), len(own) - 1)
        shared = own[at] == self.value

        def sums(weight: np.ndarray) -> np.ndarray:
            running = np.append(0.0, np.cumsum(weight))
            return running[near + span] - running[near]

        most = np.minimum(sums(self.weight * shared), total)  # repeated shingles may count too often
        possible = most >= threshold * (sums(self.weight) + total - most) - 1e-6 * total
        best: list[tuple[int, float]] = []
        for start in near[possible].tolist():
            window = slice(start, start + span)
            _, first, times = np.unique(self.value[window], return_index=True, return_counts=True)
            weight, item = self.weight[window][first], at[window][first]
            both = float((weight * np.minimum(times, count[item] * shared[window][first])).sum())
            score = both / (float((weight * times).sum()) + total - both)
            if score < threshold:
                continue
            if not best or start >= best[-1][0] + span + self.n - 1:
                best.append((start, score))
            elif score > best[-1][1]:
                best[-1] = (start, score)
        out = []
        for start, score in best:
            first = int(self.chars[self.words.start[start]])
            last = int(self.chars[self.words.end[start + span + self.n - 2]])
            out.append((first, last - first, score))
        return out


@returns_memory
def _compare(batches: Iterator[pa.RecordBatch], n: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Each document is followed by the items to compare it with."""
    document, doc_id = None, None
    for batch in batches:
        rows = []
        for k, item_id in enumerate(batch.column("item_id").to_pylist()):
            if batch.column("text")[k].is_valid:
                document = Document(batch.column("text").slice(k, 1), batch.column("weights")[k], n)
                doc_id = batch.column("doc_id")[k].as_py()
            else:
                rows += [(doc_id, item_id, *place) for place in document.places(batch.column("profile")[k], threshold)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(
                zip(*rows), [pa.int64()] * 4 + [pa.float64()])], ["doc_id", "item_id", "start_char", "n_chars", "similarity"])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Places in ``documents`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    Returns one row per document, item and place: doc_id, item_id, start_char
    and n_chars in the text (code points), and the weighted similarity of their
    ``n``-word shingles, at least ``threshold``. Words are runs of letters and
    digits in any case. Null and empty texts hold nothing; items of fewer than
    ``n`` words are not searched for; repeated rows give repeated results.
    """
    items = saved(benchmark.select("item_id", "text").where("text is not null").distinct().withColumn(
        "item", F.monotonically_increasing_id()), "items")
    held = saved(items.mapInArrow(partial(_item_shingles, n=n), "item long, shingle long, count long"), "item_shingles")
    known = saved(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("items")), "known_shingles")
    profiles = saved(held.join(known, "shingle").groupBy("item").agg(
        F.collect_list(F.struct("shingle", "count", "items")).alias("profile"), F.sum("count").alias("size")).join(
        items.select("item", "item_id"), "item"), "profiles")
    rare = saved(profiles.select("item", "profile").mapInArrow(
        partial(_rarest, threshold=threshold), "shingle long, item long"), "rare_shingles")

    suspects = saved(documents.select("doc_id", "text").mapInArrow(
        partial(_suspects, n=n, rare=_filter(rare), known=_filter(known)),
        "doc_id long, text string, known array<long>").withColumn("doc", F.monotonically_increasing_id()), "suspects")
    theirs = suspects.select("doc", F.explode("known").alias("shingle"))
    pairs = saved(theirs.join(rare, "shingle").select("doc", "item").distinct(), "pairs")
    weights = theirs.join(pairs, "doc", "left_semi").join(known, "shingle").groupBy("doc").agg(
        F.collect_list(F.struct("shingle", "items")).alias("weights"))
    texts = suspects.select("doc", "doc_id", "text").join(weights, "doc")
    return (texts.unionByName(pairs.join(profiles, "item"), allowMissingColumns=True)
            .repartition("doc").sortWithinPartitions("doc", F.col("size").asc_nulls_first(), "item")
            .select("doc_id", "text", "weights", "item_id", "profile")
            .mapInArrow(partial(_compare, n=n, threshold=threshold), LEAKS))


@in_small_batches
def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, in which ``benchmark_leaks`` finds nothing."""
    leaks = saved(benchmark_leaks(documents, benchmark).select("doc_id").distinct(), "leaks")
    return documents.join(leaks, "doc_id", "left_anti").select(*documents.columns)

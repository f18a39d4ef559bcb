"""Groups of documents whose word n-gram sets are alike by Jaccard similarity.

Equal sets are collapsed first. The rest is cut by size into bands whose
members could be similar, and each band's set into so many hashed segments that
a similar pair must agree on one of them; documents linked by shared segments
form a tile. Inside a tile, bits of hashed bitmaps bound each pair's overlap
from above, and only pairs that can still reach the threshold are intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.partitions import dealt
from shoplens.llm.components import connected_components
from shoplens.llm.filters import id_bitmap, in_bitmap, only_ids
from shoplens.llm.storage import groups, in_small_batches, returns_memory, saved
from shoplens.llm.words import mix, pieces, row_bounds, shingles, words

#: Each size band reaches to 5/4 of its lower end.
BAND_NUMERATOR, BAND_DENOMINATOR = 5, 4
#: Documents compared with each other in one task, and the shingles that they may hold.
TILE_ROWS, TILE_SHINGLES = 16_384, 4_000_000
#: Bits of the smallest bitmaps.
BITMAP_BITS = 1024

SETS = "doc_id long, set_a long, set_b long, n_shingles long"


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; null and empty texts have none."""
    for piece in pieces(column):
        row, value, _ = shingles(words(piece), n)
        at = row_bounds(row, len(piece))
        for i in range(len(piece)):
            yield np.unique(value[at[i]:at[i + 1]])


def _empty_segments(size: int, segments: int) -> float:
    """More segments than a set of ``size`` leaves empty in all but a few cases in ten thousand."""
    mean = segments * (1 - 1 / segments) ** size
    return mean + 3.5 * min(mean, size * size / (2 * segments)) ** 0.5


@lru_cache(maxsize=4096)
def _bands(size: int, percent: int) -> tuple[tuple[int, int, int], ...]:
    """The bands that a set of ``size`` takes part in: (lower end, segments, most empty segments).

    A band covers pairs whose smaller set lies in it. Sets of sizes a <= b with
    the wanted similarity differ in at most (a + b)(100 - p) / (100 + p)
    elements, so with more segments than that, one segment is equal in both.
    """
    low, out = 1, []
    while low <= size:
        high = max(low + 1, low * BAND_NUMERATOR // BAND_DENOMINATOR)
        largest = (high - 1) * 100 // percent
        if size <= largest:
            differ = (high - 1 + largest) * (100 - percent) // (100 + percent)
            if differ:  # else only equal sets are similar, and those are one already
                spare = 1
                while spare < 20 * low and _empty_segments(low, differ + 1 + spare) > spare:
                    spare += 1
                out.append((low, differ + 1 + spare, spare))
        low = high
    return tuple(out)


def _segments_per_shingle(percent: int) -> float:
    return sum(count for _, count, _ in _bands(1000, percent)) / 1000


def segment_keys(values: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the segments that a similar set would share at least one of.

    There are ``spare`` segments more than needed, so that empty ones can be
    left out unless there are more of them than that.
    """
    keys = []
    if len(values):
        spread = mix(values ^ np.uint64(0x5851F42D4C957F2D))
        weights = (spread & np.uint64((1 << 40) - 1) | np.uint64(1)).astype(np.float64)
        place = (spread >> np.uint64(40)).astype(np.int64)
        for low, count, spare in _bands(len(values), percent):
            segment = (place * count) >> 24
            total = np.bincount(segment, weights, count)  # exact: sums stay below 2**53
            key = mix(total.astype(np.uint64) ^ mix(np.arange(count, dtype=np.uint64) + np.uint64(low << 32)))
            full = total > 0
            keys.append(key[full] if count - full.sum() <= spare else key)
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


@returns_memory
def _describe(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of every text's whole set, and its size."""
    for batch in batches:
        rows = []
        for values in shingle_sets(batch.column(1), n):
            spread = mix(values)
            other = np.bitwise_xor.reduce(mix(spread + values)) if len(values) else np.uint64(0)
            rows.append((np.sum(spread, dtype=np.uint64).view(np.int64), other.view(np.int64), len(values)))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)],
                                         ["doc_id", "set_a", "set_b", "n_shingles"])


@returns_memory
def _segments(batches: Iterator[pa.RecordBatch], n: int, percent: int, bitmap: np.ndarray | None = None
              ) -> Iterator[pa.RecordBatch]:
    """The segment keys of the texts (in ``bitmap``), some thousand texts at a time."""
    for batch in batches:
        batch = batch if bitmap is None else in_bitmap(batch, bitmap)
        for first in range(0, batch.num_rows, 1000):
            rows = batch.slice(first, 1000)
            keys = [segment_keys(values, percent) for values in shingle_sets(rows.column(1), n)]
            owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), rows.column(0).take(pa.array(owner))],
                                             ["segment", "doc_id"])


def _bitmap(values: np.ndarray) -> np.ndarray:
    """One bit per hash, in a power of two of bits that grows with the set."""
    width = max(BITMAP_BITS, 1 << len(values).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(values & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits)


def same_width(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of 64-bit words, wider ones folded to the width of the narrowest."""
    width = min(map(len, bitmaps)) // 8
    if width == max(map(len, bitmaps)) // 8:
        return np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width)
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width)) for b in bitmaps])


@returns_memory
def _signatures(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Replace each text by its sorted shingle hashes and their bitmap."""
    for batch in batches:
        sets = list(shingle_sets(batch.column("text"), n))
        kept = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array([s.tobytes() for s in sets], pa.binary()),
             pa.array([_bitmap(s).tobytes() for s in sets], pa.binary())],
            [*kept.schema.names, "shingles", "bitmap"])


class Forest:
    """Union-find over positions, with the smallest position as root."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)


def compare_tile(ids: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray, sets: list[np.ndarray] | None,
                 percent: int) -> list[tuple[int, int]]:
    """Links that connect a tile's documents exactly as all its similar pairs would;
    without ``sets``, as all pairs would that may be similar by their bitmaps."""
    order = np.argsort(sizes, kind="stable")
    sizes, bitmaps = sizes[order], bitmaps[order]
    forest, links = Forest(len(ids)), []
    for i in range(len(ids) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        if last <= i + 1:
            continue
        other = slice(i + 1, last)
        need = -(-percent * (sizes[i] + sizes[other]) // (100 + percent))
        alone = np.bitwise_count(bitmaps[i] & ~bitmaps[other]).sum(1, dtype=np.int64)
        others_alone = np.bitwise_count(~bitmaps[i] & bitmaps[other]).sum(1, dtype=np.int64)
        bound = np.minimum(sizes[i] - alone, sizes[other] - others_alone)
        for j in (np.flatnonzero(bound >= need) + i + 1).tolist():
            if forest.find(i) == forest.find(j):
                continue
            if sets is not None:
                a, b = sets[order[i]], sets[order[j]]
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                if int((b[at] == a).sum()) < need[j - i - 1]:
                    continue
            forest.join(i, j)
            links.append((int(ids[order[i]]), int(ids[order[j]])))
    return links


@returns_memory
def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for tile in groups(batches, "tile"):
        ids, sizes = tile.column("doc_id").to_numpy(), tile.column("size").to_numpy()
        bitmaps = same_width(tile.column("bitmap").to_pylist())
        sets = None
        if "shingles" in tile.column_names:
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("shingles")]
        links = compare_tile(ids, sizes, bitmaps, sets, percent)
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _links(texts: DataFrame, places: DataFrame, n: int, percent: int, exact: bool) -> DataFrame:
    """Compare the documents that meet in each place, by their sets (``exact``) or bitmaps alone."""
    described = only_ids(texts, places).join(_tiles(places), "doc_id").mapInArrow(
        partial(_signatures, n=n), "doc_id long, tiles array<long>, shingles binary, bitmap binary")
    size = (F.octet_length("shingles") / 8).cast("long").alias("size")
    return (described.select("doc_id", "tiles", size, "bitmap", *["shingles"] * exact)
            .select(F.explode("tiles").alias("tile"), "doc_id", "size", "bitmap", *["shingles"] * exact)
            .repartition("tile").sortWithinPartitions("tile")
            .mapInArrow(partial(_compare, percent=percent), "a long, b long"))


def _blocks() -> Column:
    """Into how many blocks a group's documents must be dealt to fit in tiles."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / TILE_ROWS), F.ceil(F.sum("n_shingles") / TILE_SHINGLES))


def _places(members: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Where candidates (doc_id, n_shingles, component) meet: (place, doc_id, n_shingles).

    A candidate group that fits in a tile is one place. Larger ones are mostly
    chains of unlike documents with common lines. There, the documents of every
    shared segment are compared by their small bitmaps first, and the groups
    that are still linked then are the places.
    """
    sized = members.join(members.groupBy("component").agg(_blocks().alias("blocks")), "component")
    whole = sized.where("blocks = 1").select(F.col("component").alias("place"), "doc_id", "n_shingles")
    large = saved(sized.where("blocks > 1").select("doc_id", "n_shingles"), "large")
    if large.isEmpty():
        return whole

    their_texts = only_ids(texts, large).join(large, "doc_id", "left_semi")
    keys = saved(their_texts.mapInArrow(partial(_segments, n=n, percent=percent), "segment long, doc_id long"),
                 "segments")
    who = F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who")
    shared = keys.groupBy("segment").agg(
        F.count(F.lit(1)).alias("members"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), who)
    once = shared.where("least < most").groupBy("members", "least", "most", "who").agg(
        F.min("segment").alias("segment"))
    meeting = saved(keys.join(once.select("segment"), "segment").join(large, "doc_id").select(
        F.col("segment").alias("place"), "doc_id", "n_shingles"), "meeting")
    near = connected_components(_links(their_texts, meeting, n, percent, exact=False))
    return whole.unionByName(near.withColumnRenamed("node", "doc_id").join(large, "doc_id").select(
        F.col("component").alias("place"), "doc_id", "n_shingles"))


def _tiles(places: DataFrame) -> DataFrame:
    """Deal each place's documents into tiles so that every two of them of compatible
    size meet in one: (doc_id, tiles).

    A place that fits is one tile. A larger one is cut by size into bands and
    each band by hash into blocks, and every two blocks of the same or of
    neighbouring bands make a tile.
    """
    band = F.floor(F.log("n_shingles") / F.log(F.lit(2.0))).cast("int")
    totals = places.groupBy("place").agg(_blocks().alias("blocks"))
    dealt = (places.join(totals, "place").withColumn("band", F.when(F.col("blocks") == 1, 0).otherwise(band))
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    inner = F.transform(every, lambda x: F.struct(
        F.col("band").alias("band"), F.lit(0).alias("step"),
        F.least(x, F.col("block")).alias("one"), F.greatest(x, F.col("block")).alias("two")))
    up = F.transform(every, lambda x: F.struct(
        F.col("band").alias("band"), F.lit(1).alias("step"), F.col("block").alias("one"), x.alias("two")))
    down = F.transform(every, lambda x: F.struct(
        (F.col("band") - 1).alias("band"), F.lit(1).alias("step"), x.alias("one"), F.col("block").alias("two")))
    tiles = F.when(F.col("blocks") == 1, inner).otherwise(F.concat(inner, up, down))
    return dealt.select("doc_id", F.transform(tiles, lambda t: F.xxhash64("place", t)).alias("tiles")).groupBy(
        "doc_id").agg(F.array_distinct(F.flatten(F.collect_list("tiles"))).alias("tiles"))


@in_small_batches
def ngram_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by n-gram sets with ``100 * overlap >= percent * union``.

    Takes the columns doc_id and text of ``documents``; others are ignored.
    Words are runs of anything but ASCII white space, A-Z as a-z; a text of
    fewer than ``n`` words has them all as its one shingle. Returns one row per
    input row: doc_id, n_shingles, and component_id, the smallest doc_id
    reachable over links, its own included. Null and empty texts have no
    shingles and no links. Repeated rows give repeated results.
    """
    texts = documents.select("doc_id", "text")
    sets = saved(texts.mapInArrow(partial(_describe, n=n), SETS), "sets")
    same = ["set_a", "set_b", "n_shingles"]
    first = saved(sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id")), "distinct_sets")

    # one text of each distinct set is enough
    one_each = partial(_segments, n=n, percent=percent, bitmap=id_bitmap(first.select("doc_id")))
    keys = texts.select("doc_id", "text").mapInArrow(one_each, "segment long, doc_id long")
    shingles_in_all = first.agg(F.sum("n_shingles")).first()[0] or 0
    keys = dealt(keys, int(shingles_in_all * _segments_per_shingle(percent)) // 2, "segment")  # keys are short rows
    least = F.min("doc_id").over(Window.partitionBy("segment"))
    near = keys.withColumn("least", least).where("doc_id > least").select("doc_id", "least")
    candidates = connected_components(near).withColumnRenamed("node", "doc_id")

    members = saved(candidates.join(first.select("doc_id", "n_shingles"), "doc_id"), "candidates")
    links = _links(texts, saved(_places(members, texts, n, percent), "places"), n, percent, exact=True)
    linked = connected_components(links).withColumnRenamed("node", "first_id")

    named = first.withColumnRenamed("doc_id", "first_id").join(linked, "first_id", "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group of ``ngram_groups`` the one with the
    smallest doc_id stays, once, with all its columns. Rows without a doc_id stay."""
    copies = saved(ngram_groups(documents, n, percent).where("component_id <> doc_id").select("doc_id").distinct(),
                   "copies")
    kept = documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
    repeated = saved(documents.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"),
                     "repeated")
    if repeated.isEmpty():
        return kept
    # written, since rows with one id can differ and every reader must get the same one
    once = saved(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "once")
    return kept.join(repeated, "doc_id", "left_anti").select(*kept.columns).unionByName(once)

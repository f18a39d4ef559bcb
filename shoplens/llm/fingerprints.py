"""SimHash fingerprints of documents, and all fingerprints near each other.

Every term's hash votes on each bit with the term's weight; near texts get
fingerprints that differ in few bits. To find them, the bits are cut into
blocks, and one table per choice of blocks brings together the fingerprints
that agree on these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.filters import id_bitmap, in_bitmap
from shoplens.llm.ngram_join import Forest
from shoplens.llm.ordering import in_id_order
from shoplens.llm.storage import groups, saved
from shoplens.llm.words import mix, pieces, row_bounds, shingles, words

BITS, BLOCKS = 128, 8
#: Fingerprints compared with each other in one task.
TILE_ROWS = 2048
#: One changed word then changes one term.
TERM_WORDS = 1

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64)


def simhash(column: pa.Array) -> np.ndarray:
    """One row of BITS / 8 bytes per text; terms are single words, weighted by the
    logarithm of their count. Texts without words get zeros."""
    out = np.zeros((len(column), BITS // 8), np.uint8)
    place = np.arange(BITS // 8) * 256
    for piece in pieces(column):
        row, value, _ = shingles(words(piece), TERM_WORDS)
        at = row_bounds(row, len(piece))
        for i in np.flatnonzero(at[1:] > at[:-1]).tolist():
            terms, counts = np.unique(value[at[i]:at[i + 1]], return_counts=True)
            hashes = np.stack([terms, mix(terms + np.uint64(1))], axis=1).view(np.uint8)
            weight = 1.0 + np.log(counts)
            seen = np.bincount((hashes + place).ravel(), np.repeat(weight, BITS // 8), 256 * (BITS // 8))
            votes = seen.reshape(-1, 256) @ _BYTE_BITS
            out[piece.first + i] = np.packbits(2 * votes > weight.sum() + 1e-9, axis=1).ravel()
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The texts' cosine similarity that two fingerprints' distance stands for, 0 to 1."""
    differ = np.bitwise_count(a ^ b).sum(1)
    return np.clip(np.cos(np.pi * differ / BITS), 0.0, 1.0)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, which are moved between tasks at less than half the size."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        texts = [compressor.compress((t or "").encode()) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "text"])


def _with_edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text with its last quarter replaced by the beginning of the next one."""
    held: tuple | None = None
    reader = zstandard.ZstdDecompressor()
    for batch in batches:
        ids, originals, edited, following = [], [], [], []
        for doc_id, text, guest in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "guest"))):
            text = reader.decompress(text).decode()
            if held is not None:
                quarter = len(held[1]) // 4
                ids.append(held[0])
                originals.append(held[1])
                edited.append(held[1][:len(held[1]) - quarter] + text[:quarter])
                following.append(text)
            held = None if guest else (doc_id, text)
            if guest:
                break
        if ids:
            own, changed = simhash(pa.array(originals, pa.string())), simhash(pa.array(edited, pa.string()))
            after = np.concatenate([own[1:], simhash(pa.array(following[-1:], pa.string()))])
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()),
                "n_chars": pa.array([len(t) for t in originals], pa.int64()),
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": [x.tobytes().hex() for x in own],
                "edited_fingerprint": [x.tobytes().hex() for x in changed],
                "near_edited": likeness(own, changed), "near_next": likeness(own, after)})
        if batch.num_rows and batch.column("guest")[-1].as_py():
            return


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy of it, to show how likeness follows an edit.

    In the copy, the last quarter of the code points is replaced by as many from
    the start of the next document in doc_id order (after the last: the first).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next
    document). Null texts count as empty; repeated ids follow each other in a
    fixed order of their texts.
    """
    small = documents.select("doc_id", "text").mapInArrow(_small, "doc_id long, text binary")
    return in_id_order(small, ["doc_id", "text"], with_next=True, ids_from=documents).mapInArrow(
        _with_edited, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                      "edited_fingerprint string, near_edited double, near_next double")


def _block_keys(batches: Iterator[pa.RecordBatch], radius: int, shared: np.ndarray | None = None
                ) -> Iterator[pa.RecordBatch]:
    """A key per table: every choice of ``BLOCKS - radius`` blocks, of which one is clean in a near pair.
    With ``shared``, only keys in that bitmap."""
    for batch in batches:
        prints = np.frombuffer(bytes.fromhex("".join(batch.column(0).to_pylist())), np.uint16).reshape(-1, BLOCKS)
        for k, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - radius)):
            value = np.full(len(prints), k, np.uint64)
            for block in chosen:
                value = mix(value ^ (prints[:, block].astype(np.uint64) << np.uint64(16)) + np.uint64(block))
            keys = pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(value.view(np.int64))],
                                              ["first_id", "fingerprint", "key"])
            yield keys if shared is None else in_bitmap(keys, shared, "key")


def _near(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    a, b = [], []
    for tile in groups(batches, "tile"):
        if tile.num_rows > 1:
            ids = tile.column("first_id").to_pylist()
            prints = np.frombuffer(bytes.fromhex("".join(tile.column("fingerprint").to_pylist())),
                                   np.uint64).reshape(len(ids), -1)
            forest = Forest(len(ids))
            for i in range(len(ids) - 1):
                close = np.bitwise_count(prints[i] ^ prints[i + 1:]).sum(1) <= radius
                for j in (np.flatnonzero(close) + i + 1).tolist():
                    if forest.find(i) != forest.find(j):
                        forest.join(i, j)
                        a.append(ids[i])
                        b.append(ids[j])
    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_fingerprints(prints: DataFrame, radius: int = 6) -> DataFrame:
    """Group documents (doc_id, fingerprint) whose fingerprints are linked by steps of at
    most ``radius`` bits, fewer than BLOCKS.

    Returns fingerprint and near_id, the smallest doc_id of its group. Equal
    fingerprints are searched once. Keys shared by more than TILE_ROWS
    fingerprints are cut into blocks, every two of which meet in one task.
    """
    first = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    columns = "first_id long, fingerprint string, key long"
    shared = saved(first.mapInArrow(partial(_block_keys, radius=radius), columns)
                   .groupBy("key").count().where("count > 1"), "shared_keys")
    keys = first.mapInArrow(partial(_block_keys, radius=radius, shared=id_bitmap(shared.select("key"))), columns)
    blocks = F.ceil(F.col("count") / TILE_ROWS)
    dealt = keys.join(shared, "key").withColumn("block", F.pmod(F.xxhash64("first_id"), blocks))
    tiles = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda x: F.xxhash64(
        "key", F.least(x, F.col("block")), F.greatest(x, F.col("block"))))
    links = (dealt.select(F.explode(tiles).alias("tile"), "first_id", "fingerprint")
             .repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(partial(_near, radius=radius), "a long, b long"))
    linked = connected_components(links).withColumnRenamed("node", "first_id")
    return first.join(linked, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("near_id"))

"""Token ids on disk: every document compressed by itself with a shared dictionary.

A token folder holds ``blocks`` (rows of consecutive documents: their
compressed ids end to end, with an index of where each one ends) and
``dictionary``, which blocks name by hash. One document is read by taking its
bytes out of its block and decompressing only these.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.ordering import in_id_order
from shoplens.llm.storage import returns_memory
from shoplens.llm.tokens import encoder

#: Documents that the dictionary is trained on, at most, and its size.
DICTIONARY_DOCUMENTS, DICTIONARY_BYTES = 2000, 1 << 16
BLOCK_BYTES = 4 << 20

BLOCKS = ("part int, start long, doc_ids array<long>, n_tokens array<long>, ends array<long>, data binary, "
          "dictionary string")


def _with_end(texts: pa.Array, path: str, end_id: int) -> list[bytes]:
    end = np.array([end_id], "<u4").tobytes()
    return [ids + end for ids in encoder(path).encode([t or "" for t in texts.to_pylist()])]


def _packed(ids: bytes) -> bytes:
    """Ids in two bytes each where they fit, after a byte that says how wide they are."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max(initial=0) < 1 << 16 else b"\x04" + ids


def _unpacked(data: bytes) -> bytes:
    return np.frombuffer(data, "<u2", offset=1).astype("<u4").tobytes() if data[0] == 2 else data[1:]


def _serialized(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([_packed(x) for x in _with_end(batch.column(0), path, end_id)], pa.binary())], ["ids"])


def train_dictionary(documents: DataFrame, path: str, end_id: int) -> bytes:
    """A dictionary from at most DICTIONARY_DOCUMENTS documents, empty if they are too few to train on."""
    picked = (documents.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(DICTIONARY_DOCUMENTS))
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id", "left_semi").select("text")
    samples = [bytes(r.ids) for r in texts.mapInArrow(
        partial(_serialized, path=path, end_id=end_id), "ids binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(data: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(data)} if data else {}


@returns_memory
def _compress(batches: Iterator[pa.RecordBatch], path: str, end_id: int, dictionary: bytes
              ) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=3, write_content_size=True, **_dictionary(dictionary))
    for batch in batches:
        for first in range(0, batch.num_rows, 1000):
            rows = batch.slice(first, 1000)
            ids = _with_end(rows.column("text"), path, end_id)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array([compressor.compress(_packed(x)) for x in ids], pa.binary())], ["doc_id", "n_tokens", "data"])
    encoder(path).rest()


def _blocks(batches: Iterator[pa.RecordBatch], dictionary: str) -> Iterator[pa.RecordBatch]:
    """Join consecutive documents of a part into blocks; ``start`` counts the part's ids before a block."""
    part, start, held, size = None, 0, [], 0

    def block() -> pa.RecordBatch:
        ids, counts, data = zip(*held)
        return pa.RecordBatch.from_pylist([{
            "part": part, "start": start, "doc_ids": ids, "n_tokens": counts,
            "ends": np.cumsum([len(x) for x in data]).tolist(), "data": b"".join(data), "dictionary": dictionary,
        }], schema=pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                              ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                              ("data", pa.binary()), ("dictionary", pa.string())]))

    for batch in batches:
        for doc_id, count, data, own in zip(*(batch.column(c).to_pylist()
                                              for c in ("doc_id", "n_tokens", "data", "part"))):
            if held and (own != part or size + len(data) > BLOCK_BYTES):
                yield block()
                start = start + sum(x[1] for x in held) if own == part else 0
                held, size = [], 0
            part = own
            held.append((doc_id, count, data))
            size += len(data)
    if held:
        yield block()


def write_tokens(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write a new token folder.

    ``tokenizer`` is a file of the tokenizers library; ``end_id`` follows each
    document. Documents stand in ascending doc_id order, null ids first. Null
    texts count as empty and hold the end id alone.
    """
    dictionary = train_dictionary(documents, tokenizer, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    documents.sparkSession.createDataFrame([(name, dictionary)], "dictionary string, data binary") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")
    compressed = documents.select("doc_id", "text").mapInArrow(
        partial(_compress, path=tokenizer, end_id=end_id, dictionary=dictionary),
        "doc_id long, n_tokens long, data binary")
    in_id_order(compressed, ["doc_id", "n_tokens", "data"], ids_from=documents) \
        .mapInArrow(partial(_blocks, dictionary=name), BLOCKS).write.option("compression", "none") \
        .parquet(f"{folder}/blocks")


@returns_memory
def _read(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes]) -> Iterator[pa.RecordBatch]:
    readers = {k: zstandard.ZstdDecompressor(**_dictionary(v)) for k, v in dictionaries.items()}
    for batch in batches:
        for row in range(batch.num_rows):
            block = {c: batch.column(c)[row] for c in batch.schema.names}
            data, reader = block["data"].as_buffer(), readers[block["dictionary"].as_py()]
            counts, ends = (np.array(block[c].as_py(), np.int64) for c in ("n_tokens", "ends"))
            starts = block["start"].as_py() + np.cumsum(counts) - counts
            opens = np.concatenate([[0], ends[:-1]])
            for first in range(0, len(ends), 2000):
                own = slice(first, first + 2000)
                ids = [_unpacked(reader.decompress(data[a:b])) for a, b in zip(opens[own], ends[own])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["part"].as_py()] * len(ids), pa.int32()),
                     block["doc_ids"].values.slice(first, len(ids)), pa.array(starts[own]),
                     pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def read_tokens(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """The documents of a token folder, or only those with ``doc_id``.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id), ids_crc32 (of the ids as little-endian unsigned 32-bit integers)
    and these ids' bytes.
    """
    dictionaries = {r.dictionary: bytes(r.data) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    parts = blocks.groupBy("part").agg(F.sum(total).alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    if doc_id is not None:
        blocks = blocks.where(F.array_contains("doc_ids", F.lit(doc_id).cast("long")))
    rows = blocks.mapInArrow(partial(_read, dictionaries=dictionaries),
                             "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    if doc_id is not None:
        rows = rows.where(F.col("doc_id") == doc_id)
    return rows.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids")

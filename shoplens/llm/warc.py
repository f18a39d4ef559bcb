"""Web pages in WARC archives, read back along verified record borders.

Archives are plain WARC files that Spark's text writer commits. To read them in
parallel, tasks cut them at every record magic, which payloads can hold too.
Each cut names where its record would end, and only cuts that the chain from
the file's start reaches are records; all others belong to a payload. Chains
are followed inside a file block by its task, and from block to block by
pointer jumping.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: Payloads below this many bytes are stored again rather than referred to.
LEAST_SHARED_BYTES = 1000

CUTS = "file string, block long, offset long, leaves long, last long, size long, broken boolean"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
PARTS = "file string, record long, offset long, part string"


def write_warc(pages: DataFrame, folder: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new archives in ``folder``.

    Of equal payloads of at least LEAST_SHARED_BYTES bytes, the one with the
    largest page_id becomes a response, and the others revisit records without
    a payload that refer to it. Null html counts as empty, a null url stays blank.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"),
                        html.alias("html"), F.octet_length(html).alias("bytes"), F.sha1(html).alias("digest"))
    kept = saved(rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest", "bytes")
                 .agg(F.max("page_id").alias("first_id"), F.min("page_id").alias("least_id"))
                 .where("first_id > least_id").drop("least_id"), "shared_payloads")
    rows = rows.join(kept, ["digest", "bytes"], "left")
    again = F.coalesce(F.col("first_id") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit(END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    record = F.concat(
        F.lit(f"{MAGIC}WARC-Type: "), F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first_id"), F.lit(">"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block),
        F.lit(END), block)
    rows.select(record.alias("value")).write.option("lineSep", END).text(folder)


def _cut(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, list]]:
    """(file, block, rows) of every file block; a task reads blocks whole and in order."""
    at, rows = None, []
    for batch in batches:
        columns = [c.to_pylist() for c in batch.columns]
        for file, block, *row in zip(*columns):
            if at is not None and at != (file, block):
                yield *at, rows
                rows = []
            at = (file, block)
            rows.append(row)
    if at is not None:
        yield *at, rows


def _offsets(sizes: list[int], block: int) -> np.ndarray:
    """Where each cut's magic begins, from the block's first one, and the end. The first
    row of a file is what stands before its first magic."""
    steps = np.array(sizes, np.int64) + len(MAGIC)
    if block == 0:
        steps[0] -= len(MAGIC)
    return np.concatenate([[0], np.cumsum(steps)])


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per cut, where the chain from it leaves the block, and its last record inside.

    All are offsets in the block. Cuts without a length, or whose chain ends
    between two cuts, can't be records and leave nowhere (-1).
    """
    for file, block, rows in _blocks(batches):
        offsets = _offsets([r[0] for r in rows], block)
        ends, offsets = int(offsets[-1]), offsets[:-1]
        place = {int(x): k for k, x in enumerate(offsets)}
        leaves, last = np.full(len(rows), -1), np.full(len(rows), -1)
        for k in range(len(rows) - 1, -1, -1):
            if rows[k][1] is None or (k == 0 and block == 0):
                continue
            after = int(offsets[k]) + len(MAGIC) + rows[k][1]
            if after >= ends:
                leaves[k], last[k] = after, offsets[k]
            elif after in place:
                leaves[k], last[k] = leaves[place[after]], last[place[after]]
        long = np.array([r[1] is not None and r[1] > r[0] for r in rows])
        yield pa.RecordBatch.from_arrays(
            [pa.array([file] * len(rows)), pa.array([block] * len(rows), pa.int64()), pa.array(offsets),
             pa.array(leaves), pa.array(last), pa.array([ends] * len(rows), pa.int64()), pa.array(long)],
            ["file", "block", "offset", "leaves", "last", "size", "broken"])


def _entries(cuts: DataFrame) -> DataFrame:
    """Per block: its base in the file, its first record (null if one record covers it whole),
    and the record that reaches into it from before."""
    in_file = Window.partitionBy("file").orderBy("block")
    blocks = cuts.groupBy("file", "block").agg(F.max("size").alias("size"))
    blocks = blocks.withColumn("base", F.sum("size").over(in_file) - F.col("size"))
    jumps = cuts.where("leaves >= 0").join(blocks.drop("size"), ["file", "block"]).select(
        "file", "block", (F.col("base") + F.col("offset")).alias("at"), (F.col("base") + F.col("leaves")).alias("next"),
        (F.col("base") + F.col("last")).alias("last"))
    jumps = saved(jumps, "jumps")
    reached = jumps.where("at = 0").select("file", "at")
    steps = jumps.select("file", "at", "next")
    rounds = (blocks.groupBy("file").count().agg(F.max("count")).first()[0] or 0).bit_length()
    for _ in range(rounds):  # after k rounds, everything up to 2**k blocks along the chain
        ahead = reached.join(steps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = saved(reached.unionByName(ahead).distinct(), "reached")
        far = steps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        steps = saved(steps.join(far, ["file", "next"]).select("file", "at", F.col("after").alias("next")), "steps")
    first = jumps.join(reached, ["file", "at"]).select("file", "block", F.col("at").alias("entry"), "last")
    before = F.last("last", ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return blocks.join(first, ["file", "block"], "left").select(
        "file", "block", "base", "entry", before.alias("carried"))


def _field(header: str, name: str) -> str:
    found = re.search(rf"^{name}: ?(.*?)\r?$", header, re.M | re.I)
    return found[1] if found else ""


def _record(text: str) -> tuple:
    """The fields of one record, given without its magic; digest and size of stored payloads are computed."""
    header, _, block = text.partition(END)
    http, _, payload = block.partition(END)
    kind = _field(header, "WARC-Type")
    page, first = (re.search(r"(-?\d+)>", _field(header, f)) for f in ("WARC-Record-ID", "WARC-Refers-To"))
    if kind == "revisit":
        size, digest = int(_field(http, "Content-Length")), _field(header, "WARC-Payload-Digest").partition(":")[2]
        payload = None
    else:
        data = payload[:-len(END)].encode()
        size, digest, payload = len(data), hashlib.sha1(data).hexdigest(), payload[:-len(END)]
    return int(page[1]) if page else None, size, digest, kind, int(first[1]) if first else None, payload


_RECORD_FIELDS = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])


def _batch(records: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*records), schema)], schema=schema)


def _walk(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """The blocks' records that are one cut each (``whole``), or the parts of all others."""
    fields = pa.schema([("file", pa.string()), ("record", pa.int64()), ("offset", pa.int64()), ("part", pa.string())])
    place, at, following, record, complete = None, 0, None, None, False
    for batch in batches:
        out: list[tuple] = []
        for file, block, value, base, entry, carried in zip(*(c.to_pylist() for c in batch.columns)):
            if place != (file, block):
                place, at, following, record, complete = (file, block), base, entry, carried, False
                if block == 0:  # what stands before the first magic
                    at += len(value.encode())
                    continue
            size = len(value.encode())
            if at == following:
                header = value.partition(END)[0]
                needed = len(header.encode()) + 2 * len(END) + int(_field(header, "Content-Length"))
                record, following, complete = at, at + len(MAGIC) + needed, size == needed
            if whole and complete:
                out.append(_record(value))
            elif not whole and not complete:
                out.append((file, record, at, value))
            at += len(MAGIC) + size
        if out:
            yield _batch(out, _RECORD_FIELDS if whole else fields)


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield _batch([_record(MAGIC.join(p["part"] for p in parts)) for parts in batch.column(0).to_pylist()],
                         _RECORD_FIELDS)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``.

    Returns page_id, payload_bytes, payload_digest (hex SHA-1), record_type
    (response or revisit), refers_to (the response that a revisit stands for)
    and payload (null for revisits). Record magics inside payloads are text.
    """
    header = F.substring_index("value", END, 1)
    length = F.regexp_extract(header, r"(?i)(?:^|\n)Content-Length: ?(\d{1,15})\r?(?:\n|$)", 1)
    needed = F.when(length != "", F.octet_length(header) + 2 * len(END) + length.try_cast("long"))
    cuts = saved(_cut(spark, folder).select("file", "block", F.octet_length("value").cast("long").alias("bytes"),
                                            needed.cast("long").alias("needed")).mapInArrow(_follow, CUTS), "cuts")
    entries = saved(_entries(cuts), "entries")
    # the sort keeps a block's cuts in order however Spark joins; within a scan they have it already
    rows = (_cut(spark, folder).withColumn("place", F.monotonically_increasing_id())
            .join(entries, ["file", "block"], "left").sortWithinPartitions("file", "block", "place")
            .select("file", "block", "value", "base", "entry", "carried"))
    if entries.where("entry is null").isEmpty() and cuts.where("broken").isEmpty():
        return rows.mapInArrow(partial(_walk, whole=True), RECORDS)
    parts = rows.mapInArrow(partial(_walk, whole=False), PARTS).groupBy("file", "record").agg(
        F.sort_array(F.collect_list(F.struct("offset", "part"))).alias("parts")).select("parts")
    return rows.mapInArrow(partial(_walk, whole=True), RECORDS).unionByName(parts.mapInArrow(_assembled, RECORDS))

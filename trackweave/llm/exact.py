"""Exact deduplication with an extendible-hash index on shared files.

One pass over the texts writes an index: a narrow row for each document, and
the text only of the first of equal ones within a task. The directory doubles
until no bucket holds more than ``bucket_bytes`` of text; its slots are ranges
of the hash. One owner task per bucket walks its range in order of the hash,
chains texts whose hashes collide and tells them apart by their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm.texts import BLANKS, land, map_texts, read_documents

#: The finest directory: 2 ** MAX_DEPTH slots.
MAX_DEPTH = 16
#: Distinct texts that a task holds at once to find copies among its own rows.
HELD_BYTES = 48 << 20


def index_documents(docs: DataFrame, text_col: str = "text", ignored: str = BLANKS,
                    carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns, ``n_chars``, the ``entry`` that a document shares
    with equal ones of its task and, in the first row of an entry, ``key``,
    ``body`` (the text without ``ignored`` characters) and its ``digest``."""
    remove = ignored.encode()

    def start():
        entries: dict[bytes, int] = {}
        state = {"held": 0, "next": TaskContext.get().partitionId() << 33}

        def run(texts: list[bytes]) -> list[pa.Array]:
            rows = []
            for text in texts:
                body = text.translate(None, remove)
                digest = hashlib.sha256(body).digest()
                entry = entries.get(body)
                first = entry is None
                if first:
                    if state["held"] > HELD_BYTES:  # equal texts meet again at their owner
                        entries.clear()
                        state["held"] = 0
                    entry = entries[body] = state["next"]
                    state["next"] += 1
                    state["held"] += len(body) + 100
                key = int.from_bytes(xxhash.xxh3_64_digest(body), "big", signed=True)
                rows.append((entry, key, digest, body if first else None))
            entry, key, digest, body = zip(*rows, strict=True)
            return [pa.array(entry, pa.int64()), pa.array(key, pa.int64()),
                    pa.array(digest, pa.binary()), pa.array(body, pa.binary())]
        return run

    sized = docs.select(*carry, F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"), text_col)
    return map_texts(sized, start, "entry bigint, key bigint, digest binary, body binary",
                     text_col=text_col, carry=[*carry, "n_chars"], as_bytes=True)


def split_buckets(sizes: np.ndarray, limit: int) -> list[int]:
    """Bucket number of each directory slot. ``sizes`` are bytes by slot of the
    finest directory; an overfull bucket is split at the next bit of the hash."""
    buckets, number = [0] * len(sizes), 0
    todo = [(0, len(sizes))]
    while todo:
        start, end = todo.pop()
        if end - start > 1 and sizes[start:end].sum() > limit:
            middle = (start + end) // 2
            todo += [(middle, end), (start, middle)]
        else:
            buckets[start:end] = [number] * (end - start)
            number += 1
    return buckets


def slot(key: Column) -> Column:
    """The leading bits of the hash: a place in the finest directory."""
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def equal_texts(entries: DataFrame) -> DataFrame:
    """``entry`` and the ``text_id`` (an entry's number) that entries of equal bytes share."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain = None, []
        for batch in batches:
            entry, group = batch.column(0).to_pylist(), []
            for number, hashed, body in zip(entry, batch.column(1).to_pylist(),
                                            batch.column(2), strict=True):
                if hashed != key:
                    key, chain = hashed, []
                data = body.as_buffer().to_pybytes()
                same = next((i for i, known in chain if known == data), None)
                if same is None:
                    same = number
                    chain.append((number, data))
                group.append(same)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(group, pa.int64())],
                                             ["entry", "text_id"])

    return entries.mapInArrow(own, "entry bigint, text_id bigint")


def find_copies(docs: DataFrame, *, text_col: str = "text", ignored: str = BLANKS,
                id_col: str = "doc_id", bucket_bytes: int = 64 << 20) -> DataFrame:
    """Groups of documents whose texts are equal without ``ignored`` characters.

    One row per input row: its id, ``keep_id`` (the row of the group with the
    longest original text, then the smallest id), ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the compared text). Null texts count as empty, and
    empty texts are copies of each other. Rows that repeat an id are counted
    each; of rows alike in id and length all are marked kept. A null id comes last.
    """
    spark = docs.sparkSession
    index = land(index_documents(docs, text_col, ignored, (id_col,)), "exact-index")
    entries = index.filter(F.col("body").isNotNull())
    sizes = np.zeros(1 << MAX_DEPTH, np.int64)
    for row in (entries.groupBy(slot(F.col("key")).alias("slot"))
                .agg(F.sum(F.length("body") + 40).alias("bytes")).collect()):
        sizes[row["slot"]] = row["bytes"]
    buckets = split_buckets(sizes, bucket_bytes)
    directory = spark.createDataFrame(enumerate(buckets), "slot int, bucket int")
    owned = (entries.select("entry", "key", "body", slot(F.col("key")).alias("slot"))
             .join(F.broadcast(directory), "slot")
             .repartitionById(max(buckets) + 1, "bucket").sortWithinPartitions("key")
             .select("entry", "key", "body"))
    texts = land(equal_texts(owned), "exact-texts")
    best = F.max(F.struct("n_chars", (-F.col(id_col)).alias("_id")))
    local = index.groupBy("entry").agg(F.count(F.lit(1)).alias("n"), best.alias("best"))
    groups = (texts.join(local, "entry").groupBy("text_id")
              .agg(F.sum("n").alias("group_size"), F.max("best").alias("best")))
    found = texts.join(groups, "text_id").select(
        "entry", (-F.col("best._id")).alias("keep_id"), "group_size",
        F.col("best.n_chars").alias("_chars"))
    return index.join(found, "entry").select(
        id_col, "keep_id", "group_size",
        (F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("_chars")))
        .alias("kept"), "digest")


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one that stays of those equal but for white space."""
    return find_copies(read_documents(spark, root)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

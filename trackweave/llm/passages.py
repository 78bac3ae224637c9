"""Removal of long passages that occur more than once, byte for byte.

Two equal strings of ``length`` bytes hold the same smallest hash of 64 bytes,
their anchor. Texts are cut into segments of neighbouring starts with one anchor;
anchors found once are done with, and segments that are equal throughout need
no look at their bytes. The rest, mostly the ends of shared passages, meet by
anchor in a suffix order: there the neighbours that share ``length`` bytes, with
the previous and the next smaller position, tell which starts have an earlier
or a later copy (the longest-previous-factor array, as far as it matters here).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trackweave.llm.texts import land, map_texts, read_documents

#: Bytes of the strings whose hashes choose the anchors.
GRAM = 64
#: Bytes of segments that are put in suffix order at a time.
SORTED_BYTES = 2 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0xBF58476D1CE4E5B9)


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` bytes (a power of two) from each place on."""
    size, hashes = 1, data.astype(np.uint64)
    while size < gram:
        left, right = hashes[:-size], hashes[size:]
        hashes = left << np.uint64(8 * size) | right if size < 8 else _mix(left) + right
        size *= 2
    return _mix(hashes)


def _segments(text: bytes, length: int) -> list[tuple[int, int, int, int, bool]]:
    """``(anchor, segment hash, first start, starts, self-repeating)`` of each segment."""
    if len(text) < length:
        return []
    gram = min(GRAM, 1 << max(length // 4, 1).bit_length() - 1)
    hashes = _gram_hashes(np.frombuffer(text, np.uint8), gram)
    grams = length - gram + 1
    least, size = hashes, 1
    while 2 * size <= grams:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < grams:
        least = np.minimum(least[:size - grams], least[grams - size:])
    edges = [0, *(np.flatnonzero(least[1:] != least[:-1]) + 1).tolist(), len(least)]
    anchors, found = least[edges[:-1]], []
    values = anchors.view(np.int64).tolist()
    for i, start in enumerate(edges[:-1]):
        end = edges[i + 1]
        # an anchor that stands twice in the segment may belong to two equal strings
        twice = np.count_nonzero(hashes[start:end + grams - 1] == anchors[i]) > 1
        found.append((values[i], xxhash.xxh3_64_intdigest(text[start:end + length - 1]) - (1 << 63),
                      start, end - start, twice))
    return found


def cut_segments(docs: DataFrame, length: int, text_col: str, id_col: str) -> DataFrame:
    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("body", pa.int64()), ("start", pa.int32()),
                               ("starts", pa.int32()), ("twice", pa.bool_())]))
    names = ("anchor", "body", "start", "starts", "twice")

    def start():
        def run(texts: list[bytes]) -> list[pa.Array]:
            return [pa.array([[dict(zip(names, s, strict=True)) for s in _segments(text, length)]
                              for text in texts], kind)]
        return run

    schema = ("segments array<struct<anchor: bigint, body: bigint, start: int, starts: int, "
              "twice: boolean>>")
    keyed = docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col)
    return (map_texts(keyed, start, schema, text_col=text_col, carry=(id_col, "text_hash"), as_bytes=True)
            .select(F.struct(F.col(id_col).alias("id"), "text_hash").alias("doc"),
                    F.explode("segments").alias("s")).select("doc", "s.*"))


def _ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes from each place on, in suffix order.

    Sorted by their first eight bytes, places that are still equal are sorted
    again by the rank of what follows, which doubles the bytes compared.
    ``data`` must go on for ``length`` bytes after the last place of interest."""
    padded = np.concatenate([data, np.zeros(length, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(data)]
    ranks = np.zeros(len(padded), np.uint64)
    places, size = np.arange(len(data)), 8
    keys, old = words, np.zeros(len(data), np.uint64)
    while True:
        order = np.argsort(keys)
        places, keys, old = places[order], keys[order], old[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        group = np.flatnonzero(np.concatenate([[True], old[1:] != old[:-1]]))
        counts = np.diff(np.append(new, len(keys)))
        within = new - group[np.searchsorted(group, new, side="right") - 1]
        ranks[places] = np.repeat(old[new] + within.astype(np.uint64), counts)
        if size >= length:
            return ranks[:len(data)]
        places = places[np.repeat(counts > 1, counts)]  # the others' order is settled
        if not len(places):
            return ranks[:len(data)]
        step = min(size, length - size)
        old = ranks[places]
        keys = old << np.uint64(32) | ranks[places + step]
        size += step


def _copied(bodies: list[bytes], length: int, earlier_only: bool) -> list[list[tuple[int, int]]]:
    """Ranges of starts, for each body, whose ``length`` bytes occur at another
    start of any body, or at an earlier one only."""
    data = np.frombuffer(b"".join(bodies), np.uint8)
    ends = np.cumsum([len(b) for b in bodies])
    valid = np.ones(len(data), bool)
    for end in ends.tolist():
        valid[end - length + 1:end] = False
    places = np.flatnonzero(valid)
    ranks = _ranks(data, length)[places]
    order = np.argsort(ranks, kind="stable")  # suffix order; equal prefixes by position
    same = ranks[order][1:] == ranks[order][:-1]
    copied = np.zeros(len(data) + 1, np.int8)
    copied[places[order[1:][same]]] = 1  # the previous neighbour is an earlier copy
    if not earlier_only:
        copied[places[order[:-1][same]]] = 1
    found = []
    for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        turns = np.flatnonzero(np.diff(np.concatenate([[0], copied[begin:end], [0]])))
        found.append([(a, b) for a, b in turns.reshape(-1, 2).tolist()])
    return found


def repeated_ranges(docs: DataFrame, length: int = 400, *, keep_first: bool = True,
                    text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Byte ranges covered by repeated strings: ``doc`` (id and text hash), ``start``, ``end``."""
    segments = land(cut_segments(docs, length, text_col, id_col), "passage-segments")
    # most segments are found once; only hashes are sent around to tell which
    bodies = (segments.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("copies"), F.max("twice").alias("twice"))
              .withColumn("kinds", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
              .filter("copies > 1 or kinds > 1 or twice"))
    shared = land(segments.drop("twice").join(bodies, ["anchor", "body"]), "passage-shared")
    firsts = shared.groupBy("anchor", "body").agg(
        F.min(F.struct("doc", "start", "starts")).alias("first"), F.max("kinds").alias("kinds"),
        F.max("twice").alias("twice"))

    # Equal segments are repeated throughout.
    copies = shared.filter("copies > 1")
    if keep_first:
        copies = (copies.join(firsts.select("anchor", "body", "first"), ["anchor", "body"])
                  .filter(~F.struct("doc", "start").eqNullSafe(F.struct("first.doc", "first.start"))))
    whole = copies.select("doc", "start", (F.col("start") + F.col("starts") + length - 1).alias("end"))

    # Others are compared by their bytes, one of each kind.
    texts = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash"),
                        F.col(text_col).cast("binary").alias("bytes"))
    compared = (firsts.filter("kinds > 1 or twice").select("anchor", "first.*")
                .join(texts, F.col("doc.id").eqNullSafe(F.col("_id"))
                      & (F.col("doc.text_hash") == F.col("_hash")))
                .select("anchor", "doc", "start", F.substring(
                    "bytes", F.col("start") + 1, F.col("starts") + (length - 1)).alias("bytes"))
                .repartition("anchor").sortWithinPartitions("anchor", "doc", "start"))
    doc_type = segments.schema["doc"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_anchors(batches):
            docs_, starts, ends = [], [], []
            for (_, doc, start, _), found in zip(
                    rows, _copied([r[3] for r in rows], length, keep_first), strict=True):
                for first, after in found:
                    docs_.append(doc)
                    starts.append(start + first)
                    ends.append(start + after - 1 + length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs_, doc_arrow), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["doc", "start", "end"])

    doc_arrow = to_arrow_type(segments.schema["doc"].dataType)
    return whole.unionByName(compared.mapInArrow(compare, f"doc {doc_type}, start int, end int"))


def _whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows ``(anchor, doc, start, bytes)`` in lists of about ``SORTED_BYTES``
    that never part an anchor; a row that comes twice is taken once."""
    rows, held = [], 0
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if rows and row[:3] == rows[-1][:3]:
                continue
            if held >= SORTED_BYTES and row[0] != rows[-1][0]:
                yield rows
                rows, held = [], 0
            rows.append(row)
            held += len(row[3])
    if rows:
        yield rows


def drop_repeated_passages(docs: DataFrame, length: int = 400, *, keep_first: bool = True,
                           text_col: str = "text", id_col: str = "doc_id",
                           carry: tuple[str, ...] | None = None,
                           whole_characters: bool = False) -> DataFrame:
    """Take out every byte covered by a string of ``length`` bytes that occurs elsewhere.

    With ``keep_first`` its first occurrence stays (smallest id, null first;
    then the place in the text), else all go. Occurrences may overlap and lie
    in one document; what is repeated is judged on the texts as given. Returns
    the ``carry`` columns (the id), ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the bytes left. With ``whole_characters`` a character
    that is repeated only in part stays, so ``kept`` is text again. Null texts count as empty. Rows
    alike in id and text are copies of each other, unless ``keep_first``: then
    they are one document and fare alike.
    """
    carry = carry or (id_col,)
    ranges = repeated_ranges(docs, length, keep_first=keep_first, text_col=text_col, id_col=id_col)
    by_doc = ranges.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_ranges"))
    joined = docs.withColumn("_text_hash", F.xxhash64(text_col)).join(
        by_doc, F.col(id_col).eqNullSafe(F.col("doc.id"))
        & (F.col("_text_hash") == F.col("doc.text_hash")), "left")
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    cut = joined.select(*carry, data.alias("_bytes"), merge_ranges(F.col("_ranges")).alias("_spans"))
    if whole_characters:
        cut = cut.withColumn("_spans", within_characters(F.col("_spans"), F.col("_bytes")))
    size = F.length("_bytes")
    # what is kept lies between the end of one span and the start of the next
    bounds = F.concat(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))), "_spans",
                      F.array(F.struct(size.alias("start"), size.alias("end"))))
    pieces = F.transform(F.sequence(F.lit(1), F.size("_spans") + 1), lambda i: F.hex(F.substring(
        F.col("_bytes"), F.get("_bounds", i - 1)["end"] + 1,
        F.get("_bounds", i)["start"] - F.get("_bounds", i - 1)["end"])))
    removed = F.aggregate("_spans", F.lit(0), lambda n, s: n + s["end"] - s["start"])
    return cut.withColumn("_bounds", bounds).select(
        *carry, size.cast("long").alias("n_bytes"), removed.cast("long").alias("n_removed"),
        F.size("_spans").cast("long").alias("n_spans"),
        F.when(F.size("_spans") == 0, F.col("_bytes"))
        .otherwise(F.unhex(F.array_join(pieces, ""))).alias("kept"))


def merge_ranges(ranges: Column) -> Column:
    """Sorted ranges ``(start, end)`` joined where they touch or overlap; null gives none."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, new: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], new["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= new["start"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(new))))

    return F.coalesce(F.aggregate(ranges, empty, add), empty)


def within_characters(spans: Column, data: Column) -> Column:
    """Spans of UTF-8 bytes without the characters that they hold only in part."""
    def matched(start: Column, after: Column, pattern: str) -> Column:
        digits = F.regexp_extract(F.hex(F.substring(data, start + 1, after - start)), pattern, 0)
        return (F.length(digits) / 2).cast("int")

    def shorten(span: Column) -> Column:
        start, end = span["start"], span["end"]
        rest = matched(start, start + 3, "^(?:[89AB].)+")  # the end of a character that began earlier
        open_ = F.when(matched(end, end + 1, "^[89AB].") == 0, 0).otherwise(
            matched(F.greatest(end - 3, F.lit(0)), end, "[C-F].(?:[89AB].)*$"))
        return F.struct((start + rest).alias("start"), (end - open_).alias("end"))

    return F.filter(F.transform(spans, shorten), lambda s: s["start"] < s["end"])


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur elsewhere."""
    return drop_repeated_passages(read_documents(spark, root), keep_first=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

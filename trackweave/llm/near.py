"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two sets can only be alike enough if the rarest few n-grams of both (their
prefixes) have one in common, so documents meet on those alone. Their lengths
rule out many pairs, and what stands behind the first common n-gram rules out
more (positional filter), as does the way all n-grams spread over cells of the
hash (suffix filter): it is kept as one bit per cell, odd or even, and two sets
differ in at least as many n-grams as bits. What is left is verified on the
whole texts, once.

Documents with equal sets are taken as one. Each is first compared with the
pivots of the groups it is in, the documents with fewest n-grams of their own;
only those that no chain of links connects are compared with each other after
that. Where they are many, they meet again on n-grams that their pivot lacks:
two documents that link, but not both with the pivot, have such n-grams in common.
So a large group of near copies costs about one comparison each, and no link
that joins two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm.components import connected_components
from trackweave.llm.texts import land, map_texts, read_documents

#: Cells of the frequency sketch (a power of two) and of each block it travels in.
SKETCH_CELLS, BLOCK_CELLS = 1 << 22, 1 << 16
_CELL = np.uint64(64 - SKETCH_CELLS.bit_length() + 1)  # shifts a hash to its cell
CACHED_WORDS = 500_000
_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
#: Places in a set are kept as such parts of its size, rounded down.
PLACES = 1020
#: One n-gram of a prefix: low bits of its hash, its set, and its place there, rarest first.
_ENTRY = np.dtype([("gram", "<u4"), ("set", "<i8"), ("place", "u1")])

#: Sets around a pivot that are compared pair by pair; more meet on what the pivot lacks.
FEW_SETS = 256
#: Words of 64 cells each that tell whether a set has an odd number of n-grams in a cell.
PARITY_WORDS = 8
#: Bits that tell which texts a join needs (a power of two, 32768 at least).
WANTED_BITS = 1 << 24


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def word_sequences(text: bytes, n: int = 5) -> np.ndarray:
    """Hashes of the ``n`` words from each word on; of all words, if fewer.
    Words are parted by blanks; A to Z count as a to z."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        part = hashes[i:i + len(grams)] * _MIXERS[i % len(_MIXERS)]
        grams = (grams ^ part ^ (part >> np.uint64(31))) * _MIXERS[-1]
    return grams ^ (grams >> np.uint64(29))


def shingles(text: bytes, n: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word sequences."""
    return np.unique(word_sequences(text, n))


def needed_overlap(a, b, percent: int):
    """Common n-grams that sets of these sizes need: 100 * common >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def frequency_sketch(docs: DataFrame, n: int, text_col: str) -> np.ndarray:
    """Counts of all n-grams of all documents, by hash, in ``SKETCH_CELLS`` cells."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(SKETCH_CELLS, np.uint32)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found = shingles(text.as_py() or b"", n) >> _CELL
                np.add.at(cells, found.astype(np.int64), np.uint32(1))
        yield _blocks(cells)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                more = np.frombuffer(data, np.uint32).astype(np.uint64)
                blocks[number] = np.minimum(blocks.get(number, 0) + more, 0xFFFFFFFF).astype(np.uint64)
        rows = sorted(blocks.items())
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in rows], pa.int32()),
             pa.array([v.astype(np.uint32).tobytes() for _, v in rows], pa.binary())], ["block", "cells"])

    schema = "block int, cells binary"
    total = np.zeros(SKETCH_CELLS, np.uint32)
    for row in docs.select(text_col).mapInArrow(count, schema).repartition("block").mapInArrow(
            add, schema).collect():
        total[row.block * BLOCK_CELLS:(row.block + 1) * BLOCK_CELLS] = np.frombuffer(row.cells, np.uint32)
    return total


def _blocks(cells: np.ndarray) -> pa.RecordBatch:
    parts = cells.reshape(-1, BLOCK_CELLS)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
        ["block", "cells"])


def rarity_classes(cells: np.ndarray) -> np.ndarray:
    """A byte per cell: 0 for what chance alone may put there, else the binary
    logarithm of the excess, so that frequent n-grams come last in every prefix."""
    usual = float(np.median(cells))
    excess = np.maximum(cells - (usual + 4 * usual ** 0.5 + 4), 0)
    return np.ceil(np.log2(1 + excess)).astype(np.uint8)


def _prefix(grams: np.ndarray, classes: np.ndarray, needed: int) -> np.ndarray:
    """The rarest n-grams, of which two sets share one if they share as many as ``needed``."""
    count = max(len(grams) - needed + 1, 0)
    kind = classes[(grams >> _CELL).astype(np.int64)]
    return grams[np.argsort(kind, kind="stable")[:count]] if kind.any() else grams[:count]


def parities(grams: np.ndarray) -> np.ndarray:
    """One bit per cell of the hash: whether an odd number of the n-grams fall there."""
    cells = np.bincount((grams % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def prefix_index(docs: DataFrame, classes: np.ndarray, *, n: int, percent: int, parts: int,
                 text_col: str, id_col: str) -> DataFrame:
    """A row per document (``id``, ``size``, ``set``, ``odd``), and packed prefixes by range of the hash."""
    sent = docs.sparkSession.sparkContext.broadcast(classes)
    kind = pa.struct([("part", pa.int32()), ("entries", pa.binary())])
    names = [f"w{i}" for i in range(PARITY_WORDS)]

    def start():
        def run(texts: list[bytes]) -> list[pa.Array]:
            sizes, sets, odd, grams, entries = [], [], [], [], []
            for text in texts:
                found = shingles(text, n)
                sizes.append(len(found))
                odd.append(parities(found))
                sets.append(int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)))
                if len(found):
                    prefix = _prefix(found, sent.value, -(-percent * len(found) // 100))
                    entry = np.zeros(len(prefix), _ENTRY)
                    entry["gram"] = prefix & np.uint64(0xFFFFFFFF)
                    entry["set"] = sets[-1]
                    entry["place"] = np.minimum(np.arange(len(prefix)) * PLACES // len(found), 255)
                    grams.append(prefix)
                    entries.append(entry)
            packed: list[list] = [[] for _ in texts]
            if entries:  # the slice's prefixes travel with its first row
                every = np.concatenate(entries)
                part = ((np.concatenate(grams) >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                every = every[order]
                packed[0] = [{"part": i, "entries": every[edges[i]:edges[i + 1]].tobytes()}
                             for i in np.flatnonzero(np.diff(edges)).tolist()]
            bits = np.array(odd, np.int64).reshape(-1, PARITY_WORDS)
            return [pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                    pa.StructArray.from_arrays([pa.array(bits[:, i].copy()) for i in range(PARITY_WORDS)], names),
                    pa.array(packed, pa.list_(kind))]
        return run

    return map_texts(docs.select(F.col(id_col).alias("id"), text_col), start,
                     f"size bigint, set bigint, odd struct<{', '.join(f'{x}: bigint' for x in names)}>, "
                     "packed array<struct<part: int, entries: binary>>",
                     text_col=text_col, carry=("id",), as_bytes=True)


def shared_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``gram``, ``set`` and ``place`` where several sets have the n-gram in their
    prefix, and as ``pivot`` the one that has fewest rarer ones, so the least changed of near copies."""
    data = [np.frombuffer(row, _ENTRY) for batch in batches for row in batch.column(0).to_pylist()]
    if not data:
        return
    every = np.concatenate(data)
    every = every[np.lexsort((every["set"], every["place"], every["gram"]))]
    same = every["gram"][1:] == every["gram"][:-1]
    every = every[np.concatenate([[True], ~(same & (every["set"][1:] == every["set"][:-1]))])]
    starts = np.flatnonzero(np.concatenate([[True], every["gram"][1:] != every["gram"][:-1]]))
    counts = np.diff(np.append(starts, len(every)))
    kept, pivot = np.repeat(counts > 1, counts), np.repeat(starts, counts)
    own, pivot = every[kept], every["set"][pivot[kept]]
    for i in range(0, len(own), 100_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(own["gram"][i:i + 100_000].astype(np.int64)),
             pa.array(own["set"][i:i + 100_000].copy()),
             pa.array(own["place"][i:i + 100_000].astype(np.int16)), pa.array(pivot[i:i + 100_000])],
            ["gram", "set", "place", "pivot"])


def may_link(percent: int) -> Column:
    """Whether ``size_a``, ``size_b``, ``odd_a`` and ``odd_b`` of two sets allow a link."""
    differing = sum((F.bit_count(F.col(f"odd_a.w{i}").bitwiseXOR(F.col(f"odd_b.w{i}")))
                     for i in range(PARITY_WORDS)), F.lit(0))
    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return ((100 * small >= percent * large)
            & (differing * (100 + percent) <= (small + large) * (100 - percent)))


def possible(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``(a, b)`` of sets those that pass the filters on sizes and cells."""
    one, other = (sizes.select(F.col("set").alias(c), F.col("size").alias(f"size_{c}"), F.col("odd").alias(f"odd_{c}"))
                  for c in ("a", "b"))
    return pairs.join(one, "a").join(other, "b").filter(may_link(percent)).select(*pairs.columns)


def texts_of(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of these sets and, by chance, a few others: what no join needs isn't shuffled."""
    bit = F.col(sets.columns[0]).bitwiseAND(F.lit(WANTED_BITS - 1))
    wanted = np.zeros((WANTED_BITS >> 15, 4096), np.uint8)
    for row in (sets.groupBy(F.shiftright(bit, 15).alias("block"))
                .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits")).collect()):
        wanted[row.block] = np.frombuffer(row.bits, np.uint8)
    sent = texts.sparkSession.sparkContext.broadcast(wanted.reshape(-1))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_numpy() & (WANTED_BITS - 1)
            yield batch.filter(pa.array((sent.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    return texts.select("set", "text").mapInArrow(choose, "set bigint, text string")


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    need = needed_overlap(len(a), len(b), percent)
    both = np.sort(np.concatenate([a, b]), kind="stable")
    return np.count_nonzero(both[1:] == both[:-1]) >= need


def verify(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Of the pairs ``(a, b)`` of sets those that are alike enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, last = None, None
        for batch in batches:
            kept = []
            left, right = batch.column(2), batch.column(3)
            for i, a in enumerate(batch.column(0).to_pylist()):
                if a != known:  # pairs arrive by their first set
                    known, last = a, shingles(left[i].as_py().encode(), n)
                kept.append(_alike(last, shingles(right[i].as_py().encode(), n), percent))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    texts = texts_of(pairs.select(F.explode(F.array("a", "b"))), texts)
    one = texts.select(F.col("set").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("set").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(other, "b").join(one, "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(check, "a bigint, b bigint"))


def beside_pivots(crowds: DataFrame, texts: DataFrame, classes: np.ndarray, n: int, percent: int) -> DataFrame:
    """For sets of ``(pivot, set, component, size)``: how many n-grams are ``common`` with the pivot
    and how many ``own``, the rarest of these (``grams``), and the ``largest`` set that may link
    by common ones alone (0 for sets that link with the pivot)."""
    sent = texts.sparkSession.sparkContext.broadcast(classes)
    names = ["pivot", "set", "component", "size", "common", "own", "largest", "grams"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, base = None, None
        for batch in batches:
            rows = []
            for i, pivot in enumerate(batch.column(0).to_pylist()):
                if pivot != known:
                    known, base = pivot, shingles(batch.column(4)[i].as_py().encode(), n)
                found = shingles(batch.column(5)[i].as_py().encode(), n)
                own = found[~np.isin(found, base, assume_unique=True)]
                common = len(found) - len(own)
                linked = common >= needed_overlap(len(found), len(base), percent)
                prefix = _prefix(own, sent.value, max(-(-percent * len(found) // 100) - common, 1))
                rows.append((common, len(own), 0 if linked else (100 + percent) * common // percent - len(found),
                             prefix.view(np.int64)))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    base = texts_of(crowds.select("pivot"), texts).select(F.col("set").alias("pivot"), F.col("text").alias("text_pivot"))
    return (crowds.join(texts_of(crowds.select("set"), texts), "set").join(base, "pivot")
            .select("pivot", "set", "component", "size", "text_pivot", "text")
            .mapInArrow(run, ", ".join(f"{x} bigint" for x in names[:-1]) + ", grams array<bigint>"))


def _sides(rows: DataFrame, keys: list[str]) -> list[DataFrame]:
    """``rows`` twice, all columns but the keys named for set ``a`` and for set ``b``."""
    return [rows.select(*keys, *(F.col(c).alias(side if c == "set" else f"{c}_{side}")
                                 for c in rows.columns if c not in keys)) for side in ("a", "b")]


def pairs_beside_pivots(beside: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of sets around one pivot that may link though components differ."""
    # What both have in common lies in the pivot or among their own n-grams, from the first common one on.
    left, right = _sides(beside.select("pivot", "set", "component", "size", "common", "own",
                                       F.posexplode("grams").alias("place", "gram"))
                         .withColumn("own", F.col("own") - F.col("place")).drop("place"), ["pivot", "gram"])
    size = F.col("size_a") + F.col("size_b")
    common = F.least("common_a", "common_b")
    meeting = (left.join(right, ["pivot", "gram"]).filter("a < b and component_a != component_b")
               .filter((common + F.least("own_a", "own_b")) * (100 + percent) >= size * percent))
    # Without common ones of their own, one of them is too small to link with the pivot.
    left, right = _sides(beside.drop("own", "grams"), ["pivot"])
    smallest = F.ceil(F.col("size_a") * percent / 100).cast("bigint")
    inside = (left.filter(F.col("largest_a") >= smallest)
              .withColumn("size_b", F.explode(F.sequence(smallest, F.col("largest_a"))))
              .join(right, ["pivot", "size_b"]).filter("component_a != component_b")
              .filter(common * (100 + percent) >= size * percent))
    return meeting.select("a", "b").unionByName(inside.select("a", "b"))


def near_duplicates(docs: DataFrame, *, n: int = 5, percent: int = 75, text_col: str = "text",
                    id_col: str = "doc_id") -> DataFrame:
    """The near-duplicate class of every document.

    Documents are linked when their sets of ``n``-word sequences have at least
    ``percent`` per cent of their union in common. Returns a row per input row:
    the id, ``n_shingles`` and ``component_id``, the smallest id that links lead
    to, its own included. Null, empty and blank texts have no sequences and no
    links; a text with fewer than ``n`` words is one sequence. Null ids are never
    the smallest unless there is no other.
    """
    spark = docs.sparkSession
    parts = max(docs.select(text_col).rdd.getNumPartitions(), 8)
    classes = rarity_classes(frequency_sketch(docs, n, text_col))
    index = land(prefix_index(docs, classes, n=n, percent=percent, parts=parts, text_col=text_col,
                              id_col=id_col), "near-index")
    members = index.select("id", "size", "set", "odd")
    shared = land(index.filter(F.size("packed") > 0).select(F.explode("packed").alias("p"))
                  .select("p.part", "p.entries").repartitionById(parts, "part").select("entries")
                  .mapInArrow(shared_prefixes, "gram bigint, set bigint, place smallint, pivot bigint"), "near-shared")
    met = land(shared.filter("set != pivot").groupBy(F.col("pivot").alias("a"), F.col("set").alias("b"))
               .agg(F.count(F.lit(1)).alias("common")), "near-met")
    sets = members.groupBy("set").agg(F.max("size").alias("size"), F.min("id").alias("least"),
                                       F.any_value("odd").alias("odd"))
    meeting = met.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    sizes = land(sets.join(meeting, "set"), "near-sizes")
    texts = land(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
                 .join(sizes.select("set", "least"), F.col("_id").eqNullSafe(F.col("least")))
                 .select("set", "text"), "near-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        return land(verify(land(pairs, "near-pairs"), texts, n, percent), "near-links")

    def apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
        one = classes.select(F.col("node").alias("a"), F.col("component").alias("_a"))
        other = classes.select(F.col("node").alias("b"), F.col("component").alias("_b"))
        return (pairs.join(one, "a", "left").join(other, "b", "left")
                .filter(F.coalesce("_a", "a") != F.coalesce("_b", "b")).drop("_a", "_b"))

    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    # First the pivot met most often, then the others, then all that is still apart.
    likely = land(possible(met, sizes, percent), "near-likely")
    best = likely.groupBy("b").agg(F.max(F.struct("common", "a")).alias("best")).select("best.a", "b")
    links = linked(best)
    classes_ = connected_components(links)
    others = ordered(apart(likely.select("a", "b"), classes_)).join(ordered(best), ["a", "b"], "left_anti")
    links = links.unionByName(linked(others))
    classes_ = connected_components(links)
    open_ = apart(met, classes_).select(F.col("a").alias("pivot"), F.col("b").alias("set"))
    grams = shared.join(open_, ["pivot", "set"]).select("gram", "pivot").distinct()
    open_ = land(shared.join(grams, ["gram", "pivot"]).join(
        classes_.withColumnRenamed("node", "set"), "set", "left")
        .join(sizes.select("set", "size"), "set")
        .select("gram", "pivot", "set", F.coalesce("component", "set").alias("component"), "size",
                (F.col("size") * (PLACES - F.col("place"))).alias("reach")), "near-open")
    around = open_.groupBy("pivot", "set").agg(F.any_value("component").alias("component"),
                                               F.any_value("size").alias("size"))
    crowded = land(around.groupBy("pivot").count().filter(F.col("count") > FEW_SETS).select("pivot"), "near-crowded")
    crowds = land(around.filter("set != pivot").join(crowded, "pivot"), "near-crowds")
    beside = land(beside_pivots(crowds, texts, classes, n, percent), "near-beside")
    left, right = _sides(open_.join(crowded, "pivot", "left_anti"), ["gram", "pivot"])
    # From their first common n-gram on, both sets must hold as many as a link needs.
    reaches = (F.least("reach_a", "reach_b") * (100 + percent)
               >= (F.col("size_a") + F.col("size_b")) * (PLACES * percent))
    few = left.join(right, ["gram", "pivot"]).filter(F.expr("a < b and component_a != component_b") & reaches)
    rest = (ordered(few.select("a", "b").unionByName(pairs_beside_pivots(beside, percent)))
            .join(ordered(met), ["a", "b"], "left_anti"))
    joined = connected_components(links.unionByName(linked(possible(rest, sizes, percent))))

    classed = (sets.join(joined, F.col("set") == F.col("node"), "left")
               .select("set", "least", F.coalesce("component", "set").alias("component")))
    least = classed.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classed.join(least, "component").select("set", "component_id")
    return members.join(named, "set").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of 5-word sequences and near-duplicate class."""
    return near_duplicates(read_documents(spark, root))

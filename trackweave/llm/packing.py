"""Packing tokenized documents into training sequences with little padding.

Documents are tokenized where they are; only a few numbers per piece move on.
How many pieces there are of each length, at most ``capacity`` numbers, is all
the plan needs: :func:`plan_sequences` fills sequences exactly where one, two
or three lengths sum to the gap, many alike at once, and packs the rest by best
fit. Each piece then finds its place from its length and its number among the
pieces of that length.
"""

from __future__ import annotations

import array
import os
import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from trackweave.llm.texts import land, map_texts, read_documents

#: Words and blank-separated chunks whose ids a Python worker remembers.
CACHED_CHUNKS = 400_000
# A chunk like `word,` is the word and then the marks; others go to the tokenizer whole.
_WORD_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
# Python counts these as white space, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


class WordEncoder(dict):
    """Ids of blank-separated chunks, as packed little-endian 32-bit integers.

    For tokenizers that lower-case, drop white space and part letters from
    other marks: there a text's ids are those of its chunks, one after another,
    and the BPE model can be asked for plain words directly. Chunks are kept
    once encoded.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.words: dict[str, bytes] = {}
        # the characters that stand for the UTF-8 bytes of a letter in the model's vocabulary
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {ord(c): as_bytes(c)[0][0] for c in map(chr, range(0xc0, 0x100))}

    def encode(self, text: str) -> bytes:
        if _SEPARATORS.search(text):
            return self._ids(text)
        return b"".join(map(self.__getitem__, text.split()))

    def _ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= CACHED_CHUNKS:
                self.words.clear()
            found = self.words[word] = _packed(
                [token.id for token in self.model.tokenize(word.translate(self.letters))])
        return found

    def __missing__(self, chunk: str) -> bytes:
        simple = _WORD_AND_MARKS.fullmatch(chunk)
        if simple and len(chunk) <= 64:
            word, marks = simple.groups()
            ids = self._word(word.lower()) + (self._word(marks) if marks else b"")
        else:
            ids = self._ids(chunk)
        if len(chunk) <= 64:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    numbers = array.array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, *, capacity: int = 4096, end_id: int = 1,
                 text_col: str = "text", carry: Sequence[str] = ("doc_id",),
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut into pieces of ``capacity``
    (the last may be shorter): the ``carry`` columns, ``piece`` from 0, ``start``,
    ``length``, ``ids_crc32`` over the little-endian 32-bit ids and, if asked
    for, the ``ids``. ``part`` and ``rank`` number the pieces of each length
    within a task. A null or empty text is one piece holding ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def start():
        encode = _encoder(definition.value).encode
        part, seen = TaskContext.get().partitionId(), Counter()

        def run(texts: list[str]) -> list[pa.Array]:
            rows = []
            for text in texts:
                data, pieces = encode(text) + end, []
                for at in range(0, len(data), 4 * capacity):
                    ids = data[at:at + 4 * capacity]
                    size = len(ids) // 4
                    pieces.append({"piece": at // (4 * capacity), "start": at // 4, "length": size,
                                   "ids_crc32": zlib.crc32(ids), "part": part, "rank": seen[size],
                                   "ids": np.frombuffer(ids, "<u4").tolist() if with_ids else None})
                    seen[size] += 1
                rows.append(pieces)
            return [pa.array(rows, pa.list_(piece_type))]
        return run

    fields = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint",
              "part": "int", "rank": "bigint", "ids": "array<int>"}
    arrow = {"int": pa.int32(), "bigint": pa.int64(), "array<int>": pa.list_(pa.int32())}
    piece_type = pa.struct([(name, arrow[kind]) for name, kind in fields.items()])
    schema = "pieces array<struct<" + ", ".join(f"{n}: {k}" for n, k in fields.items()) + ">>"
    pieces = (map_texts(docs, start, schema, text_col=text_col, carry=carry)
              .select(*carry, F.explode("pieces").alias("pieces")).select(*carry, "pieces.*"))
    return pieces if with_ids else pieces.drop("ids")


def _exact_fill(gap: int, free: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the largest first."""
    if free[gap]:
        return (gap,)

    def pair(total: int, most: int) -> tuple[int, int] | None:
        large = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        small = total - large
        fits = np.flatnonzero((free[large] > 0) & (free[small] > (large == small)))
        return (int(large[fits[0]]), int(small[fits[0]])) if fits.size else None

    if found := pair(gap, gap):
        return found
    for first in map(int, np.flatnonzero(free[:gap - 1])[::-1]):
        if 3 * first < gap:
            break
        free[first] -= 1
        rest = pair(gap - first, first)
        free[first] += 1
        if rest:
            return (first, *rest)
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences.

    Returns rows ``(length, rank, number, sequence, offset)``: the pieces of
    that length numbered from ``rank`` on go to the sequences from ``sequence``
    on, one each, at ``offset``. A sequence starts with the largest piece left;
    lengths that complete it exactly come first, else the largest that fits is
    added. All sequences that can be made alike are made at once, so the work
    depends on the number of lengths and not on that of the pieces.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, number in counts.items():
        free[length] = number
    used = np.zeros_like(free)
    plan, sequence, largest = [], 0, capacity
    while True:
        while largest and not free[largest]:
            largest -= 1
        if not largest:
            return plan
        chosen, gap = [largest], capacity - largest
        free[largest] -= 1
        while gap:
            if exact := _exact_fill(gap, free):
                chosen += exact
                free[list(set(exact))] -= [exact.count(x) for x in set(exact)]
                break
            fitting = np.flatnonzero(free[:gap + 1])
            if not fitting.size:
                break
            chosen.append(int(fitting[-1]))
            free[chosen[-1]] -= 1
            gap -= chosen[-1]
        each = Counter(chosen)
        alike = 1 + min(int(free[length]) // number for length, number in each.items())
        offset = 0
        for length in chosen:
            plan.append((length, int(used[length]), alike, sequence, offset))
            used[length] += alike
            offset += length
        for length, number in each.items():
            free[length] -= number * (alike - 1)
        sequence += alike


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece of :func:`token_pieces` a ``sequence_id`` and ``offset``.

    ``pieces`` is read several times and must be a landed table. The driver
    gets one count per length, at most ``capacity``; the plan sent to the tasks
    is bounded likewise.
    """
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "part").count()
    total = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = np.array(sorted(plan_sequences(total, capacity)), np.int64).reshape(-1, 5)
    sent = spark.sparkContext.broadcast(plan)
    # pieces of a length are numbered through: those of earlier tasks come first
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0))
                          .alias("earlier"))
    numbered = (pieces.join(first, ["length", "part"])
                .withColumn("rank", F.col("rank") + F.col("earlier")).drop("earlier", "part"))
    kept = [c for c in numbered.columns if c != "rank"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = sent.value
        keys = rows[:, 0] << 44 | rows[:, 1]
        for frame in frames:
            rank = frame["rank"].to_numpy()
            at = np.searchsorted(keys, frame["length"].to_numpy() << 44 | rank, side="right") - 1
            yield frame[kept].assign(sequence_id=rows[at, 3] + rank - rows[at, 1], offset=rows[at, 4])

    fields = [f"`{c}` {t}" for c, t in numbered.select(*kept).dtypes]
    return numbered.mapInPandas(run, ", ".join([*fields, "sequence_id bigint", "offset bigint"]))


def pack_documents(docs: DataFrame, tokenizer_path: str, *, capacity: int = 4096,
                   with_ids: bool = False, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row per piece with its place.

    Every row is packed, repeated ones and those with a null or empty text or a
    null id too; an empty table gives no rows. Columns other than the text and
    ``carry`` are not read.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity=capacity, carry=carry, with_ids=with_ids)
    return place_pieces(land(pieces, "token-pieces"), capacity)


def packed_sequences(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_documents(spark, root), path)

"""Byte-level BPE: exact encoding in linear time, and decoding.

A rank file lists byte strings with their merge ranks. Encoding a word needs no
merging: an Aho-Corasick automaton over the vocabulary (bytes mapped to
Latin-1 characters, one for one) finds every token at every place; from the
left the longest is taken whose join with the token before it is one that
merging would leave alone, and a dead end steps back to the next shorter one.
Whether two adjacent tokens are compatible is remembered, as is the encoding
of each word.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm.texts import map_texts, read_documents

# How texts are cut into words before merging; no token crosses a cut.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Words and blank-separated chunks whose ids a Python worker remembers.
CACHED_CHUNKS = 400_000
_CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")


class BytePairEncoder:
    """Encoder and decoder for one vocabulary of ``{token bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.words = regex.compile(pattern)
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))
        self.automaton.make_automaton()
        self._edges: dict[int, tuple[list[int], list[int]]] = {}
        self._pairs: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}
        self._chunks: dict[str, tuple[int, ...]] = {}

    def merge(self, data: bytes, until: int = 1) -> list[int]:
        """The defining procedure: join the adjacent pair of lowest rank, the
        leftmost first, until no pair is in the vocabulary or ``until`` parts
        are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > until:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks) + 1), i)
                           for i in range(len(parts) - 1))
            if rank > len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def edges(self, token: int) -> tuple[list[int], list[int]]:
        """What stands at the token's left and at its right end while it is
        being merged from single bytes, in order; both lists end in the token."""
        found = self._edges.get(token)
        if found is None:
            data = self.tokens[token]
            if len(data) == 1:
                found = [token], [token]
            else:
                left, right = self._last_two(data)
                found = [*self.edges(left)[0], token], [*self.edges(right)[1], token]
            self._edges[token] = found
        return found

    def _last_two(self, data: bytes) -> tuple[int, int]:
        parts = self.merge(data, until=2)
        return parts[0], parts[1]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes gives these two tokens again."""
        key = left << 32 | right
        found = self._pairs.get(key)
        if found is None:
            found = self._pairs[key] = self._stays_apart(self.edges(left)[1], self.edges(right)[0])
        return found

    def _stays_apart(self, ends: list[int], begins: list[int]) -> bool:
        # Merges run in order of rank, the leftmost first. The border falls if the
        # parts beside it could join before either is merged into its own token.
        i = j = 0
        never = len(self.ranks)
        while True:
            across = self.ranks.get(self.tokens[ends[i]] + self.tokens[begins[j]], never)
            own_left = ends[i + 1] if i + 1 < len(ends) else never
            own_right = begins[j + 1] if j + 1 < len(begins) else never
            if across < own_left and across <= own_right and across < never:
                return False
            if own_left == own_right == never:
                return True
            if own_left <= own_right:
                i += 1
            else:
                j += 1

    def word_ids(self, word: str) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        return self._words.get(word) or _remember(self._words, word, self._word_ids(word.encode()))

    def _word_ids(self, data: bytes) -> tuple[int, ...]:
        if data in self.ranks:
            return (self.ranks[data],)
        starting: list[list[tuple[int, int]]] = [[] for _ in data]  # by start, shortest first
        for last, match in self.automaton.iter(data.decode("latin-1")):
            starting[last - match[0]].append(match)
        ids: list[int] = []
        untried: list[list[tuple[int, int]]] = []  # shorter choices for each token taken so far
        at, options, dead, known = 0, starting[0], set(), self._pairs.get
        while at < len(data):
            while options:
                more, token = options.pop()
                end = at + more + 1
                if end not in dead and (not ids or known(ids[-1] << 32 | token)
                                        or self.compatible(ids[-1], token)):
                    ids.append(token)
                    untried.append(options)
                    at, options = end, starting[end] if end < len(data) else []
                    break
            else:
                # A prefix has one encoding only, so no other way leads through here.
                dead.add(at)
                at -= len(self.tokens[ids.pop()])
                options = untried.pop()
        return tuple(ids)

    def _chunk_ids(self, chunk: str) -> tuple[int, ...]:
        ids = tuple(i for word in self.words.findall(chunk) for i in self.word_ids(word))
        return _remember(self._chunks, chunk, ids)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        if _OTHER_SPACE.search(text):
            return [i for word in self.words.findall(text) for i in self.word_ids(word)]
        # A word never goes on from a visible character to a blank, so texts
        # whose only white space is blanks and line ends are cut there first.
        ids: list[int] = []
        known, add = self._chunks.get, ids.extend
        for chunk in _CHUNKS.findall(text):
            add(known(chunk) or self._chunk_ids(chunk))
        return ids

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _remember(cache: dict, key: str, ids: tuple[int, ...]) -> tuple[int, ...]:
    if len(key) <= 64:  # longer ones hardly come back
        if len(cache) >= CACHED_CHUNKS:
            cache.clear()
        cache[key] = ids
    return ids


@lru_cache(maxsize=1)
def encoder_from(rank_file: bytes, pattern: str) -> BytePairEncoder:
    """The encoder for a rank file's content; each Python worker builds it once."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return BytePairEncoder({base64.b64decode(token): int(rank) for token, rank in lines}, pattern)


def encode_documents(docs: DataFrame, rank_path: str, *, pattern: str = SPLIT_PATTERN,
                     text_col: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of each document, its token ``ids`` and, decoded
    from these again, the bytes they stand for.

    Null and empty texts give an empty list and no bytes. Repeated rows give
    repeated results; other columns are not read. Special tokens are never
    made: their strings are ordinary text. No row is shuffled. The rank file,
    read once by the driver, is sent to the executors (its size doesn't depend
    on the documents).
    """
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        encoder = encoder_from(ranks.value, pattern)

        def run(texts: list[str]) -> list[pa.Array]:
            ids = [encoder.encode(text) for text in texts]
            return [pa.array(ids, pa.list_(pa.int32())),
                    pa.array(map(encoder.decode, ids), pa.binary())]
        return run

    return map_texts(docs, start, "ids array<int>, decoded binary", text_col=text_col, carry=carry)


def token_digests(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the
    text decoded from them, to compare tokenizer versions or check a stored
    tokenized corpus without moving it."""
    path = rank_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(read_documents(spark, root), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Spelling variants: words of a corpus that differ by one character, and the
form that each probably stands for.

The vocabulary is compiled to minimal acyclic acceptors. One of them, composed
with a transducer that makes exactly one edit and with the acceptor again,
accepts the pairs of words one edit apart; no other pair is looked at. No task
needs the whole vocabulary: of two such words either the first or the last
half is the same, so the composition is taken apart by the part that both share,
each being an initial state of its own. A part that many words share is
divided again in the same way.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.llm.texts import land, slices

#: What a word is made of: letters, and the two signs among those of Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Distinct words that a task counts before it hands on its counts.
HELD_WORDS = 400_000
#: Characters of words that one initial state may hold; more are divided again.
STATE_CHARS = 60_000
#: Where a pair may differ: between the ``left`` and ``right`` parts that both share.
STATE = ["left", "right", "least"]


def lowered_words(text: str) -> list[str]:
    """The words of a text with only A to Z made small."""
    return re.findall(LETTERS, text.encode().lower().decode())


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 5) -> DataFrame:
    """``word`` and ``n``, its number of occurrences, for words of ``min_chars`` characters or more."""
    def rows(counts: Counter) -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= min_chars]
        return pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch, 0):
                for text in part.column(0).to_pylist():
                    counts.update(lowered_words(text or ""))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    found = docs.select(F.col(text_col).alias("_text")).mapInArrow(run, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def acceptor(words: Sequence[str]) -> tuple[list[list[tuple[str, int, int]]], list[bool], list[int]]:
    """The minimal acceptor of sorted distinct words.

    For each state, those that it leads to first: its arcs ``(character, words
    before the arc, state)``, whether a word ends there, and the number of words from
    there on. Summed along a path, the words before each arc give a word's number.
    """
    arcs, final, sizes = [], [], []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # the states of the last word, not yet complete

    def close(after: int, word: str) -> None:
        while len(path) > after + 1:
            ends, leads = path.pop()
            path[-1][1].append((word[len(path) - 1], state(ends, leads)))

    def state(ends: bool, leads: list[tuple[str, int]]) -> int:
        number = known.setdefault((ends, tuple(leads)), len(arcs))
        if number == len(arcs):
            before, numbered = int(ends), []
            for character, target in leads:
                numbered.append((character, before, target))
                before += sizes[target]
            arcs.append(numbered)
            final.append(ends)
            sizes.append(before)
        return number

    last = ""
    for word in words:
        same = 0
        for a, b in zip(last, word):
            if a != b:
                break
            same += 1
        close(same, last)
        path.extend([False, []] for _ in word[same:])
        path[-1][0] = True
        last = word
    close(0, last)
    state(*path[0])
    return arcs, final, sizes


def one_edit_apart(words: Sequence[str], open_end: bool = True) -> list[tuple[int, int]]:
    """Numbers of the pairs of sorted distinct words that the composed machine accepts.

    Its states before the edit are those of the acceptor paired with themselves,
    so pairs are built once for each of them, from the last states to the first.
    After the edit, the two sides must go on alike. Without ``open_end`` a character
    added behind the last one doesn't count.
    """
    arcs, final, sizes = acceptor(words)

    def alike(a: int, b: int, first: int, second: int, skip: str | None = None) -> None:
        """Pair what both states accept, unless it begins with ``skip``."""
        todo = [(a, b, first, second, skip)]
        while todo:
            a, b, i, j, skip = todo.pop()
            if a == b:
                pairs.extend(zip(range(i, i + sizes[a]), range(j, j + sizes[a]), strict=True))
                continue
            if final[a] and final[b] and (open_end or skip is None):
                pairs.append((i, j))
            others = {c: (n, s) for c, n, s in arcs[b]}
            for character, before, target in arcs[a]:
                if character != skip and character in others:
                    n, s = others[character]
                    todo.append((target, s, i + before, j + n, None))

    from_state: list[list[tuple[int, int]]] = []
    for state, leads in enumerate(arcs):
        pairs: list[tuple[int, int]] = []
        for k, (character, before, target) in enumerate(leads):
            for _, n, other in leads[k + 1:]:  # one character for another
                alike(target, other, before, n)
            # One character more; in a run of equal ones it counts as the last.
            alike(target, state, before, 0, character)
        if len(leads) == 1 and not pairs and not leads[0][1]:
            pairs = from_state[leads[0][2]]  # nothing to number anew: a long word costs no copies
        else:
            for _, before, target in leads:
                pairs.extend((i + before, j + before) for i, j in from_state[target])
        from_state.append(pairs)
    return from_state[-1]


def _halves(least: str) -> str:
    """For a ``middle`` whose shorter partner has ``least`` characters: the part without
    its first half, and the part without its last."""
    half, rest = f"int({least} div 2)", f"({least} - int({least} div 2))"
    return f"""
        named_struct('left', concat(left, substring(middle, 1, {half})), 'right', right, 'least', {rest},
                     'open_end', open_end, 'middle', substring(middle, {half} + 1)),
        named_struct('left', left, 'right', concat(substring(middle, -{rest}), right), 'least', {half},
                     'open_end', false, 'middle', substring(middle, 1, length(middle) - {rest}))"""


def initial_states(words: DataFrame) -> DataFrame:
    """The words ``(word, n)`` by the parts that they may share with words one edit apart.

    Rows with one ``left``, ``right`` and ``least`` belong to one initial state: their words
    differ in the ``middle``, of ``least`` characters in the shorter or in both. Each pair
    one edit apart meets once. States of too many characters are divided until
    ``least`` is 1, where the alphabet bounds them."""
    length = "length(middle)"
    rows = land(words.selectExpr("'' as left", "'' as right", "true as open_end", "word as middle", "n")
                .selectExpr("n", f"inline(array({_halves(length)}, {_halves(f'({length} - 1)')}))")
                .select("n", *STATE, "open_end", "middle"), "variant-states")
    done = None
    while True:
        sizes = rows.groupBy(*STATE).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.length("middle")).alias("_chars"))
        full = land(sizes.filter((F.col("_n") > 1) & (F.col("_chars") > STATE_CHARS) & (F.col("least") > 1))
                    .select(*STATE), "variant-full-states")
        if full.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(full, STATE, "left_anti")
        done = small if done is None else done.unionByName(small)
        rows = land(rows.join(full, STATE, "left_semi").selectExpr("n", f"inline(array({_halves('least')}))")
                    .select("n", *STATE, "open_end", "middle"), "variant-states")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(a, a_n, b, b_n)`` of distinct words ``(word, n)`` one edit apart, each pair once."""
    states = (initial_states(words).repartition(*STATE).sortWithinPartitions(*STATE, "middle")
              .select(*STATE, "open_end", "middle", "n"))
    names = ["a", "a_n", "b", "b_n"]

    def accepted(rows: list[tuple]) -> Iterator[tuple]:
        left, right, least, open_end = rows[0][:4]
        for i, j in one_edit_apart([r[4] for r in rows], open_end):
            a, b = rows[i][4:], rows[j][4:]
            if min(len(a[0]), len(b[0])) == least:  # pairs of two longer ones meet elsewhere
                yield left + a[0] + right, a[1], left + b[0] + right, b[1]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for rows in whole_states(batches):
            if len(rows) > 1:
                found.extend(accepted(rows))
            if len(found) > 50_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, f, strict=True)) for f in found], schema)
                found = []
        yield pa.RecordBatch.from_pylist([dict(zip(names, f, strict=True)) for f in found], schema)

    schema = pa.schema([("a", pa.string()), ("a_n", pa.int64()), ("b", pa.string()), ("b_n", pa.int64())])
    return states.mapInArrow(compose, "a string, a_n bigint, b string, b_n bigint")


def whole_states(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The sorted rows of one initial state at a time."""
    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if rows and row[:3] != rows[0][:3]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and the ``root`` where its chain of forms ``(word, form)`` ends.

    Each round doubles the steps taken. A form occurs at least twice as often as
    its word, so chains are short and never close to a ring."""
    roots = land(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = land(roots.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")),
            "variant-roots")
        if roots.filter("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, *, text_col: str = "text", min_chars: int = 5, min_count: int = 3,
                      ratio: int = 2) -> DataFrame:
    """Group the words of a corpus by spelling.

    Words are runs of letters with A to Z made small; those of at least ``min_chars``
    characters and ``min_count`` occurrences (``n``) count, over all texts. Null and empty
    texts have none; repeated rows count each. Two words are near if one inserted, deleted
    or replaced character separates them. One row per word: its number of near words
    (``n_near``), its ``form`` (the near word that occurs most, of equal ones the first in
    code-point order, if it occurs at least ``ratio`` times as often; else null), ``form_n``, and
    its ``root``, where the chain of forms ends (the word itself, if it has no form).
    """
    words = land(count_words(docs, text_col, min_chars).filter(F.col("n") >= min_count), "variant-words")
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
        .alias("p")).select("p.*")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = F.when(-F.col("best.less") >= ratio * F.col("n"), F.col("best"))
    found = land(words.join(near, "word", "left").withColumn("best", form).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"),
        (-F.col("best.less")).alias("form_n")), "variant-forms")
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Removal of runs of lines that occurred earlier, by winnowing.

Of every ``window`` neighbouring lines the one with the smallest hash is
selected. Two places that share a run of that many lines select the same line of
it, so only selected lines that stand in more than one place need a closer look.
From each of these the match is extended up and down, as far as the line was the
smallest: those runs are compared whole, and all occurrences but the first are
deleted. A longer run holds more selected lines, so it goes from its first
line to its last. Shorter runs are compared too where they hold many words.
No pairs of documents are formed: an occurrence meets only the first one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm.texts import BLANKS, land, read_documents

#: Shortest run of lines that is removed whatever its lines hold.
WINDOW = 3
#: Shorter runs are removed if they hold more words than this.
MANY_WORDS = 50


def _hashed_lines(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Id, ``text_hash``, and the ``hashes`` and numbers of ``words`` of the lines that aren't blank."""
    trimmed = F.transform(F.split(text_col, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    lines = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"),
                        F.array_remove(trimmed, "").alias("lines"))

    def words(line: Column) -> Column:
        return F.size(F.array_remove(F.split(F.translate(line, BLANKS, " " * len(BLANKS)), " "), ""))

    return lines.select(id_col, "text_hash", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
                        F.transform("lines", words).alias("words"))


def _run(start: Column, n: int) -> Column:
    return F.xxhash64(F.slice("hashes", start + 1, n))


def _starts(n: int) -> Column:
    """Where the runs of ``n`` lines begin."""
    return (F.when(F.size("hashes") >= n, F.sequence(F.lit(0), F.size("hashes") - n))
            .otherwise(F.array().cast("array<int>")))


def selected_lines(lines: DataFrame, window: int) -> DataFrame:
    """Each selected line once: its hash as ``fingerprint``, the ``start`` of the first
    run that selected it, their ``size`` and the hashes of these successive ``runs``.

    Runs of fewer lines but many words stand for themselves."""
    def smallest(start: Column) -> Column:
        span = F.slice("hashes", start + 1, window)
        return (start + F.array_position(span, F.array_min(span)) - 1).cast("int")

    def selects_another(start: Column) -> Column:
        return (start == 0) | (F.get("selected", start) != F.get("selected", start - 1))

    def around(start: Column) -> Column:
        line = F.get("selected", start)
        # The runs that select one line follow each other, and the last one begins with it at most.
        alike = F.filter(F.slice("selected", start + 1, window), lambda other: other == line)
        return F.struct(F.get("hashes", line).alias("fingerprint"), start.alias("start"),
                        F.lit(window).alias("size"),
                        F.transform(alike, lambda _, i: _run(start + i, window)).alias("runs"))

    def wordy(n: int) -> Column:
        def many_words(start: Column) -> Column:
            return sum((F.get("words", start + k) for k in range(n)), F.lit(0)) > MANY_WORDS

        return F.transform(F.filter(_starts(n), many_words), lambda start: F.struct(
            _run(start, n).alias("fingerprint"), start.alias("start"), F.lit(n).alias("size"),
            F.array(_run(start, n)).alias("runs")))

    found = F.concat(F.transform(F.filter(_starts(window), selects_another), around),
                     *(wordy(n) for n in range(1, window)))
    others = [c for c in lines.columns if c not in ("hashes", "words")]
    return (lines.withColumn("selected", F.transform(_starts(window), smallest))
            .select(*others, F.explode(found).alias("line")).select(*others, "line.*"))


def repeated_lines(docs: DataFrame, window: int = WINDOW, text_col: str = "text",
                   id_col: str = "doc_id") -> DataFrame:
    """Lines to delete: id, ``text_hash`` and ``removed``, their numbers among the
    lines that aren't blank, from 0."""
    where = [F.col(id_col), F.col("text_hash")]
    selected = selected_lines(land(_hashed_lines(docs, text_col, id_col), "line-hashes"), window)
    shared = selected.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    runs = (selected.join(shared, "fingerprint", "left_semi")
            .select(*where, "start", "size", F.posexplode("runs").alias("later", "run"))
            .select(*where, (F.col("start") + F.col("later")).alias("start"), "size", "run"))
    place = F.struct(*where, "start")
    first = (runs.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
             .filter("n > 1").drop("n"))
    later = runs.join(first, "run").filter(~place.eqNullSafe(F.col("first")))
    return (later.select(*where, F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at"))
            .groupBy(*where).agg(F.collect_set("at").alias("removed")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once a row. A column of its own wouldn't do:
    where a later filter needs the result, Spark puts the column's expression in its
    place, and within a lambda function that is computed again for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _without(lines: Column, removed: Column) -> Column:
    """The text of ``lines`` but for the ``removed`` ones of those that aren't blank."""
    places = F.sequence(F.lit(0), F.size(lines) - 1)
    filled = F.filter(places, lambda i: F.btrim(F.get(lines, i), F.lit(BLANKS)) != "")
    gone = _once(filled, lambda places: F.transform(removed, lambda i: F.get(places, i)))
    return F.array_join(F.transform(F.array_except(places, gone), lambda i: F.get(lines, i)), "\n")


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW, text_col: str = "text",
                        id_col: str = "doc_id") -> DataFrame:
    """``docs`` without runs of ``window`` or more lines that occurred earlier, nor
    shorter ones of more than ``MANY_WORDS`` words.

    Earlier means in a document with a smaller id (null first), or further up
    in the same one. Blank lines are skipped in comparing and stay; blanks at
    the ends of a line don't count. All columns return, with the rest of the
    text, ``n_lines`` before and ``n_removed``. Null texts stay null and empty
    ones empty. Rows alike in id and text are one document and fare alike.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    found = repeated_lines(docs, window, text_col, id_col).select(
        F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("removed").alias("_removed"))
    joined = docs.withColumn("_text_hash", F.xxhash64(text_col)).join(
        found, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    rest = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(
        _once(F.split(text_col, "\n"), lambda lines: _without(lines, F.col("_removed"))))
    return joined.select(
        *[rest.alias(c) if c == text_col else F.col(c) for c in names],
        F.coalesce(F.size(F.split(text_col, "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place holds."""
    return drop_repeated_lines(read_documents(spark, root)).select(
        "doc_id", "text", "n_lines", "n_removed")

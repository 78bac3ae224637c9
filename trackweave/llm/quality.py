"""Rule-based quality filtering: a table of thresholds becomes one projection.

Every measure is built from Spark's own functions, so a scan, a projection and
nothing else runs: no shuffle, no user function, and whole texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm.texts import BLANKS, read_documents

SYMBOLS = "#*$%&|<>"
#: Frequent words of English, German, French and Spanish; prose holds some of them.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "this", "are",
    "der", "die", "das", "und", "ist", "nicht", "mit", "von", "zu", "den", "ein", "eine", "im",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "est", "que", "pour", "dans", "qui",
    "el", "los", "las", "del", "y", "en", "por", "con", "una", "se", "no", "es", "su", "a",
)
#: Lowest and highest value allowed for each measure; None leaves a side open.
#: Symbols count per word, repeated lines per line that holds a word.
THRESHOLDS = (
    ("mean_word_length", 2.0, 14.0),
    ("symbol_ratio", None, 0.1),
    ("n_stop_words", 2, None),
    ("dup_line_ratio", None, 0.5),
)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the list holds twice or more.

    Windows are sorted by a hash, so equal ones are neighbours; neighbours with
    the same hash are compared word by word.
    """
    def hashed(_: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(*(F.get(words, i + k) for k in range(3))).alias("hash"), i.alias("at"))

    def same(one: Column, other: Column) -> Column:
        equal = (F.get(words, one["at"] + k) == F.get(words, other["at"] + k) for k in range(3))
        return F.coalesce(reduce(Column.__and__, equal, one["hash"] == other["hash"]), F.lit(False))

    def covered(windows: Column) -> Column:
        again = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1))
                         | same(w, F.get(windows, i + 1)))
        return F.size(F.array_distinct(F.flatten(
            F.transform(again, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), hashed)
    return let(F.sort_array(windows), covered)


def measure(docs: DataFrame, text_col: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of each document and all that thresholds can name."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    parts = docs.select(
        *carry, text.alias("_text"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"),
        F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("_lines"))
    words, lines = F.col("_words"), F.col("_lines")
    counts = parts.select(
        *carry,
        F.size(words).cast("long").alias("n_words"),
        F.length(without(F.col("_text"), BLANKS)).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(without(F.col("_text"), SYMBOLS))).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words"),
        F.size(F.array_intersect(words, F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"))
    some = F.greatest("n_words", F.lit(1))
    return counts.select(
        "*", (F.col("word_chars") / some).alias("mean_word_length"),
        (F.col("n_symbols") / some).alias("symbol_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_ratio"))


def compile_rules(thresholds: Sequence[tuple[str, float | None, float | None]]) -> Column:
    """One condition that holds where every measure lies within its limits."""
    limits = [F.col(name) >= low for name, low, _ in thresholds if low is not None]
    limits += [F.col(name) <= high for name, _, high in thresholds if high is not None]
    return reduce(Column.__and__, limits, F.lit(True))


def judge(docs: DataFrame, thresholds=THRESHOLDS, *, min_words: int = 50,
          max_repeated_percent: int = 50, text_col: str = "text",
          carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Measures of each document, ``base_failed`` (too short, or mostly repeated
    phrases) and ``kept`` (not so, and within all thresholds).

    Null and empty texts have no words and fail. Each row is judged alone, so
    repeated rows, null ids and ties need no care; an empty table gives no rows.
    """
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    return (measure(docs, text_col, carry).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(thresholds)))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return judge(read_documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")

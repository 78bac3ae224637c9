"""URI list lines: file selection, stripping, validation and deduplication.

Input is a table of list-file lines ``(shard, path, line_no, line)``, where
``shard`` numbers the input bucket and ``path`` is the file path within it.
A line is identified by ``(shard, path, line_no)``; a line landed twice is
an exact copy and counts once. Because copies agree in every column, rows
are deduplicated with ``distinct()`` over the projected columns: a hash
aggregate on the key and its (equal) values, where ``dropDuplicates(key)``
would have to carry string values through a sort-based ``first()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackweave.functions.text import TRACK_URI_PREFIX, is_valid_when_stripped, strip_ws

LINE_KEY = ["shard", "path", "line_no"]


def list_file_filter(folder: str = "track_uris", name_prefix: str = "part",
                     suffix: str | None = ".txt") -> Column:
    """Paths ``<folder>/<name_prefix>*<suffix>`` with no further ``/``.

    ``suffix=None`` admits any suffix (``part*``).
    """
    prefix = f"{folder}/{name_prefix}"
    path = F.col("path")
    cond = path.startswith(prefix) & (F.locate("/", path, len(folder) + 2) == 0)
    if suffix:
        cond = cond & path.endswith(suffix) & (F.length(path) >= len(prefix) + len(suffix))
    return cond


def list_lines(uri_lines: DataFrame, folder: str = "track_uris", suffix: str | None = ".txt",
               dedupe: bool = True) -> DataFrame:
    """Lines of the list files, each line once.

    Pass ``dedupe=False`` when only the *set* of identifiers matters (distinct
    URIs, lookups): copies cannot change a set, and skipping the line-level
    deduplication saves a shuffle of every line.
    """
    df = uri_lines.filter(list_file_filter(folder, suffix=suffix))
    return df.distinct() if dedupe else df


def with_validation(lines: DataFrame, prefix: str = TRACK_URI_PREFIX) -> DataFrame:
    """Add ``stripped`` (Unicode-whitespace stripped line) and ``valid``."""
    return lines.withColumn("stripped", strip_ws("line")).withColumn(
        "valid", F.coalesce(is_valid_when_stripped("line", prefix), F.lit(False)))


def valid_uri_lines(uri_lines: DataFrame, dedupe: bool = True,
                    prefix: str = TRACK_URI_PREFIX) -> DataFrame:
    """``(shard, path, line_no, track_uri)`` for every valid list line.

    Validation and the projection to the stripped URI run before the line
    deduplication, so only the valid lines, already narrowed, are shuffled.
    """
    df = with_validation(list_lines(uri_lines, dedupe=False), prefix)
    df = df.filter("valid").select("shard", "path", "line_no",
                                   F.col("stripped").alias("track_uri"))
    return df.distinct() if dedupe else df


def rejected_uri_lines(uri_lines: DataFrame, prefix: str = TRACK_URI_PREFIX) -> DataFrame:
    """``(shard, path, line_no, stripped)`` for every list line failing
    validation, blank lines included."""
    df = with_validation(list_lines(uri_lines, dedupe=False), prefix)
    return df.filter(~F.col("valid")).select("shard", "path", "line_no", "stripped").distinct()


def uri_line_counts(uri_lines: DataFrame, per_shard: bool = True,
                    prefix: str = TRACK_URI_PREFIX) -> DataFrame:
    """Distinct valid URIs with the number of list lines carrying them.

    Per shard: ``(shard, track_uri, lines)``. Globally:
    ``(track_uri, shards, lines)``. The hot-URI aggregation is combined on
    the map side, so a URI carried by a third of all lines ships one partial
    count per task, not its lines.
    """
    valid = valid_uri_lines(uri_lines, prefix=prefix)
    per = valid.groupBy("shard", "track_uri").agg(F.count(F.lit(1)).alias("lines"))
    if per_shard:
        return per
    return per.groupBy("track_uri").agg(
        F.count(F.lit(1)).alias("shards"), F.sum("lines").alias("lines"))


def distinct_uris(uri_lines: DataFrame, per_shard: bool = True,
                  prefix: str = TRACK_URI_PREFIX) -> DataFrame:
    """The distinct valid URIs, as ``(shard, track_uri)`` or ``(track_uri)``.

    No line deduplication is needed for a set of identifiers.
    """
    valid = valid_uri_lines(uri_lines, dedupe=False, prefix=prefix)
    keys = ["shard", "track_uri"] if per_shard else ["track_uri"]
    return valid.select(*keys).distinct()

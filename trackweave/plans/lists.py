"""Jobs over the URI list lines: validation reports, per-bucket and global
deduplication, lookup batching and sizing estimates.

The list lines table holds ``(shard, path, line_no, line)``. Only files
``track_uris/part*.txt`` directly in the folder are list files; each line is
stripped of Unicode whitespace and is valid when it starts with
``spotify:track:`` and has exactly three ``:``-separated parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.operators import lists as L
from trackweave.operators.batches import LOOKUP_BATCH_SIZE, assign_batches
from trackweave.operators.enrich import lookup_status
from trackweave.operators.sketches import approx_distinct, heavy_hitters
from trackweave.plans.sql_common import LIST_LINES_CTE
from trackweave.sources.tables import read_table


def _uri_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "uri_lines")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "track_catalog")


def _lines_with_uri(uri_lines: DataFrame, dedupe: bool) -> DataFrame:
    """Every list line as ``(shard, path, line_no, stripped, uri)`` where
    ``uri`` is the stripped text when valid, else null."""
    df = L.with_validation(L.list_lines(uri_lines, dedupe=False)).select(
        "shard", "path", "line_no", "stripped",
        F.when(F.col("valid"), F.col("stripped")).alias("uri"))
    return df.distinct() if dedupe else df


# ---------------------------------------------------------------- line reports

def valid_uri_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every valid list line with its position: shard, path, line_no, track_uri."""
    return L.valid_uri_lines(_uri_lines(spark, root))


VALID_URI_LINES_SQL = f"""
WITH {LIST_LINES_CTE}
SELECT shard, path, line_no, s AS track_uri FROM checked WHERE valid
"""


def rejected_uri_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rejects table: every list line failing validation, blank ones included,
    with its stripped text."""
    return L.rejected_uri_lines(_uri_lines(spark, root))


REJECTED_URI_LINES_SQL = f"""
WITH {LIST_LINES_CTE}
SELECT shard, path, line_no, s AS stripped FROM checked WHERE NOT valid
"""


def shard_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket: list lines, valid / rejected / blank lines, distinct URIs."""
    lines = _lines_with_uri(_uri_lines(spark, root), dedupe=True)
    per_uri = lines.groupBy("shard", "uri").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("stripped") == "").cast("long")).alias("blank"))
    return per_uri.groupBy("shard").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("uri").isNotNull(), F.col("n")).otherwise(0)).alias("valid_lines"),
        F.sum(F.when(F.col("uri").isNull(), F.col("n")).otherwise(0)).alias("rejected_lines"),
        F.sum("blank").alias("blank_lines"),
        F.count("uri").alias("distinct_uris"),
    )


SHARD_LINE_QUALITY_SQL = f"""
WITH {LIST_LINES_CTE}
SELECT shard, count(*) AS lines,
       count(*) FILTER (WHERE valid) AS valid_lines,
       count(*) FILTER (WHERE NOT valid) AS rejected_lines,
       count(*) FILTER (WHERE s = '') AS blank_lines,
       count(DISTINCT s) FILTER (WHERE valid) AS distinct_uris
FROM checked GROUP BY shard
"""


def count_input_files(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket: list files and their distinct lines (empty lines count)."""
    lines = (_uri_lines(spark, root).filter(L.list_file_filter())
             .select("shard", "path", "line_no").distinct())
    per_file = lines.groupBy("shard", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("shard").agg(F.count(F.lit(1)).alias("files"),
                                         F.sum("n").alias("lines"))


COUNT_INPUT_FILES_SQL = f"""
WITH {LIST_LINES_CTE}
SELECT shard, count(DISTINCT path) AS files, count(*) AS lines FROM list_lines GROUP BY shard
"""


# ------------------------------------------------------------- deduplication

def distinct_uris_per_shard(spark: SparkSession, root: str) -> DataFrame:
    """Each bucket's distinct valid URIs (case-sensitive) with their line counts."""
    return L.uri_line_counts(_uri_lines(spark, root), per_shard=True)


DISTINCT_URIS_PER_SHARD_SQL = f"""
WITH {LIST_LINES_CTE}
SELECT shard, s AS track_uri, count(*) AS lines FROM checked WHERE valid GROUP BY shard, s
"""


def distinct_uris_global(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid URIs over all buckets: how many buckets and lines carry each."""
    return L.uri_line_counts(_uri_lines(spark, root), per_shard=False)


DISTINCT_URIS_GLOBAL_SQL = f"""
WITH {LIST_LINES_CTE}
SELECT s AS track_uri, count(DISTINCT shard) AS shards, count(*) AS lines
FROM checked WHERE valid GROUP BY s
"""


def cross_shard_uris(spark: SparkSession, root: str) -> DataFrame:
    """Valid URIs listed in two or more buckets - looked up and exported once
    per bucket under per-bucket deduplication - and whether the catalog
    knows them."""
    multi = L.uri_line_counts(_uri_lines(spark, root), per_shard=False).filter("shards >= 2")
    return lookup_status(multi, _catalog(spark, root)).select(
        "track_uri", "shards", "lines", "found")


CROSS_SHARD_URIS_SQL = f"""
WITH {LIST_LINES_CTE},
g AS (SELECT s AS track_uri, count(DISTINCT shard) AS shards, count(*) AS lines
      FROM checked WHERE valid GROUP BY s)
SELECT g.track_uri, g.shards, g.lines, (c.uri IS NOT NULL) AS found
FROM g LEFT JOIN track_catalog c ON c.uri = g.track_uri WHERE g.shards >= 2
"""


def unknown_uris(spark: SparkSession, root: str) -> DataFrame:
    """Each bucket's distinct valid URIs the catalog does not know (which
    enrichment would drop silently), with their line counts."""
    counts = L.uri_line_counts(_uri_lines(spark, root), per_shard=True)
    known = _catalog(spark, root).select(F.col("uri").alias("track_uri"))
    return counts.join(known, "track_uri", "left_anti").select("shard", "track_uri", "lines")


UNKNOWN_URIS_SQL = f"""
WITH {LIST_LINES_CTE}
SELECT shard, s AS track_uri, count(*) AS lines FROM checked
WHERE valid AND s NOT IN (SELECT uri FROM track_catalog)
GROUP BY shard, s
"""


def docs_per_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket: distinct valid URIs, how many the catalog finds (documents
    enrichment writes) and how many it misses."""
    keys = _lines_with_uri(_uri_lines(spark, root), dedupe=False).select("shard", "uri") \
        .distinct()
    status = lookup_status(keys, _catalog(spark, root), key="uri")
    return status.groupBy("shard").agg(
        F.count("uri").alias("distinct_uris"),
        F.count(F.when(F.col("found"), 1)).alias("found"),
    ).withColumn("missing", F.col("distinct_uris") - F.col("found"))


DOCS_PER_SHARD_SQL = f"""
WITH {LIST_LINES_CTE},
k AS (SELECT DISTINCT shard, CASE WHEN valid THEN s END AS uri FROM checked)
SELECT shard, count(k.uri) AS distinct_uris, count(c.uri) AS found,
       count(k.uri) - count(c.uri) AS missing
FROM k LEFT JOIN track_catalog c ON c.uri = k.uri GROUP BY shard
"""


# ----------------------------------------------------------------- batching

def lookup_batches(spark: SparkSession, root: str,
                   batch_size: int = LOOKUP_BATCH_SIZE) -> DataFrame:
    """Each bucket's distinct valid URIs cut into lookup batches of at most
    ``batch_size`` keys, numbered 0, 1, 2, ... without gaps per bucket."""
    keys = L.distinct_uris(_uri_lines(spark, root), per_shard=True)
    return assign_batches(keys, batch_size=batch_size).select("shard", "track_uri", "batch_no")


# ----------------------------------------------------------------- estimates

def approx_distinct_uris_per_shard(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket, an estimate of its distinct valid URIs (HyperLogLog
    sketch, under 1 % standard error) for sizing lookup work. Every bucket
    with list lines gets a row, 0 when none is valid."""
    lines = _lines_with_uri(_uri_lines(spark, root), dedupe=False)
    return approx_distinct(lines, "shard", "uri").select("shard", "distinct_estimate")


def approx_hot_uris(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """URIs carrying at least ``min_share`` of all valid list lines, with
    their share."""
    valid = L.valid_uri_lines(_uri_lines(spark, root))
    return heavy_hitters(valid, "track_uri", min_share)


# ------------------------------------------------------------ reject reasons

def rejected_line_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Per bucket and reason, how many list lines validation rejects:
    ``blank``; ``extra_part`` (the prefix but not three ``:`` parts);
    ``wrong_case`` (the prefix in another letter case); ``not_a_track``
    (another ``spotify:`` kind such as album, artist or playlist);
    ``web_link``; ``other``. Points list producers at what to fix."""
    rejected = L.rejected_uri_lines(_uri_lines(spark, root))
    s = F.col("stripped")
    reason = (
        F.when(s == "", "blank")
        .when(s.startswith("spotify:track:"), "extra_part")
        .when(F.lower(s).startswith("spotify:track:"), "wrong_case")
        .when(s.startswith("spotify:"), "not_a_track")
        .when(s.startswith("http://") | s.startswith("https://"), "web_link")
        .otherwise("other"))
    return rejected.groupBy("shard", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"))


REJECTED_LINE_REASONS_SQL = f"""
WITH {LIST_LINES_CTE}
SELECT shard,
  CASE WHEN s = '' THEN 'blank'
       WHEN starts_with(s, 'spotify:track:') THEN 'extra_part'
       WHEN starts_with(lower(s), 'spotify:track:') THEN 'wrong_case'
       WHEN starts_with(s, 'spotify:') THEN 'not_a_track'
       WHEN starts_with(s, 'http://') OR starts_with(s, 'https://') THEN 'web_link'
       ELSE 'other' END AS reason,
  count(*) AS lines
FROM checked WHERE NOT valid GROUP BY ALL
"""

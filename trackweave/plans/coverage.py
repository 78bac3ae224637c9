"""Reconciliation across every stage at once: where each track URI appears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.functions.text import is_valid_when_stripped, strip_ws
from trackweave.operators import lists as L
from trackweave.operators.archives import split_archives
from trackweave.operators.documents import record_uris
from trackweave.operators.messages import decoded_messages
from trackweave.sources.objects import archives
from trackweave.sources.tables import read_table

FLAGS = ["in_lists", "in_topic", "in_archives", "known", "exported"]


def _flagged(df: DataFrame, flag: str) -> DataFrame:
    return df.select("track_uri", *[F.lit(f == flag).alias(f) for f in FLAGS])


def uri_stage_coverage(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct valid URI found in the list files, the topic or
    the archives, with where it appears and whether the catalog knows it and
    an enriched JSON line carries it. Finds URIs that one stage has and the
    next lost (e.g. produced to the topic but never listed, or listed and
    known but never exported).

    All five sources feed one aggregation combined on the map side, so the
    job shuffles once, and a hot URI reaches it once per source and task.
    """
    # Membership needs no per-source deduplication: every source feeds the
    # one aggregation below, which combines repeats on the map side.
    lists_u = L.valid_uri_lines(read_table(spark, root, "uri_lines"), dedupe=False)
    decoded = decoded_messages(read_table(spark, root, "messages"), dedupe=False)
    topic_u = decoded.filter(F.coalesce(is_valid_when_stripped("track_uri"), F.lit(False))) \
        .select(strip_ws("track_uri").alias("track_uri"))
    recs = split_archives(archives(read_table(spark, root, "objects"))).filter(~F.col("failed"))
    archive_u = recs.filter(F.coalesce(is_valid_when_stripped("track_uri"), F.lit(False))) \
        .select(strip_ws("track_uri").alias("track_uri"))
    known_u = read_table(spark, root, "track_catalog").select(F.col("uri").alias("track_uri"))
    exported_u = record_uris(read_table(spark, root, "track_json")) \
        .select(F.col("uri").alias("track_uri")).filter(F.col("track_uri").isNotNull())
    union = (_flagged(lists_u, "in_lists").unionByName(_flagged(topic_u, "in_topic"))
             .unionByName(_flagged(archive_u, "in_archives"))
             .unionByName(_flagged(known_u, "known"))
             .unionByName(_flagged(exported_u, "exported")))
    merged = union.groupBy("track_uri").agg(*[F.bool_or(f).alias(f) for f in FLAGS])
    return merged.filter(F.col("in_lists") | F.col("in_topic") | F.col("in_archives"))

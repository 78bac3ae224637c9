"""Run the streaming jobs once over everything landed (``availableNow``)
and return their final results, for backfills and reconciliation.

Each call uses a fresh output and checkpoint folder under the session's
checkpoint root; the landed ``messages`` table is replayed as the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.session import new_run_dir
from trackweave.sources.tables import read_table, table_path
from trackweave.streaming import jobs
from trackweave.streaming.source import landed_stream

MESSAGES_FILE = "messages.parquet"
#: Bytes of landed files that one micro-batch takes, so that a long backlog is worked off in parts.
BATCH_BYTES = 64 << 30


def _stream(spark: SparkSession, root: str) -> DataFrame:
    """Replay ``<root>/messages.parquet`` as a stream, whether it is one file
    (streamed from its folder with a name filter) or a folder of part files."""
    path = table_path(root, "messages")
    if any(f"/{MESSAGES_FILE}/" in f for f in spark.read.parquet(path).inputFiles()):
        return landed_stream(spark, path, max_bytes_per_trigger=BATCH_BYTES)
    return landed_stream(spark, root, MESSAGES_FILE, max_bytes_per_trigger=BATCH_BYTES)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.option("basePath", path).parquet(path).select(*columns)


def _empty_or_read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return _read(spark, path, [c.split()[0] for c in schema.split(",")])
    except Exception as exc:  # no batch wrote output: nothing matched
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stream_extract_uris(spark: SparkSession, root: str) -> DataFrame:
    """Topic -> decoded URIs (as decoded, a null for undecodable messages),
    appended as text per micro-batch; returns the keyed rows."""
    run = new_run_dir(spark, "stream-extract-uris")
    _run(jobs.start_extract_uris(_stream(spark, root), f"{run}/out", f"{run}/checkpoint",
                                 available_now=True))
    return _empty_or_read(spark, f"{run}/out/rows",
                          "topic string, partition int, offset bigint, track_uri string, "
                          "failed boolean")


def stream_valid_uris(spark: SparkSession, root: str) -> DataFrame:
    """Topic -> clean URIs: decoded, stripped and validated."""
    run = new_run_dir(spark, "stream-valid-uris")
    _run(jobs.start_valid_uris(_stream(spark, root), f"{run}/out", f"{run}/checkpoint",
                               available_now=True))
    return _empty_or_read(spark, f"{run}/out",
                          "topic string, partition int, offset bigint, track_uri string")


def stream_payload_errors(spark: SparkSession, root: str) -> DataFrame:
    """Topic -> quarantine of undecodable messages (good ones go on to the
    URI output)."""
    run = new_run_dir(spark, "stream-payload-errors")
    _run(jobs.start_quarantine(_stream(spark, root), f"{run}/out", f"{run}/checkpoint",
                               available_now=True))
    return _empty_or_read(spark, f"{run}/out/quarantine",
                          "topic string, partition int, offset bigint, timestamp timestamp, "
                          "null_value boolean, reason string")


def stream_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Topic -> flat catalog rows for every message with a known valid URI."""
    run = new_run_dir(spark, "stream-enrich")
    catalog = read_table(spark, root, "track_catalog")
    _run(jobs.start_enrich(_stream(spark, root), catalog, f"{run}/out", f"{run}/checkpoint",
                           available_now=True))
    return _empty_or_read(
        spark, f"{run}/out",
        "topic string, partition int, offset bigint, track_name string, track_uri string, "
        "popularity int, duration_ms int, album_uri string, album_artist_uris string, "
        "artist_names string, artist_uris string, available_markets string")


def stream_new_uris(spark: SparkSession, root: str) -> DataFrame:
    """Topic -> distinct valid URIs with first-seen time and message count."""
    run = new_run_dir(spark, "stream-new-uris")
    _run(jobs.start_new_uris(_stream(spark, root), f"{run}/out", f"{run}/checkpoint",
                             available_now=True))
    updates = _empty_or_read(spark, f"{run}/out",
                             "track_uri string, first_seen timestamp, messages bigint")
    return jobs.read_new_uris(updates).select(
        "track_uri", "first_seen", F.col("messages").cast("bigint"))


def stream_hourly_quality(spark: SparkSession, root: str) -> DataFrame:
    """Topic -> per hour, how many messages are undecodable, without a URI, invalid or valid."""
    run = new_run_dir(spark, "stream-hourly-quality")
    _run(jobs.start_hourly_quality(_stream(spark, root), f"{run}/out", f"{run}/checkpoint",
                                   available_now=True))
    return jobs.read_hourly_quality(_empty_or_read(
        spark, f"{run}/out", "topic string, hour timestamp, messages bigint, undecodable bigint, "
        "without_uri bigint, invalid bigint, valid bigint"))

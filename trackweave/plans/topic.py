"""Jobs over the landed copy of the track-id topic: safe payload decoding,
quarantine of undecodable messages, URI extraction and offset bookkeeping.

A message is identified by ``(topic, partition, offset)``; a message landed
twice is an exact copy and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.functions.text import is_valid_when_stripped, strip_ws
from trackweave.operators.flatten import flatten_tracks
from trackweave.operators.messages import MESSAGE_KEY, decoded_messages
from trackweave.plans.enrichment import known_tracks
from trackweave.session import new_run_dir
from trackweave.sinks.files import write_text
from trackweave.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages")


# ------------------------------------------------ the decoded messages table
#
# Decoding is the costly step (Python on every value). A pipeline that runs
# several reports lands the decoded table once (``land_decoded_messages``)
# and applies the functions below to it; each job here composes them over
# the raw messages.

def decoded_table(messages: DataFrame) -> DataFrame:
    """Every distinct message decoded:
    ``topic, partition, offset, timestamp, null_value, failed, type_name,
    track_uri, other_field, reason``."""
    msgs = messages.withColumn("null_value", F.col("value").isNull())
    return decoded_messages(msgs, keep=["timestamp", "null_value"])


def identifier_records(decoded: DataFrame) -> DataFrame:
    return decoded.select(*MESSAGE_KEY, "failed", "type_name", "track_uri", "other_field")


def quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.filter("failed").select(*MESSAGE_KEY, "timestamp", "null_value", "reason")


def rejected_uris(decoded: DataFrame) -> DataFrame:
    dec = decoded.filter(F.col("track_uri").isNotNull())
    valid = F.coalesce(is_valid_when_stripped("track_uri"), F.lit(False))
    return dec.filter(~valid).select(*MESSAGE_KEY, "track_uri")


def uris(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("track_uri").isNotNull()).select(*MESSAGE_KEY, "track_uri")


def valid_uris(decoded: DataFrame) -> DataFrame:
    valid = F.coalesce(is_valid_when_stripped("track_uri"), F.lit(False))
    return decoded.filter(valid).select(*MESSAGE_KEY, strip_ws("track_uri").alias("track_uri"))


def land_decoded_messages(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Decode every distinct message once and land the result as Parquet,
    for reports that would otherwise each decode the topic again."""
    output = output or new_run_dir(spark, "decoded-messages")
    decoded_table(_messages(spark, root)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


# ------------------------------------------------------------------- jobs

def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message decoded safely into an identifier record, with
    a failure flag instead of error text in the data."""
    return identifier_records(decoded_messages(_messages(spark, root)))


def payload_errors(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: messages whose value is a tombstone, not one complete
    pickle, or names a module global - with the reason."""
    return quarantine(decoded_table(_messages(spark, root)))


def invalid_message_uris(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose extracted URI the list validation would reject."""
    return rejected_uris(decoded_messages(_messages(spark, root)))


def extracted_uris(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, track_uri)`` of every distinct message
    that yields a URI, as decoded (not stripped or validated)."""
    return uris(decoded_messages(messages, fields=["track_uri"]))


def valid_message_uris(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, track_uri)`` with the stripped URI of
    every distinct message whose URI is valid."""
    return valid_uris(decoded_messages(messages, fields=["track_uri"]))


def backfill_uri_files(spark: SparkSession, root: str, output: str | None = None,
                       replace: bool = False) -> DataFrame:
    """Backfill the URI text files from every landed message in one batch:
    one URI per line, messages without a URI dropped. A rerun into the same
    ``output`` with ``replace=True`` replaces the files, never adding to
    them (without it, an existing output is an error). Returns the written
    rows."""
    rows = extracted_uris(_messages(spark, root))
    out = output or new_run_dir(spark, "backfill-uris")
    mode = "overwrite" if replace else "errorifexists"
    rows.write.mode(mode).parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    write_text(written, f"{out}/track_uris", "track_uri", mode=mode)
    return written


def messages_known_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Which catalog tracks does the topic mention? Decode, validate and
    deduplicate every message URI, then flatten the known tracks."""
    keys = valid_message_uris(_messages(spark, root)).select("track_uri").distinct()
    return flatten_tracks(known_tracks(keys, read_table(spark, root, "track_catalog")))


def partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: distinct messages, offset range, time range (late
    messages included) and missing offsets - where to resume or backfill."""
    msgs = _messages(spark, root).select(*MESSAGE_KEY, "timestamp").distinct()
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
    ).withColumn("gaps", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


PARTITION_OFFSETS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM messages)
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       max("offset") - min("offset") + 1 - count(*) AS gaps
FROM m GROUP BY topic, "partition"
"""


def relanded_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages landed more than once, with the number of copies."""
    return (_messages(spark, root).groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


RELANDED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM messages
GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

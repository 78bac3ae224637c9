"""Jobs over the object store: splitting pickle archives into records,
profiling and auditing them, and publishing raw objects and records.

Archives are objects whose path ends in ``.pkl``: pickles back to back, read
from record 0 until the content ends or a record cannot be decoded safely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.functions.text import is_valid_when_stripped, strip_ws
from trackweave.operators.archives import split_archives
from trackweave.operators.flatten import flatten_tracks
from trackweave.plans.enrichment import known_tracks
from trackweave.session import new_run_dir
from trackweave.sinks import kafka
from trackweave.sources.objects import archives, objects_in_folder
from trackweave.sources.tables import read_table

RAW_FOLDER = "landing-raw/raw"


def _records(spark: SparkSession, root: str, with_payload: bool = False) -> DataFrame:
    return split_archives(archives(read_table(spark, root, "objects")), with_payload)


def land_archive_records(spark: SparkSession, root: str, output: str | None = None,
                         with_payload: bool = False) -> DataFrame:
    """Split every archive once and land its records (and failure rows) as
    Parquet, so further reports read records instead of decoding again."""
    output = output or new_run_dir(spark, "archive-records")
    _records(spark, root, with_payload).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def archive_uris(spark: SparkSession, root: str) -> DataFrame:
    """The track URI of every decoded archive record, read directly from the
    archives (no topic hop), as decoded: not stripped or validated."""
    return _records(spark, root).filter(~F.col("failed")).select(
        "path", "record_index", "track_uri")


def archive_errors(spark: SparkSession, root: str) -> DataFrame:
    """Archives that cannot be read to their end, with the number of good
    records before the failure."""
    return _records(spark, root).filter("failed").select(
        "path", F.col("record_index").alias("good_records"))


def profile_archives(spark: SparkSession, root: str) -> DataFrame:
    """Per archive and record type: record count and the total, least and
    greatest length of the records' display text."""
    recs = _records(spark, root).filter(~F.col("failed"))
    return recs.groupBy("path", "type_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("text_chars").alias("chars_total"),
        F.min("text_chars").alias("chars_min"),
        F.max("text_chars").alias("chars_max"),
    )


def archives_to_flat_tracks(spark: SparkSession, root: str) -> DataFrame:
    """From archives straight to flat rows of the known tracks they mention:
    decode, strip, validate and deduplicate the URIs, then flatten."""
    recs = _records(spark, root).filter(~F.col("failed"))
    keys = recs.filter(F.coalesce(is_valid_when_stripped("track_uri"), F.lit(False))).select(
        strip_ws("track_uri").alias("track_uri")).distinct()
    return flatten_tracks(known_tracks(keys, read_table(spark, root, "track_catalog")))


@dataclass
class PublishRun:
    records: DataFrame   # (path, record_index, failed, payload, error)
    rejected: DataFrame  # decoded records too large to publish


def run_archives_to_topic(spark: SparkSession, objects: DataFrame, topic: str | None = None,
                          bootstrap_servers: str | None = None,
                          max_bytes: int = kafka.MAX_RECORD_BYTES,
                          landing: str | None = None) -> PublishRun:
    """Split every archive into records, re-serialise each as one pickle and,
    when a broker is given, publish the records as unkeyed messages with
    all-replica acknowledgement. Records over ``max_bytes`` are reported as
    rejected instead; a failed send fails the task (and Spark retries it).

    Before publishing, the records are landed once as Parquet (``landing``,
    by default a fresh folder under the checkpoint root), so the costly
    archive decoding is not repeated for the publish, the rejects and the
    report, and a retried publish resends exactly the same records."""
    recs = split_archives(archives(objects), with_payload=True).select(
        "path", "record_index", "failed", "payload", "error")
    if topic and bootstrap_servers:
        landing = landing or new_run_dir(spark, "archive-records")
        recs.write.mode("errorifexists").parquet(landing)
        recs = spark.read.parquet(landing)
    good, too_big = kafka.split_by_size(recs.filter(~F.col("failed")), "payload", max_bytes)
    if topic and bootstrap_servers:
        kafka.publish(good, "payload", topic, bootstrap_servers, kafka.RECORD_PRESET)
    return PublishRun(recs, too_big)


def archives_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every archive split into re-serialised records ready to publish, plus
    one failed row per archive that stops early."""
    return run_archives_to_topic(spark, read_table(spark, root, "objects")).records


@dataclass
class ObjectPublishRun:
    sent: DataFrame   # (path, size)
    count: int | None


def run_publish_objects(spark: SparkSession, objects: DataFrame, folder: str = RAW_FOLDER,
                        topic: str | None = None,
                        bootstrap_servers: str | None = None) -> ObjectPublishRun:
    """Send every object directly in ``folder`` whole as one unkeyed,
    gzip-compressed message (leader acknowledgement) and count them."""
    objs = objects_in_folder(objects, folder)
    sent = objs.select("path", F.octet_length("content").cast("bigint").alias("size"))
    count = None
    if topic and bootstrap_servers:
        kafka.publish(objs, "content", topic, bootstrap_servers, kafka.OBJECT_PRESET)
        count = sent.count()
    return ObjectPublishRun(sent, count)


def publish_objects(spark: SparkSession, root: str) -> DataFrame:
    """The objects of the raw landing folder that are sent, with their sizes."""
    return run_publish_objects(spark, read_table(spark, root, "objects")).sent

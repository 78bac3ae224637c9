"""Extraction whole: archives to the topic, the topic to URI lists in the input buckets.

Without a broker a folder stands in for the topic. It holds messages as Parquet with the
columns of a Kafka source, their offsets without gaps in each partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.operators.archives import split_archives
from trackweave.operators.messages import decoded_messages
from trackweave.runs import new_run, note_inputs, taken_inputs
from trackweave.session import new_run_dir
from trackweave.sinks import kafka
from trackweave.sources.objects import archives
from trackweave.sources.tables import read_table
from trackweave.sources.uri_files import read_list_files
from trackweave.streaming.jobs import with_valid_uri
from trackweave.streaming.source import landed_stream

BUCKETS = 5


def bucket_of(track_uri: Column, buckets: int = BUCKETS) -> Column:
    """The input bucket of a URI, from 1: a matter of the URI alone, so no run moves it."""
    return (F.pmod(F.xxhash64(track_uri), F.lit(buckets)) + 1).cast("bigint")


def append_messages(values: DataFrame, folder: str, topic: str, partitions: int = 8) -> None:
    """Add each ``value`` as one unkeyed message to the folder that stands in for a topic.

    Offsets go on where the partition ends. One writer at a time may append."""
    spark = values.sparkSession
    # One row for each partition of the topic comes to the driver.
    ends = {r.partition: r.end for r in (
        _messages(spark, folder).groupBy("partition").agg((F.max("offset") + 1).alias("end")).collect())}
    starts = F.array(*[F.lit(ends.get(p, 0)).cast("bigint") for p in range(partitions)])
    number = F.monotonically_increasing_id()  # counts from 0 in the lower 33 bits of each task
    dealt = (values.select("value", F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("partition"))
             .repartitionById(partitions, "partition"))
    dealt.select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), "partition",
                 (F.get(starts, F.col("partition")) + number.bitwiseAND(F.lit((1 << 33) - 1))).alias("offset"),
                 F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType")) \
        .write.mode("append").parquet(f"{folder}/messages")


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    empty = spark.createDataFrame([], "partition int, offset bigint")
    empty.write.mode("append").parquet(f"{folder}/messages")  # so that there is a folder to read
    return spark.read.schema(empty.schema).parquet(f"{folder}/messages")


@dataclass
class Published:
    archives: int        # archives that no earlier run published
    rejected: DataFrame  # (path, record_index, bytes) of records too large for a message
    failed: DataFrame    # (path, record_index, error) of archives that end early


def publish_new_archives(spark: SparkSession, objects: DataFrame, output: str, topic: str = "track-ids",
                         bootstrap_servers: str | None = None, partitions: int = 8,
                         max_bytes: int = kafka.MAX_RECORD_BYTES) -> Published:
    """Publish every record of the archives that ``output`` doesn't list yet, one message each.

    Messages go to the topic at ``bootstrap_servers`` or else to the folder ``output/topic``.
    Records are landed before they are sent and archives listed after, so a run that
    breaks off sends its archives again: messages may repeat, none is lost."""
    new = archives(objects).join(taken_inputs(spark, output), "path", "left_anti")
    run = new_run(output)
    paths = new.select("path")
    split_archives(new, with_payload=True).select(
        "path", "record_index", "failed", "error", F.col("payload").alias("value")).write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    sent, rejected = kafka.split_by_size(records.filter("not failed"), "value", max_bytes)
    if bootstrap_servers:
        kafka.publish(sent, "value", topic, bootstrap_servers, kafka.RECORD_PRESET)
    else:
        append_messages(sent, f"{output}/topic", topic, partitions)
    paths.write.parquet(f"{run}/archives")
    listed = spark.read.parquet(f"{run}/archives")
    note_inputs(listed, output, run)
    return Published(listed.count(), rejected.select("path", "record_index", F.octet_length("value").alias("bytes")),
                     records.filter("failed").select("path", "record_index", "error"))


def spread_uris(messages: DataFrame, output: str, buckets: int = BUCKETS) -> list[str]:
    """Consume what the topic holds and add each new valid URI to the list files of its bucket.

    Two steps, each with its checkpoint and Spark's own file sink, so a restart loses and
    repeats nothing: distinct URIs by bucket, then ``<output>/bucket-<n>/track_uris/part*.txt``.
    Messages that repeat need no state of their own, as they repeat their URI too.
    Returns the bucket folders."""
    spark = messages.sparkSession
    uris = (with_valid_uri(decoded_messages(messages, dedupe=False, fields=["track_uri"])).select("track_uri")
            .dropDuplicates(["track_uri"]).withColumn("shard", bucket_of(F.col("track_uri"), buckets)))
    found = f"{output}/uris"
    (uris.writeStream.format("parquet").partitionBy("shard").option("checkpointLocation", f"{output}/checkpoints/uris")
     .trigger(availableNow=True).start(found).awaitTermination())
    folders, running = [], []
    for shard in range(1, buckets + 1):
        folders.append(f"{output}/bucket-{shard}")
        own = spark.readStream.schema("track_uri string, shard bigint").parquet(found).filter(F.col("shard") == shard)
        running.append(own.select("track_uri").writeStream.format("text").trigger(availableNow=True)
                       .option("checkpointLocation", f"{output}/checkpoints/bucket-{shard}")
                       .start(f"{folders[-1]}/track_uris"))
    for query in running:
        query.awaitTermination()
    return folders


def archives_to_buckets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every valid URI in the archives with its input bucket, by way of the topic and the list files."""
    output = output or new_run_dir(spark, "archives-to-buckets")
    publish_new_archives(spark, read_table(spark, root, "objects"), output)
    folders = spread_uris(landed_stream(spark, f"{output}/topic/messages"), output)
    return read_list_files(spark, folders).select(F.col("line").alias("track_uri"), "shard")

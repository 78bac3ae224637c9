"""Streaming jobs over the track-id topic.

Each job decodes message values safely, drops landed copies by
``(topic, partition, offset)`` (exactly: the offsets seen are kept as
ranges in the checkpointed state store) and hands every micro-batch to a sink that writes
one folder per batch id (``batch=<id>``). A replayed batch - same id, same
offsets after a restart - rewrites only the folder the job itself created
for that id. With the checkpoint this makes every job resumable without
losing or repeating rows, and an empty micro-batch writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackweave.functions.text import is_valid_when_stripped, strip_ws
from trackweave.operators.flatten import flatten_tracks
from trackweave.operators.messages import MESSAGE_KEY, decoded_messages
from trackweave.streaming.offsets import first_of_each_message

PROCESSING_TIME = "300 seconds"


def decoded_stream(messages: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Decode, then deduplicate by message key; keeps the timestamp and
    whether the value was null.

    By default the ranges of offsets seen stay in the state store, which is
    exact however late a copy lands. ``dedupe_within`` (e.g. ``"3 days"``) bounds
    the state instead: copies are recognised only within that event-time
    delay, and messages older than the watermark are dropped - choose it
    only when such lateness is impossible.
    """
    msgs = messages.withColumn("null_value", F.col("value").isNull())
    dec = decoded_messages(msgs, keep=["timestamp", "null_value"], dedupe=False)
    if dedupe_within:
        return dec.withWatermark("timestamp", dedupe_within) \
            .dropDuplicatesWithinWatermark(MESSAGE_KEY)
    return first_of_each_message(dec)


def with_valid_uri(decoded: DataFrame) -> DataFrame:
    """Only messages whose stripped URI is valid, with ``track_uri`` stripped."""
    valid = decoded.filter(F.coalesce(is_valid_when_stripped("track_uri"), F.lit(False)))
    return valid.withColumn("track_uri", strip_ws("track_uri"))


def _start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           available_now: bool, processing_time: str, output_mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler))
    if name:
        writer = writer.queryName(name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def _each_nonempty_batch(body: Callable[[DataFrame, int], None]):
    """Run ``body`` on a persisted batch; skip empty batches entirely."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                body(batch, batch_id)
        finally:
            batch.unpersist()
    return handler


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def start_extract_uris(messages: DataFrame, output: str, checkpoint: str,
                       available_now: bool = False, drop_nulls: bool = False,
                       processing_time: str = PROCESSING_TIME,
                       dedupe_within: str | None = None) -> StreamingQuery:
    """Append each micro-batch's URIs as text, one per line, a null URI as a
    blank line unless ``drop_nulls`` (``<output>/uris``), with the keyed rows
    ``(topic, partition, offset, track_uri, failed)`` kept as Parquet
    (``<output>/rows``) for reconciliation."""
    rows = decoded_stream(messages, dedupe_within).select(*MESSAGE_KEY, "track_uri", "failed")

    def body(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(f"{output}/rows", batch_id))
        uris = batch.select("track_uri")
        if drop_nulls:
            uris = uris.filter(F.col("track_uri").isNotNull())
        uris.write.mode("overwrite").text(batch_dir(f"{output}/uris", batch_id))

    return _start(rows, checkpoint, _each_nonempty_batch(body), available_now, processing_time)


def start_valid_uris(messages: DataFrame, output: str, checkpoint: str,
                     available_now: bool = False,
                     processing_time: str = PROCESSING_TIME,
                     dedupe_within: str | None = None) -> StreamingQuery:
    """Clean URIs only: ``(topic, partition, offset, track_uri)`` stripped and
    valid, as Parquet per micro-batch."""
    rows = with_valid_uri(decoded_stream(messages, dedupe_within)).select(*MESSAGE_KEY, "track_uri")

    def body(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(output, batch_id))

    return _start(rows, checkpoint, _each_nonempty_batch(body), available_now, processing_time)


def start_quarantine(messages: DataFrame, output: str, checkpoint: str,
                     available_now: bool = False,
                     processing_time: str = PROCESSING_TIME,
                     dedupe_within: str | None = None) -> StreamingQuery:
    """Divert undecodable messages to ``<output>/quarantine`` as they arrive;
    decodable ones continue to the URI output ``<output>/uris``."""
    rows = decoded_stream(messages, dedupe_within)

    def body(batch: DataFrame, batch_id: int) -> None:
        bad = batch.filter("failed").select(*MESSAGE_KEY, "timestamp", "null_value", "reason")
        good = batch.filter(~F.col("failed")).select(*MESSAGE_KEY, "track_uri")
        bad.write.mode("overwrite").parquet(batch_dir(f"{output}/quarantine", batch_id))
        good.write.mode("overwrite").parquet(batch_dir(f"{output}/uris", batch_id))

    return _start(rows, checkpoint, _each_nonempty_batch(body), available_now, processing_time)


def enrich_batch(batch: DataFrame, tracks: DataFrame) -> DataFrame:
    """Flat catalog rows for one micro-batch of ``(key, track_uri)`` rows.

    The batch's distinct URIs pick the tracks needed, which then meet the
    messages. Adaptive execution broadcasts a side once it has measured it to
    be small, and splits a hot track's messages across tasks otherwise.
    """
    keys = batch.select(F.col("track_uri").alias("uri")).distinct()
    flat = flatten_tracks(tracks.join(keys, "uri", "left_semi")).withColumnRenamed("track_uri", "uri")
    joined = batch.join(flat, batch["track_uri"] == flat["uri"]).drop("uri")
    return joined.select(*MESSAGE_KEY, "track_name", "track_uri", *[
        c for c in flat.columns if c not in ("track_name", "uri")])


def start_enrich(messages: DataFrame, catalog: DataFrame, output: str, checkpoint: str,
                 available_now: bool = False,
                 processing_time: str = PROCESSING_TIME,
                 dedupe_within: str | None = None) -> StreamingQuery:
    """Enrich each valid message URI from the catalog into flat rows, one
    micro-batch at a time (see ``enrich_batch`` for how the join is sized)."""
    rows = with_valid_uri(decoded_stream(messages, dedupe_within)).select(
        *MESSAGE_KEY, "track_uri")
    tracks = catalog.select("uri", "name", "popularity", "duration_ms", "album", "artists",
                            "available_markets")

    def body(batch: DataFrame, batch_id: int) -> None:
        enrich_batch(batch, tracks).write.mode("overwrite").parquet(
            batch_dir(output, batch_id))

    return _start(rows, checkpoint, _each_nonempty_batch(body), available_now, processing_time)


def start_new_uris(messages: DataFrame, output: str, checkpoint: str,
                   available_now: bool = False,
                   processing_time: str = PROCESSING_TIME,
                   dedupe_within: str | None = None) -> StreamingQuery:
    """Maintain the set of distinct valid URIs with when each was first
    produced and how many distinct messages carried it. Each micro-batch
    writes the URIs it changed (``update`` mode); ``read_new_uris`` folds
    the updates into the current table."""
    seen = with_valid_uri(decoded_stream(messages, dedupe_within)).groupBy("track_uri").agg(
        F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("messages"))

    def body(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(output, batch_id))

    return _start(seen, checkpoint, _each_nonempty_batch(body), available_now, processing_time,
                  output_mode="update")


def read_new_uris(updates: DataFrame) -> DataFrame:
    """Current state from the update log: counts only grow and first-seen
    times only fall, so the latest value is the max / min over updates."""
    return updates.groupBy("track_uri").agg(F.min("first_seen").alias("first_seen"),
                                            F.max("messages").alias("messages"))


def start_hourly_quality(messages: DataFrame, output: str, checkpoint: str,
                         available_now: bool = False,
                         processing_time: str = PROCESSING_TIME,
                         dedupe_within: str | None = None) -> StreamingQuery:
    """Count per topic and hour how messages arrive: undecodable, without a URI, with an
    invalid one or with a valid one. A message counts in the hour of its own
    timestamp, however late it comes: hours stay open in the state. Each
    micro-batch writes the hours it changed; ``read_hourly_quality`` gives the
    current table."""
    second = F.unix_seconds("timestamp")
    valid = F.coalesce(is_valid_when_stripped("track_uri"), F.lit(False))
    no_uri = F.col("track_uri").isNull()
    counts = decoded_stream(messages, dedupe_within).groupBy(
        "topic", F.timestamp_seconds(second - F.pmod(second, F.lit(3600))).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("failed").alias("undecodable"),
        F.count_if(~F.col("failed") & no_uri).alias("without_uri"),
        F.count_if(~F.col("failed") & ~no_uri & ~valid).alias("invalid"),
        F.count_if(~F.col("failed") & valid).alias("valid"))

    def body(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_dir(output, batch_id))

    return _start(counts, checkpoint, _each_nonempty_batch(body), available_now, processing_time,
                  output_mode="update")


def read_hourly_quality(updates: DataFrame) -> DataFrame:
    """Current counts from the update log: they only grow, so the greatest are the latest."""
    counts = [c for c in updates.columns if c not in ("topic", "hour", "batch")]
    return updates.groupBy("topic", "hour").agg(*[F.max(c).alias(c) for c in counts])

"""Publishing to Kafka with Spark's Kafka sink (at-least-once; a failed
send fails the task, which Spark retries).

Requires the ``spark-sql-kafka`` connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RECORD_BYTES = 2 * 1024 * 1024
# What a request holds besides its one value: headers, batch and record framing.
REQUEST_ROOM = 4096

# Producer settings for whole raw objects: throughput first, and no object of up
# to 1 GiB refused (brokers and consumers must allow such messages too).
OBJECT_PRESET = {
    "kafka.max.request.size": str(1 << 30),
    "kafka.buffer.memory": str(1 << 30),
    "kafka.compression.type": "gzip",
    "kafka.acks": "1",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "163840",
}

# Producer settings for archive records: durability first, values of up to 2 MiB.
RECORD_PRESET = {
    "kafka.acks": "all",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "5",
    "kafka.buffer.memory": "5242880",
    "kafka.max.request.size": str(MAX_RECORD_BYTES + REQUEST_ROOM),
}


def unkeyed_messages(df: DataFrame, value: str) -> DataFrame:
    """The ``(key, value)`` frame the Kafka sink expects; keys are null."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.col(value).alias("value"))


def split_by_size(df: DataFrame, value: str, max_bytes: int = MAX_RECORD_BYTES):
    """``(publishable, rejected)``: rows whose value fits the request cap, and
    those that do not (reported instead of published)."""
    fits = F.octet_length(F.col(value)) <= max_bytes
    return df.filter(fits), df.filter(~fits)


def publish(df: DataFrame, value: str, topic: str, bootstrap_servers: str,
            preset: dict[str, str], extra: dict[str, str] | None = None) -> None:
    """Send each row's ``value`` as one unkeyed message on ``topic``."""
    (unkeyed_messages(df, value).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
     .options(**preset).options(**(extra or {})).save())

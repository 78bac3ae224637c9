"""Streaming sources of topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackweave.schemas import MESSAGE_SCHEMA


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None,
                 extra: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic``. The checkpoint, not this option, decides where
    a restarted query resumes; ``starting_offsets`` applies to a new one."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.options(**(extra or {})).load()


def landed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Replay landed Parquet copies of the topic as a stream with the same
    columns as the Kafka source. New files in ``folder`` are picked up as
    they land; a backlog is cut into micro-batches of so many files or bytes."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)

"""trackweave: Spark jobs that turn raw track-identifier archives, message
topics and URI list files into enriched, analysis-ready track tables.

Layers, from the bottom up:

* ``functions`` - column expressions (whitespace stripping, URI validation,
  array joining, JSON parsing and serialisation) and the one Python codec
  (safe pickle decoding) that Spark has no built-in for.
* ``sources`` / ``sinks`` - readers and writers for the object store, URI
  list files, enriched JSON Lines, CSV, text and Kafka.
* ``operators`` - DataFrame -> DataFrame building blocks (list-line
  selection, validation, deduplication, lookup batching, enrichment,
  flattening, archive splitting, sketches).
* ``plans`` - the jobs: each takes a SparkSession and the folder holding the
  input tables and returns the result DataFrame.
* ``streaming`` - the topic consumers as checkpointed Structured Streaming
  queries.
"""

__version__ = "0.1.0"

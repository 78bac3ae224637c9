"""Enriched track documents stored as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.functions.json import is_corrupt_line
from trackweave.operators.documents import track_records
from trackweave.sources.uri_files import plain_name


def read_track_files(spark: SparkSession, paths: str | list[str],
                     corrupt_column: str | None = None) -> DataFrame:
    """Read JSON Lines files with the declared seven-field track schema
    (never inferred), one document per line, permissive about bad lines: an
    unreadable line becomes an all-null row. With ``corrupt_column`` the raw
    text of unreadable lines is kept in that column."""
    lines = spark.read.text(paths).withColumnRenamed("value", "line")
    if not corrupt_column:
        return track_records(lines)
    bad = F.when(is_corrupt_line(F.col("line")), F.col("line"))
    return track_records(lines.withColumn(corrupt_column, bad), keep=[corrupt_column])


def read_track_lines(spark: SparkSession, paths: str | list[str], name_glob: str = "*") -> DataFrame:
    """Read JSON Lines files as raw ``(path, line_no, line)`` rows, for jobs that need
    to see each line. Large files are read in parts, so ``line_no`` is no plain number
    but orders the lines of a file."""
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob)
    return reader.text(paths).select(
        plain_name(F.col("_metadata.file_path")).alias("path"),
        F.struct(F.col("_metadata.file_block_start").alias("part"),
                 F.monotonically_increasing_id().alias("row")).alias("line_no"),
        F.col("value").alias("line"))

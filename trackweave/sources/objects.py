"""Object-store listings with whole contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_objects(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Every object directly in ``folder`` as ``(path, size, modified_at, content)``.

    Spark's binary-file reader skips names starting with ``_`` or ``.`` and
    cannot hold an object over 2 GiB; a landed listing table has neither
    limit and is the preferred input where available.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder).select(
        "path", F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"),
        "content")


def objects_in_folder(objects: DataFrame, folder: str) -> DataFrame:
    """Rows of a listing whose path lies directly in ``folder`` (no subfolder)."""
    prefix = folder.rstrip("/") + "/"
    path = F.col("path")
    return objects.filter(path.startswith(prefix)
                          & (F.locate("/", path, len(prefix) + 1) == 0))


def archives(objects: DataFrame, suffix: str = ".pkl") -> DataFrame:
    """Rows of a listing that are record archives (by file name suffix)."""
    return objects.filter(F.col("path").endswith(suffix))

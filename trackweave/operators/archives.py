"""Splitting record archives (back-to-back pickles) into records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave.functions.pickles import ARCHIVE_RECORD_TYPE, split_archives_batches


def split_archives(archives: DataFrame, with_payload: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """One row per decoded record of every archive, plus one failed row per
    archive whose decoding stops early (see ``ARCHIVE_RECORD_TYPE``).

    An archive cannot be split - a record's end is known only by decoding
    it - so archives are the unit of parallelism. They are decoded where the
    scan reads them; ``partitions`` deals them out by path first, for listings
    that arrive in fewer partitions than the cluster has cores.
    """
    df = archives.select("path", "content")
    if partitions:
        df = df.repartition(partitions, "path")
    return df.mapInPandas(lambda it: split_archives_batches(it, with_payload),
                          ARCHIVE_RECORD_TYPE)


def decoded_records(records: DataFrame) -> DataFrame:
    return records.filter(~F.col("failed"))

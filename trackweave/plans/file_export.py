"""Exporting JSON Lines files to CSV run after run.

The files below a folder are read as a stream whose checkpoint, kept with the
output, remembers which were exported: each run takes the new ones only. A run that
broke off is taken up again where it stood and rewrites its own last part, so every
file comes out once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackweave.operators.documents import track_records
from trackweave.operators.flatten import flatten_tracks
from trackweave.schemas import FLAT_SCHEMA
from trackweave.sinks.files import LOSSLESS_CSV_READ, restored, write_csv
from trackweave.sources.uri_files import plain_name

log = logging.getLogger(__name__)

EXPORT_SCHEMA = T.StructType([T.StructField("path", T.StringType()), *FLAT_SCHEMA.fields])


@dataclass
class FileExport:
    """Records that one run parsed and appended, by part of the output."""

    records: dict[str, int] = field(default_factory=dict)

    @property
    def total(self) -> int:
        return sum(self.records.values())


def new_track_lines(spark: SparkSession, folder: str, name_glob: str = "*.json",
                    max_files: int = 10_000) -> DataFrame:
    """Stream of ``(path, line)`` of the files anywhere below ``folder``; ``path`` begins there.

    Files count as new by their name, however old they are; they must be complete
    when they appear. ``max_files`` bounds what one micro-batch takes."""
    lines = (spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", name_glob)
             .option("maxFileAge", "100000d").option("maxFilesPerTrigger", str(max_files)).text(folder))
    inner = folder.split(":", 1)[-1].strip("/") + "/"  # without scheme: Spark adds or shortens it
    return lines.select(F.substring_index(plain_name(F.col("_metadata.file_path")), inner, -1).alias("path"),
                        F.col("value").alias("line"))


def export_new_files(spark: SparkSession, folder: str, output: str, name_glob: str = "*.json",
                     max_files: int = 10_000) -> FileExport:
    """Append to ``output`` the flat records of all files below ``folder`` that no earlier run exported.

    CSV with a header: the file's path and the nine flat columns, in a form that reads
    back exactly (``read_exported``). Without new files nothing is added.
    """
    run = FileExport()

    def append(lines: DataFrame, batch_id: int) -> None:
        part = f"{output}/csv/batch={batch_id}"
        parsed = Observation()
        records = track_records(lines, keep=["path"]).observe(parsed, F.count(F.lit(1)).alias("n"))
        # Only a batch that broke off before can be here again, with the same files.
        write_csv(flatten_tracks(records, keep=["path"]), part, mode="overwrite", lossless=True)
        run.records[part] = int(parsed.get["n"])

    query = (new_track_lines(spark, folder, name_glob, max_files).writeStream.foreachBatch(append)
             .option("checkpointLocation", f"{output}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    log.info("export to %s: %d records of new files", output, run.total)
    return run


def read_exported(spark: SparkSession, output: str) -> DataFrame:
    """All rows that the runs of ``export_new_files`` appended to an output."""
    return restored(spark.read.schema(EXPORT_SCHEMA).options(**LOSSLESS_CSV_READ)
                    .option("recursiveFileLookup", "true").csv(f"{output}/csv"))

"""The current version of every track, merged from enriched files as they arrive.

A run adds, for each track in files not seen before, the last record and the number of
records: work grows with the new files, not with the table. Which of two
records is the later one is a matter of their places alone, so runs may take files in any
order and the table is always what one run over all of them would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.functions.json import is_document_line, line_documents, parse_documents
from trackweave.operators.flatten import flat_track_columns
from trackweave.plans.sql_common import flat_records_cte
from trackweave.runs import new_run, note_inputs, taken_inputs
from trackweave.schemas import FLAT_COLUMNS
from trackweave.session import new_run_dir
from trackweave.sources.tables import read_table


def last_records(lines: DataFrame) -> DataFrame:
    """Per track URI its last record by ``place`` (file, line, position in the line) and
    their number. ``lines``: ``(path, line_no, line)``, where ``line_no`` may be anything ordered."""
    line = F.col("line")
    found = lines.filter(is_document_line(line)).select(
        "path", "line_no", F.posexplode(parse_documents(line_documents(line))).alias("position", "rec"))
    flat = found.filter("rec.uri is not null").select(
        F.struct("path", "line_no", "position").alias("place"), F.struct(*flat_track_columns("rec.")).alias("track"))
    return _latest(flat.withColumn("records", F.lit(1).cast("bigint")))


def _latest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("track.track_uri").agg(
        F.max(F.struct("place", "track")).alias("last"), F.sum("records").alias("records")).select(
        "last.place", "last.track", "records")


def merge_tracks(spark: SparkSession, lines: DataFrame, output: str) -> bool:
    """Merge the lines of files that ``output`` doesn't hold yet; False if there are none.

    A run counts once its files are listed, so one that breaks off changes nothing."""
    new = lines.join(taken_inputs(spark, output), "path", "left_anti")
    paths = new.select("path").distinct()
    if paths.isEmpty():
        return False
    run = new_run(output)
    paths.write.parquet(f"{run}/files")  # listed before the lines are read: both see the same files
    paths = spark.read.parquet(f"{run}/files")
    last_records(lines.join(paths, "path", "left_semi")).write.parquet(f"{run}/tracks")
    note_inputs(paths, output, run)
    return True


def read_tracks(spark: SparkSession, output: str) -> DataFrame:
    """The track table: nine flat columns of each track's last record, the ``path`` of its
    file, and how many ``records`` the files hold of it."""
    runs = [r.run for r in taken_inputs(spark, output).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], ", ".join(
            f"{c} {'int' if c in ('popularity', 'duration_ms') else 'string'}" for c in FLAT_COLUMNS)
            + ", path string, records bigint")
    versions = spark.read.parquet(*[f"{output}/{run}/tracks" for run in runs])
    return _latest(versions).select("track.*", "place.path", "records")


def current_tracks(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One row per exported track, as its latest document has it, after merging all new files."""
    output = output or new_run_dir(spark, "current-tracks")
    merge_tracks(spark, read_table(spark, root, "track_json"), output)
    return read_tracks(spark, output)


CURRENT_TRACKS_SQL = f"""
WITH docs AS (
  SELECT path, line_no, 0 AS position, line FROM track_json WHERE json_valid(line) AND json_type(line) = 'OBJECT'
  UNION ALL
  SELECT path, line_no, i, CAST(json_extract(line, '$[' || i || ']') AS VARCHAR)
  FROM track_json, range(CASE WHEN json_valid(line) AND json_type(line) = 'ARRAY'
                              THEN json_array_length(line)::BIGINT ELSE 0 END) AS r(i)
),
{flat_records_cte('path, line_no, position,').replace('FROM track_json', 'FROM docs')}
SELECT * EXCLUDE (line_no, position, path, n), path, n AS records FROM (
  SELECT *, count(*) OVER (PARTITION BY track_uri) AS n FROM flat WHERE track_uri IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY track_uri ORDER BY path DESC, line_no DESC, position DESC) = 1)
"""

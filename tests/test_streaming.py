"""Streaming jobs: equal to their batch counterparts, resumable from the
checkpoint without loss or repetition, idempotent on replay, and silent on
empty micro-batches."""

import os
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same, spark_rows
from trackweave.plans import topic
from trackweave.sources.tables import read_table
from trackweave.streaming import jobs, queries
from trackweave.streaming.source import landed_stream


def _land(src: str, folder: Path, parts: int) -> list[Path]:
    """Split the landed messages into ``parts`` files; the last file also
    re-lands a slice of the first one (exact copies)."""
    t = pq.read_table(f"{src}/messages.parquet")
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for i in range(parts):
        piece = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1:
            import pyarrow as pa
            piece = pa.concat_tables([piece, t.slice(0, 200)])
        path = folder / f"part-{i}.parquet"
        files.append(path)
        pq.write_table(piece, path)
    return files


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_restart_resumes_without_loss_or_repeats(spark, sf001, workdir):
    staging, landing = Path(workdir) / "staging", Path(workdir) / "landing"
    staging.mkdir()
    landing.mkdir()
    files = _land(sf001, staging, 3)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    new_out, new_ck = f"{workdir}/new", f"{workdir}/newck"
    os.rename(files[0], landing / files[0].name)
    _run(jobs.start_valid_uris(landed_stream(spark, str(landing)), out, ck, available_now=True))
    _run(jobs.start_new_uris(landed_stream(spark, str(landing)), new_out, new_ck,
                             available_now=True))
    for f in files[1:]:
        os.rename(f, landing / f.name)
    _run(jobs.start_valid_uris(landed_stream(spark, str(landing), max_files_per_trigger=1),
                               out, ck, available_now=True))
    _run(jobs.start_new_uris(landed_stream(spark, str(landing), max_files_per_trigger=1),
                             new_out, new_ck, available_now=True))
    got = spark.read.parquet(out).drop("batch")
    expected = topic.valid_message_uris(spark.read.parquet(str(landing)))
    assert_same(spark_rows(got), spark_rows(expected), "restart")
    assert got.count() == got.dropDuplicates(["topic", "partition", "offset"]).count()
    seen = jobs.read_new_uris(spark.read.parquet(new_out).drop("batch"))
    assert_same(spark_rows(seen.select("track_uri", "messages")),
                spark_rows(expected.groupBy("track_uri").count()), "restart state")


def test_replayed_batch_repeats_no_rows(spark, sf001, workdir):
    landing = Path(workdir) / "landing"
    landing.mkdir()
    _land(sf001, landing, 2)
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    _run(jobs.start_extract_uris(landed_stream(spark, str(landing), max_files_per_trigger=1),
                                 out, ck, available_now=True))
    before = spark_rows(spark.read.parquet(f"{out}/rows"))
    # Forget that the last batch committed (as after a crash between the
    # sink write and the commit): the restart replays it with the same id.
    commits = sorted((Path(ck) / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    commits[-1].unlink()
    crc = commits[-1].with_name(f".{commits[-1].name}.crc")
    if crc.exists():
        crc.unlink()
    _run(jobs.start_extract_uris(landed_stream(spark, str(landing), max_files_per_trigger=1),
                                 out, ck, available_now=True))
    assert spark_rows(spark.read.parquet(f"{out}/rows")) == before
    text = spark.read.text(f"{out}/uris")
    assert text.count() == sum(before.values())


def test_empty_micro_batch_writes_nothing(spark, sf001, workdir):
    landing = Path(workdir) / "landing"
    landing.mkdir()
    t = pq.read_table(f"{sf001}/messages.parquet")
    # Only tombstones: decodable URIs are absent, so the batch is empty.
    nulls = t.filter(t.column("value").is_null())
    pq.write_table(nulls, landing / "tombstones.parquet")
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    _run(jobs.start_valid_uris(landed_stream(spark, str(landing)), out, ck, available_now=True))
    assert not Path(out).exists()
    assert (Path(ck) / "commits" / "0").exists()


@pytest.mark.parametrize("processing_time", ["300 seconds"])
def test_default_trigger_is_periodic(spark, sf001, workdir, processing_time):
    q = jobs.start_valid_uris(landed_stream(spark, sf001, "messages.parquet"),
                              f"{workdir}/out", f"{workdir}/ck")
    try:
        q.processAllAvailable()
        assert q.lastProgress is not None
        assert jobs.PROCESSING_TIME == processing_time
    finally:
        q.stop()
    assert Counter(r.offset for r in spark.read.parquet(f"{workdir}/out").collect())


def test_bounded_dedup_matches_within_its_delay(spark, sf001, workdir):
    # Every message here is within a few weeks of the others, so a 60-day
    # delay recognises every copy and drops nothing.
    out, ck = f"{workdir}/out", f"{workdir}/ck"
    _run(jobs.start_valid_uris(landed_stream(spark, sf001, "messages.parquet"), out, ck,
                               available_now=True, dedupe_within="60 days"))
    got = spark.read.parquet(out).drop("batch")
    expected = topic.valid_message_uris(read_table(spark, sf001, "messages"))
    assert_same(spark_rows(got), spark_rows(expected), "bounded dedup")


def test_stream_queries_accept_a_folder_layout(spark, tiny, workdir):
    import shutil
    root = Path(workdir) / "tables"
    (root / "messages.parquet").mkdir(parents=True)
    shutil.copy(f"{tiny}/messages.parquet", root / "messages.parquet" / "part-00000.parquet")
    got = queries.stream_valid_uris(spark, str(root))
    expected = topic.valid_message_uris(read_table(spark, tiny, "messages"))
    assert_same(spark_rows(got), spark_rows(expected), "folder layout")

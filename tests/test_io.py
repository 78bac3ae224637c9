"""Readers and writers on small hand-made files."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from trackweave.sinks import kafka
from trackweave.sources.objects import objects_in_folder, scan_objects


def _write(path: Path, text: str):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode("utf-8"))


def test_scan_objects_and_folder_filter(spark, workdir):
    folder = Path(workdir) / "raw"
    _write(folder / "a.pkl", "abc")
    _write(folder / "b.json", "{}")
    objs = scan_objects(spark, str(folder)).collect()
    assert sorted((os.path.basename(r.path), r.size) for r in objs) == [("a.pkl", 3),
                                                                      ("b.json", 2)]
    listing = spark.createDataFrame(
        [("landing-raw/raw/x", b"1"), ("landing-raw/raw/_SUCCESS", b""),
         ("landing-raw/raw/nested/y", b"2"), ("landing-raw/rawx/z", b"3")],
        "path string, content binary")
    assert sorted(r.path for r in objects_in_folder(listing, "landing-raw/raw").collect()) == [
        "landing-raw/raw/_SUCCESS", "landing-raw/raw/x"]


def _flat_rows():
    # Made-up flat rows with quotes, commas, line breaks and empty values.
    return [
        (" say \"hi\" é ", "spotify:track:A", 1, 2, None, "", "X, Jr.", "a1, a2", ""),
        ("line\nbreak, comma", "spotify:track:B", None, None, "spotify:album:Z", "u", "", "", "US"),
        ("", None, 3, 4, "", "", "", "", ""),
        ("back\\slash\\", "\\N", 5, 6, "al", "", "n", "u", "DE, JP"),
    ]


def test_kafka_messages_and_size_cap(spark):
    df = spark.createDataFrame([(bytearray(10),), (bytearray(kafka.MAX_RECORD_BYTES + 1),)],
                               "payload binary")
    ok, too_big = kafka.split_by_size(df, "payload")
    assert ok.count() == 1 and too_big.count() == 1
    msgs = kafka.unkeyed_messages(ok, "payload")
    assert msgs.columns == ["key", "value"]
    assert msgs.filter(F.col("key").isNull()).count() == 1
    assert kafka.RECORD_PRESET["kafka.acks"] == "all"
    # a value of exactly the greatest size fits, with what surrounds it
    assert int(kafka.RECORD_PRESET["kafka.max.request.size"]) >= kafka.MAX_RECORD_BYTES + 1024
    assert kafka.OBJECT_PRESET["kafka.compression.type"] == "gzip"
    assert kafka.OBJECT_PRESET["kafka.acks"] == "1"


def test_binary_reader_skips_hidden_and_marker_files(spark, workdir):
    folder = Path(workdir) / "raw"
    _write(folder / "a.pkl", "abc")
    _write(folder / "_SUCCESS", "")
    _write(folder / ".inprogress.pkl", "xyz")
    _write(folder / "empty.pkl", "")
    names = sorted(os.path.basename(r.path) for r in scan_objects(spark, str(folder)).collect())
    # Spark's binary-file reader skips empty files and names starting with
    # "_" or "."; the landed listing table keeps them (see publish_objects).
    assert names == ["a.pkl"]


def test_track_files_keep_corrupt_lines(spark, workdir):
    from trackweave.sources.track_json import read_track_files
    # Made-up JSON lines, one deliberately broken.
    _write(Path(workdir) / "t.json", '{"uri": "a"}\n{broken\n')
    rows = read_track_files(spark, f"{workdir}/t.json", corrupt_column="_bad").collect()
    assert {(r.uri, r._bad) for r in rows} == {("a", None), (None, "{broken")}

"""Web archives: pages as WARC records in seekable Zstandard files.

Each file groups its records into independent frames of about a megabyte. Two
skippable frames end it: an index that gives for each record the frame and the
place in it where the record starts, and the seek table of the frames' sizes. A
reader jumps to one record without unpacking the others; any Zstandard tool
unpacks the whole file. Pages whose payload another record holds become ``revisit``
records, which name that record and carry no payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm.texts import land
from trackweave.operators.skew import hot_keys, salted_join
from trackweave.session import new_run_dir
from trackweave.sources.tables import read_table

#: Bytes of records in a frame, and of frames in a file; a longer record has its own.
FRAME_BYTES = 1 << 20
FILE_BYTES = 16 << 20
#: Numbers that the Zstandard format gives to seek tables and to frames that readers skip.
SEEK_TABLE, SEEKABLE, SKIPPED = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Characters that would break a header line; they are written as in ``%0A``.
CONTROLS = re.compile(r"[\x00-\x1f\x7f]")
#: A digest held by at least this share of the pages is spread over many tasks.
HOT_SHARE = 0.005


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str | None) -> int | None:
    number = identifier[len("<urn:page:"):-1] if identifier else ""
    return int(number) if number else None


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 digest: str, date: str) -> bytes:
    """One WARC record around the HTTP answer; a revisit has the answer's head only."""
    revisit = refers_to is not None
    head = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = head if revisit else head + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", CONTROLS.sub(lambda c: f"%{ord(c[0]):02X}", url)))
    if revisit:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", PROFILE)]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> dict:
    """The page of a record; its payload is checked against the digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    block = rest[:int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = base64.b32decode(warc["WARC-Payload-Digest"].removeprefix("sha1:"))
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"record {warc['WARC-Record-ID']} is damaged: its payload has another digest")
    return {"page_id": page_of(warc["WARC-Record-ID"]), "url": warc.get("WARC-Target-URI"),
            "record_type": warc["WARC-Type"], "refers_to": page_of(warc.get("WARC-Refers-To")),
            "payload_digest": digest.hex(), "payload_bytes": int(_fields(http)["Content-Length"]),
            "payload": None if revisit else payload}


class Bundle:
    """A seekable file in the making."""

    def __init__(self) -> None:
        self.packer = zstandard.ZstdCompressor(level=6)
        self.frames: list[bytes] = []
        self.table: list[tuple[int, int]] = []
        self.index: list[str] = []
        self.open = bytearray()
        self.size = 0

    def add(self, identifier: str, record: bytes) -> None:
        if self.open and len(self.open) + len(record) > FRAME_BYTES:
            self._close_frame()
        self.index.append(f"{identifier} {len(self.table)} {len(self.open)} {len(record)}\n")
        self.open += record

    def _close_frame(self) -> None:
        self._append(self.packer.compress(bytes(self.open)), len(self.open))
        self.open = bytearray()

    def _append(self, frame: bytes, unpacked: int) -> None:
        self.frames.append(frame)
        self.table.append((len(frame), unpacked))
        self.size += len(frame)

    def finish(self) -> bytes:
        self._close_frame()
        index = self.packer.compress("".join(self.index).encode())
        self._append(struct.pack("<II", SKIPPED, len(index)) + index, 0)
        entries = b"".join(struct.pack("<II", *sizes) for sizes in self.table)
        foot = struct.pack("<IBI", len(self.table), 0, SEEKABLE)
        return b"".join([*self.frames, struct.pack("<II", SEEK_TABLE, len(entries) + len(foot)), entries, foot])


class Archive:
    """Random access to the records of a seekable file."""

    def __init__(self, data: bytes) -> None:
        self.data = memoryview(data)
        count, _, magic = struct.unpack("<IBI", self.data[-9:])
        if magic != SEEKABLE:
            raise ValueError("not a seekable archive: its seek table is missing")
        sizes = struct.iter_unpack("<II", self.data[-9 - 8 * count:-9])
        self.places, start = [], 0
        for packed, _ in sizes:
            self.places.append((start, packed))
            start += packed
        at, size = self.places.pop()
        index = zstandard.ZstdDecompressor().decompress(self.data[at + 8:at + size]).decode()
        #: identifier, frame, place in the unpacked frame and length of each record
        self.index = [(i, int(f), int(s), int(n)) for i, f, s, n in map(str.split, index.splitlines())]

    def frame(self, number: int) -> bytes:
        start, size = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.data[start:start + size])

    def records(self, wanted: set[str] | None = None) -> Iterator[bytes]:
        """The records, or those of the wanted identifiers; only their frames are unpacked."""
        current, unpacked = -1, b""
        for identifier, frame, start, size in self.index:
            if wanted is None or identifier in wanted:
                if frame != current:
                    current, unpacked = frame, self.frame(frame)
                yield unpacked[start:start + size]


def find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload another page keeps.

    Of equal payloads of at least ``min_bytes`` the page with the largest id keeps it."""
    shared = land(pages.filter(F.length("payload") >= min_bytes).select("page_id", "digest"), "warc-digests")
    keepers = (shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
               .filter("n > 1 and refers_to is not null").select("digest", "refers_to"))
    joined = salted_join(shared, keepers, "digest", "inner", F.col("page_id"), hot_keys(shared, "digest", HOT_SHARE))
    return joined.filter("page_id is null or page_id != refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, *, date: str, min_shared_bytes: int = 1000,
                   id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write each page as a WARC record into files of a new ``folder``.

    Ids are integers; ``date`` (UTC, as in ``2026-03-01T00:00:00Z``) is the capture time.
    A null body counts as empty. Of payloads of at least ``min_shared_bytes`` that are
    equal, the page with the largest id is the ``response`` and others revisit it;
    rows that repeat this id are responses too, and rows without an id revisit it.
    Spark commits the files, whose names end in ``.txt`` for that reason.
    """
    body = F.coalesce(F.col(body_col).cast("binary"), F.lit(b""))
    named = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                         body.alias("payload")).withColumn("digest", F.sha1("payload"))
    revisits = find_revisits(named, min_shared_bytes).withColumnsRenamed({"page_id": "_id", "digest": "_digest"})
    ready = named.join(revisits, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest")),
                       "left").select("page_id", "url", "payload", "refers_to", "digest")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = None
        for batch in batches:
            columns = [batch.column(i) for i in range(5)]
            for i in range(batch.num_rows):
                page_id, url, payload, refers_to, digest = (c[i].as_py() for c in columns)
                made = made or Bundle()
                made.add(record_id(page_id), write_record(page_id, url, payload, refers_to, digest, date))
                if made.size >= FILE_BYTES:
                    yield _row(made.finish())
                    made = None
        if made:
            yield _row(made.finish())

    def _row(content: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([content[:-1]], pa.binary())], ["content"])

    # One row is one file: the text writer adds what ends a line, here the last byte of the seek table.
    last = struct.pack("<I", SEEKABLE)[-1:].decode("latin-1")
    (ready.mapInArrow(bundle, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1").option("lineSep", last).text(folder))


RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint")


def read_archives(spark: SparkSession, folder: str, *, page_ids: list[int] | None = None,
                  payloads: bool = True) -> DataFrame:
    """The records of all archives in ``folder``, or of a few pages, found by the index.

    ``payload`` is null in a revisit; ``refers_to`` names the page that has it."""
    wanted = None if page_ids is None else {record_id(i) for i in page_ids}
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64())]
                       + [("payload", pa.binary())] * payloads)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in Archive(content.as_buffer()).records(wanted):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > FRAME_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(unpack, RECORD + ", payload binary" * payloads)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the archives of all pages say about each page, once written and read again."""
    folder = new_run_dir(spark, "web-archives")
    write_archives(read_table(spark, root, "pages"), folder, date="2026-03-01T00:00:00Z")
    return read_archives(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

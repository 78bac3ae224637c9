"""Hourly counts of the stream against plain-Python ones, over restarts and very late messages."""

import datetime as dt
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute
from tests.helpers import assert_same, spark_rows
from trackweave.functions.pickles import describe_payload
from trackweave.streaming import jobs, queries
from trackweave.streaming.source import landed_stream


def expected(rows):
    hours = defaultdict(Counter)
    for row in {(r["topic"], r["partition"], r["offset"]): r for r in rows}.values():
        failed, _, uri, *_ = describe_payload(row["value"])
        kind = ("undecodable" if failed else "without_uri" if uri is None
                else "valid" if brute.valid(uri) else "invalid")
        moment = row["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        hours[row["topic"], moment.replace(minute=0, second=0, microsecond=0)][kind] += 1
    return Counter((*key, sum(n.values()), n["undecodable"], n["without_uri"], n["invalid"], n["valid"])
                   for key, n in hours.items())


def test_hours_over_restarts(spark, sf001, workdir):
    table = pq.read_table(f"{sf001}/messages.parquet")
    rows = table.to_pylist()
    part = len(rows) // 3
    folder = Path(workdir) / "in"
    folder.mkdir()
    late = [row | {"offset": row["offset"] + 10**9, "timestamp": row["timestamp"] - dt.timedelta(days=400)}
            for row in rows[:50]]
    pieces = [rows[:part], rows[part:2 * part] + rows[:300], rows[2 * part:], late]
    for number, piece in enumerate(pieces):
        pq.write_table(pa.Table.from_pylist(piece, table.schema), folder / f"{number}.parquet")
        if number in (1, 3):  # two files a run, each a micro-batch of its own
            query = jobs.start_hourly_quality(landed_stream(spark, str(folder), max_files_per_trigger=1),
                                              f"{workdir}/out", f"{workdir}/checkpoint", available_now=True)
            query.awaitTermination()
    updates = spark.read.parquet(f"{workdir}/out")
    assert updates.select("batch").distinct().count() >= 4
    assert_same(spark_rows(jobs.read_hourly_quality(updates).select(
        "topic", "hour", "messages", "undecodable", "without_uri", "invalid", "valid")), expected(rows + late), "hours")


def test_query(spark, odd):
    assert_same(spark_rows(queries.stream_hourly_quality(spark, odd)), expected(brute.table(odd, "messages")), "odd")

"""Repeated messages of a stream go, with state that grows with gaps only."""

import random
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from trackweave.schemas import MESSAGE_SCHEMA
from trackweave.streaming.offsets import add_offsets, first_of_each_message, is_seen
from trackweave.streaming.source import landed_stream


def test_ranges_hold_what_was_added():
    r = random.Random(3)
    starts = ends = np.array([], np.int64)
    seen = set()
    for _ in range(200):
        new = np.array(r.sample(sorted(set(range(400)) - seen), min(r.randrange(1, 5), 400 - len(seen))), np.int64)
        if len(new):
            starts, ends = add_offsets(starts, ends, new)
            seen.update(new.tolist())
        assert is_seen(starts, ends, np.arange(-2, 403)).tolist() == [i in seen for i in range(-2, 403)]
        assert (starts[1:] > ends[:-1]).all()
    assert (starts.tolist(), ends.tolist()) == ([0], [400])


def test_each_message_comes_once_and_full_blocks_are_one_range(spark, workdir):
    # Made-up messages: two partitions, late and repeated copies, one hour that a clock change repeats.
    landing, out, checkpoint = (f"{workdir}/{x}" for x in ("landing", "out", "checkpoint"))
    moment = F.timestamp_seconds(F.lit(1_729_987_200) + F.col("offset"))
    rows = spark.range(3000).select(
        F.lit("t").alias("topic"), (F.col("id") % 2).cast("int").alias("partition"),
        F.floor(F.col("id") / 2).alias("offset")).withColumn("timestamp", moment)
    landed = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in MESSAGE_SCHEMA])
    for part in ("offset % 3 = 0", "offset % 3 < 2", "offset >= 2"):
        landed.filter(part).union(landed.filter("offset = 12")).coalesce(2).write.mode("append").parquet(landing)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        stream = landed_stream(spark, landing, max_files_per_trigger=1).select("topic", "partition", "offset", "timestamp")
        query = (first_of_each_message(stream, block=500).writeStream.format("parquet")
                 .option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        got = spark.read.parquet(out)
        assert got.count() == 3000 and got.exceptAll(rows).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(list(Path(checkpoint, "commits").glob("[0-9]*"))) > 3
    state = spark.read.format("statestore").load(checkpoint)
    assert state.count() == 6
    assert state.select(F.sum(F.size("value.groupState.starts"))).first()[0] == 6

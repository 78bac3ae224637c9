"""Start one topic consumer and keep it running.

    python -m trackweave.streaming extract_uris --kafka broker:9092 --topic track-ids \\
        --output s3a://bucket/track_uris --checkpoint s3a://bucket/checkpoints/extract
    python -m trackweave.streaming enrich --landed /data/landing/messages \\
        --catalog /data/landing/track_catalog.parquet --output /data/enriched \\
        --checkpoint /data/checkpoints/enrich --once

Consumers: extract_uris, valid_uris, quarantine, enrich, new_uris, hourly_quality. Without
``--once`` the trigger fires every 300 seconds; with it, everything
available is processed and the query stops (a backfill).
"""

from __future__ import annotations

import argparse

from trackweave.session import build_session
from trackweave.streaming import jobs
from trackweave.streaming.source import kafka_stream, landed_stream

CONSUMERS = {
    "extract_uris": jobs.start_extract_uris,
    "valid_uris": jobs.start_valid_uris,
    "quarantine": jobs.start_quarantine,
    "hourly_quality": jobs.start_hourly_quality,
    "new_uris": jobs.start_new_uris,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trackweave.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("consumer", choices=sorted([*CONSUMERS, "enrich"]))
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the topic's cluster")
    source.add_argument("--landed", help="folder of landed Parquet copies of the topic")
    parser.add_argument("--topic", default="track-ids")
    parser.add_argument("--landed-glob", default=None, help="file name filter in --landed")
    parser.add_argument("--catalog", help="track catalog table (Parquet), for enrich")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--once", action="store_true", help="process what is available, stop")
    parser.add_argument("--trigger", default=jobs.PROCESSING_TIME)
    parser.add_argument("--dedupe-within", default=None,
                        help="bound dedup state to this event-time delay (e.g. '3 days')")
    args = parser.parse_args(argv)
    if args.consumer == "enrich" and not args.catalog:
        parser.error("enrich needs --catalog")
    spark = build_session(app_name=f"trackweave-stream-{args.consumer}")
    messages = (kafka_stream(spark, args.kafka, args.topic) if args.kafka
                else landed_stream(spark, args.landed, args.landed_glob))
    common = dict(available_now=args.once, processing_time=args.trigger,
                  dedupe_within=args.dedupe_within)
    if args.consumer == "enrich":
        query = jobs.start_enrich(messages, spark.read.parquet(args.catalog), args.output,
                                  args.checkpoint, **common)
    else:
        query = CONSUMERS[args.consumer](messages, args.output, args.checkpoint, **common)
    query.awaitTermination()


if __name__ == "__main__":
    main()

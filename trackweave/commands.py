"""Commands that work on folders and services which the caller names.

    python -m trackweave.commands enrich-lists s3a://lists-1 s3a://lists-2 \\
        --output s3a://tracks/enriched --service mypackage.lookup:connect

``enrich-lists`` reads ``track_uris/part*.txt`` in each bucket folder, asks the lookup
service and writes the documents as JSON Lines per bucket. The service is a
function without arguments that returns one that takes keys and gives their documents;
a log of its earlier answers (Parquet) can stand in for it.

``export-files`` appends to CSV the tracks of all JSON Lines files below a folder that no
earlier run exported to that output. ``merge-tracks`` brings a table with the current
version of every track up to date with such files.

``extract-archives`` publishes the records of new pickle archives to a topic, consumes it and
adds the URIs to the list files of the input buckets. Without ``--kafka`` a folder stands in
for the topic.
"""

from __future__ import annotations

import argparse
from importlib import import_module

from trackweave.operators.enrich import logged_answers
from trackweave.plans.current import merge_tracks
from trackweave.plans.enrichment import enrich_list_files
from trackweave.plans.extraction import publish_new_archives, spread_uris
from trackweave.plans.file_export import export_new_files
from trackweave.session import build_session
from trackweave.sources.objects import scan_objects
from trackweave.sources.track_json import read_track_lines
from trackweave.streaming.source import kafka_stream, landed_stream


def named_function(name: str):
    module, _, function = name.partition(":")
    return getattr(import_module(module), function)


def enrich_lists(spark, args) -> None:
    answers = logged_answers(spark.read.parquet(args.answers)) if args.answers else None
    run = enrich_list_files(spark, args.buckets, args.output, answers=answers,
                            fetch_factory=named_function(args.service) if args.service else None)
    for shard, documents in run.written.items():
        print(f"bucket {shard}: {documents} documents")
    print(f"{run.rejected.count()} lines rejected, see {run.output}/rejected")


def export_files(spark, args) -> None:
    run = export_new_files(spark, args.folder, args.output, args.names)
    print(f"{run.total} records of new files exported to {args.output}/csv")


def merge_files(spark, args) -> None:
    changed = merge_tracks(spark, read_track_lines(spark, args.folder, args.names), args.output)
    print(f"{args.output}: {'new files merged' if changed else 'no new files'}")


def extract_archives(spark, args) -> None:
    run = publish_new_archives(spark, scan_objects(spark, args.folder, "*.pkl"), args.output, args.topic, args.kafka)
    print(f"{run.archives} new archives, {run.failed.count()} of them end early")
    for record in run.rejected.toLocalIterator():
        print(f"too large to publish: record {record.record_index} of {record.path}, {record.bytes} bytes")
    messages = (kafka_stream(spark, args.kafka, args.topic) if args.kafka
                else landed_stream(spark, f"{args.output}/topic/messages"))
    print("list files in", *spread_uris(messages, args.output))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trackweave.commands", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser("enrich-lists", help="URI list files to JSON Lines per bucket")
    command.add_argument("buckets", nargs="+", help="bucket folders, numbered from 1 in this order")
    command.add_argument("--output", required=True)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--service", help="module:function that connects to the lookup service")
    source.add_argument("--answers", help="Parquet log of the service's answers, used in its place")
    command.set_defaults(run=enrich_lists)

    command = commands.add_parser("export-files", help="new JSON Lines files to CSV")
    command.add_argument("folder")
    command.add_argument("--output", required=True)
    command.add_argument("--names", default="*.json", help="pattern of the file names")
    command.set_defaults(run=export_files)

    command = commands.add_parser("merge-tracks", help="new JSON Lines files into the track table")
    command.add_argument("folder")
    command.add_argument("--output", required=True)
    command.add_argument("--names", default="*.json", help="pattern of the file names")
    command.set_defaults(run=merge_files)

    command = commands.add_parser("extract-archives", help="new archives to URI lists in buckets")
    command.add_argument("folder")
    command.add_argument("--output", required=True)
    command.add_argument("--kafka", help="bootstrap servers")
    command.add_argument("--topic", default="track-ids")
    command.set_defaults(run=extract_archives)

    args = parser.parse_args(argv)
    args.run(build_session(app_name="trackweave"), args)


if __name__ == "__main__":
    main()

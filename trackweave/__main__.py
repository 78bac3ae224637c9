"""Run one job from the command line and write its result as Parquet.

    python -m trackweave <job> <input-root> <output-path>
    spark-submit --py-files trackweave.zip trackweave/__main__.py <job> <input-root> <output-path>

``<job>`` is a job name such as ``known_tracks_in_lists``, ``enrich_shards``
or ``stream_extract_uris``; ``--list`` prints them all.
"""

from __future__ import annotations

import argparse
import inspect

from trackweave.plans import archives, catalog, coverage, current, enrichment, export, extraction, lists, markets, topic
from trackweave.session import build_session
from trackweave.streaming import queries as streams

MODULES = [lists, enrichment, catalog, export, topic, archives, coverage, current, extraction, markets, streams]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trackweave", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the result")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.root or not args.output:
        parser.error("give a known job, an input root and an output path")
    spark = build_session(app_name=f"trackweave-{args.job}")
    available[args.job](spark, args.root).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()

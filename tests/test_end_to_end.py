"""The file-based flow end to end: URI list files in bucket folders ->
per-bucket JSON Lines -> flat CSV, checked against the catalog."""

import json
from pathlib import Path

from tests import brute
from trackweave.commands import main
from trackweave.plans.archives import archive_uris
from trackweave.plans.current import read_tracks
from trackweave.plans.file_export import read_exported
from trackweave.sources.tables import read_table


def test_commands_from_archives_to_tables(spark, tiny, workdir):
    # The archives of the small listing as files, and its lookup log in place of the service.
    for row in brute.table(tiny, "objects"):
        if row["path"].endswith(".pkl"):
            file = Path(workdir) / "archives" / row["path"].replace("/", "-")
            file.parent.mkdir(exist_ok=True)
            file.write_bytes(row["content"])
    main(["extract-archives", f"{workdir}/archives", "--output", f"{workdir}/lists"])
    main(["enrich-lists", *[f"{workdir}/lists/bucket-{n}" for n in range(1, 6)], "--output", f"{workdir}/enriched",
          "--answers", f"{tiny}/lookup_log.parquet"])
    for command in ("export-files", "merge-tracks"):
        main([command, f"{workdir}/enriched", "--names", "*.txt", "--output", f"{workdir}/{command}"])
    answers = {}
    for request in sorted(brute.table(tiny, "lookup_log"), key=lambda r: r["request_id"]):
        answers |= {k: d for k, d in zip(request["keys"], request["documents"] or []) if d is not None}
    listed = {r.track_uri.strip() for r in archive_uris(spark, tiny).collect() if brute.valid(r.track_uri or "")}
    wanted = sorted((uri, json.loads(answers[uri])["name"]) for uri in listed & answers.keys())
    assert wanted
    for rows in (read_exported(spark, f"{workdir}/export-files"), read_tracks(spark, f"{workdir}/merge-tracks")):
        assert sorted((r.track_uri, r.track_name) for r in rows.collect()) == wanted

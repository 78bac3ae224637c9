"""The table of current tracks: merged in runs, from tables and from made-up files."""

import pytest

from tests.helpers import assert_same, duck_rows, spark_rows
from trackweave.commands import main
from trackweave.plans.current import CURRENT_TRACKS_SQL, merge_tracks, read_tracks
from trackweave.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_runs_in_any_order_give_the_same_table(spark, request, folder, workdir):
    root = request.getfixturevalue(folder)
    lines = read_table(spark, root, "track_json")
    assert read_tracks(spark, workdir).count() == 0
    late = lines.filter("path like '%bucket_3.json' or path like '%bucket_5.json'")
    assert merge_tracks(spark, late, workdir)
    assert merge_tracks(spark, lines, workdir)
    expected = duck_rows(root, CURRENT_TRACKS_SQL)
    assert_same(spark_rows(read_tracks(spark, workdir)), expected, "current_tracks")
    assert not merge_tracks(spark, lines, workdir)
    assert_same(spark_rows(read_tracks(spark, workdir)), expected, "current_tracks after a rerun")


def test_command_merges_files(spark, workdir, capsys):
    for name, text in [("b.json", '{"uri": "x", "name": "second"}\n'),
                       ("a.json", '{"uri": "x", "name": "first"}\n[{"uri": "y"}, {"uri": "y", "name": "last"}]\n')]:
        with open(f"{workdir}/{name}", "w") as file:
            file.write(text)
        main(["merge-tracks", f"{workdir}/*.json", "--output", f"{workdir}/table"])
        assert "new files merged" in capsys.readouterr().out
    main(["merge-tracks", f"{workdir}/*.json", "--output", f"{workdir}/table"])
    assert "no new files" in capsys.readouterr().out
    rows = {r.track_uri: (r.track_name, r.path.rsplit("/", 1)[1], r.records)
            for r in read_tracks(spark, f"{workdir}/table").collect()}
    assert rows == {"x": ("second", "b.json", 2), "y": ("last", "a.json", 2)}

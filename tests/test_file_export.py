"""Exports of new files, run after run, on made-up JSON Lines files."""

import json
from pathlib import Path

from trackweave.commands import main
from trackweave.plans.file_export import export_new_files, read_exported


def write(folder, name, *lines):
    file = Path(folder) / "in" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def exported(spark, folder):
    return sorted(((r.path, r.track_uri, r.track_name) for r in read_exported(spark, f"{folder}/out").collect()),
                  key=str)


def track(uri, name=None):
    return json.dumps({"uri": uri, "name": name}, ensure_ascii=False)


def test_each_file_once(spark, workdir):
    write(workdir, "run 1%/a.json", track("a", ' "é", \n'), "", "{broken", f"[{track('b')},{track('b')}]")
    write(workdir, "run 1%/notes.txt", track("x"))
    first = [("run 1%/a.json", "a", ' "é", \n'), ("run 1%/a.json", "b", None), ("run 1%/a.json", "b", None),
             ("run 1%/a.json", None, None)]
    assert export_new_files(spark, f"{workdir}/in", f"{workdir}/out").total == 4
    assert exported(spark, workdir) == first
    write(workdir, "run 2/a.json", track("a", ""))
    write(workdir, "blank.json", " ", "")
    assert export_new_files(spark, f"{workdir}/in/", f"{workdir}/out", max_files=1).total == 1
    both = sorted([*first, ("run 2/a.json", "a", "")], key=str)
    assert exported(spark, workdir) == both
    parts = sorted(Path(f"{workdir}/out/csv").glob("batch=*"))
    assert export_new_files(spark, f"{workdir}/in", f"{workdir}/out").records == {}
    assert exported(spark, workdir) == both and sorted(Path(f"{workdir}/out/csv").glob("batch=*")) == parts


def test_a_broken_run_is_taken_up_again(spark, workdir):
    write(workdir, "a.json", track("a"), track("b"))
    export_new_files(spark, f"{workdir}/in", f"{workdir}/out")
    # As if the run had ended after its rows were written and before that was noted.
    for note in Path(f"{workdir}/out/checkpoint/commits").glob("*0*"):
        note.unlink()
    write(workdir, "c.json", track("c"))
    export_new_files(spark, f"{workdir}/in", f"{workdir}/out")
    assert exported(spark, workdir) == [("a.json", "a", None), ("a.json", "b", None), ("c.json", "c", None)]


def test_command(spark, workdir, capsys):
    write(workdir, "a.json", track("a"))
    for wanted in ("1 records", "0 records"):
        main(["export-files", f"{workdir}/in", "--output", f"{workdir}/out"])
        assert wanted in capsys.readouterr().out

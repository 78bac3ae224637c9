"""Merkle manifests against a plain-Python tree, on made-up rows."""

import hashlib
import random
from itertools import groupby

import pytest

from trackweave.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def grow(level):
    """Every level of a tree from its leaves up."""
    levels = [level]
    while len(levels[-1]) > 1:
        nodes = levels[-1]
        levels.append([digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)])
    return levels


def siblings(levels, place):
    steps = []
    for nodes in levels[:-1]:
        first = place - place % 8
        steps.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + 8])))
        place //= 8
    return steps


def expected(rows, now):
    """(id, leaf, subroot, root, siblings, folded root) of each row."""
    def lang(row):
        return (row[2] is not None, (row[2] or "").encode())

    order = sorted(rows, key=lambda r: (lang(r), r[0] is not None, r[0] or 0, leaf(r)))
    groups = [list(g) for _, g in groupby(order, key=lang)]
    trees = [grow([leaf(r) for r in g]) for g in groups]
    top = grow([t[-1][0] for t in trees])
    found = []
    for number, (group, tree) in enumerate(zip(groups, trees, strict=True)):
        for place, row in enumerate(group):
            steps = siblings(tree, place) + siblings(top, number)
            folded = now.get(row[0])
            for before, after in steps if folded else []:
                folded = digest(before + folded + after)
            found.append((str(row[0]), leaf(row), tree[-1][0], top[-1][0], "".join(b + a for b, a in steps), folded))
    return sorted(found)


@pytest.mark.parametrize("sizes", [
    {"de": 1}, {"de": 8}, {None: 9, "": 1, "é": 70, "z": 513}, {"de": 4100, "a": 2},
    {f"l{i}": i % 3 + 1 for i in range(600)}])
def test_every_document_has_a_proof(spark, sizes):
    r = random.Random(len(sizes))
    ids = iter(r.sample(range(-20, 10000), sum(sizes.values())))
    rows = [(next(ids), r.choice([None, "web", "ü:1"]), lang, r.choice([None, 7]), r.choice([None, "", "Ab:ç", "x"]),
             1, "own") for lang, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = [(*row[:4], "other", *row[5:]) if row[0] % 5 == 0 else row for row in rows if row[0] % 7]
    now = {row[0]: leaf(row) for row in changed}
    got = manifest.verify_documents(spark.createDataFrame(changed, SCHEMA) if changed else docs.limit(0),
                                    manifest.build_manifest(docs)).collect()
    assert sorted((str(x.id), *x[1:6]) for x in got) == expected(rows, now)
    assert all(x.verified == (now.get(x.id) == x.leaf) for x in got)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "web", "de", 3, "abc", 1, ""), (1, "web", "de", 3, "abc", 1, ""), (None, None, None, None, None, 1, ""),
            (2, "web", "de", 3, "abd", 1, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.verify_documents(docs, manifest.build_manifest(docs)).collect()
    assert len(got) == 4 and all(x.verified for x in got)
    assert sorted((str(x.id), *x[1:6]) for x in got) == expected(rows, {row[0]: leaf(row) for row in rows})


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    made = manifest.build_manifest(none)
    assert made.root is None and manifest.verify_documents(none, made).collect() == []

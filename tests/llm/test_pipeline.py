"""The corpus pipeline on small made-up rows: single stages and the whole run."""

import os
import random

import pytest

import corpus_pipeline
from trackweave.llm import packing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
NO_LABELS = "doc_id long, quality int, toxic int"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeéilñorst") for _ in range(r.randint(3, 8))) for _ in range(n))


# Passages begin and end between the bytes of characters that differ only in their last or first byte.
SHARED = words(1, 80)
SECOND = "á 🎶 two " + words(3, 60)
TEXTS = ["é" + SHARED + "à 🎵 one", "è" + SHARED + SECOND, "a � b", None, "", " \n", "🎵" * 200 + "x",
         "🎶" + "🎵" * 200 + "y", SHARED]


def test_passages_are_cut_between_characters(spark):
    rest = {r.doc_id: r.text for r in corpus_pipeline.drop_copied_passages(
        spark, documents(spark, TEXTS), "").collect()}
    assert rest[0] == TEXTS[0] and rest[1] == "è" + SECOND
    assert [rest[i] for i in range(2, 6)] == TEXTS[2:6]
    assert (rest[6], rest[7]) == ("🎵x", "🎶y")  # the notes repeat themselves
    assert 8 not in rest  # nothing of it was left


def test_one_document_of_each_group_stays(spark):
    text = words(2, 60)
    kept = corpus_pipeline.keep_one_of_each(
        spark, documents(spark, [text + " x", text, None, "", text, "other"]), "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 3, 5]


def test_copied_lines_go(spark):
    block = "\n".join(words(i, 20) for i in range(3))
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.drop_copied_lines(
        spark, documents(spark, [block, "new\n" + block, block, None, ""]), "").collect()}
    assert kept == {0: (block, len(block)), 1: ("new", 3), 3: (None, None), 4: ("", 0)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_whole_run(spark, workdir, sf001):
    documents(spark, TEXTS).write.parquet(f"{workdir}/documents.parquet")
    # Made-up labels: the fourth text of each ten is toxic.
    spark.createDataFrame([(i, 1, int(i == 3)) for i in range(9)], NO_LABELS).write.parquet(
        f"{workdir}/labels.parquet")
    placed = corpus_pipeline.run(spark, workdir).collect()
    assert {0, 1, 2, 6} <= {r.doc_id for r in placed}
    for sequence in {r.sequence_id for r in placed}:
        parts = sorted((r.offset, r.length) for r in placed if r.sequence_id == sequence)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert corpus_pipeline.run(spark, sf001).count() > 700

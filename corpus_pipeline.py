"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept and returns the columns of
``documents``; the last returns where each piece of text lies in the training
sequences. Run it with ``run(spark, folder)`` on a folder holding
``documents.parquet`` and ``labels.parquet``. The tokenizer is the file
``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackweave.llm.lines import drop_repeated_lines
from trackweave.llm.near import near_duplicates
from trackweave.llm.packing import pack_documents
from trackweave.llm.passages import drop_repeated_passages
from trackweave.llm.texts import land, read_documents
from trackweave.llm.toxicity import fit_toxicity, held_out, score_toxicity
from trackweave.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
#: Bytes of the shortest repeated passage that is taken out; 50 words seldom have fewer.
PASSAGE_BYTES = 250


def _with_text(docs: DataFrame, text) -> DataFrame:
    """The columns of ``documents`` with a new text and its length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"), ~held_out())
    return score_toxicity(docs, model, carry=COLUMNS).filter("score < 0.3").select(*COLUMNS)


def drop_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without runs of lines that stood earlier; those left blank go."""
    rest = drop_repeated_lines(docs.select(*COLUMNS))
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return _with_text(rest.filter(~F.coalesce(emptied, F.lit(False))), F.col("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate class the document with the smallest id."""
    classes = near_duplicates(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.select(*COLUMNS).join(classes, "doc_id", "left_anti").select(*COLUMNS)


def drop_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without long passages that an earlier place holds; emptied texts go.

    Null and empty texts stay as they are. Rows alike in id and text fare alike.
    """
    others = tuple(c for c in COLUMNS if c != "text")
    whole = F.col("text").isNull().alias("_no_text")
    rest = drop_repeated_passages(docs.select(*COLUMNS, whole), PASSAGE_BYTES, carry=(*others, "_no_text"),
                                  whole_characters=True)
    text = F.when(~F.col("_no_text"), F.col("kept").cast("string"))
    return _with_text(rest.filter("n_removed = 0 or n_removed < n_bytes"), text)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each piece of every document in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_copied_lines),
    ("near duplicates", keep_one_of_each),
    ("passage dedup", drop_copied_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages; each result is landed on shared storage and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

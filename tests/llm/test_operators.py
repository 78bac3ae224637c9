"""Text-corpus operators against plain-Python versions, on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import helpers
from trackweave.llm import bpe, exact, lines, near, packing, passages, quality, toxicity

SCHEMA = "doc_id long, text string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
# Made-up texts: odd white space, mixed scripts, long runs, marks and an empty one.
ODD = [None, "", " \n\t", "it's  two  \n\n words.\n", "a\x1cb\x85c d", "Straße, naïve ΑΣ Σ 日本語 123",
       "x" * 5000, "ab" * 3000, "...!!\n\n\n", "don't <|endoftext|>x", "É́ ﬁ İ ’s"]


def table(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    return (spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("own"))
            .withColumn("size", F.lit(None).cast("int")).withColumn("start", F.lit(1)))


def test_near_duplicates(spark):
    r = random.Random(7)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(8):
        base = [r.choice(vocabulary) for _ in range(r.randrange(3, 90))]
        for k in range(r.choice([1, 2, 9, 40])):
            text = list(base)
            for _ in range(r.randrange(4)):
                text[r.randrange(len(text))] = r.choice(vocabulary)
            rows.append((len(rows), " ".join(text + vocabulary[:6] * (k % 7 == 3))))
    rows += [(1000 + i, t) for i, t in enumerate([None, "", " \n", "A b", "a  B", "É", "é"])]
    got = sorted(map(tuple, near.near_duplicates(table(spark, rows)).collect()))
    assert got == helpers.near_classes(rows)


def copies_with_changes(r, count, words, changes):
    """Made-up copies of one text, each with some words replaced by ones of its own."""
    base, rows = [f"w{i}" for i in range(words)], []
    for k in range(count):
        text = list(base)
        for i in r.sample(range(words), r.choice(changes)):
            text[i] = f"c{k}x{i}"
        rows.append(" ".join(text))
    return rows


def test_near_copies_cost_few_comparisons_each(spark, monkeypatch):
    rows = list(enumerate(copies_with_changes(random.Random(3), 60, 150, range(2, 6))))
    compared, verify = [], near.verify

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(near, "verify", counted)
    monkeypatch.setattr(near, "FEW_SETS", 16)
    got = sorted(map(tuple, near.near_duplicates(table(spark, rows)).collect()))
    assert got == helpers.near_classes(rows)
    assert sum(compared) < 4 * len(rows)


def test_sets_around_a_pivot_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near, "FEW_SETS", 1)
    r = random.Random(11)
    texts = []
    for words in (40, 90, 160):
        for text in copies_with_changes(r, 8, words, range(7)):
            some = text.split()
            cut = r.randrange(words // 3)
            texts += [text, " ".join(some[cut:]), " ".join(some[:words - cut]), " ".join(some[cut // 2:] + some[:cut])]
    rows = list(enumerate(texts))
    got = sorted(map(tuple, near.near_duplicates(table(spark, rows)).collect()))
    assert got == helpers.near_classes(rows)


def test_sets_differ_in_no_fewer_sequences_than_cells():
    r = np.random.default_rng(4)
    for size in (0, 1, 40, 3000):
        one = np.unique(r.integers(0, 1 << 63, size, np.uint64))
        other = np.unique(np.concatenate([one[size // 5:], r.integers(0, 1 << 63, size // 4, np.uint64)]))
        bits = near.parities(one) ^ near.parities(other)
        assert np.unpackbits(bits.view(np.uint8)).sum() <= len(np.setxor1d(one, other))


def test_near_duplicates_of_nothing(spark):
    assert near.near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_passages(spark, keep_first):
    r = random.Random(5)
    text = lambda n: "".join(r.choice("abcdé ") for _ in range(n))
    shared = [text(60) for _ in range(4)]
    rows = [(i, text(r.randrange(80)) + r.choice(shared)[r.randrange(30):] + text(r.randrange(40))
             + (r.choice(shared) if i % 3 else "")) for i in range(40)]
    rows += [(40, "ab" * 60), (41, None), (42, ""), (43, "x" * 100), (None, shared[0])]
    if not keep_first:
        rows += [rows[3], (3, shared[1] + "zz")]  # a repeated row, and a repeated id
    for length in (20, 33):
        got = passages.drop_repeated_passages(table(spark, rows), length, keep_first=keep_first).collect()
        assert sorted((str(x[0]), *x[1:4], bytes(x[4])) for x in got) == helpers.without_passages(
            rows, length, keep_first)
    assert passages.drop_repeated_passages(table(spark, [])).collect() == []


def test_passages_found_once_are_told_by_hashes_alone(spark, monkeypatch, capsys):
    plans, land = [], passages.land

    def explained(df, name):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return land(df, name)

    monkeypatch.setattr(passages, "land", explained)
    passages.repeated_ranges(table(spark, [(1, "ab" * 300)]))
    # places are structs, whose least one Spark finds by a sort aggregate
    assert "HashAggregate" in plans[1] and "SortAggregate" not in plans[1]


def test_pipeline_takes_out_passages_of_fifty_words(spark):
    words = lambda name, n: " ".join(f"{name}{i:03}" for i in range(n))
    passage = words("p", 52)  # 259 bytes
    rows = [(1, f"{words('a', 60)} one {passage} end"), (2, f"{words('b', 60)} two {passage} stop"), (3, words("c", 90))]
    docs = spark.createDataFrame([(*x, "en", "s", len(x[1])) for x in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    rest = {x.doc_id: x.text for x in corpus_pipeline.drop_copied_passages(spark, docs, "").collect()}
    assert rest[1] == rows[0][1] and rest[3] == rows[2][1]
    assert rest[2] == words("b", 60) + " twostop"


def test_repeated_lines_of_many_words(spark):
    line = lambda word, n: " ".join([word] * n)
    rows = [(1, line("a", 51)), (2, line("a", 51)), (3, line("b", 50)), (4, line("b", 50)),
            (5, f"x\n{line('c', 20)}\n\n{line('d', 31)}"), (6, f"{line('c', 20)}\n{line('d', 31)}\ny"), (7, None)]
    got = lines.drop_repeated_lines(table(spark, rows)).select("doc_id", "text", "n_removed").collect()
    assert {x.doc_id: x.n_removed for x in got} == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0, 6: 2, 7: 0}
    assert sorted(map(tuple, got)) == helpers.without_lines(rows, 3)


def test_repeated_lines(spark):
    r = random.Random(5)
    some = [f"line {i}" for i in range(8)] + ["", "  "]
    rows = [(i, "\n".join(r.choice(some) for _ in range(r.randrange(14)))) for i in range(60)] + [(60, None)]
    got = lines.drop_repeated_lines(table(spark, rows)).select("doc_id", "text", "n_removed").collect()
    assert sorted(map(tuple, got)) == helpers.without_lines(rows, 3)
    assert lines.drop_repeated_lines(table(spark, [])).collect() == []


def test_filters_on_the_rest_split_each_text_once(spark):
    rows = [(1, "a\nb\nc"), (2, "a\nb\nc"), (3, "x\na\n\nb\nc")]
    rest = lines.drop_repeated_lines(table(spark, rows)).filter(F.length("text") > 0)
    assert sorted((x.doc_id, x.text) for x in rest.collect()) == [(1, "a\nb\nc"), (3, "x\n")]
    plan = rest._jdf.queryExecution().optimizedPlan().toString()
    for found in re.finditer(r"lambdafunction\(", plan):
        end, depth = found.end(), 1
        while depth:
            depth += {"(": 1, ")": -1}.get(plan[end], 0)
            end += 1
        assert "split(" not in plan[found.end():end]  # it would be done again for every line


def test_texts_without_repeats_share_no_selected_line(spark):
    rows = [(i, "\n".join(f"line {i} {k}" for k in range(i))) for i in range(40)]
    selected = lines.selected_lines(lines._hashed_lines(table(spark, rows), "text", "doc_id"), 3)
    assert selected.groupBy("fingerprint").count().filter("count > 1").isEmpty()
    covered = selected.groupBy("doc_id").agg(F.sum(F.size("runs"))).collect()
    assert sorted(map(tuple, covered)) == [(i, i - 2) for i in range(3, 40)]  # every run of three, once


def test_repeated_lines_of_long_texts_and_repeated_rows(spark):
    long = "\n".join(f"row {k % 2000}" for k in range(30_000))
    rows = [(1, long), (2, "a\nb\nc"), (2, "a\nb\nc"), (3, "x\na\n\nb\nc"), (None, "b\nc\nrow 7")]
    got = lines.drop_repeated_lines(table(spark, rows)).select("doc_id", "text", "n_removed").collect()
    assert {(x.doc_id, x.n_removed) for x in got} == {(1, 28_000), (2, 0), (3, 3), (None, 0)}
    assert len(got) == 5 and {x.text for x in got if x.doc_id == 3} == {"x\n"}


def test_exact_copies(spark):
    rows = [(5, "a b"), (3, "ab"), (9, "a  b"), (1, None), (2, " "), (4, "c"), (4, "c"), (None, "c ")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.find_copies(table(spark, rows)).collect()}
    assert got == {(5, 9, 3, False), (3, 9, 3, False), (9, 9, 3, True), (1, 2, 2, False), (2, 2, 2, True),
                   (4, None, 3, False), (None, None, 3, True)}
    assert exact.find_copies(table(spark, [])).collect() == []


def test_buckets_split_where_they_are_too_full():
    sizes = np.array([1, 1, 9, 1, 0, 0, 0, 1])
    assert exact.split_buckets(sizes, 4) == [0, 0, 1, 2, 3, 3, 3, 3]


def test_quality_measures(spark):
    r = random.Random(2)
    texts = [" ".join(r.choice("abcd") for _ in range(n)) for n in (0, 1, 2, 3, 4, 30, 200)]
    rows = list(enumerate([*texts, *ODD, "same\nsame \nsame\n\n", "# a & b <c>"]))
    for row in quality.judge(table(spark, rows)).collect():
        text = rows[row.doc_id][1] or ""
        words = helpers.WORDS.findall(text)
        full = [line for line in text.split("\n") if helpers.WORDS.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in quality.SYMBOLS),
            len(full) - len(set(full)), helpers.repeated_words(words)), text[:50]
        assert not row.kept


@needs_tokenizers
def test_byte_pairs_equal_the_library_and_round_trip(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        encoder = bpe.encoder_from(file.read(), bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks,
                                special_tokens={})
    rows = list(enumerate(ODD))
    for row in bpe.encode_documents(table(spark, rows), path).collect():
        text = ODD[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text[:50]
        assert bytes(row.decoded) == text.encode()


@needs_tokenizers
def test_packing(spark):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = list(enumerate([*ODD, *["one two three"] * 40, " ".join(["word"] * 95)]))
    packed = packing.pack_documents(table(spark, rows), path, capacity=32, with_ids=True).collect()
    with open(path, encoding="utf-8") as file:
        tokenizer = packing.WordEncoder(file.read()).tokenizer
    ids, used = {}, {}
    for p in sorted(packed, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.length == len(p.ids) <= 32
        ids[p.doc_id] += p.ids
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    for places in used.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 32


def test_exact_fills_leave_no_gap():
    plan = packing.plan_sequences({7: 3, 2: 3, 1: 3, 4: 2, 6: 1}, 10)
    assert max(sequence + number for _, _, number, sequence, _ in plan) == 5  # 44 tokens need five


def test_toxicity_of_words_misspellings_and_quotations(spark):
    r = random.Random(1)
    # Made-up insults and filler words.
    filler = [f"{a}{b}a" for a in "bdfgklm" for b in ("en", "or", "ul", "ist")]
    words = lambda n: [r.choice(filler) for _ in range(n)]
    rows = [(i, " ".join([*words(9), *(["grumpole"] if i % 4 == 0 else words(1)), *words(9)])) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (7, None)],
                                   "doc_id long, toxic int")
    docs = table(spark, rows + [(1000, "you grumpolle of a man"), (1001, None), (1002, ""),
                                (1003, 'he said "grumpole" to me')])
    model = toxicity.fit_toxicity(docs, labels)
    assert model.terms == ("grumpole",)
    scores = {x.doc_id: x.score for x in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(400))
    assert scores[1000] > 0.3 > scores[1001] == scores[1002]
    nothing = toxicity.fit_toxicity(docs.limit(0), labels)
    assert toxicity.score_toxicity(docs.limit(0), nothing).collect() == []


def test_digest_is_of_the_compared_text(spark):
    row = exact.find_copies(table(spark, [(1, "a b")])).first()
    assert bytes(row.digest) == hashlib.sha256(b"ab").digest()

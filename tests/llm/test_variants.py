"""Spelling variants against all pairs of made-up words."""

import random
import re
from collections import Counter

import pytest

from trackweave.llm import variants

SCHEMA = "doc_id long, text string, word string, n int, root string"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def patterns(word):
    if len(word) > 100:
        return ["long"]
    return [word, *(word[:i] + blank + word[i + 1:] for i in range(len(word)) for blank in ("", "*"))]


def expected(texts, least=3):
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= least}
    forms, rows, alike = {}, [], {}
    for word in words:  # near words are equal once one place of each is blanked or left out
        for key in patterns(word):
            alike.setdefault(key, set()).add(word)
    for word, n in words.items():
        others = sorted({(-words[x], x) for key in patterns(word) for x in alike[key] if near(word, x)})
        forms[word] = others[0][1] if others and -others[0][0] >= 2 * n else None
        rows.append((word, n, len(others)))
    found = []
    for word, n, n_near in rows:
        root = word
        while forms[root]:
            root = forms[root]
        found.append((word, forms[word], root, n, n_near, words.get(forms[word])))
    return sorted(found)


def corpus(r, letters):
    words = {"".join(r.choice(letters) for _ in range(r.randint(4, 9))) for _ in range(150)}
    for word in list(words):
        for _ in range(3):
            place = r.randrange(len(word))
            word = word[:place] + r.choice(["", r.choice(letters), word[place] * 2]) + word[place + r.randint(0, 1):]
            words.add(word)
    bag = [w for w in sorted(words) for _ in range(r.choice([1, 2, 3, 4, 6, 12, 40]))]
    r.shuffle(bag)
    return [r.choice([" ", "1", "\n", "ā"]).join(bag[i::20]) for i in range(20)]


@pytest.mark.parametrize("letters,state_chars", [("abé", 60_000), ("ab", 40), ("aÉ×zÀ", 300)])
def test_variants_equal_all_pairs(spark, monkeypatch, letters, state_chars):
    monkeypatch.setattr(variants, "STATE_CHARS", state_chars)
    long = "a" * (state_chars * 2 // 3)
    texts = [*corpus(random.Random(state_chars), letters), None, "", long.upper() + "b", long + "B",
             (long + "b ") * 2 + (long + "ab ") * 9]
    rows = [(i, t, "own", 1, "own") for i, t in enumerate(texts)]
    got = variants.spelling_variants(spark.createDataFrame([*rows, rows[0]], SCHEMA)).collect()
    assert sorted(map(tuple, got)) == expected([*texts, texts[0]])


def test_acceptor_numbers_words_and_is_minimal():
    words = sorted({"tap", "taps", "top", "tops", "t", "stop", "stops"})
    arcs, final, sizes = variants.acceptor(words)
    assert sizes[-1] == len(words) and len(arcs) == 7  # "ap(s)" and "op(s)" end in the same states

    def number(word, state=len(arcs) - 1):
        total = 0
        for character in word:
            before, state = next((n, s) for c, n, s in arcs[state] if c == character)
            total += before
        return total

    assert [number(w) for w in words] == list(range(len(words)))


def test_no_words(spark):
    assert variants.spelling_variants(spark.createDataFrame([(1, None, "", 1, "")], SCHEMA)).collect() == []
    assert variants.spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []

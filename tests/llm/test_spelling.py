"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinerate.llm import spelling
from cinerate.llm.spelling import near_words, spelling_variants, words_of


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(5)
    roots = ["".join(rng.choice("enatiorhsé") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    words = set(roots)
    for root in roots * 6:
        at, letter = rng.randrange(len(root)), rng.choice("enzÿÀé")
        words.add(rng.choice([root[:at] + root[at + 1:], root[:at] + letter + root[at:], root[:at] + letter + root[at + 1:],
                              root[::-1]]))
    return sorted(words | {"a" * 5000, "a" * 5001, "a" * 4999 + "b"})


@pytest.mark.parametrize("tile_rows", [spelling.TILE_ROWS, 7])
def test_near_words_equal_all_pairs(spark, vocabulary, monkeypatch, tile_rows):
    monkeypatch.setattr(spelling, "TILE_ROWS", tile_rows)
    found = [tuple(sorted(r)) for r in near_words(spark.createDataFrame([(w,) for w in vocabulary], "word string")).collect()]
    wanted = {(a, b) for i, a in enumerate(vocabulary) for b in vocabulary[i + 1:] if one_edit(a, b)}
    assert len(wanted) > 250
    assert sorted(found) == sorted(wanted)


def test_variants_equal_brute_force(spark, vocabulary):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(vocabulary[:150], [2.0 ** -(i % 9) for i in range(150)], k=400)).upper() for _ in range(12)]
    texts += [None, "", "123 ?", "one_two-Three×four", texts[0]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = {r.word: r for r in spelling_variants(
        words_of(spark.createDataFrame(rows, "doc_id bigint, text string, n string"))).collect()}
    small = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    runs = Counter(r for t in texts for r in re.findall(r"[A-Za-zÀ-ÿ]+", (t or "").translate(small)))
    counts = {w: n for w, n in runs.items() if len(w) >= 5 and n >= 3}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        forms[word] = near[0][1] if near and -near[0][0] >= 2 * n else None
        row = found[word]
        assert (row.n, row.n_near, row.form) == (n, len(near), forms[word])
        assert row.form_n == (counts[row.form] if row.form else None)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert any(forms[w] and forms[forms[w]] for w in counts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert spelling_variants(words_of(docs)).collect() == []
    assert near_words(spark.createDataFrame([(None,)], "word string").where(F.col("word").isNotNull())).collect() == []

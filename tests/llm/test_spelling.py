"""Spelling variants of made-up words against a comparison of every pair."""

import random
from collections import Counter

import pytest

from tabvote.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def expected(counts, ratio=2):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        best = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (best if best and counts[best] >= ratio * n else None, n, len(near), counts.get(best))
    rows = {}
    for w, (form, n, n_near, form_n) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows[w] = (form, root, n, n_near, form_n if form else None)
    return rows


@pytest.mark.parametrize("block", [50_000, 40])
def test_variants_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    rng = random.Random(4)
    words = ["".join(rng.choice("abÀé") for _ in range(rng.randrange(4, 9))) for _ in range(250)]
    words += ["aaaaaaaaaaaa" + w for w in words[:60]] + ["b" * 3_000 + "a", "b" * 3_000]
    counts = Counter()
    texts = [None, "", "12 - 34", "ab ba ABABA"]
    for w in words:
        n = rng.choice([1, 3, 4, 9, 30, 100])
        texts += [f"{w.upper() if w.isascii() else w}, {w}"] * (n // 2) + [w] * (n % 2)
        counts[w] += n
    counts["ababa"] += 1
    want = expected({w: n for w, n in counts.items() if len(w) > 4 and n > 2})
    table = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(5)
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}
    assert got == want
    assert sum(form is not None for form, *_ in want.values()) > 20


def test_long_chains_of_forms(spark):
    counts = {"abcdefgh"[:k] + "x" * (12 - k): 3 * 2 ** k for k in range(9)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    near = {r.word: (r.n_near, r.form) for r in spelling.near_words(table).collect()}
    assert near["x" * 12] == (1, "a" + "x" * 11) and near["ab" + "x" * 10][0] == 2
    roots = spelling._roots(table.join(spelling.near_words(table), "word").where("form_n > n").select("word", "form"))
    assert {r.word: r.root for r in roots.collect()} == dict.fromkeys(list(counts)[:-1], "abcdefghxxxx")


def test_no_words(spark):
    empty = spark.createDataFrame([], "text string, word string")
    assert spelling.spelling_variants(empty).count() == 0

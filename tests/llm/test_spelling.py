"""Spelling variants against all pairs of made-up words."""

from __future__ import annotations

import random
import re

import pytest

from loopcount.llm.spelling import variants, words


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def direct(counts, times=10):
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= times * counts[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_all_pairs(spark):
    rng = random.Random(31)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choice("aabcdeéÀxyzñ") for _ in range(rng.randint(7, 12)))
        n = rng.choice([2, 20, 3000, 500_000])
        for _ in range(12):
            counts.setdefault(word, n)
            at, new = rng.randrange(len(word)), rng.choice("abcdeéÀxyzñ")
            word = rng.choice([word[:at] + word[at + 1:], word[:at] + new + word[at:], word[:at] + new + word[at + 1:]])
            word = word if len(word) > 6 else word + "xx"
            n = max(2, n // rng.choice([1, 3, 10, 11]))
    counts |= {"aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200, "aaaaaaaaaa": 2000, "aaaaaaaaaaa": 20_000, "aaaaaaaaaaaa": 200_000}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in variants(table).collect()} == direct(counts)
    assert variants(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        variants(table, times=1)


def test_words_are_whole_runs(spark):
    rows = [(1, "Straßen-BAHNEN abcdefg ÀBCDEFGH abcdéf9abcdefgh"), (2, None), (3, ""), (None, "Abcdefgh Abcdefgh"), (4, "x" * 50_000)]
    got = words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lower = lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w)
    want = [(i, lower(w)) for i, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))

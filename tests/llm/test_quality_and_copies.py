"""Quality rules and near duplicates against brute force on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loopcount.llm import near_duplicates, quality_rules
from loopcount.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def rows_of(texts):
    return [(i, t, "en", "s", None, "x") for i, t in enumerate(texts)]


def counts(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered),
            sum(a == b for a, b in zip(words, words[1:])))


def test_counts_match_a_direct_count(spark):
    rng = random.Random(3)
    pieces = ["a", "A", "é", "b#", "\n", "\n", " ", "\t", "\x0b", "\xa0", "日本", "c", "  ", "x y z"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))) for _ in range(200)] + [None, "", "a " * 5000]
    got = quality_rules.measured(spark.createDataFrame(rows_of(texts), DOCS)).collect()
    assert {r.doc_id: tuple(r[c] for c in quality_rules.COUNTS) for r in got} == {i: counts(t) for i, t in enumerate(texts)}


def test_far_measures_are_rejected_per_source(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    clean = [" ".join(word() for _ in range(60)) for _ in range(60)]
    rows = [(i, t, "en", None, 1, "") for i, t in enumerate(clean)]
    rows += [(100, re.sub(" ", "### ", clean[0]), "en", None, 1, ""), (101, None, None, None, 1, ""), (102, "one two", "en", None, 1, "")]
    rows += [(200 + i, re.sub(" ", "# ", t), "en", "code", 1, "") for i, t in enumerate(clean)]  # usual in its source
    docs = spark.createDataFrame(rows, DOCS)
    kept = {r.doc_id for r in quality_rules.keep_good(docs).collect()}
    assert kept == {r[0] for r in rows} - {100, 101, 102}
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_junk_is_rejected_in_dirty_and_in_small_groups(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    clean = [" ".join(word() for _ in range(60)) for _ in range(300)]
    junk = lambda t: re.sub(" ", "### ", t)  # made up for the test
    source = lambda i: "dirty" if i < 100 else "tiny%d" % i if i < 110 else "clean"
    rows = [(i, junk(t) if i < 30 or 100 <= i < 105 else t, "en", source(i), 1, "") for i, t in enumerate(clean)]
    rows += [(900, junk(clean[0]), "xx", "one", 1, ""), (901, clean[1], None, None, 1, "")]  # languages of one document
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, DOCS)).collect()}
    assert kept == {r[0] for r in rows if "#" not in r[1]}


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    sets = [shingles(r[1]) for r in rows]
    label = {r[0]: r[0] for r in rows}
    changed = True
    pairs = [(a[0], b[0]) for i, a in enumerate(rows) for j, b in enumerate(rows[:i])
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for a, b in pairs:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {r[0]: (len(s), label[r[0]], label[r[0]] == r[0]) for r, s in zip(rows, sets)}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("the of and") if rng.random() < 0.2 else "w%d" % rng.randint(0, 4000)
    texts = [None, "", "  \n", "one two", "One  two", "two one", "x"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(1, 25)):  # edited copies of copies, near the limit
            base = [word() if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(base).upper() if rng.random() < 0.3 else " ".join(base))
    texts += texts[8:12] * 3
    rng.shuffle(texts)
    rows = rows_of(texts)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_components(rows)


def test_odd_rows_and_one_of_each_group_stay(spark):
    text = "a b c d e f g h"
    rows = [(None, text, None, None, None, None), (4, text, "", "", 1, ""), (5, text, "", "", 1, ""), (None, "q r s", "", "", 1, ""), (6, None, "", "", 1, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = near_duplicates.drop_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id or -1 for r in got.filter(F.col("doc_id").isNotNull()).collect()) == [4, 6]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (159, 158), (100, 101)]
    got = components(spark.createDataFrame(edges, "x long, y long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 160)}


def test_components_of_ids_that_fill_64_bits(spark):
    low, high = -(1 << 63), (1 << 63) - 1
    edges = [(high, high - 1), (low, low + 1), (high, None)]
    got = components(spark.createDataFrame(edges, "x long, y long"))
    assert {tuple(r) for r in got.collect()} == {(high, high - 1), (low + 1, low)}


def test_a_verdict_does_not_turn_at_some_number_of_documents(spark):
    """The limit of a small source moves little with each further document."""
    from loopcount.llm.quality_rules import _limits

    def limit(n):
        rows = [("en", "large", 100, 500, k % 5, 0) for k in range(400)] + [("en", "small", 100, 500, 40 + k % 5, 0) for k in range(n)]
        counts = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, n_doubled long")
        return _limits(counts, 8.0).filter("_source = 'small'").first().symbol_share

    limits = [limit(n) for n in (1, 19, 20, 21, 300)]
    assert limits == sorted(limits) and limits[3] - limits[1] < 0.01 < limits[4] - limits[0]

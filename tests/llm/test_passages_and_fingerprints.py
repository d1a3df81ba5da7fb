"""Repeated passages and fingerprints on small made-up texts."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from loopcount.llm.fingerprints import anchors, fingerprint, fingerprint_likeness, likeness
from loopcount.llm.passages import paragraphs, repeated_passages
from loopcount.llm.words import words_of


def text(rng, n):
    return " ".join("".join(rng.choice("abcdefghé") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_fingerprints_follow_shared_parts():
    rng = random.Random(9)
    texts = [text(rng, rng.randint(100, 900)) for _ in range(60)]
    own = anchors(pa.array([*texts, None, "", "short"]))
    assert own[:60] == [anchors(pa.array([t]))[0] for t in texts]  # neighbours in a batch don't matter
    assert own[60] == own[61] == b"" and len(own[62]) == 8
    for a, b, x, y in zip(texts, texts[1:], own, own[1:]):
        half = anchors(pa.array([a[: len(a) // 2] + b[: len(a) // 2]]))[0]
        moved = anchors(pa.array([b[:333] + a]))[0]
        assert likeness(x, x) == 1 and likeness(x, half) > 0.2 and likeness(x, moved) > 0.4 and likeness(x, y) < 0.05


def test_half_of_a_short_text_is_recognised():
    rng = random.Random(14)
    for n in range(4, 60):
        a, b = text(rng, n), text(rng, n)
        x, half, y = anchors(pa.array([a, a[: len(a) // 2] + b[: len(a) // 2], b]))
        assert likeness(x, half) > 0.1 > likeness(x, y)


def test_fingerprint_columns(spark):
    rows = spark.createDataFrame([("abc", "abc"), (None, ""), ("x", None)], "a string, b string")
    got = rows.select(fingerprint_likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x")).collect()
    assert [r.x for r in got] == [1.0, 1.0, 0.0]


def cuts(texts):
    words = words_of(pa.array(texts))
    _, owner, first, end = paragraphs(words)
    found = [[] for _ in texts]
    for t, a, b in zip(owner.tolist(), first.tolist(), end.tolist()):
        found[t].append((a - int(words.bounds[t]), b - int(words.bounds[t])))
    return found


def test_paragraphs_do_not_depend_on_the_batch():
    rng = random.Random(11)
    texts = [text(rng, rng.randint(0, 60)) for _ in range(400)]
    alone = [cuts([t])[0] for t in texts]
    assert cuts(texts) == alone and cuts(texts[::-1]) == alone[::-1]


def test_paragraphs_leave_out_words_at_the_ends_only():
    rng = random.Random(13)
    texts = [text(rng, 300) for _ in range(40)]
    for found in cuts(texts):
        assert found[0][0] < 7 and found[-1][1] > 293
        assert [b for _, b in found[:-1]] == [a for a, _ in found[1:]]


def linked_paragraphs(texts):
    """Clusters of all pairs of paragraphs that are three quarters alike, where they reach two texts."""
    sets = {}
    for t, (x, found) in enumerate(zip(texts, cuts(texts))):
        words = x.lower().split()
        sets |= {(t, a): {tuple(words[i:i + 5]) for i in range(a, b - 4)} for a, b in found}
    label = {p: p for p in sets}

    def top(p):
        while label[p] != p:
            p = label[p]
        return p

    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    groups = {}
    for p in sets:
        groups.setdefault(top(p), set()).add(p)
    return {frozenset(g) for g in groups.values() if len({t for t, _ in g}) > 1}


def test_edited_passages_match_all_pairs(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(5):
        base = text(rng, 150).split()
        for _ in range(40):  # variants that are often alike only by way of another
            texts.append(" ".join(w + "x" if rng.random() < 0.03 else w for w in base))
    groups = {}
    for r in repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
        groups.setdefault(r.cluster, set()).add((r.doc_id, r["first"]))
    assert {frozenset(g) for g in groups.values()} == linked_paragraphs(texts)


def test_passages_inside_other_text_are_found(spark):
    rng = random.Random(10)
    passages = [text(rng, 70) for _ in range(6)]
    rows = [(i, text(rng, 150) + " " + passages[i % 6] + " " + text(rng, rng.randint(0, 150))) for i in range(60)]
    rows += [(100 + i, text(rng, 200)) for i in range(40)] + [(200, None), (201, ""), (None, rows[0][1]), (100, "again " + text(rng, 40))]
    twice = text(rng, 80)
    rows.append((300, twice + " " + twice))  # repeats only itself
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(60))
    texts = dict(rows[:60])
    kept = {}
    for r in sorted(got, key=lambda r: (r.doc_id, r.first)):
        words = texts[r.doc_id].split()[r["first"]: r["first"] + r.n_words]
        assert len(set(words) & set(passages[r.doc_id % 6].split())) > len(words) / 2
        assert r.removed == (r.cluster in kept)
        kept[r.cluster] = True
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fewer_links_join_the_same_classes(spark):
    from loopcount.llm.components import components
    from loopcount.llm.passages import _fewer_links

    links = [(h, 100 + k) for k in range(60) for h in (k % 3, k % 3 + 1)] + [(7, 8), (7, 9), (9, 10)]
    links = spark.createDataFrame(links, "a long, b long")
    fewer = _fewer_links(links)
    assert fewer.count() < links.count()
    assert {tuple(r) for r in components(fewer).collect()} == {tuple(r) for r in components(links).collect()}

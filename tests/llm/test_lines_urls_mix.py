"""Shared-line removal, URL rules and source mixing against brute force on small rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter, defaultdict

from loopcount.llm import line_runs, mixing, url_rules

BLANKS = " \t\n\x0b\f\r"
DOCS = "doc_id long, text string, source string, size int"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))


def test_shared_lines_go_from_every_document(spark):
    rng = random.Random(1)
    lines = ["Menu", " menu\t", "É top", "é top", "rare", "", "  ", "a\x0bb", "same \x0b"]
    rows = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 6))), None, i) for i in range(40)]
    rows += [(40, None, "x", 1), (41, "", "x", 1), (41, "Menu", "x", 1), (None, "Menu\nown", None, None), (3, rows[3][1], None, 3)]
    held = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")} if k)
    got = line_runs.drop_shared_lines(spark.createDataFrame(rows, DOCS), min_docs=10).collect()
    want = []
    for doc_id, text, source, size in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if held[key(x)] < 10]
        want.append((doc_id, source, size, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_time_grows_with_the_lines_of_a_text(spark):
    def seconds(n):
        text = "\n".join(f"line {k}" for k in range(n))
        docs = spark.createDataFrame([(k, text + f"\nown {k}", "", 0) for k in range(10)], DOCS)
        start = time.monotonic()
        assert {r.text for r in line_runs.drop_shared_lines(docs).select("text").collect()} == {f"own {k}" for k in range(10)}
        return time.monotonic() - start

    seconds(10)
    assert seconds(80_000) < 5 * seconds(20_000) + 5


def test_runs_are_merged_by_level_and_keep_their_counts(spark):
    runs = line_runs.LineRuns(spark, fanout=2)
    docs = spark.createDataFrame([(1, "a\na\nb", "", 0)], DOCS)
    for _ in range(5):
        runs.add(line_runs.line_keys(docs))
    assert sorted(level for level, _ in runs.runs) == [0, 2]
    again = line_runs.LineRuns(spark, runs=runs.runs)
    assert again.clean(docs, line_runs.line_keys(docs), 5).first().text == ""
    assert again.clean(docs, line_runs.line_keys(docs), 6).first().text == "a\na\nb"


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert line_runs.drop_shared_lines(empty).count() == 0
    assert mixing.mix_sources(empty, [1.0]).count() == 0
    assert mixing.mixed_documents(empty, [1.0]).columns == empty.columns


def test_url_rules_match_a_direct_search(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/a/b", "allow"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("a.com", "/f", "block"), ("com", "/de/", "block"), (None, "/", "block"), ("com", "/de/", "block")]
    urls = ["https://EXAMPLE.org/es/x?q", "http://www.example.org/es/a/b/c", "http://www.example.org/es/a/c", "https://example.org", "x", None, "",
            "http://x.a.com/fr/1#t", "http://b.com/fr/1", "http://notcom/fr/", "http://q.example.org/en/12", "http://example.com/de/", "http://z.net/",
            "a://b.org/\n/x", "http://b.com/fr/1"]

    def judge(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        return host, path, best[2], best[3]

    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: judge(u) for i, u in enumerate(urls)}


def direct_targets(total, weights, share=1.5, repeats=2):
    """Share the budget by weight again and again, holding what has reached its most."""
    target, open_ = {}, dict(weights)
    while open_:
        level = (share * sum(total.values()) - sum(target.values())) / sum(open_.values())
        over = [s for s in open_ if repeats * total[s] < level * open_[s]]
        if not over:
            return target | {s: level * w for s, w in open_.items()}
        for s in over:
            target[s] = repeats * total[s]
            del open_[s]
    return target


def check_mix(rows, docs):
    total = defaultdict(int)
    for _, text, source, _ in rows:
        total[source] += len((text or "").split())
    names = sorted(total, key=lambda s: (s is None, s))
    target = direct_targets(total, {s: [3, 1, 2][i % 3] for i, s in enumerate(names)})
    got = mixing.mix_sources(docs, [3.0, 1.0, 2.0]).collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r.taken <= 2 * r.size and abs(r.target - target[r.source]) < 1e-6 and r.source_size == total[r.source]
        taken[r.source] += r.taken
    longest = max(len((r[1] or "").split()) for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest / 2 for s in total)
    copies = mixing.mixed_documents(docs, [3.0, 1.0, 2.0]).collect()
    assert len(copies) == sum(r.copies for r in got)
    assert [r.taken for r in mixing.mix_sources(docs, [3.0, 1.0, 2.0]).collect()] == [r.taken for r in got]
    return taken


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    for sizes in [{"a": 60, "b": 300, "c": 30, None: 100, "empty": 0}, {"a": 50, "b": 50, "c": 50}, {"a": 40}, {"a": 300, "b": 20, "c": 300, "d": 100}]:
        rows = [(i, "w " * (rng.randint(1, 9) if s != "empty" else 0), s, 7) for s, n in sizes.items() for i in range(n or 3)]
        rows += [(1, None, "b", 1), rows[0]]
        check_mix(rows, spark.createDataFrame(rows, DOCS))


def test_equal_sources_share_equally(spark):
    rows = [(i, "w " * 10, s, 1) for s in "ab" for i in range(10)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs, [1.0], share=1.0).groupBy("source").sum("taken").collect()
    assert sorted(map(tuple, got)) == [("a", 100), ("b", 100)]


def test_mix_of_the_stored_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source", "n_chars")
    word = re.compile("[^\x20\x09-\x0d]+")
    rows = [(r.doc_id, " ".join("w" for _ in word.findall(r.text or "")), r.source, 0) for r in docs.collect()]
    assert sum(check_mix(rows, docs).values()) > 1000

"""The trie of made-up conversations against one built directly."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from loopcount.llm import prefix_trie
from loopcount.llm.prefix_trie import placed_turns

TURNS = "conv_id long, turn long, role string, text string, place string"


def direct_trie(convs):
    """``convs`` maps ids to lists of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, said in sorted(convs.items()):
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
        ends[tuple(said)].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += p not in children
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1].split()) if p else 0
    return sorted((m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


def rows_of(trie):
    return sorted(map(tuple, trie.collect()))


def test_trie_matches_a_direct_one(spark):
    rng = random.Random(41)
    convs = {}
    for c in range(-5, 120):
        start = list(rng.choice(list(convs.values()))) if convs and rng.random() < 0.8 else []
        start = start[:rng.randint(0, len(start))]
        convs[c * 700] = start + [(rng.choice("ua"), rng.choice(["yes", "no thanks", "", "a b  c"])) for _ in range(rng.choice([0, 1, 2, 3, 20]))]
    rows = [(c, i * 5 if i else None, r or None, t or None, "x") for c, said in convs.items() for i, (r, t) in enumerate(said)]
    rows.append((None, 1, "u", "no conversation", "x"))
    rng.shuffle(rows)
    turns = placed_turns(spark.createDataFrame(rows, TURNS))
    without = [(c, 0) for c, said in convs.items() if not said]
    turns = turns.unionByName(spark.createDataFrame(without, "conv_id long, place long"), allowMissingColumns=True)
    assert rows_of(prefix_trie.prefix_trie(turns)) == direct_trie(convs)


def test_many_equal_and_one_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PART", 7)
    convs = {c: [("u", "hello there")] for c in range(3000)} | {5000: [("u", "hello there")] + [("u", f"line {i % 3}") for i in range(60)]}
    rows = [(c, i, *said, "") for c, all_said in convs.items() for i, said in enumerate(all_said)]
    assert rows_of(prefix_trie.prefix_trie(placed_turns(spark.createDataFrame(rows, TURNS)))) == direct_trie(convs)


def test_ties_and_no_conversation(spark):
    rows = [(1, 0, "u", t, "") for t in ("b", "a", "a")] + [(2, 0, "u", t, "") for t in ("a", "b", "a")]
    table = spark.createDataFrame(rows, TURNS)
    places = placed_turns(table).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "a"))).alias("p")).collect()
    assert [x.place for x in places[0].p] == [1, 2, 3] and places[0].p == places[1].p
    assert prefix_trie.prefix_trie(placed_turns(table.limit(0))).count() == 0

"""The trie of all conversations by their common first turns, cut at half its depth again and again.

1. Every prefix of a conversation is named: a name combines the digests of its
   turns, each with its place, so a prefix that is cut in two is named by the
   names of both parts and no conversation has to fit into memory.
2. The depths are cut into low trees of ``LOW`` levels; all of them are summed
   up at once.
3. Then two neighbouring levels of trees at a time become trees of twice the
   height: the totals of the lower ones are grafted onto the path above them.  A
   trie of depth d takes log(d) such rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import staged, word_count

#: Levels of the trees that are summed up first.
LOW = 4
#: Turns of a conversation that one task numbers or names together.
PART = 4096
NODE = ["depth", "x", "y"]


def _running(rows: DataFrame, part: Column, order: list[Column], totals: dict) -> DataFrame:
    """``rows`` with running ``totals`` along each ``conv_id``, part by part, so that no task holds a whole conversation.

    ``totals`` maps a column's name to an aggregate that may be applied to its own
    results, the value that it takes, and how two of its results are combined.
    """
    rows = rows.withColumn("_part", part)
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "_part").agg(*[add(value).alias(name) for name, (add, value, _) in totals.items()])
    sums = sums.select("conv_id", "_part", *[F.coalesce(add(name).over(earlier), F.lit(0)).alias(f"_{name}") for name, (add, _, _) in totals.items()])
    inside = Window.partitionBy("conv_id", "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.join(sums, ["conv_id", "_part"])
    found = found.withColumns({name: both(F.col(f"_{name}"), add(value).over(inside)) for name, (add, value, both) in totals.items()})
    return found.drop("_part", *[f"_{name}" for name in totals])


def placed_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, a, b, n_words`` for every turn: its place from 1, two digests of role and text, and its words.

    Turns are ordered by ``turn``, null first, and at a tie by their digests.  A
    null role or text is like an empty one; rows without a ``conv_id`` are passed over.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    digests = [F.xxhash64(F.lit(seed), *said).alias(name) for seed, name in ((1, "a"), (2, "b"))]
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *digests, word_count(F.col("text")).alias("n_words"))
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 62)))
    number = {"place": (F.sum, F.lit(1), lambda a, b: a + b)}
    return _running(rows, part, [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], number).select("conv_id", "place", "a", "b", "n_words")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation, the empty one included: its node, the node above it, its last turn's words, the conversation's length."""
    ends = turns.groupBy("conv_id").agg(F.max("place").alias("length"))
    tag = {name: F.xxhash64("place", digest) for name, digest in (("x", "a"), ("y", "b"))}
    xor = lambda a, b: a.bitwiseXOR(b)
    named = _running(turns.filter("place > 0"), F.floor(F.col("place") / PART), [F.col("place")], {name: (F.bit_xor, value, xor) for name, value in tag.items()})
    named = named.join(ends, "conv_id").select("conv_id", F.col("place").alias("depth"), "x", "y", *[xor(F.col(n), tag[n]).alias(f"above_{n}") for n in tag], "n_words", "length")
    zero = F.lit(0).cast("long")
    return named.unionByName(ends.select("conv_id", *[zero.alias(c) for c in (*NODE, "n_words")], "length"), allowMissingColumns=True)


def _grafted(roots: DataFrame, prefixes: DataFrame, height: int) -> DataFrame:
    """What every node of the trees of ``height`` levels gets from ``roots`` at or below it; ``conv_id`` is set where it is one itself."""
    tree = lambda depth: F.floor(F.col(depth) / height)
    path = prefixes.select("conv_id", tree("depth").alias("tree"), *NODE)
    given = roots.select("conv_id", tree("depth").alias("tree"), F.col("depth").alias("low"), "n_leaves", "saved_tokens")
    met = given.join(path, ["conv_id", "tree"]).filter("depth <= low")
    own = F.col("depth") == F.col("low")
    return met.groupBy(*NODE).agg(F.max(F.when(own, F.col("conv_id"))).alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """``ends_sha256`` of the nodes at which conversations end: the digest of their ids, ascending, with commas between."""
    block = F.shiftright("conv_id", 10)  # at most 1024 ids
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ended = prefixes.filter("depth = length").groupBy(*NODE, block.alias("block")).agg(ids.alias("ids"))

    def digests(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, hashlib.sha256()
        for batch in found:
            done = []
            for *key, ids in zip(*[batch.column(c).to_pylist() for c in (*NODE, "ids")], strict=True):
                if key == node:
                    sha.update(b",")
                else:
                    done += [(*node, sha.hexdigest())] if node else []
                    node, sha = key, hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), row, strict=True)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*node, sha.hexdigest()), strict=True))], schema)

    schema = pa.schema([*[(c, pa.int64()) for c in NODE], ("ends_sha256", pa.string())])
    return ended.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(digests, "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    ``turns`` is as ``placed_turns`` gives it, with places 1, 2, ... in every
    conversation; one without turns has a row with place 0.  Columns:
    ``conv_id``, the least conversation that begins so (a member); ``depth``;
    ``parent_conv_id``, that of the node above (null for the root); ``n_convs``,
    members; ``n_children``; ``n_leaves``, nodes without children in the subtree;
    ``saved_tokens``, the words that need no second reading there, if common
    prefixes are read once; ``ends_sha256``, the digest of the ascending ids of
    the members that end here.  No conversation gives no row.
    """
    prefixes = staged(_prefixes(turns), "prefixes")
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("above_x").alias("above_x"), F.any_value("above_y").alias("above_y"),
        (F.max("length") == F.col("depth")).cast("long").alias("n_leaves"), ((F.count("*") - 1) * F.max("n_words")).alias("saved_tokens"))
    nodes = staged(nodes, "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums, height = staged(_grafted(nodes, prefixes, LOW), "low-trees"), LOW
    while height <= deepest:
        lower = sums.filter(F.col("depth") % (2 * height) == height).groupBy(*NODE).agg(*[f(c).alias(c) for f, c in ((F.max, "conv_id"), (F.sum, "n_leaves"), (F.sum, "saved_tokens"))])
        place = F.col("depth") % (2 * height)
        upper = prefixes.filter((place < height) & (F.col("length") >= F.col("depth") - place + height))
        sums, height = sums.union(staged(_grafted(lower, upper, 2 * height), "grafted")), 2 * height

    above = [(F.col("depth") - 1).alias("depth"), F.col("above_x").alias("x"), F.col("above_y").alias("y")]
    children = nodes.filter("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    facts = [nodes.drop("n_leaves", "saved_tokens"), sums.drop("conv_id"), children, _end_digests(prefixes)]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    added = ("n_children", "n_leaves", "saved_tokens")
    found = facts.groupBy(*NODE).agg(*[(F.sum if c in added else F.max)(c).alias(c) for c in facts.columns if c not in NODE])
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, ["depth", "above_x", "above_y"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

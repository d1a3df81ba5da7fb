"""Mixing the sources of a corpus to target weights, by weighted fair queueing.

Each source queues its documents in a shuffled order, up to ``repeats`` times
over.  A document's virtual finish time is the number of words its source has
served by then, divided by the source's weight.  Serving all queues in the order
of finish times keeps every source at its weight; a source that runs out leaves
its share to the others.  The mix is cut at the finish time by which the total
budget is served.  The sizes of the sources give that time, so the cut needs no
running total over all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import staged, word_count

#: Parts of a source's shuffled queue that are summed apart, so that no task sees a whole source.
PARTS = 4096


def source_targets(sources: DataFrame, weights: list[float], share: float, repeats: int) -> DataFrame:
    """The words that each source gives: ``source, source_size, weight, target, level``.

    ``sources`` has one row per source with its ``source_size``.  The sources,
    by code point and null last, weigh ``weights`` in turn and share ``share``
    times all words; a target stops at ``repeats`` times its source's size and
    the excess is shared again by weight.  ``level``, the same for all, is the
    finish time by which the budget is served.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sources.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("most", (F.col("source_size") * repeats).cast("double"))
    # sources run out in the order of most / weight; of the levels at which the next one would not, the greatest is right
    ahead = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    done = ahead.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(done), F.lit(0.0))
    waiting = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(done), F.lit(0.0))
    level = F.when(left / waiting <= F.col("most") / F.col("weight"), left / waiting)
    ranked = ranked.withColumn("level", level)
    ranked = ranked.withColumn("level", F.coalesce(F.max("level").over(every), F.lit(float("inf"))))
    return ranked.select("source", "source_size", "weight", F.least("most", F.col("level") * F.col("weight")).alias("target"), "level")


def _queued(docs: DataFrame, weights: list[float], share: float, repeats: int, seed: int) -> DataFrame:
    """Each row (its columns numbered ``_0``, ``_1``, ...) with its place in its source's queue and its number of copies."""
    turn = F.xxhash64(F.lit(seed), "doc_id", "text")
    # the name and whether there is one, so that the join and the window share one shuffle of the rows
    keys = [F.coalesce("source", F.lit("")).alias("_name"), F.isnull("source").alias("_unnamed"),
            F.shiftright(turn, 64 - (PARTS.bit_length() - 1)).alias("_part")]
    size = word_count(F.col("text"))
    parts = docs.select("source", *keys, size.alias("size")).groupBy("source", "_name", "_unnamed", "_part").agg(F.sum("size").alias("words"))
    queue = Window.partitionBy("source").orderBy("_part")
    parts = staged(parts.select(
        "source", "_name", "_unnamed", "_part", F.sum("words").over(Window.partitionBy("source")).alias("source_size"),
        (F.sum("words").over(queue) - F.col("words")).alias("before")), "queue-parts")
    targets = source_targets(parts.select("source", "source_size").distinct(), weights, share, repeats)
    targets = targets.select(F.col("source").alias("s"), "weight", "target", "level")
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s", "source")
    own = [F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(docs.columns)]
    rows = docs.select(*own, *keys, turn.alias("_turn"), size.alias("size")).join(parts, ["_name", "_unnamed", "_part"])
    served = Window.partitionBy("_name", "_unnamed", "_part").orderBy("_turn", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_end", F.col("before") + F.sum("size").over(served))
    rows = rows.withColumn("_finish", F.col("_end") / F.col("weight"))
    half_served = lambda turn: (F.col("_end") - F.col("size") / 2 + turn * F.col("source_size")) / F.col("weight")
    copies = F.size(F.filter(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda turn: half_served(turn) <= F.col("level")))
    return rows.withColumn("copies", F.when(F.col("source_size") > 0, copies).otherwise(0))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """All rows of ``docs`` in the order of serving, with what the mix takes of each.

    Adds ``size`` (words; 0 for a null or empty text), ``source_size``,
    ``target``, ``copies`` (how often the mix takes the document) and ``taken``
    (its words, repeats counted), in place of columns of those names.  A copy is
    taken if at least half of it is served before the mix ends, so a source is
    off its target by half a document at most.  The order depends only on
    ``doc_id``, the text and ``seed``, so reruns agree; equal rows may swap
    places.  A null source is a source of its own; one without any word has
    target 0 and gives nothing.
    """
    rows = _queued(docs, weights, share, repeats, seed).orderBy("_finish", "_turn")
    added = ("size", "source_size", "target", "copies", "taken")
    others = [F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns) if c not in added]
    return rows.select(*others, "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row per copy taken, in no order.

    Which copies are taken, and what nulls and empty texts do, is as in ``mix_sources``.
    """
    rows = _queued(docs, weights, share, repeats, seed).filter(F.col("copies") > 0)
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return rows.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)])

"""Near-duplicate documents by SetSketch registers of their word shingles.

1. Equal shingle sets are folded into one class before anything is compared.
2. Each class gets SetSketch registers; runs of registers (bands) are keys under
   which similar classes meet.  A class is compared with one class of each of its
   keys only, drawn anew for each key, so a key that very many share costs one
   pair per member, and edits of one text soon meet one that resembles them.
3. The likelihood of both registers rules most pairs out; the rest are confirmed
   on the full sets.  Confirmed links form components.
4. Where a key still holds several components, a link could be missing.  These
   classes are compared exactly: two sets of the asked similarity share one of
   their rarest shingles, so classes of different components meet under those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .frames import staged
from .setsketch import likely_similar, registers
from .words import chunks, shingle_sets

SHINGLE = 5
#: 40 bands of 5 registers: a pair of similarity 0.75 misses all with a chance of 2 in 100,000.
BANDS, ROWS = 40, 5


def _array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, high, low`` (a 128-bit digest of the set) and ``registers`` of each row."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in chunks(batch):
                values, bounds = shingle_sets(part.column("text"), SHINGLE)
                sketch = registers(values, bounds, BANDS * ROWS)
                sizes = np.diff(bounds)
                with_end = np.concatenate([values, np.zeros(1, np.uint64)])
                sums = [np.where(sizes > 0, np.add.reduceat(x, bounds[:-1]), 0).astype(np.uint64).view(np.int64)
                        for x in (with_end, (with_end >> np.uint64(7)) * with_end)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes.astype(np.int64)), *map(pa.array, sums),
                     pa.array([row.tobytes() for row in sketch], pa.binary())],
                    ["doc_id", "n_shingles", "high", "low", "registers"])

    return docs.select("doc_id", "text").mapInArrow(
        batches, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, high long, low long, registers binary")


def _shingles(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its set of shingles."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in chunks(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _array(*shingle_sets(part.column("text"), SHINGLE))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {dict(docs.dtypes)['doc_id']}, shingles array<long>")


def _plausible(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose registers allow the asked similarity."""
    kind = dict(pairs.dtypes)["a"]

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            if batch.num_rows:
                both = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("ra", "rb")]
                sizes = [batch.column(c).to_numpy().astype(float) for c in ("na", "nb")]
                yield batch.select(["a", "b"]).filter(pa.array(likely_similar(*both, *sizes, percent / 100)))

    side = lambda end: reps.select(F.col("doc_id").alias(end), F.col("n_shingles").alias(f"n{end}"), F.col("registers").alias(f"r{end}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(batches, f"a {kind}, b {kind}")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have the asked similarity."""
    side = lambda end: sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"s{end}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.select("a", "b", F.size(F.array_intersect("sa", "sb")).alias("shared"), (F.size("sa") + F.size("sb")).alias("total"))
    return both.filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _rare_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id, key, size, rest``: of each set so many of its rarest shingles that no similar set lacks them all.

    ``rest`` is how many of the set's ``size`` shingles come no earlier in the order of rarity.
    """
    each = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    found = each.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    ranked = each.join(found, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    # shingles of one set only come first; they can't be met and use up places
    size, met = F.size("shingles"), F.size("shared")
    places = met - F.ceil(size * percent / 100) + 1
    keyed = sets.join(ranked, "doc_id").select("doc_id", size.alias("size"), met.alias("met"), "shared", places.cast("int").alias("places"))
    keyed = keyed.filter("places > 0").select("doc_id", "size", "met", F.posexplode(F.slice("shared", F.lit(1), F.col("places"))).alias("place", "s"))
    return keyed.select("doc_id", F.col("s.shingle").alias("key"), "size", (F.col("met") - F.col("place")).alias("rest"))


def _meeting(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can be similar given where their first common rare shingle stands."""
    left, right = (rare.select("key", *[F.col(c).alias(f"{c}_{end}") for c in ("doc_id", "label", "size", "rest")]) for end in "ab")
    possible = (100 + percent) * F.least("rest_a", "rest_b") >= percent * (F.col("size_a") + F.col("size_b"))
    pairs = left.join(right, "key").filter(F.col("doc_id_a") < F.col("doc_id_b")).filter(F.col("label_a") != F.col("label_b")).filter(possible)
    return pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if ``100 * shared shingles >= percent * all
    shingles`` of the two.  ``component_id`` is the least ``doc_id`` reachable over
    links and ``kept`` says whether it is the row's own.  A null text or one
    without words has no shingles and no links.  Rows that share a ``doc_id``
    count as one document; a null one takes the component of equal texts that
    have an id, or null, and then is kept.
    """
    every = staged(sketches(docs), "sketches")
    filled = every.filter("n_shingles > 0")
    classes = staged(filled.groupBy("high", "low", "n_shingles").agg(F.min("doc_id").alias("first")), "classes")
    firsts = classes.filter("first IS NOT NULL").select(F.col("first").alias("doc_id"), "high", "low", "n_shingles")
    reps = filled.join(firsts, ["doc_id", "high", "low", "n_shingles"]).dropDuplicates(["doc_id"])
    reps = staged(reps.select("doc_id", "n_shingles", "registers"), "class-sketches")

    band = F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring("registers", i * 2 * ROWS + 1, F.lit(2 * ROWS))))
    keys = reps.select("doc_id", band.alias("band", "part")).select("doc_id", F.xxhash64("band", "part").alias("key"))
    drawn = F.min_by("doc_id", F.xxhash64("key", "doc_id")).alias("a")
    drawn = keys.groupBy("key").agg(drawn, F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("key", "a")
    met = staged(keys.join(drawn, "key").select("key", "a", F.col("doc_id").alias("b")), "shared-bands")
    alike = staged(docs.join(met.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi").transform(_shingles), "shingle-sets")
    pairs = met.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = staged(_confirmed(_plausible(pairs, reps, percent), alike, percent), "links")

    found = components(links)
    labelled = met.join(found.withColumnRenamed("node", "b"), "b", "left").select("key", "b", F.coalesce("component", "b").alias("label"))
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x != y").select("key")
    unsure = labelled.join(open_keys, "key", "left_semi").select(F.col("b").alias("doc_id"), "label").distinct()
    sets = staged(alike.join(unsure, "doc_id"), "unsure-sets")
    rare = staged(_rare_keys(sets, percent).join(sets.select("doc_id", "label"), "doc_id"), "rare-shingles")
    mixed = rare.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x != y").select("key")
    rare = rare.join(mixed, "key", "left_semi")
    more = staged(_confirmed(_plausible(_meeting(rare, percent), reps, percent), sets, percent), "more-links")

    found = components(found.select("node", "component").union(more))
    named = classes.join(found.withColumnRenamed("node", "first"), "first", "left")
    named = named.select("high", "low", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    joined = every.join(named, ["high", "low", "n_shingles"], "left")
    label = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return joined.select("doc_id", "n_shingles", label.alias("component_id"), F.col("doc_id").eqNullSafe(label).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one document of each component stays."""
    gone = near_duplicates(docs, percent).filter("NOT kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti")

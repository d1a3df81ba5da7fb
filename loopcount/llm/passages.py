"""Passages that repeat across documents, by MinHash banding of paragraphs.

Pasted passages seldom keep to the layout, so texts are cut into paragraphs where
their words say so: at a run of three words whose hash is the least of all runs
up to ``REACH`` words around it.  The same passage is cut alike everywhere.
Paragraphs are compared by their sets of five-word shingles.  They meet under
the MinHash values of their sets, the least hashes of all shingles.  Each value is
a band of its own, as five words are rare enough by themselves, and a paragraph
has so many bands that it meets all similar ones.  It is compared with one
paragraph of each of its bands; where a band still holds several clusters, these
are compared exactly by their rarest shingles.  One paragraph of each cluster stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .frames import spent, staged
from .near_duplicates import _confirmed, _meeting, _rare_keys
from .words import Words, _BASE, chunks, mix, words_of

REACH, RUN = 6, 3
#: Words of a shingle; paragraphs are compared by their sets of these.
SHINGLE = 5
#: Cuts lie at least so many words apart; only the first and last paragraph of a text can be shorter, and then are no passages.
LEAST_WORDS = REACH + 1


def paragraphs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the shingle at each word; text, first word and end of each paragraph."""
    n = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(RUN, np.uint64)])
    runs = mix(padded[:n] + padded[1 : n + 1] * np.uint64(_BASE) + padded[2 : n + 2] * np.uint64(_BASE * _BASE % (1 << 64)))
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    inside = np.where(np.arange(n) + RUN <= words.bounds[1:][text], runs, np.uint64((1 << 64) - 1))  # others hold words of the next text
    least = np.ones(n, dtype=bool)
    for k in range(1, REACH + 1):
        apart = text[k:] != text[:-k]
        least[k:] &= apart | (inside[k:] < inside[:-k])
        least[:-k] &= apart | (inside[:-k] < inside[k:])
    least[words.bounds[:-1][words.bounds[:-1] < n]] = True
    first = np.flatnonzero(least)
    end = np.append(first[1:], n)
    long = end - first >= LEAST_WORDS
    later = np.append(runs[RUN - 1 :], np.zeros(RUN - 1, np.uint64))[:n]  # two runs that share a word make a shingle
    return mix(runs + later * np.uint64(_BASE)), text[first[long]], first[long], end[long]


def band_keys(shingles: np.ndarray, first: np.ndarray, end: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The MinHash values of each paragraph, so many that every similar one shares one of its own, and the paragraph of each."""
    sizes = end - first - SHINGLE + 1
    owner = np.repeat(np.arange(len(first)), sizes)
    values = shingles[np.arange(len(owner)) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]
    order = np.lexsort((values, owner))
    values = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    different = np.bincount(owner, minlength=len(first))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(different) - different, different)
    met = place <= (different - -(-different * percent // 100))[owner]
    return values[met], owner[met]


def _keyed(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id, first, key`` for every paragraph and band; ``first`` is the number of words before it."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in chunks(batch):
                words = words_of(part.column("text"))
                shingles, text, first, end = paragraphs(words)
                keys, owner = band_keys(shingles, first, end, percent)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text[owner])), pa.array((first - words.bounds[text])[owner].astype(np.int32)),
                     pa.array(keys.view(np.int64))], ["doc_id", "first", "key"])

    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {dict(docs.dtypes)['doc_id']}, first int, key long")


def _shingles_of(docs: DataFrame) -> DataFrame:
    """``doc_id, first, n_words, shingles``: the sets of the paragraphs that start at the words in ``wanted``."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in chunks(batch):
                words = words_of(part.column("text"))
                shingles, text, first, end = paragraphs(words)
                wanted = [set(x) for x in part.column("wanted").to_pylist()]
                rows = [k for k, (t, f) in enumerate(zip(text.tolist(), (first - words.bounds[text]).tolist(), strict=True)) if f in wanted[t]]
                sets = [np.unique(shingles[first[k] : end[k] - SHINGLE + 1]).view(np.int64) for k in rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(text[rows])), pa.array((first - words.bounds[text])[rows].astype(np.int32)),
                     pa.array((end - first)[rows].astype(np.int32)), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "first", "n_words", "shingles"])

    return docs.mapInArrow(batches, f"doc_id {dict(docs.dtypes)['doc_id']}, first int, n_words int, shingles array<long>")


def _missing_links(keys: DataFrame, linked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the classes ``b`` of keys that hold several components."""
    labelled = keys.join(linked.withColumnRenamed("node", "b"), "b", "left").select("key", "b", F.coalesce("component", "b").alias("label"))
    open_keys = labelled.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x != y").select("key")
    unsure = labelled.join(open_keys, "key", "left_semi").select(F.col("b").alias("doc_id"), "label").distinct()
    sets = staged(sets.join(unsure, "doc_id"), "unsure-passages")
    rare = staged(_rare_keys(sets, percent).join(sets.select("doc_id", "label"), "doc_id"), "rare-passage-shingles")
    mixed = rare.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).filter("x != y").select("key")
    return staged(_confirmed(_meeting(rare.join(mixed, "key", "left_semi"), percent), sets, percent), "more-passage-links")


def _fewer_links(links: DataFrame) -> DataFrame:
    """Links that join the same classes as ``links``, each of which has a head ``a`` and a class ``b``.

    Near copies are linked with the same few heads.  Each class keeps the link
    with its least head, and heads are linked once for each set that occurs.
    """
    sets = links.groupBy("b").agg(F.sort_array(F.collect_set("a")).alias("heads"))  # at most one head for each band of a class
    joined = sets.select("heads").distinct().select(F.explode("heads").alias("a"), F.get("heads", F.lit(0)).alias("b"))
    return sets.select(F.get("heads", F.lit(0)).alias("a"), "b").union(joined.filter("a != b").distinct())


def repeated_passages(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Every paragraph that another document has too: ``doc_id, first, n_words, cluster, removed``.

    ``first`` is the number of words before it, ``cluster`` the same for
    paragraphs linked by ``100 * shared shingles >= percent * all shingles``, and
    ``removed`` false for the one with the least ``doc_id`` and place, which
    stays.  Null, empty and short texts have no paragraphs; rows with a null
    ``doc_id`` are passed over, and rows that share one count as one document.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    node = F.xxhash64("doc_id", "first")
    # most values have one paragraph only: in order, each looks at its neighbours, so all are shuffled just once
    band = Window.partitionBy("key").orderBy("node")
    keyed = _keyed(docs, percent).withColumn("node", node).select("*", F.first("node").over(band).alias("head"), F.lead("node").over(band).alias("next"))
    met = staged(keyed.filter("next IS NOT NULL OR node != head").select("doc_id", "first", "key", "head"), "met-paragraphs")
    wanted = met.groupBy("doc_id").agg(F.collect_set("first").alias("wanted"))
    sets = _shingles_of(docs.join(wanted, "doc_id")).withColumns({"node": node, "same": F.xxhash64("shingles")})
    sets = staged(sets, "paragraph-sets")
    # paragraphs with equal sets are one class; only classes are compared and linked
    members = staged(sets.drop("shingles").dropDuplicates(["node"]), "paragraph-classes")
    classes = staged(sets.groupBy("same").agg(F.any_value("shingles").alias("shingles")), "class-sets")
    spent(sets)
    class_of = members.select("node", "same")
    keys = met.select(node.alias("node"), "key", "head").join(class_of, "node").select("key", "head", F.col("same").alias("b")).distinct()
    keys = staged(keys, "class-keys")
    spent(met)
    pairs = keys.select(F.col("head").alias("node"), "b").distinct().join(class_of, "node")
    pairs = staged(pairs.select(F.col("same").alias("a"), "b").filter("a != b").distinct(), "class-pairs")
    sets = classes.select(F.col("same").alias("doc_id"), "shingles")
    links = staged(_confirmed(pairs, sets, percent), "passage-links")
    spent(pairs)
    linked = components(_fewer_links(links))
    linked = components(linked.select("node", "component").union(_missing_links(keys.select("key", "b"), linked, sets, percent)))
    spent(links, keys, classes)

    place = F.struct("doc_id", "first")
    named = members.groupBy("same").agg(F.min(place).alias("kept"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    named = named.join(linked.withColumnRenamed("node", "same"), "same", "left").withColumn("cluster", F.coalesce("component", "same"))
    named = staged(named.drop("component"), "named-classes")
    heads = named.groupBy("cluster").agg(F.min("kept").alias("kept"), F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high")
    named = named.select("same", "cluster").join(heads.select("cluster", "kept"), "cluster")
    return members.join(named, "same").select("doc_id", "first", "n_words", "cluster", (place != F.col("kept")).alias("removed"))

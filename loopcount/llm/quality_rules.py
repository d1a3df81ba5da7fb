"""Quality rules whose limits follow each language and source.

Every document is measured.  Mergeable quantile sketches per language and source,
per language and of all documents then say what is usual there, and a document is rejected where a measure lies
far above the usual, instead of above one limit for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import staged
from .words import chunks, lines_with_words, mix, text_bytes, windows_of, words_of

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_doubled"]

#: Measures of a document, the least distance from the usual that counts as far, and the most a measure can be.
MEASURES = {
    "symbol_share": ("n_symbols / word_chars", 0.02, 1.0),
    "word_length": ("word_chars / n_words", 6.0, float("inf")),
    "doubled_share": ("n_doubled / n_words", 0.2, 1.0),
}
#: Documents at which a group's own limit counts as much as that of the wider group.
HALF_SURE = 20


def count_batch(texts: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text; all 0 for a null or empty one.

    ``word_chars`` are code points in words; ``n_dup_lines`` lines with a word
    that equal an earlier line; ``n_repeat_words`` words in runs of five that
    occur twice or more in the text, the first occurrence included; ``n_doubled``
    words that equal the one before them.
    """
    data, offsets = text_bytes(texts)
    words = words_of(texts, lower=False)
    n_words = np.diff(words.bounds)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    space = np.isin(data, np.array([0x20, *range(0x09, 0x0E)], np.uint8))
    chars = per_text(~space & ((data & 0xC0) != 0x80))
    lines, owner = lines_with_words(texts)
    different = np.unique(lines ^ mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    dup_lines = np.bincount(owner, minlength=len(texts)) - np.bincount(owner[different], minlength=len(texts))

    runs, bounds = windows_of(words, WINDOW)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    runs = runs ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.sort(runs)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    again = np.flatnonzero(np.isin(runs, twice)) if len(twice) else np.zeros(0, np.int64)
    first = again - bounds[owner[again]] + words.bounds[owner[again]]
    cover = np.zeros(words.bounds[-1] + 1, np.int64)
    np.add.at(cover, first, 1)
    np.add.at(cover, first + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])
    same = np.zeros(len(words.hashes) + 1, np.int64)
    same[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1]) if len(words.hashes) else 0
    inner = np.minimum(words.bounds[:-1] + 1, words.bounds[1:])  # a text's first word has none before it
    doubled = same[words.bounds[1:]] - same[inner]
    return [n_words, chars, per_text(_SYMBOLS[data]), dup_lines, np.diff(covered[words.bounds]), doubled]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the ``COUNTS`` of every row's whole text."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for part in chunks(batch):
                counts = [pa.array(x.astype(np.int64)) for x in count_batch(part.column("text"))]
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *counts], [*part.schema.names[:3], *COUNTS])

    narrow = docs.select("doc_id", "lang", "source", "text")
    schema = ", ".join([*(f"`{c}` {t}" for c, t in narrow.drop("text").dtypes), *(f"{c} long" for c in COUNTS)])
    return narrow.mapInArrow(batches, schema)


def _limits(sound: DataFrame, spread: float) -> DataFrame:
    """``_lang, _source`` and the limit of each measure there.

    The spread is taken below the median, where documents with too much of
    something don't reach.  The limit of a group is weighed against that of its
    language, and this against that of all, by the number of documents, so that
    a few of them hardly move it.  A group so mixed that its limit would be out
    of reach has no say.
    """
    usual = sound.rollup(F.col("lang").alias("_lang"), F.col("source").alias("_source")).agg(
        F.grouping_id().alias("level"), F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(F.expr(value)).alias(name) for name, (value, _, _) in MEASURES.items()])

    def limit(name: str, least: float, most: float) -> Column:
        middle, low = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.1))
        found = middle + F.greatest(F.lit(least), spread * (middle - low))
        return F.when((F.col("level") == 3) | (found < most), found).alias(name)

    levels = staged(usual.select("_lang", "_source", "level", "n", *[limit(name, least, most) for name, (_, least, most) in MEASURES.items()]), "quality-limits")
    own = levels.filter("level = 0").alias("own")
    of_lang = levels.filter("level = 1").alias("of_lang")
    of_all = levels.filter("level = 3").alias("of_all")
    both = own.join(of_lang, F.col("own._lang").eqNullSafe(F.col("of_lang._lang"))).crossJoin(of_all)

    def weighed(group: str, name: str, wider: Column) -> Column:
        n = F.col(f"{group}.n")
        return F.coalesce((n * F.col(f"{group}.{name}") + HALF_SURE * wider) / (n + HALF_SURE), wider)

    return both.select("own._lang", "own._source", *[weighed("own", m, weighed("of_lang", m, F.col(f"of_all.{m}"))).alias(m) for m in MEASURES])


def judged(docs: DataFrame, spread: float = 8.0) -> DataFrame:
    """Every row's ``measured`` columns, with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over 20 % of them in repeated runs.
    Of the others, a document is rejected if a measure exceeds the median of its
    language and source by more than ``spread`` times the distance from there to
    the 10th percentile, and by the least distance of that measure.  The fewer
    documents a group has, the more it follows wider ones (``_limits``).
    Null ones form groups of their own.  A null or empty text fails.
    """
    counts = staged(measured(docs), "quality-counts")
    counts = counts.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    limits = _limits(counts.filter(~F.col("base_failed")), spread)
    both = counts.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual_here = F.lit(True)
    for name, (value, _, _) in MEASURES.items():
        usual_here &= F.expr(value) <= F.col(name)
    return both.select(*counts.columns, F.when(F.col("base_failed"), False).otherwise(usual_here).alias("kept"))


def keep_good(docs: DataFrame, spread: float = 8.0) -> DataFrame:
    """The rows of ``docs`` that ``judged`` keeps, with all their columns.

    Rows that share a ``doc_id``, also a null one, stand or fall together.
    """
    rejected = judged(docs, spread).filter(~F.col("kept")).select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")

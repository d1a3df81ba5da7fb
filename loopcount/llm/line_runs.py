"""Removal of lines that many documents share, from levelled sorted runs.

Known lines live in sorted runs: each batch of documents adds one run of line
keys with the number of documents that hold the line.  When a level has
``fanout`` runs they are merged into one run of the next level, so a key is
rewritten once per level and a lookup reads few runs.  Documents are cleaned by
merge-joining their line keys with the runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .frames import staged

_BLANKS = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lines_of(text: Column) -> Column:
    """The lines of a text, cut at every line feed; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """A 64-bit hash of the line, stripped at both ends and with A-Z lower-cased.

    Null for a line with nothing left, which is never a shared line.
    """
    ascii_only = F.length(line) == F.octet_length(line)
    lowered = F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))
    bare = F.btrim(lowered, F.lit(_BLANKS))
    return F.when(bare != "", F.xxhash64(bare))


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the ``text``, and the key of each of its lines in order (``keys``)."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.transform(lines_of(F.col("text")), line_key).alias("keys"))


class LineRuns:
    """The levelled runs of one corpus.

    ``runs`` lists (level, path); store it to go on in a later session.  Merged
    runs leave the list, and their files stay until the folder is cleared.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4,
                 runs: list[tuple[int, str]] | None = None):
        self.spark, self.fanout, self.runs = spark, fanout, list(runs or [])
        self.folder = folder or scratch_path(spark, "line-runs")

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/{scratch_path(self.spark, 'run').rsplit('/', 1)[1]}"
        counts.sortWithinPartitions("key").write.parquet(path)
        self.runs.append((level, path))

    def _read(self, runs: list[tuple[int, str]]) -> DataFrame:
        each = [self.spark.read.schema("key long, n_docs long").parquet(path) for _, path in runs]
        return reduce(DataFrame.union, each).groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def add(self, keys: DataFrame) -> None:
        """Add one batch of documents, given by ``line_keys``, as a new run."""
        each = keys.select(F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"))
        counts = each.groupBy("key").agg(F.count("*").alias("n_docs"))
        self._write(counts, 0)
        level = 0
        while len(full := [r for r in self.runs if r[0] == level]) >= self.fanout:
            self._write(self._read(full), level + 1)
            self.runs = [r for r in self.runs if r not in full]
            level += 1

    def shared_places(self, keys: DataFrame, min_docs: int) -> DataFrame:
        """``doc_id, text_key`` and the places (from 0) of its lines that at least ``min_docs`` documents of all runs hold."""
        known = self._read(self.runs).filter(F.col("n_docs") >= min_docs).select("key")
        lines = keys.select("doc_id", "text_key", F.posexplode("keys").alias("place", "key"))
        return lines.join(known, "key", "left_semi").groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places"))

    def clean(self, docs: DataFrame, keys: DataFrame, min_docs: int) -> DataFrame:
        """``docs`` without the lines that at least ``min_docs`` documents hold.

        ``text`` is replaced by the kept lines; ``n_lines`` (before) and
        ``n_dropped`` are added, in place of columns of those names.  The other
        columns, nulls in them and repeated rows pass through.  Rows that share
        a ``doc_id``, also a null one, are told apart by their texts.  A text that
        loses all lines becomes empty.  The time for a text grows with its lines,
        however many of them are shared.
        """
        shared = self.shared_places(keys, min_docs).select(F.col("doc_id").alias("_shared_id"), F.col("text_key").alias("_shared_key"), "places")
        whole = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), lines_of(F.col("text")).alias("_lines"))
        joined = whole.join(shared, F.col("_id").eqNullSafe(F.col("_shared_id")) & (F.col("_key") == F.col("_shared_key")), "left")
        left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "places")
        kept = F.when(F.col("places").isNull(), F.col("_lines")).otherwise(F.transform(left, lambda place: F.get("_lines", place)))
        cut = joined.select("_row", F.size("_lines").cast("long").alias("n_lines"), kept.alias("_kept"))
        others = [F.col(f"_row.`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
        return cut.select(
            *others, F.array_join("_kept", "\n").alias("text"), "n_lines",
            (F.col("n_lines") - F.size("_kept")).alias("n_dropped"),
        )


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Add all ``docs`` to new runs in ``batches`` batches, then clean them all.

    Every row belongs to one batch.  See ``LineRuns.clean`` for the result and
    for nulls, empty texts and repeated rows.
    """
    keys = staged(line_keys(docs), "line-keys")
    runs = LineRuns(docs.sparkSession, fanout=batches)
    for batch in range(batches):
        runs.add(keys.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    return runs.clean(docs, keys, min_docs)

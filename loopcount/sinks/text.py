"""Text sinks for keyed totals.

* ``write_pair_text``: ``(key,count)`` lines in no particular order; fails
  if the folder exists.
* ``write_sorted_tsv``: ``key<TAB>count`` lines in ascending key order
  compared as text (hour 10 sorts before hour 2), spread over part files
  by a range-partitioned sort, so reading the parts in order reads the keys
  in order; fails if the folder exists.
* ``overwrite_pair_text``: like ``write_pair_text`` but replaces whatever
  the folder holds, through Spark's overwrite save mode.

Each returns the number of lines written, counted in the same pass as the
write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..sources.tables import numbered_lines


def write_lines(lines: DataFrame, path: str, mode: str) -> int:
    """Write ``lines`` (one text column) in a save mode and return their number."""
    obs = Observation("text-sink")
    lines.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).text(path)
    return int(obs.get["rows"])


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder is at ``path``, in any store Spark can reach."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at)


def require_new_folder(spark, path: str) -> None:
    """Raise FileExistsError if there is something at ``path`` already."""
    if path_exists(spark, path):
        raise FileExistsError(f"output folder {path!r} exists")


def pair_lines(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.format_string("(%s,%d)", "slot_key", "vehicle_count").alias("value"))


def write_pair_text(keyed: DataFrame, path: str) -> int:
    """Write ``(key,count)`` lines into a new folder."""
    return write_lines(pair_lines(keyed), path, "errorifexists")


def overwrite_pair_text(keyed: DataFrame, path: str) -> int:
    """Replace the folder's content with ``(key,count)`` lines."""
    return write_lines(pair_lines(keyed), path, "overwrite")


def write_sorted_tsv(keyed: DataFrame, path: str) -> int:
    """Write ``key<TAB>count`` lines sorted by key into a new folder."""
    ordered = keyed.orderBy("slot_key").select(
        F.concat_ws("\t", "slot_key", F.col("vehicle_count").cast("string")).alias("value")
    )
    return write_lines(ordered, path, "errorifexists")


def read_lines(spark, path: str) -> DataFrame:
    """Lines of a text folder, one row each, as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines_in_order(spark, path: str) -> DataFrame:
    """Lines with their 1-based position when the part files are read in
    name order and each file from its start."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    return numbered_lines(raw, [], ["_file", "_start"]).select(F.col("place").alias("position"), "line")

"""Small helpers that several corpus operators share."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from ..staging import discard

#: One word: a maximal run of characters other than space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so that a lost executor costs a re-read and not the
    whole plan, and makes a result that several later steps use once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    _PATHS[copy] = path
    return copy


def spent(*copies: DataFrame) -> None:
    """Delete copies made by ``staged``, once all that was made of them is staged itself."""
    for copy in copies:
        discard(copy.sparkSession, _PATHS.pop(copy))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """The table of raw web pages: ``page_id, url, html``."""
    return spark.read.parquet(f"{folder}/pages.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before it left, and the
folder of the tables.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loopcount.llm.frames import documents, staged
from loopcount.llm.line_runs import drop_shared_lines
from loopcount.llm.mixing import mixed_documents
from loopcount.llm.near_duplicates import drop_near_duplicates
from loopcount.llm.packing import pack
from loopcount.llm.quality_rules import keep_good
from loopcount.llm.queries import SOURCE_WEIGHTS


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return drop_shared_lines(docs, min_docs=10).select(*docs.columns)


def copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn, some of them twice, so that the sources reach their weights."""
    return mixed_documents(docs, SOURCE_WEIGHTS, share=1.5, repeats=2)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces, with their token ids and their places in packed sequences of 1024 tokens."""
    return pack(docs, length=1024, with_ids=True)


STAGES = [("quality rules", quality), ("shared lines", lines), ("near duplicates", copies), ("source mix", mix), ("packing", sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents, each written before the next reads it."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""The corpus operators applied to whole tables.

Each function takes a session and the folder of the Parquet tables and returns
one row per document, piece or page; the columns are described with each.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import line_runs, mixing, near_duplicates, packing, passages, piece_ids, pseudonyms, quality_classifier, quality_rules, url_rules
from .frames import documents, pages

#: Weights that the sources take in turn, in the order of their names.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines go because ten or more documents hold them, and the rest's digest."""
    docs = documents(spark, folder).select("doc_id", "text")
    cleaned = line_runs.drop_shared_lines(docs, min_docs=10)
    return cleaned.select("doc_id", "n_lines", F.col("n_dropped").cast("long").alias("n_dropped"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The host, path, winning rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages(spark, folder).select("page_id", "url"), rules).drop("url")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mix = mixing.mix_sources(documents(spark, folder).select("doc_id", "text", "source"), SOURCE_WEIGHTS, share=1.5, repeats=2)
    return mix.drop("text")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one that stays."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of every document and whether the quality rules keep it."""
    return quality_rules.judged(documents(spark, folder)).drop("lang", "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences of 1024 tokens."""
    return packing.pack(documents(spark, folder), length=1024)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that several documents share, and whether it goes or stays."""
    return passages.repeated_passages(documents(spark, folder))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms.

    The session setting ``loopcount.pseudonym.key`` holds the secret.  Without it
    one is drawn and forgotten: values are linked within this result only.
    """
    return pseudonyms.pseudonymised(documents(spark, folder), spark.conf.get("loopcount.pseudonym.key", None) or secrets.token_hex(32))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from the table of labels."""
    return quality_classifier.scored(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The number and digest of every document's SentencePiece ids, and the digest of the text decoded from them."""
    texts = piece_ids.decoded(piece_ids.encoded(documents(spark, folder)))
    return texts.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))

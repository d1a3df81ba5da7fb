"""The whole pipeline over the stored documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_leaves_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    left = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == columns, name
        left.append(docs.count())
    read, good, lines, copies, mixed = left
    assert read > good == lines > copies > read / 4 and copies < mixed <= 2 * copies


def test_sequences_hold_the_mix(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    sizes = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sizes.filter("n != end OR n > 1024").count() == 0 and sizes.count() > 20
    assert packed.filter(F.length("ids") != 4 * F.col("length")).count() == 0

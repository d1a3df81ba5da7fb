"""Pseudonyms keep format and links; the classifier is right on documents it has not seen.  All data here is made up."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from ..conftest import data_dir
from loopcount.llm import quality_classifier
from loopcount.llm.pseudonyms import permuted_digits, pseudonymised


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format_and_stay_linked(spark):
    values = ["4111 1111-1111 1111", "4222222222222", "+1 (559) 555-3817", "10.0.255.1", "1987-02-28", "ann.b@mail.example.com", "0123456789abcdef0123456789abcdef01234567"]
    rows = [(1, "x " + ", ".join(values) + "."), (2, values[0] + " and\n" + values[2]), (3, None), (4, ""), (5, "2024-02-31 or 12 34, 300.1.1.1, v1.2.3"), (2, values[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_replaced", F.lit("old"))
    got = sorted(((r.doc_id, r.text, r.n_replaced) for r in pseudonymised(docs, "k").collect()), key=lambda r: (r[0], r[2]))
    assert [r[2] for r in got] == [7, 1, 2, 0, 0, 1]
    assert got[3][1:] == (None, 0) and got[4][1] == "" and got[5][1] == rows[4][1]
    new = re.fullmatch(r"x (.*)\.", got[0][1])[1].split(", ")
    for old, name in zip(values[:5], new):
        assert re.sub(r"\d", "0", old) == re.sub(r"\d", "0", name) or old == "10.0.255.1"
        assert old != name
    assert luhn(re.sub(r"\D", "", new[0])) and all(0 <= int(x) < 256 for x in new[3].split("."))
    assert new[5].endswith("@mail.invalid") and re.fullmatch("[0-9a-f]{40}", new[6])
    assert got[2][1] == new[0] + " and\n" + new[2] and got[1][1] == new[4]
    assert pseudonymised(docs, "other").filter("doc_id = 2 AND n_replaced = 1").first().text != new[4]


def test_further_formats_and_numbers_that_are_none(spark):
    secret = "0123456789ABCDEF0123456789ABCDEF"
    values = [secret, "12/03/1987", "0401 234 567", "123-45-6789"]
    stay = ["1700000000000", "4111 1111 1111 1112", "31/02/2001", "13/13/2001", "1234-56-7890"]
    text = spark.createDataFrame([(1, "; ".join(values + stay))], "doc_id long, text string")
    new = pseudonymised(text, "k").first().text.split("; ")
    assert new[4:] == stay and not set(new[:4]) & set(values)
    assert re.fullmatch("[0-9A-F]{32}", new[0]) and re.fullmatch(r"\d\d/\d\d/\d{4}", new[1])
    assert [re.sub(r"\d", "0", x) for x in new[2:4]] == ["0000 000 000", "000-00-0000"]


def direct_permutation(digits, key, kind):
    """The Feistel network on the two halves of a number, step by step."""
    half = len(digits) // 2
    a, b, m, n = int(digits[:half]), int(digits[half:]), 10**half, 10 ** (len(digits) - half)
    for step in range(1, 9):
        drawn = int(hashlib.sha256(f"{key}:{kind}:{step}:{b}".encode()).hexdigest()[:14], 16)
        a, b, m, n = b, (a + drawn) % m, n, m
    return str(a).zfill(half) + str(b).zfill(len(digits) - half)


def test_digits_match_a_direct_permutation(spark):
    numbers = ["12", "000", "4111111", "987654321", "0123456789012345"]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", permuted_digits(F.col("n"), "k", "t").alias("p")).collect()
    assert {r.n: r.p for r in rows} == {n: direct_permutation(n, "k", "t") for n in numbers}


def test_digits_are_permuted_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    assert numbers.select(permuted_digits(F.col("n"), "k", "t")).distinct().count() == 1000


def test_held_out_labels_are_met(spark):
    folder = data_dir("sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    taught = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(4)) > 0)
    scores = quality_classifier.scored(docs, taught)
    held = labels.join(taught, "doc_id", "left_anti").join(scores, "doc_id")
    right = {r.quality: (r.share, r.n) for r in held.groupBy(labels.quality).agg(F.avg((F.col("good") == (labels.quality == 1)).cast("int")).alias("share"), F.count("*").alias("n")).collect()}
    assert right[1][1] > 500 and right[0][1] > 50
    assert right[1][0] > 0.98 and right[0][0] > 0.9


def test_few_labels_are_enough_and_odd_rows_are_scored(spark):
    """A hundred labels; the classifiers teach each other on all the other documents."""
    folder = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    odd = [(None, None, None, None), (-1, "", "en", None), (-2, "same words here", None, "s"), (-2, "same words here", None, "s"), (-3, "long text " * 200_000, "en", "s")]
    docs = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(odd, "doc_id long, text string, lang string, source string"))
    scores = quality_classifier.scored(docs.withColumn("label", F.lit("x")).withColumn("quality", F.lit("x")), labels, training_rows=100)
    assert scores.count() == docs.count() and scores.filter("quality IS NULL OR quality NOT BETWEEN 0 AND 1").count() == 0
    pair = scores.filter("doc_id = -2").collect()
    assert len(pair) == 2 and pair[0] == pair[1]
    right = scores.join(labels.withColumnRenamed("quality", "label"), "doc_id").agg(F.avg(((F.col("label") == 1) == F.col("good")).cast("int"))).first()[0]
    assert right > 0.9


def test_without_labels_of_both_classes_nothing_is_judged(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "s"), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 1), (7, 0), (None, 0)], "doc_id long, quality int")
    assert [(r.quality, r.good) for r in quality_classifier.scored(docs, labels).collect()] == [(None, None)] * 2
    assert quality_classifier.scored(docs.limit(0), labels).count() == 0


def test_sure_ends_of_the_scores():
    counts = {-100: 2, -50: 2, -40: 90, 0: 1000, 33: 400, 20: 5}
    assert quality_classifier.sure_steps(counts) == [(-50, 4), (33, 400)]
    assert quality_classifier.sure_steps({0: 10}) == [(-161, 0), (161, 0)]

"""Groups of spelling variants, by exact signatures of their letters.

One inserted, deleted or replaced letter changes at most two entries of a word's
letter counts.  The letters are partitioned into ``PARTS`` parts, so at least
``PARTS - 2`` parts are untouched: words that are near share one of the signatures
that enumerate all choices of so many parts.  The letter that differs also leaves
the first or the last three letters of the word as they were, and each signature
holds one of these, which keeps unlike words with similar letters apart.  Words
with equal signatures are joined, and every pair is verified.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import staged

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A Latin letter (or one of the two signs that stand among them).
LETTER = "[A-Za-zÀ-ÿ]"
#: The parts into which the letters are dealt, common letters evenly; other letters follow by their code.
PARTS = 4
_COMMON = "etaoinshrdlucmfwypvbgkjqxz"
#: Letters at either end of a word that a signature holds.
END = 3


def lowered(text: Column) -> Column:
    """``text`` with A-Z as a-z and all other characters as they are."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def words(docs: DataFrame, least: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for each run of at least ``least`` letters in the whole texts; a null text has none."""
    run = f"{LETTER}{{{least},}}"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(run), F.lit(0))).alias("word"))
    return runs.select("doc_id", lowered(F.col("word")).alias("word"))


def signatures(word: Column) -> Column:
    """All signatures of a word.  Two words that are one letter apart share one at least."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    others = [chr(c) for c in range(0xC0, 0x100)]
    parts = [_COMMON[k::PARTS] + "".join(others[k::PARTS]) for k in range(PARTS)]
    found = []
    for touched in combinations(range(PARTS), 2):
        kept = F.translate(letters, "".join(parts[k] for k in touched), "")
        for side, end in enumerate((F.left(word, F.lit(END)), F.right(word, F.lit(END)))):
            found.append(F.xxhash64(F.lit(2 * sum(1 << k for k in touched) + side), end, kept))
    return F.array_distinct(F.array(*found))


def near_words(counts: DataFrame) -> DataFrame:
    """Every ordered pair of words that differ by one letter: ``word, near, near_n``.

    ``counts`` has distinct ``word`` of at least six letters and ``n``.
    """
    keyed = counts.select("word", "n", F.length("word").alias("size"), F.explode(signatures(F.col("word"))).alias("key"))
    left, right = keyed.alias("a"), keyed.alias("b")
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word")) & (F.abs(F.col("a.size") - F.col("b.size")) <= 1)
    pairs = left.join(right, met & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = pairs.select(F.col("a.word").alias("x"), F.col("a.n").alias("n_x"), F.col("b.word").alias("y"), F.col("b.n").alias("n_y")).distinct()
    both = F.array(F.struct(F.col("x").alias("word"), F.col("y").alias("near"), F.col("n_y").alias("near_n")),
                   F.struct(F.col("y").alias("word"), F.col("x").alias("near"), F.col("n_x").alias("near_n")))
    return pairs.select(F.inline(both))


def variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """The usual form of every word: ``word, form, root, n, n_near, form_n``.

    ``counts`` has distinct ``word`` of at least six letters, and how often each
    occurs (``n``).  ``n_near`` counts the words one letter apart, and ``form`` is
    the most frequent of them (at a tie the first by code point) if it occurs at
    least ``times`` as often as the word, else null.  ``root`` is where the forms
    lead in the end, the word itself without one.  An empty table gives none.
    """
    if times <= 1:
        raise ValueError("a form must occur more often than the word, else forms could lead in circles")
    best = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = counts.join(best, "word", "left")
    usual = -F.col("best.less") >= times * F.col("n")
    found = staged(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    # each step leads to a word at least ``times`` as frequent, so few rounds of doubled steps reach the end
    steps = found.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = staged(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    found = found.join(steps.drop("moved"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

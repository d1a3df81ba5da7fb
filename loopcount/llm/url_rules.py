"""Allow and block rules for URLs, by a sorted sweep over canonical keys.

A host is turned around (``com.example.www``), so that a host and all its
subdomains share a prefix.  A rule covers an interval of paths below its host;
intervals of one host are nested or apart.  URLs and rules are sorted together
and swept once: the last rule passed carries the stack of the rules around it,
and those of the stack that the URL still lies in apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Parts into which the URLs of one host are dealt; each part gets all rules of the host.
SALTS = 64


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _turned(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.", -1)), ".")


def _with_stacks(rules: DataFrame) -> DataFrame:
    """Each rule with the rules that enclose it, itself included, longest last."""
    rules = rules.dropna(subset=["host", "path"]).select(
        _turned(F.col("host")).alias("anchor"), F.col("path").alias("prefix"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 F.col("path").alias("prefix"), F.concat("host", "path").alias("rule"), "verdict").alias("rule"),
    ).groupBy("anchor", "prefix").agg(F.min("rule").alias("rule"))
    cuts = rules.select("anchor", F.col("prefix").alias("inner"), F.explode(F.sequence(F.lit(0), F.length("prefix"))).alias("n"))
    cuts = cuts.select("anchor", "inner", F.expr("left(inner, n)").alias("prefix"))
    around = cuts.join(rules, ["anchor", "prefix"]).groupBy("anchor", "inner").agg(F.sort_array(F.collect_list("rule")).alias("stack"))
    return around.select("anchor", F.col("inner").alias("path"), "stack")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits a URL if the
    URL's host is the rule's or a subdomain of it and its path starts with the
    rule's; the rule with the longest host and path wins, the longer host at a
    tie.  A rule with a null host or path fits nothing.  Of rules with equal host and path the verdict first in the alphabet
    counts.  Without a fitting rule ``rule`` is null and ``verdict`` the
    default; so it is for a null URL or one without ``://``.  Columns of ``pages``
    with these four names are replaced; repeated rows stay.
    """
    rows = pages.select(F.struct("*").alias("_row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    places = rows.select("host", "path").distinct()
    labels = F.split(_turned(F.col("host")), r"\.", -1)
    keyed = places.select("host", "path", F.posexplode(labels).alias("n", "_"), labels.alias("labels"))
    keyed = keyed.select(
        F.array_join(F.slice("labels", F.lit(1), F.col("n") + 1), ".").alias("anchor"), "host", "path",
        F.pmod(F.xxhash64("host", "path"), F.lit(SALTS)).cast("int").alias("salt"),
        F.lit(None).cast("array<struct<length:int,host_length:int,prefix:string,rule:string,verdict:string>>").alias("stack"))
    marks = _with_stacks(rules).select(
        "anchor", F.lit(None).cast("string").alias("host"), "path",
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), "stack")
    sweep = Window.partitionBy("anchor", "salt").orderBy("path", F.col("host").asc_nulls_first())
    swept = keyed.unionByName(marks).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
    fitting = F.filter("stack", lambda rule: F.startswith(F.col("path"), rule.prefix))
    found = swept.filter(F.col("host").isNotNull() & F.col("stack").isNotNull()).select(
        "host", "path", F.array_max(fitting).alias("best"))
    best = found.groupBy("host", "path").agg(F.max("best").alias("best"))
    others = [F.col(f"_row.`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return rows.join(best, ["host", "path"], "left").select(
        *others, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))

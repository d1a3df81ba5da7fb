"""Site dictionary, lane layouts and the load log.

These are small dimension tables next to the count lines, but nothing is
assumed about their size: every check is an aggregation keyed by site (or
site and approach), and joins to the counts are plain equi-joins that
adaptive execution may broadcast once it has measured the smaller side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .parsing import valid_lines

PLACEHOLDER = (50.0, 50.0)
"""Location (lon, lat) of a feature whose site has not been located."""


def site_entries(points: DataFrame) -> DataFrame:
    """One row per dictionary site: ``dict_rows`` and, for sites listed
    exactly once, their ``lon``, ``lat`` and ``region`` (else null)."""
    g = points.groupBy("site_no").agg(
        F.count(F.lit(1)).alias("dict_rows"),
        F.max("lon").alias("_lon"),
        F.max("lat").alias("_lat"),
        F.max("region").alias("_region"),
    )
    once = F.col("dict_rows") == 1
    return g.select(
        "site_no",
        F.col("dict_rows").cast("int").alias("dict_rows"),
        F.when(once, F.col("_lon")).alias("lon"),
        F.when(once, F.col("_lat")).alias("lat"),
        F.when(once, F.col("_region")).alias("region"),
    )


def located_sites(points: DataFrame) -> DataFrame:
    """Sites listed exactly once with both coordinates: ``site_no, lon, lat``."""
    e = site_entries(points)
    return e.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select("site_no", "lon", "lat")


def site_regions(points: DataFrame) -> DataFrame:
    """``site_no, region`` for every dictionary site; the region is null
    unless the site is listed exactly once."""
    return site_entries(points).select("site_no", "region")


def require_unique_sites(points: DataFrame) -> None:
    """Raise when a site number occurs in more than one dictionary row."""
    dup = points.groupBy("site_no").count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        names = ", ".join(repr(r["site_no"]) for r in dup)
        raise ValueError(f"site dictionary lists these sites more than once: {names}")


def site_dictionary_coverage(lines: DataFrame, points: DataFrame) -> DataFrame:
    """Sites seen in valid lines and/or the dictionary: whether they have a
    valid line, how many dictionary rows, and whether they are located."""
    seen = valid_lines(lines).select("site_no").distinct().withColumn("in_lines", F.lit(True))
    e = site_entries(points)
    j = seen.join(e, "site_no", "full")
    located = (F.coalesce(F.col("dict_rows"), F.lit(0)) == 1) & F.col("lon").isNotNull() & F.col("lat").isNotNull()
    return j.select(
        "site_no",
        F.coalesce("in_lines", F.lit(False)).alias("in_lines"),
        F.coalesce("dict_rows", F.lit(0)).cast("int").alias("dict_rows"),
        located.alias("located"),
    )


def invalid_site_points(points: DataFrame) -> DataFrame:
    """One row per site and problem: ``duplicate``, ``missing_lon``,
    ``missing_lat`` or ``out_of_range``."""
    g = points.groupBy("site_no").agg(
        (F.count(F.lit(1)) > 1).alias("duplicate"),
        F.bool_or(F.col("lon").isNull()).alias("missing_lon"),
        F.bool_or(F.col("lat").isNull()).alias("missing_lat"),
        F.bool_or((F.abs("lon") > 180) | (F.abs("lat") > 90)).alias("out_of_range"),
    )
    problems = ["duplicate", "missing_lon", "missing_lat", "out_of_range"]
    flagged = F.array(*[F.when(F.col(p), F.lit(p)) for p in problems])
    e = g.select("site_no", F.explode(flagged).alias("problem"))
    return e.filter(F.col("problem").isNotNull())


def tidy_approach(approach: F.Column) -> F.Column:
    """An approach trimmed, with inner white space collapsed."""
    return F.trim(F.regexp_replace(approach, r"\s+", " "))


def lane_layout_table(layouts: DataFrame) -> DataFrame:
    """Typed, tidied lane layouts: approach trimmed with inner white space
    collapsed, movement upper-cased; rows equal after tidying kept once."""
    t = layouts.select(
        "site_no",
        tidy_approach(F.col("approach")).alias("approach"),
        F.col("lane_no").cast("int").alias("lane_no"),
        F.upper("movement").alias("movement"),
        F.col("link_id").cast("bigint").alias("link_id"),
    )
    return t.distinct()


def lane_count_by_site(layouts: DataFrame) -> DataFrame:
    """Approaches, lanes, through lanes and road links of each site."""
    t = lane_layout_table(layouts)
    return t.groupBy("site_no").agg(
        F.count_distinct("approach").cast("int").alias("approaches"),
        F.count(F.lit(1)).cast("int").alias("lanes"),
        F.count(F.when(F.col("movement").contains("THRU"), 1)).cast("int").alias("through_lanes"),
        F.count_distinct("link_id").cast("int").alias("links"),
    )


def approach_link_check(layouts: DataFrame) -> DataFrame:
    """Per approach: exactly one road link, no null link, and lanes numbered
    1 to n each once."""
    t = lane_layout_table(layouts)
    g = t.groupBy("site_no", "approach").agg(
        F.count_distinct("link_id").cast("int").alias("links"),
        F.count(F.when(F.col("link_id").isNull(), 1)).cast("int").alias("null_links"),
        F.count(F.lit(1)).cast("int").alias("lanes"),
        F.count_distinct("lane_no").alias("_distinct"),
        F.min("lane_no").alias("_min"),
        F.max("lane_no").alias("_max"),
        F.count("lane_no").alias("_nonnull"),
    )
    lanes_ok = (
        (F.col("_distinct") == F.col("lanes")) & (F.col("_nonnull") == F.col("lanes"))
        & (F.col("_min") == 1) & (F.col("_max") == F.col("lanes"))
    )
    return g.select(
        "site_no", "approach", "links", "null_links", "lanes",
        F.coalesce(lanes_ok, F.lit(False)).alias("lanes_ok"),
    ).withColumn("ok", (F.col("links") == 1) & (F.col("null_links") == 0) & F.col("lanes_ok"))


def load_run_status(log: DataFrame) -> DataFrame:
    """Latest run of every logged file, with its attempt count and whether
    any run succeeded (rows logged twice count once)."""
    runs = log.dropDuplicates(["run_id"])
    g = runs.groupBy("file_name").agg(
        F.max("run_id").alias("last_run_id"),
        F.max_by(F.struct("status", "started_at", "finished_at"), "run_id").alias("_last"),
        F.count_distinct("run_id").cast("int").alias("attempts"),
        F.bool_or(F.col("status") == "SUCCEEDED").alias("ever_succeeded"),
    )
    return g.select(
        "file_name", "last_run_id",
        F.col("_last.status").alias("status"),
        F.col("_last.started_at").alias("started_at"),
        F.col("_last.finished_at").alias("finished_at"),
        "attempts", "ever_succeeded",
    )


def pending_files(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Delivered files without a successful run: ``never_run`` or the
    lower-cased status of their latest run, with first arrival and line
    count over all deliveries."""
    files = lines.groupBy("file_name").agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("lines")
    )
    runs = log.groupBy("file_name").agg(
        F.bool_or(F.col("status") == "SUCCEEDED").alias("_ok"),
        F.max_by("status", "run_id").alias("_last"),
    )
    j = files.join(runs, "file_name", "left").filter(~F.coalesce(F.col("_ok"), F.lit(False)))
    state = F.when(F.col("_last").isNull(), F.lit("never_run")).otherwise(F.lower("_last"))
    return j.select("file_name", state.alias("state"), "first_received_at", "lines")

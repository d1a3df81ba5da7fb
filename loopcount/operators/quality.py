"""Data-quality checks on count lines.

Each check runs per line from the parsed relation (no shuffle) or with one
aggregation keyed by site and day.  Per-cell questions use the 96-character
``flags`` string of ``parse_lines`` (``a`` absent, ``e`` empty, ``f``
faulty, ``v`` value), so gaps and shares are string functions on one short
value per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from ..session import checkpoint_root
from .parsing import INVALID, VALID, parse_lines, valid_lines
from .volumes import daily_total, site_day_series

BAD = "aef"
"""Flag characters of a bad position: absent, empty or faulty."""

STUCK = r",([1-9]\d*)(?:,\1){7},"
"""Eight equal counts in a row, none of them 0, in a line's counts between commas."""

MISSING = "ae"
FAULTY = "f"


def fault_profile(valid: DataFrame) -> DataFrame:
    """Adds ``faulty``, ``missing``, ``longest_gap`` and ``gap_start`` to
    parsed valid lines."""
    run = C.longest_run(F.col("flags"), BAD)
    return valid.select(
        "*",
        C.count_chars(F.col("flags"), FAULTY).alias("faulty"),
        C.count_chars(F.col("flags"), MISSING).alias("missing"),
        F.length(run).alias("longest_gap"),
        C.run_start(F.col("flags"), BAD, run).alias("gap_start"),
    )


def gap_candidates(lines: DataFrame, length: int) -> DataFrame:
    """Raw lines without most of those that can't have ``length`` bad positions
    in a row.  One look at the text is far cheaper than the kinds of all cells."""
    return lines.filter(C.may_have_run(C.unquoted(F.col("value")), length))


def detector_fault_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with at least one absent, empty or faulty position, with
    counts of each kind and the earliest longest run of bad positions."""
    p = fault_profile(valid_lines(lines))
    return p.filter(F.col("longest_gap") > 0).select(
        "line_id", "site_no", "reading_date", "detector",
        F.col("faulty").cast("int").alias("faulty"),
        F.col("missing").cast("int").alias("missing"),
        F.col("longest_gap").cast("int").alias("longest_gap"),
        F.col("gap_start").cast("int").alias("gap_start"),
    )


def site_day_completeness(lines: DataFrame) -> DataFrame:
    """Per site and day: valid lines, distinct detectors, missing and faulty
    cells and the share of good cells."""
    p = valid_lines(lines).select(
        "site_no", "reading_date", "detector",
        C.count_chars(F.col("flags"), MISSING).alias("m"),
        C.count_chars(F.col("flags"), FAULTY).alias("f"),
    )
    g = p.groupBy("site_no", "reading_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("detector").alias("detectors"),
        F.sum("m").cast("bigint").alias("missing"),
        F.sum("f").cast("bigint").alias("faulty"),
    )
    return g.select(
        "*",
        (F.lit(1.0) - (F.col("missing") + F.col("faulty")) / (F.lit(C.SLOTS) * F.col("lines"))).alias("completeness"),
    )


def stuck_detector_runs(lines: DataFrame, min_length: int = 8) -> DataFrame:
    """Runs of one repeated non-zero count over ``min_length`` or more
    consecutive quarter hours of a line (two hours by default).

    Runs are found inside each line's own array -- run starts are the slots
    whose value differs from the previous one -- so no shuffle is needed."""
    v = valid_lines(lines).select("line_id", "site_no", "reading_date", "detector", "counts")
    starts = F.filter(
        F.sequence(F.lit(0), F.lit(C.SLOTS - 1)),
        lambda i: (i == 0) | (F.get("counts", i) != F.get("counts", i - 1)),
    )
    v = v.withColumn("_starts", starts)
    runs = F.transform(
        "_starts",
        lambda b, k: F.struct(
            b.alias("start_slot"),
            (F.coalesce(F.get("_starts", k + 1), F.lit(C.SLOTS)) - b).alias("run_length"),
            F.get("counts", b).alias("value"),
        ),
    )
    long_runs = F.filter(runs, lambda r: (r["value"] > 0) & (r["run_length"] >= min_length))
    e = v.select("line_id", "site_no", "reading_date", "detector", F.inline(long_runs))
    return e.select(
        "line_id",
        F.col("start_slot").cast("int").alias("start_slot"),
        "site_no", "reading_date", "detector",
        F.col("run_length").cast("int").alias("run_length"),
        F.col("value").cast("int").alias("value"),
    )


def dead_detector_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with all 96 cells present and each worth exactly 0, on a
    site and date where another valid line counted traffic.

    The site-day totals come from the per-site-day aggregation; joining the
    (few) zero lines to them is left to adaptive execution, which
    broadcasts the smaller side only when its measured size allows."""
    v = valid_lines(lines)
    zero = v.filter(
        (F.col("cells_present") == C.SLOTS)
        & (C.count_chars(F.col("flags"), BAD) == 0)
        & (daily_total() == 0)
    ).select("line_id", "site_no", "reading_date", "detector")
    days = site_day_series(lines).select("site_no", "reading_date", daily_total().alias("site_volume"))
    return zero.join(days.filter(F.col("site_volume") > 0), ["site_no", "reading_date"]).select(
        "line_id", "site_no", "reading_date", "detector", "site_volume"
    )


def declared_total_mismatch(lines: DataFrame) -> DataFrame:
    """Valid lines whose controller-reported daily total (field 101, all
    digits) differs from the sum of their cleaned cells.  A declared total too
    long for a bigint is null."""
    v = valid_lines(lines).withColumn("_decl", F.trim(C.field(F.col("fields"), 101)))
    v = v.filter(F.col("_decl").rlike("^[0-9]+$"))
    out = v.select(
        "line_id", "site_no", "reading_date",
        F.col("_decl").try_cast("bigint").alias("declared_total"),
        daily_total().cast("bigint").alias("counted_total"),
    )
    return out.filter(~F.col("declared_total").eqNullSafe(F.col("counted_total")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Exact line texts stored more than once (blank lines ignored): copies,
    distinct files and the smallest line id."""
    nb = lines.filter(F.trim("value") != "")
    g = nb.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"),
        F.min("line_id").alias("first_line_id"),
    )
    return g.filter(F.col("copies") > 1)


def missing_site_days(lines: DataFrame) -> DataFrame:
    """Known sites and dates, within the period the valid lines cover, with
    no valid line.

    Lines are parsed once, down to the delivered site-days.  These give the
    period and the sites; each site's calendar is generated, and the delivered
    days are removed with an anti join."""
    checkpoint_root(lines.sparkSession)
    present = valid_lines(lines).select("site_no", "reading_date").distinct().checkpoint()
    first = present.select(F.min("reading_date")).scalar()
    last = present.select(F.max("reading_date")).scalar()
    sites = present.select("site_no").distinct()
    calendar = sites.select("site_no", F.explode(F.sequence(first, last)).alias("reading_date"))
    return calendar.join(present, ["site_no", "reading_date"], "left_anti")


def file_delivery_stats(lines: DataFrame) -> DataFrame:
    """Per delivery (file name and arrival time): blank, invalid and valid
    line counts, distinct sites and the reading-date range of valid lines."""
    p = parse_lines(lines).select("file_name", "received_at", "status", "site_no", "reading_date")
    is_valid = F.col("status") == VALID
    return p.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
        F.count(F.when(F.col("status") == INVALID, 1)).alias("invalid"),
        F.count(F.when(is_valid, 1)).alias("valid"),
        F.count_distinct(F.when(is_valid, F.col("site_no"))).alias("sites"),
        F.min(F.when(is_valid, F.col("reading_date"))).alias("first_date"),
        F.max(F.when(is_valid, F.col("reading_date"))).alias("last_date"),
    )


def late_line_report(lines: DataFrame) -> DataFrame:
    """Valid lines per reading date by whole days between the reading date
    and the file's arrival."""
    v = valid_lines(lines).select(
        "reading_date", "site_no",
        F.datediff(F.to_date("received_at"), F.col("reading_date")).alias("lag_days"),
    )
    return v.groupBy("reading_date", "lag_days").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("site_no").alias("sites")
    )


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Invalid lines per file, day of arrival and reason.  The day is that of
    the delivery, since an invalid line need not have a readable date."""
    bad = parse_lines(lines).filter(F.col("status") == INVALID)
    return bad.groupBy("file_name", F.to_date("received_at").alias("received_date"), "reason").agg(F.count(F.lit(1)).alias("bad_lines"))


def site_day_quality_score(lines: DataFrame) -> DataFrame:
    """One grade per site and day, from 0 (useless) to 1 (faultless): the
    share of good cells times the share of lines without a fault.

    Faults are those of ``dead_detector_lines``, ``stuck_detector_runs`` and
    ``declared_total_mismatch``; a line with several counts in each column and
    once in ``flagged_lines``.  Lines are parsed once and meet in one
    aggregation: whether a zero line is dead is known once the site's day is
    summed, so flagged lines are counted for both cases."""
    declared = F.trim(C.field(F.col("fields"), 101))
    v = valid_lines(lines).select(
        "site_no", "reading_date", "cells_present", "flags", daily_total().alias("total"),
        F.concat(F.lit(","), F.array_join("counts", ","), F.lit(",")).rlike(STUCK).alias("stuck"), declared.rlike("^[0-9]+$").alias("_stated"), declared.try_cast("bigint").alias("_declared"),
    )
    bad = C.count_chars(F.col("flags"), BAD)
    v = v.select(
        "site_no", "reading_date", "total", "stuck", bad.alias("bad"),
        ((F.col("cells_present") == C.SLOTS) & (bad == 0) & (F.col("total") == 0)).alias("zero"),
        (F.coalesce("_stated", F.lit(False)) & ~F.col("_declared").eqNullSafe(F.col("total"))).alias("mismatched"),
    )
    faulty = F.col("stuck") | F.col("mismatched")
    g = v.groupBy("site_no", "reading_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("bad").alias("bad"), F.max("total").alias("most"),
        F.count_if("zero").alias("zero"), F.count_if("stuck").alias("stuck_lines"), F.count_if("mismatched").alias("mismatched_lines"),
        F.count_if(faulty).alias("faulty"), F.count_if(faulty | F.col("zero")).alias("faulty_or_zero"),
    )
    counted = F.col("most") > 0
    g = g.select(
        "site_no", "reading_date", "lines", (F.lit(1.0) - F.col("bad") / (F.lit(C.SLOTS) * F.col("lines"))).alias("completeness"),
        F.when(counted, F.col("zero")).otherwise(0).cast("bigint").alias("dead_lines"), "stuck_lines", "mismatched_lines",
        F.when(counted, F.col("faulty_or_zero")).otherwise(F.col("faulty")).alias("flagged_lines"),
    )
    return g.select("*", (F.col("completeness") * (F.lit(1.0) - F.col("flagged_lines") / F.col("lines"))).alias("quality_score"))

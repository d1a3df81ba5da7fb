"""Turning counts: vehicles by approach and movement.

A line says which detector counted, the detector table which lane that is, and
the layouts where the lane leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dictionaries import lane_layout_table, tidy_approach
from .parsing import valid_lines
from .volumes import hour_rows, hourly_counts


def _only(value: str) -> F.Column:
    """The one distinct non-null value of a group; null if there is none or more than one."""
    return F.when(F.min(value) == F.max(value), F.min(value)).alias(value)


def detector_movements(detectors: DataFrame, layouts: DataFrame) -> DataFrame:
    """``site_no, detector, approach, movement``, one row per detector; null where its lanes disagree."""
    lanes = detectors.select("site_no", F.trim("detector").alias("detector"), tidy_approach(F.col("approach")).alias("approach"), "lane_no")
    known = lane_layout_table(layouts).select("site_no", "approach", "lane_no", "movement")
    return lanes.join(known, ["site_no", "approach", "lane_no"], "left").groupBy("site_no", "detector").agg(_only("approach"), _only("movement"))


def approach_movement_volumes(lines: DataFrame, layouts: DataFrame, detectors: DataFrame) -> DataFrame:
    """Vehicles per site, approach, movement and clock hour.

    Every valid line counts once: lines whose detector is unlisted or counts
    several approaches or movements go to the null ones.  Each date with a line
    of a group has 24 rows.  Lines are cut to 24 sums before they meet the
    detectors, and partly summed before they are shuffled by site.
    """
    hours = [h.alias(f"_h{i}") for i, h in enumerate(hourly_counts())]
    valid = valid_lines(lines).select("site_no", "reading_date", "detector", *hours)
    named = valid.join(detector_movements(detectors, layouts), ["site_no", "detector"], "left")
    keys = ["site_no", "approach", "movement", "reading_date"]
    days = named.groupBy(*keys).agg(*[F.sum(f"_h{i}").alias(f"_h{i}") for i in range(24)])
    return hour_rows(days, ["site_no", "approach", "movement"], [F.col(f"_h{i}") for i in range(24)], "volume")

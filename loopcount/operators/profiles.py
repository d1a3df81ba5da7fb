"""Traffic reports derived from the per-site-day totals.

Everything here starts from ``site_day_series`` (one row of 96 totals per
site and day), so the raw lines are shuffled once.  Windows partition by
site or by date; both are bounded by the calendar (a site has one row per
day, a day one row per site), and the top-k report keeps only its ten
rows per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import SLOTS
from ..functions.keys import slot_start
from .volumes import daily_site_volume, site_day_series

WEEKEND = (1, 7)
"""Spark's ``dayofweek``: 1 is Sunday, 7 is Saturday."""


def is_weekday(date_col) -> F.Column:
    return ~F.dayofweek(date_col).isin(*WEEKEND)


def weekday_profile(lines: DataFrame) -> DataFrame:
    """Mean vehicles per quarter hour of the day over each site's Monday to
    Friday dates (days without data are not counted as zero)."""
    s = site_day_series(lines).filter(is_weekday(F.col("reading_date")))
    sums = s.groupBy("site_no").agg(
        F.count(F.lit(1)).alias("weekdays"),
        *[F.sum(F.get("counts", F.lit(i))).alias(f"_s{i}") for i in range(SLOTS)],
    )
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"_s{i}").alias("total")) for i in range(SLOTS)])
    e = sums.select("site_no", "weekdays", F.inline(slots))
    return e.select(
        "site_no", "slot", F.col("weekdays").cast("int").alias("weekdays"),
        (F.col("total") / F.col("weekdays")).alias("mean_volume"),
    )


def average_daily_traffic(lines: DataFrame) -> DataFrame:
    """Mean daily volume per site over its dates, and over its weekday and
    weekend dates separately (null when it has none)."""
    d = daily_site_volume(lines)
    wd = is_weekday(F.col("reading_date"))
    return d.groupBy("site_no").agg(
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg("daily_volume").alias("adt"),
        F.avg(F.when(wd, F.col("daily_volume"))).alias("weekday_adt"),
        F.avg(F.when(~wd, F.col("daily_volume"))).alias("weekend_adt"),
    )


def network_slot_totals(lines: DataFrame) -> DataFrame:
    """All vehicles per quarter hour across the network and the number of
    sites reporting.  Site-days are first folded per date (96 sums and a
    site count), so the exchange carries one row per date and map task."""
    s = site_day_series(lines)
    g = s.groupBy("reading_date").agg(
        F.count(F.lit(1)).alias("sites"),
        *[F.sum(F.get("counts", F.lit(i))).alias(f"_s{i}") for i in range(SLOTS)],
    )
    slots = F.array(*[F.struct(F.lit(i).alias("slot"), F.col(f"_s{i}").alias("total_volume")) for i in range(SLOTS)])
    e = g.select("reading_date", "sites", F.inline(slots))
    return e.select(
        slot_start(F.col("reading_date"), F.col("slot")).alias("slot_start"),
        F.col("total_volume").cast("bigint").alias("total_volume"),
        F.col("sites").cast("bigint").alias("sites"),
    )


def top_sites_per_day(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest sites of each day, ranked by daily volume (ties by
    site number)."""
    d = daily_site_volume(lines)
    w = Window.partitionBy("reading_date").orderBy(F.col("daily_volume").desc(), F.col("site_no").asc())
    r = d.select("reading_date", "site_no", "daily_volume", F.row_number().over(w).alias("rank"))
    return r.filter(F.col("rank") <= k).select("reading_date", F.col("rank").cast("int"), "site_no", "daily_volume")


def site_volume_percent_rank(lines: DataFrame) -> DataFrame:
    """Each site's percent rank among all sites of the same day.

    ``rank`` is 1 plus the number of sites with a strictly smaller volume
    that day.  Rather than sorting every site of a day in one task, sites
    are first counted per day and volume (a partial aggregation); the
    running count of smaller volumes is taken over those distinct volumes,
    whose number is bounded by the range of volumes, not by the sites, and
    joined back."""
    d = daily_site_volume(lines)
    hist = d.groupBy("reading_date", "daily_volume").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy("reading_date").orderBy("daily_volume").rowsBetween(Window.unboundedPreceding, -1)
    below = hist.select(
        "reading_date", "daily_volume",
        F.coalesce(F.sum("_k").over(w), F.lit(0)).alias("_below"),
        F.sum("_k").over(Window.partitionBy("reading_date")).alias("_n"),
    )
    j = d.join(below, ["reading_date", "daily_volume"])
    rank = F.col("_below") + 1
    return j.select(
        "site_no", "reading_date", "daily_volume",
        rank.cast("int").alias("rank"),
        F.when(F.col("_n") > 1, (rank - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0)).alias("percent_rank"),
    )


def rolling_7day_volume(lines: DataFrame) -> DataFrame:
    """Trailing seven-day total per site (dates without data add nothing)
    and the number of dates present in the window."""
    d = daily_site_volume(lines).withColumn("_day", F.unix_date("reading_date"))
    w = Window.partitionBy("site_no").orderBy("_day").rangeBetween(-6, 0)
    return d.select(
        "site_no", "reading_date",
        F.sum("daily_volume").over(w).cast("bigint").alias("volume_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
    )


def same_weekday_change(lines: DataFrame) -> DataFrame:
    """Daily volume against the same weekday one week earlier."""
    d = daily_site_volume(lines).withColumn("_day", F.unix_date("reading_date"))
    w = Window.partitionBy("site_no").orderBy("_day").rangeBetween(-7, -7)
    p = d.select("site_no", "reading_date", "daily_volume", F.max("daily_volume").over(w).alias("prev_volume"))
    p = p.filter(F.col("prev_volume").isNotNull())
    return p.select(
        "site_no", "reading_date", "daily_volume", "prev_volume",
        (F.col("daily_volume") - F.col("prev_volume")).alias("change"),
        F.when(F.col("prev_volume") != 0, F.col("daily_volume") / F.col("prev_volume")).alias("ratio"),
    )


def daily_volume_outliers(lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Site-days far from the site's usual level for that kind of day, by the
    robust z-score ``0.6745 * (x - median) / MAD``.

    Medians are exact per site and day type; a site has at most one row per
    calendar day, so each group is small and bounded by the period."""
    d = daily_site_volume(lines).withColumn(
        "day_type", F.when(is_weekday(F.col("reading_date")), F.lit("weekday")).otherwise(F.lit("weekend"))
    )
    keys = ["site_no", "day_type"]
    med = d.groupBy(*keys).agg(F.median("daily_volume").alias("median"))
    dev = d.join(med, keys).withColumn("_dev", F.abs(F.col("daily_volume") - F.col("median")))
    mad = dev.groupBy(*keys).agg(F.median("_dev").alias("mad"))
    z = dev.join(mad, keys).withColumn("robust_z", F.lit(0.6745) * (F.col("daily_volume") - F.col("median")) / F.col("mad"))
    return z.filter((F.col("mad") > 0) & (F.abs("robust_z") > threshold)).select(
        "site_no", "reading_date", "day_type", "daily_volume", F.col("median").cast("double"), "robust_z"
    )


def site_peak_hour(lines: DataFrame) -> DataFrame:
    """Busiest 60 minutes of each site-day (four consecutive quarter hours
    within the day, earliest on ties), its volume and peak hour factor."""
    s = site_day_series(lines)
    windows = [sum(F.get("counts", F.lit(i + j)) for j in range(4)) for i in range(SLOTS - 3)]
    # one struct per window start ordered by (volume desc, start asc) via
    # negated start: the max struct is the largest volume, earliest start
    cands = F.array(*[F.struct(w.alias("v"), F.lit(-i).alias("neg_start")) for i, w in enumerate(windows)])
    best = s.select("site_no", "reading_date", "counts", F.array_max(cands).alias("b"))
    start = -F.col("b.neg_start")
    peak_q = F.greatest(*[F.get("counts", start + j) for j in range(4)])
    return best.select(
        "site_no", "reading_date",
        slot_start(F.col("reading_date"), start).alias("peak_start"),
        F.col("b.v").cast("bigint").alias("peak_volume"),
        F.when(F.col("b.v") > 0, F.col("b.v") / (F.lit(4) * peak_q)).alias("peak_hour_factor"),
    )


def hourly_rollup_levels(hourly: DataFrame, regions: DataFrame) -> DataFrame:
    """Site, region and network rows per hour in one grouping-sets
    aggregation."""
    h = hourly.join(regions, "site_no", "left")
    g = h.rollup("hour_start", "region", "site_no").agg(
        F.sum("hourly_volume").alias("volume"), F.grouping_id().alias("_gid")
    )
    g = g.filter(F.col("hour_start").isNotNull() & (F.col("_gid") != 7))
    level = F.when(F.col("_gid") == 0, F.lit("site")).when(F.col("_gid") == 1, F.lit("region")).otherwise(F.lit("all"))
    return g.select(level.alias("level"), "region", "site_no", "hour_start", F.col("volume").cast("bigint"))


def daily_share_of_region(daily: DataFrame, regions: DataFrame) -> DataFrame:
    """Each site's share of its region's daily volume (sites with a null
    region left out).

    Region totals are a partial aggregation (a few rows per region and
    date) joined back to the sites, never a window that would gather every
    site of a region into one task."""
    d = daily.join(regions.filter(F.col("region").isNotNull()), "site_no")
    totals = d.groupBy("region", "reading_date").agg(F.sum("daily_volume").cast("bigint").alias("region_volume"))
    r = d.join(totals, ["region", "reading_date"]).select(
        "site_no", "reading_date", "region", "daily_volume", "region_volume"
    )
    return r.select("*", F.when(F.col("region_volume") != 0, F.col("daily_volume") / F.col("region_volume")).alias("share"))

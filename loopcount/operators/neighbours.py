"""How closely a site follows the sites around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import SLOTS

#: Deviations are differences of means; what rounding makes of equal ones is far below this, real differences far above.
EQUAL = 1e-7


def deviations(series: DataFrame) -> DataFrame:
    """``site_no, reading_date, deviations``: each site's 96 totals of a day
    minus its mean for the same weekday and quarter hour."""
    week = series.select("site_no", "reading_date", F.weekday("reading_date").alias("_day"), "counts")
    usual = week.groupBy("site_no", "_day").agg(F.array(*[F.avg(F.get("counts", F.lit(s))) for s in range(SLOTS)]).alias("_usual"))
    return week.join(usual, ["site_no", "_day"]).select(
        "site_no", "reading_date", F.zip_with("counts", "_usual", lambda count, mean: count - mean).alias("deviations"))


def neighbour_volume_correlation(series: DataFrame, nearest: DataFrame) -> DataFrame:
    """Each pair of ``nearest`` (``site_no, neighbour, rank``) with the
    correlation of both sites' ``deviations`` and the number of quarter hours
    that both have.

    The correlation is null with fewer than two of these, or if a site never
    deviates from its own constant there.  Days of both sites meet as whole
    arrays; their quarter hours are summed before anything is shuffled again.
    """
    days = deviations(series)
    other = days.select(F.col("site_no").alias("neighbour"), "reading_date", F.col("deviations").alias("_y"))
    pairs = nearest.select("site_no", "neighbour", "rank")
    both = pairs.join(days.withColumnRenamed("deviations", "_x"), "site_no").join(other, ["neighbour", "reading_date"])
    slots = both.select("site_no", "neighbour", F.inline(F.arrays_zip(F.col("_x").alias("x"), F.col("_y").alias("y"))))
    varied = (F.max("x") - F.min("x") > EQUAL) & (F.max("y") - F.min("y") > EQUAL)
    # not corr(), which stops the query where a site never deviates
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = slots.groupBy("site_no", "neighbour").agg(
        F.count(F.lit(1)).alias("common_slots"), F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))
    return pairs.join(found, ["site_no", "neighbour"], "left").select(
        "site_no", "neighbour", "rank", F.coalesce("common_slots", F.lit(0)).alias("common_slots"), "correlation")

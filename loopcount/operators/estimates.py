"""Approximate summaries and model-based estimates.

The approximate queries use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``),
which combine map-side like any partial aggregate, so a hot site or day
costs no more than any other.

The estimates are deliberately simple, explainable models built from
aggregations and joins:

* anomaly scores compare a line's daily curve with its detector's
  leave-one-out mean curve and its total with the detector's usual level;
* imputation fills absent, empty and faulty cells with the same detector's
  mean for that quarter hour over its other days;
* the forecast predicts the final week from each site's mean for the same
  weekday and quarter hour over the weeks before;
* profile clusters are k-means on the shape of each site's working-day
  curve (24 hourly shares).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import SLOTS
from ..functions.keys import slot_start
from ..staging import staged_copy
from .parsing import valid_lines
from .profiles import weekday_profile
from .volumes import daily_total, hourly_counts, site_day_series, site_slot_volumes, sum_slots

RELATIVE_SD = 0.01
"""Relative standard deviation asked of distinct-count sketches."""

QUANTILE_ACCURACY = 10_000
"""``percentile_approx`` accuracy: rank error at most n / 10000."""


def approx_distinct_sites_per_day(lines: DataFrame) -> DataFrame:
    v = valid_lines(lines)
    return v.groupBy("reading_date").agg(
        F.approx_count_distinct("site_no", RELATIVE_SD).alias("approx_sites"),
        F.count(F.lit(1)).alias("exact_lines"),
    )


def approx_distinct_detectors_per_site(lines: DataFrame) -> DataFrame:
    v = valid_lines(lines)
    return v.groupBy("site_no").agg(
        F.approx_count_distinct("detector", RELATIVE_SD).alias("approx_detectors"),
        F.count_distinct("reading_date").alias("days"),
    )


def approx_slot_volume_quantiles(lines: DataFrame) -> DataFrame:
    s = site_slot_volumes(lines)
    q = F.percentile_approx("vehicle_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = s.groupBy("site_no").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select(
        "site_no", "rows",
        F.get("_q", 0).cast("bigint").alias("p50"),
        F.get("_q", 1).cast("bigint").alias("p90"),
        F.get("_q", 2).cast("bigint").alias("p99"),
    )


#: Days of one detector differ by a tenth even when nothing is wrong; a smaller deviation comes from few days.
LEAST_DEVIATION = 0.1


def _hourly_shares(total: F.Column):
    return [F.when(total > 0, h / total).otherwise(F.lit(0.0)) for h in hourly_counts()]


def detector_anomaly_scores(lines: DataFrame) -> DataFrame:
    """Per valid line: ``shape_distance`` (half the L1 distance between its
    24 hourly shares and the mean shares of the same site and detector on
    its other days, 0 to 1), ``volume_z`` (its log total against the other
    days' mean and deviation) and ``anomaly_score = shape_distance +
    |volume_z| / 10``; null where the detector has no other day."""
    keys = ["site_no", "detector"]
    v = valid_lines(lines).select("line_id", "site_no", "reading_date", "detector", "counts")
    v = v.select("line_id", "site_no", "reading_date", "detector", daily_total().alias("total"), "counts")
    shares = _hourly_shares(F.col("total"))
    v = v.select("line_id", "site_no", "reading_date", "detector", "total",
                 *[s.alias(f"_h{i}") for i, s in enumerate(shares)], F.log1p("total").alias("_lt"))
    stats = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_lt").alias("_slt"),
        F.sum(F.col("_lt") * F.col("_lt")).alias("_sqlt"),
        *[F.sum(f"_h{i}").alias(f"_sh{i}") for i in range(24)],
    )
    j = v.join(stats, (v.site_no.eqNullSafe(stats.site_no)) & (v.detector.eqNullSafe(stats.detector))).drop(
        stats.site_no, stats.detector
    )
    others = F.col("_n") - 1
    dist = sum(F.abs(F.col(f"_h{i}") - (F.col(f"_sh{i}") - F.col(f"_h{i}")) / others) for i in range(24)) / 2
    mean_lt = (F.col("_slt") - F.col("_lt")) / others
    var_lt = (F.col("_sqlt") - F.col("_lt") * F.col("_lt")) / others - mean_lt * mean_lt
    z = (F.col("_lt") - mean_lt) / F.sqrt(F.greatest(var_lt, F.lit(LEAST_DEVIATION**2)))
    has = others > 0
    return j.select(
        "line_id", "site_no", "reading_date", "detector",
        F.col("total").cast("bigint").alias("daily_total"),
        F.when(has, dist).alias("shape_distance"),
        F.when(has, z).alias("volume_z"),
        F.when(has, dist + F.abs(z) / 10).alias("anomaly_score"),
    )


def imputed_site_volumes(lines: DataFrame) -> DataFrame:
    """Quarter-hour totals per site with absent, empty and faulty cells
    replaced by the same detector's mean for that quarter hour over the
    days where that cell was good.  ``vehicle_count`` is the plain total,
    ``imputed_count`` the filled one and ``imputed_cells`` how many cells
    were estimated (cells without any good history stay 0)."""
    keys = ["site_no", "detector"]
    v = valid_lines(lines).select("line_id", "site_no", "reading_date", "detector", "counts", "flags")
    cells = v.select(
        "site_no", "reading_date", "detector",
        F.posexplode(F.arrays_zip(F.col("counts").alias("c"), F.split(F.col("flags"), "").alias("k"))).alias("slot", "z"),
    ).select("site_no", "reading_date", "detector", "slot", F.col("z.c").alias("c"), (F.col("z.k") == "v").alias("good"))
    history = cells.filter("good").groupBy(*keys, "slot").agg(F.avg("c").alias("estimate"))
    bad = cells.filter(~F.col("good"))
    filled = bad.join(
        history,
        bad.site_no.eqNullSafe(history.site_no) & bad.detector.eqNullSafe(history.detector) & (bad.slot == history.slot),
        "left",
    ).select(bad.site_no, bad.reading_date, bad.slot, F.coalesce(history.estimate, F.lit(0.0)).alias("estimate"))
    extra = filled.groupBy("site_no", "reading_date", "slot").agg(
        F.sum("estimate").alias("extra"), F.count(F.lit(1)).alias("imputed_cells")
    ).select(
        "site_no", slot_start(F.col("reading_date"), F.col("slot")).alias("slot_start"), "extra", "imputed_cells"
    )
    base = site_slot_volumes(lines)
    j = base.join(extra, ["site_no", "slot_start"], "left")
    return j.select(
        "site_no", "slot_start", "vehicle_count",
        (F.col("vehicle_count") + F.coalesce("extra", F.lit(0.0))).alias("imputed_count"),
        F.coalesce("imputed_cells", F.lit(0)).cast("int").alias("imputed_cells"),
    )


def volume_forecast(lines: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast of each site's quarter-hour volumes for the final
    ``horizon_days`` of the data from its mean for the same weekday and
    quarter hour over the dates before; with the actual total and error
    where the site reported that day.  Without such a date the site's mean for
    the quarter hour counts, then the network's (``history_days`` is 0), so
    every site gets 96 rows for each day."""
    days = staged_copy(site_day_series(lines), "site-days")  # the lines are parsed once
    last = F.lit(days.agg(F.max("reading_date")).first()[0]).cast("date")
    first_forecast = F.date_sub(last, horizon_days - 1)
    before = days.filter(F.col("reading_date") < first_forecast)
    # a day stays one row of 96 quarter hours until all is joined
    weekday = sum_slots(before.withColumn("dow", F.dayofweek("reading_date")), ["site_no", "dow"])
    history = weekday.select("site_no", "dow", F.col("lines").alias("weeks"), F.col("counts").alias("weekday_sums"))
    whole = sum_slots(before, ["site_no"])
    by_site = whole.select("site_no", F.col("lines").alias("site_days"), F.col("counts").alias("site_sums"))
    means = [F.avg(F.get("site_sums", F.lit(s)) / F.col("site_days")) for s in range(SLOTS)]
    network = by_site.agg(F.array(*means).alias("network_means"))
    target = days.select("site_no").distinct().select("site_no", F.explode(F.sequence(first_forecast, last)).alias("d"))
    actual = days.select("site_no", F.col("reading_date").alias("d"), F.col("counts").alias("actual_counts"))
    known = target.withColumn("dow", F.dayofweek("d")).join(history, ["site_no", "dow"], "left").join(by_site, "site_no", "left")
    known = known.join(actual, ["site_no", "d"], "left").crossJoin(F.broadcast(network))
    slots = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(SLOTS - 1))).alias("slot"))
    at = lambda name: F.get(name, F.col("slot"))
    found = slots.select(
        "site_no", slot_start(F.col("d"), F.col("slot")).alias("slot_start"),
        F.coalesce(at("weekday_sums") / F.col("weeks"), at("site_sums") / F.col("site_days"), at("network_means")).alias("forecast"),
        F.coalesce("weeks", F.lit(0)).cast("int").alias("history_days"), at("actual_counts").alias("actual"),
    )
    return found.select("*", (F.col("actual") - F.col("forecast")).alias("error"))


def site_profile_clusters(lines: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k-means clusters of sites by the shape of their working-day curve
    (24 hourly shares of the mean weekday), with the share of traffic in
    the morning (06-10) and evening (15-19) peaks to help name them."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    p = weekday_profile(lines).withColumn("hour", (F.col("slot") / 4).cast("int"))
    hourly = p.groupBy("site_no").pivot("hour", list(range(24))).agg(F.sum("mean_volume"))
    total = sum(F.coalesce(F.col(str(h)), F.lit(0.0)) for h in range(24))
    shaped = hourly.select(
        "site_no",
        *[F.when(total > 0, F.coalesce(F.col(str(h)), F.lit(0.0)) / total).otherwise(F.lit(0.0)).alias(f"s{h:02d}") for h in range(24)],
    )
    feats = VectorAssembler(inputCols=[f"s{h:02d}" for h in range(24)], outputCol="features").transform(shaped)
    n = feats.count()
    if n == 0:
        return shaped.select("site_no", F.lit(0).alias("cluster"), F.lit(0.0).alias("am_share"), F.lit(0.0).alias("pm_share"))
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(feats)
    out = model.transform(feats)
    am = sum(F.col(f"s{h:02d}") for h in range(6, 10))
    pm = sum(F.col(f"s{h:02d}") for h in range(15, 19))
    return out.select("site_no", F.col("cluster").cast("int"), am.alias("am_share"), pm.alias("pm_share"))

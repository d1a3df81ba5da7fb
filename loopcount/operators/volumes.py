"""Vehicle totals per site, day, hour and quarter hour.

The core aggregation groups valid lines by site and reading date and sums
the 96 cells position by position.  That is one shuffle keyed on
``(site_no, reading_date)`` carrying one row of 96 partial sums per
site-day and map task: partial aggregation folds every line of a hot site
(a motorway interchange with dozens of detectors) into one row before the
exchange, so skew never reaches the reducers.  Everything finer or
coarser -- quarter hours, clock hours, whole days, peaks -- is then a
narrow projection of that per-site-day vector, with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import SLOTS
from ..functions.keys import slot_start
from .parsing import VALID, parse_lines, valid_lines

HOURS = 24


def sum_slots(valid: DataFrame, keys: list[str], *more: F.Column) -> DataFrame:
    """Per group of ``keys``: ``lines`` (valid lines, repeats included),
    ``more`` aggregates and ``counts``, the array of the 96 exact (bigint)
    slot sums."""
    sums = [F.sum(F.get("counts", F.lit(s))).alias(f"_s{s}") for s in range(SLOTS)]
    agg = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), *more, *sums)
    return agg.select(*[c for c in agg.columns if not c.startswith("_s")], F.array(*[f"_s{s}" for s in range(SLOTS)]).alias("counts"))


def sum_valid_slots(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """``sum_slots`` over the valid lines of a parsed relation, without a
    row filter: invalid and blank lines add nothing to the conditional
    sums, and groups left without a valid line are dropped after the
    aggregation.

    Filtering first would have the optimizer push the validity test below
    the parse with the parse inlined into it, evaluating the split, the
    date and the cell check twice per line; here they run once, and the
    only filter acts on the (far smaller) aggregated rows."""
    ok = F.col("status") == VALID
    sums = [F.sum(F.when(ok, F.get("counts", F.lit(s)))).alias(f"_s{s}") for s in range(SLOTS)]
    agg = parsed.groupBy(*keys).agg(F.count(F.when(ok, 1)).alias("lines"), *sums).filter(F.col("lines") > 0)
    return agg.select(*keys, "lines", F.array(*[f"_s{s}" for s in range(SLOTS)]).alias("counts"))


def sum_hours(valid: DataFrame, keys: list[str]) -> DataFrame:
    """``sum_slots`` by clock hour: ``counts`` has 24 sums, a quarter of the work where nobody asks for slots."""
    sums = [F.sum(c).alias(f"_h{h}") for h, c in enumerate(hourly_counts())]
    agg = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), *sums)
    return agg.select(*keys, "lines", F.array(*[f"_h{h}" for h in range(HOURS)]).alias("counts"))


def added_series(parts: DataFrame, length: int = SLOTS) -> DataFrame:
    """Partial series (``site_no, reading_date, lines, counts``) added up per site and date; ``counts`` has ``length`` sums."""
    sums = [F.sum(F.get("counts", F.lit(s))).alias(f"_s{s}") for s in range(length)]
    agg = parts.groupBy("site_no", "reading_date").agg(F.sum("lines").alias("lines"), *sums)
    return agg.select("site_no", "reading_date", "lines", F.array(*[f"_s{s}" for s in range(length)]).alias("counts"))


def site_day_series(lines: DataFrame) -> DataFrame:
    """One row per site and date with a valid line: ``lines`` and the 96
    quarter-hour totals ``counts``."""
    return sum_valid_slots(parse_lines(lines), ["site_no", "reading_date"])


def explode_slots(series: DataFrame, keys: list[str]) -> DataFrame:
    """Wide per-day vectors to one row per quarter hour (zeros kept)."""
    e = series.select(*keys, "reading_date", F.posexplode("counts").alias("slot", "vehicle_count"))
    return e.select(
        *keys,
        slot_start(F.col("reading_date"), F.col("slot")).alias("slot_start"),
        "vehicle_count",
    )


def site_slot_volumes(lines: DataFrame) -> DataFrame:
    """Total vehicles per site and quarter hour: 96 rows per site-date with a
    valid line, zeros kept; repeated lines count each time."""
    return explode_slots(site_day_series(lines), ["site_no"])


def hourly_counts(counts: str = "counts"):
    """The 24 hourly sums of a 96-slot vector, as column expressions."""
    return [
        sum(F.get(counts, F.lit(h * 4 + q)).cast("bigint") for q in range(4)) for h in range(24)
    ]


def hour_rows(days: DataFrame, keys: list[str], hours: list, name: str) -> DataFrame:
    """One row per clock hour of each row of ``days``: ``keys``, ``hour_start`` and the hour's value as ``name``."""
    values = F.array(*[F.struct(F.lit(h).alias("h"), c.alias("v")) for h, c in enumerate(hours)])
    e = days.select(*keys, "reading_date", F.inline(values))
    start = F.col("reading_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("h"))
    return e.select(*keys, start.alias("hour_start"), F.col("v").alias(name))


def hours_of_series(series: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row per clock hour of each row of ``series``, its four slots of ``counts`` added up as ``name``.

    Hours are made before they are summed: all 24 sums right above the 96 of an
    aggregation make a method that the JVM refuses to compile."""
    e = series.select(*keys, "reading_date", "counts", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
    start = F.col("reading_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("h"))
    volume = sum(F.get("counts", F.col("h") * 4 + q).cast("bigint") for q in range(4))
    return e.select(*keys, start.alias("hour_start"), volume.alias(name))


def daily_total(counts: str = "counts"):
    """Sum of a 96-slot vector, expressed without higher-order functions."""
    return sum(F.get(counts, F.lit(s)).cast("bigint") for s in range(SLOTS))


def daily_site_volume(lines: DataFrame) -> DataFrame:
    """Vehicles per site and day with the number of valid lines that fed it."""
    return site_day_series(lines).select(
        "site_no", "reading_date", daily_total().alias("daily_volume"), F.col("lines").alias("valid_lines")
    )


def hourly_site_volume(lines: DataFrame) -> DataFrame:
    """Vehicles per site and clock hour: 24 rows per site-date."""
    return hours_of_series(site_day_series(lines), ["site_no"], "hourly_volume")


def hourly_pivot(lines: DataFrame) -> DataFrame:
    """One wide row per site and day: ``h00`` .. ``h23`` and ``day_total``."""
    series = site_day_series(lines)
    hours = hourly_counts()
    return series.select(
        "site_no",
        "reading_date",
        *[c.alias(f"h{h:02d}") for h, c in enumerate(hours)],
        daily_total().alias("day_total"),
    )


def detector_daily_volume(lines: DataFrame) -> DataFrame:
    """Vehicles per site, day and detector (null detector is its own group).

    Only one number per line is needed, so lines are reduced to their daily
    total before the shuffle."""
    v = valid_lines(lines).select("site_no", "reading_date", "detector", daily_total().alias("t"))
    return v.groupBy("site_no", "reading_date", "detector").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("t").alias("volume")
    )


def deduplicated_site_volumes(lines: DataFrame) -> DataFrame:
    """Quarter-hour totals counting each site, date and detector once.

    Among valid lines of one site, date and non-null detector only the latest
    delivery counts (latest ``received_at``, then largest ``line_no``, then
    largest ``line_id``); lines with a null detector all count.  The choice
    is a ``max_by`` over a struct ordering key, an aggregation with partial
    combining, rather than a window that would sort whole groups.
    """
    v = valid_lines(lines)
    keyed = v.filter(F.col("detector").isNotNull())
    order = F.struct("received_at", "line_no", "line_id")
    latest = keyed.groupBy("site_no", "reading_date", "detector").agg(
        F.max_by("counts", order).alias("counts")
    )
    unkeyed = v.filter(F.col("detector").isNull()).select("site_no", "reading_date", "detector", "counts")
    kept = latest.unionByName(unkeyed)
    return explode_slots(sum_slots(kept, ["site_no", "reading_date"]), ["site_no"])

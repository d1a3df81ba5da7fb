"""Counting stored features inside many zones at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.places import in_polygon


def zone_volumes(features: DataFrame, zones: DataFrame, periods: list[tuple[str, str]]) -> DataFrame:
    """``zone_id, period_start, sites, features, vehicle_count`` for each zone and period.

    ``zones`` has a distinct ``zone_id`` and ``corners``, an array of structs
    ``lon, lat`` around a simple polygon; features on its edge count.  ``periods``
    lists starts and ends (excluded).  A feature counts in every zone and period
    that holds it; without any, the three numbers are 0.

    Only the dates of the periods and the area of the zones are read.  Features
    are summed per point first.  Zones are laid on grids of square cells, each on
    the one whose cells are just as large as the zone, so it touches four at
    most; a point meets the zones of its cell on each grid.
    """
    spans = F.array(*[F.struct(F.lit(a).cast("timestamp_ntz").alias("period_start"), F.lit(b).cast("timestamp_ntz").alias("period_end")) for a, b in periods])
    corner = lambda f, c: f(F.transform("corners", lambda x: x[c]))
    boxes = zones.select("zone_id", "corners", *[corner(f, c).alias(name) for name, f, c in (
        ("west", F.array_min, "lon"), ("east", F.array_max, "lon"), ("south", F.array_min, "lat"), ("north", F.array_max, "lat"))])
    boxes = boxes.withColumn("grid", F.ceil(F.log2(F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"), F.lit(1e-9)))).cast("int"))
    area = boxes.agg(F.min("west"), F.max("east"), F.min("south"), F.max("north"), F.collect_set("grid")).first()  # there are no more grids than sizes of zones by powers of two
    lon, lat, at = F.col("location.lon"), F.col("location.lat"), F.col("timestamp")
    dates = reduce(lambda a, b: a | b, [F.col("reading_date").between(F.to_date(F.lit(a)), F.to_date(F.lit(b))) for a, b in periods])
    near = lon.between(*map(F.lit, area[:2])) & lat.between(*map(F.lit, area[2:4]))
    held = F.filter(spans, lambda p: (at >= p.period_start) & (at < p.period_end))
    points = features.filter(dates & near).select("site_no", lon.alias("lon"), lat.alias("lat"), "vehicle_count", F.explode(held.period_start).alias("period_start"))
    points = points.groupBy("site_no", "lon", "lat", "period_start").agg(F.count("*").alias("features"), F.sum("vehicle_count").alias("vehicle_count"))

    cell = lambda degrees: F.floor(F.col(degrees) / F.pow(F.lit(2.0), F.col("grid"))).cast("long")
    laid = boxes.select("zone_id", "corners", "grid", F.explode(F.sequence(cell("west"), cell("east"))).alias("x"), cell("south").alias("low"), cell("north").alias("high"))
    laid = laid.select("zone_id", "corners", "grid", "x", F.explode(F.sequence("low", "high")).alias("y"))
    met = points.withColumn("grid", F.explode(F.array(*[F.lit(g) for g in area[4]]).cast("array<int>")))
    met = met.withColumns({"x": cell("lon"), "y": cell("lat")}).join(laid, ["grid", "x", "y"])
    inside = met.filter(in_polygon(F.col("lon"), F.col("lat"), F.col("corners")))
    found = inside.groupBy("zone_id", "period_start").agg(F.count_distinct("site_no").alias("sites"), F.sum("features").alias("features"), F.sum("vehicle_count").alias("vehicle_count"))
    every = zones.select("zone_id", F.explode(spans.period_start).alias("period_start"))
    return every.join(found, ["zone_id", "period_start"], "left").fillna(0, ["sites", "features", "vehicle_count"])

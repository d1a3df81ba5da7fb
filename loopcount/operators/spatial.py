"""Spatial queries over located sites.

Sites are points in WGS 84.  Distances are great-circle (haversine) on a
sphere of radius 6371.0088 km.  Neighbour searches never form all pairs:
points are mapped to unit vectors and binned on a 3-D grid whose cell edge
is a chord length ``h``; any two points closer than ``h`` lie in the same
or adjacent cells (27 cells), so candidate pairs are bounded by local
density, not by the number of sites.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..staging import discard, stage, staged_copy, staged_rows

EARTH_RADIUS_KM = 6371.0088
"""Mean earth radius used for great-circle distances."""

_NEIGHBOURS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def haversine_km(lon1, lat1, lon2, lat2) -> F.Column:
    """Great-circle distance in kilometres between two points given in
    degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def chord_for_km(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance."""
    return 2.0 * math.sin(min(km / (2.0 * EARTH_RADIUS_KM), math.pi / 2))


def _unit_vector(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.select(
        "*",
        (F.cos(lat) * F.cos(lon)).alias("_x"),
        (F.cos(lat) * F.sin(lon)).alias("_y"),
        F.sin(lat).alias("_z"),
    )


def _cell(h: float, prefix: str = "") -> list[F.Column]:
    return [F.floor(F.col(f"_{a}") / F.lit(h)).alias(f"{prefix}c{a}") for a in "xyz"]


def _neighbour_cells(df: DataFrame, h: float) -> DataFrame:
    """Each row once per cell of its 27-cell neighbourhood (``cx, cy, cz``)."""
    offs = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in _NEIGHBOURS])
    base = df.select("*", *_cell(h, "_q"))
    e = base.select("*", F.explode(offs).alias("_o"))
    return e.select(
        "*",
        (F.col("_qcx") + F.col("_o.dx")).alias("cx"),
        (F.col("_qcy") + F.col("_o.dy")).alias("cy"),
        (F.col("_qcz") + F.col("_o.dz")).alias("cz"),
    ).drop("_o", "_qcx", "_qcy", "_qcz")


def _candidate_pairs(queries: DataFrame, points: DataFrame, h: float) -> DataFrame:
    """Pairs (query, other point) whose cells are adjacent at edge ``h``,
    with their distance and chord length; each pair once."""
    q = _neighbour_cells(_unit_vector(queries).select("site_no", "lon", "lat", "_x", "_y", "_z"), h)
    p = _unit_vector(points).select(
        F.col("site_no").alias("neighbour"), F.col("lon").alias("_nlon"), F.col("lat").alias("_nlat"),
        F.col("_x").alias("_nx"), F.col("_y").alias("_ny"), F.col("_z").alias("_nz"),
    )
    p = p.select("*", *[F.floor(F.col(f"_n{a}") / F.lit(h)).alias(f"c{a}") for a in "xyz"])
    j = q.join(p, ["cx", "cy", "cz"]).filter(F.col("site_no") != F.col("neighbour"))
    chord = F.sqrt(F.pow(F.col("_x") - F.col("_nx"), 2) + F.pow(F.col("_y") - F.col("_ny"), 2) + F.pow(F.col("_z") - F.col("_nz"), 2))
    return j.select(
        "site_no", "neighbour",
        haversine_km(F.col("lon"), F.col("lat"), F.col("_nlon"), F.col("_nlat")).alias("distance_km"),
        chord.alias("chord"),
    )


def _first_edge_km(points: DataFrame) -> float:
    """The smallest cell edge at which a cell that isn't empty holds two sites
    on average, from one small aggregate.  A few far-off sites fill a few
    cells more and hardly change it."""
    edges = [2.0**k for k in range(-5, 14)]
    occupied = [F.approx_count_distinct(F.xxhash64(*_cell(chord_for_km(km)))) for km in edges]
    sites, *cells = _unit_vector(points).agg(F.count(F.lit(1)), *occupied).first()
    return next((km for km, n in zip(edges, cells, strict=True) if 2 * n <= sites), edges[-1])


def nearest_sites(located: DataFrame, k: int = 3, start_km: float | None = None) -> DataFrame:
    """The ``k`` nearest other located sites of every located site (ties by
    site number), with their great-circle distance.

    The first cell edge follows the density of the sites unless ``start_km``
    is given; it only changes how much work each round does, never the result.

    Exact by construction: at cell edge ``h`` a site is settled once its
    ``k``-th candidate lies within chord ``h``, because every point outside
    the 27-cell neighbourhood is farther than ``h``.  Only unsettled sites
    move on to cells four times as wide; the last level (edge 2, the sphere's
    diameter) sees every point, so sites with fewer than ``k`` others finish
    there.  Each level is checkpointed so the lineage stays short."""
    from ..session import checkpoint_root

    checkpoint_root(located.sparkSession)
    pts = located.select("site_no", "lon", "lat")
    pending, results = pts, []
    h = chord_for_km(start_km or _first_edge_km(pts))
    by_distance = Window.partitionBy("site_no").orderBy("distance_km", "neighbour")
    while True:
        pairs = _candidate_pairs(pending, pts, min(h, 2.0))
        top = pairs.select("*", F.row_number().over(by_distance).alias("rank")).filter(F.col("rank") <= k).checkpoint()
        if h >= 2.0:
            results.append(top)
            break
        settled = top.filter((F.col("rank") == k) & (F.col("chord") <= h)).select("site_no")
        results.append(top.join(settled, "site_no", "left_semi"))
        pending = pending.join(settled, "site_no", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        h *= 4.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("site_no", F.col("rank").cast("int"), "neighbour", "distance_km")


def proximity_groups(located: DataFrame, within_km: float = 0.5) -> DataFrame:
    """Connected components of located sites linked when at most
    ``within_km`` apart; ``group_id`` is the component's smallest site
    number, ``group_size`` its number of sites.

    Links come from the 27-cell grid neighbourhood.  Sites at the same point
    are one group anyway, so only the first of them looks for links.
    Components are found by minimum-label propagation with pointer jumping
    (each round a label also takes its own label's label), which needs few
    rounds even on long chains.  Every round is staged and read back: a
    checkpoint would hand on size estimates, which joins multiply, so that
    after some rounds these numbers alone fill the driver's memory."""
    spark = located.sparkSession
    located = located.filter(F.col("site_no").isNotNull()).select("site_no", "lon", "lat")
    firsts = staged_copy(located.groupBy("lon", "lat").agg(F.min("site_no").alias("site_no")), "site-places")
    pairs = _candidate_pairs(firsts, firsts, chord_for_km(within_km) * 1.001).filter(F.col("distance_km") <= F.lit(within_km))
    with staged_rows(pairs.select(F.col("site_no").alias("src"), F.col("neighbour").alias("dst")), "site-links") as (edges, _):
        round_ = stage(firsts.select("site_no", F.col("site_no").alias("label"), F.lit(True).alias("changed")), "site-labels")
        while True:
            labels = spark.read.schema("site_no string, label string, changed boolean").parquet(round_.path)
            if labels.filter("changed").isEmpty():
                break
            via = edges.join(labels.select(F.col("site_no").alias("dst"), "label"), "dst").groupBy("src").agg(F.min("label").alias("_n"))
            hooked = labels.join(via.withColumnRenamed("src", "site_no"), "site_no", "left").select(
                "site_no", F.col("label").alias("_old"), F.least("label", "_n").alias("label")
            )
            parent = labels.select(F.col("site_no").alias("label"), F.col("label").alias("_pl"))
            jumped = hooked.join(parent, "label", "left").select("site_no", "_old", F.least("label", "_pl").alias("label"))
            before, round_ = round_, stage(jumped.select("site_no", "label", (F.col("label") != F.col("_old")).alias("changed")), "site-labels")
            discard(spark, before.path)
    groups = located.join(firsts.withColumnRenamed("site_no", "_first"), ["lon", "lat"]).join(labels.withColumnRenamed("site_no", "_first"), "_first")
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    return groups.join(sizes, "label").select("site_no", F.col("label").alias("group_id"), "group_size")


def grid_hourly_volume(hourly: DataFrame, located: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Hourly volume and site count per grid cell of ``1 / cells_per_degree``
    degrees (``cell_x = floor(lon * 100)``, ``cell_y = floor(lat * 100)``)."""
    cells = located.select(
        "site_no",
        F.floor(F.col("lon") * F.lit(float(cells_per_degree))).cast("int").alias("cell_x"),
        F.floor(F.col("lat") * F.lit(float(cells_per_degree))).cast("int").alias("cell_y"),
    )
    j = hourly.join(cells, "site_no")
    return j.groupBy("cell_x", "cell_y", "hour_start").agg(
        F.sum("hourly_volume").cast("bigint").alias("volume"), F.count(F.lit(1)).cast("int").alias("sites")
    )

"""Zones of several shapes and sizes against a direct search, and stored files that a search can skip.  All places are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from loopcount.operators.features import FEATURE_SCHEMA
from loopcount.operators.zones import zone_volumes
from loopcount.tables import feature_table

DAY = dt.datetime(2024, 3, 4)
ZONES = {
    "square": [(0, 0), (4, 0), (4, 4), (0, 4)], "notched": [(0, 0), (8, 0), (8, 8), (4, 2), (0, 8)], "tiny": [(5, 5), (5.5, 5), (5, 5.5)],
    "huge": [(-90, -80), (90, -80), (0, 80)], "far": [(100, 50), (101, 50), (100, 51)], "closed": [(1, 1), (3, 1), (3, 3), (1, 1)],
}
PERIODS = [("2024-03-04 00:00:00", "2024-03-04 12:00:00"), ("2024-03-04 06:00:00", "2024-03-06 00:00:00"), ("2025-01-01 00:00:00", "2025-01-02 00:00:00")]


def inside(x, y, corners):
    """By the sum of crossings, in whole halves of a degree, so without rounding."""
    odd = False
    for (ax, ay), (bx, by) in zip(corners, corners[1:] + corners[:1]):
        side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
        if side == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return True
        if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
            odd = not odd
    return odd


def features_of(spark, rng, n):
    rows = []
    for k in range(n):
        at = DAY + dt.timedelta(hours=rng.randrange(72))
        place = (rng.randrange(-8, 24) / 2, rng.randrange(-8, 24) / 2) if k % 50 else (None, float("nan"))
        rows.append((str(k), at, f"s{k % 97}", place, k, at.date()))
    return rows, spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_zones_match_a_direct_search(spark):
    rows, features = features_of(spark, random.Random(1), 3000)
    zones = spark.createDataFrame([(z, [(float(x), float(y)) for x, y in c]) for z, c in ZONES.items()], "zone_id string, corners array<struct<lon: double, lat: double>>")
    want = defaultdict(lambda: (set(), 0, 0))
    for _, at, site, (x, y), n, _ in rows:
        for z, corners in ZONES.items():
            for start, end in PERIODS:
                sites, count, total = want[z, start]
                if x is not None and start <= str(at) < end and inside(x, y, corners):
                    want[z, start] = (sites | {site}, count + 1, total + n)
    got = zone_volumes(features, zones, PERIODS).collect()
    assert {(r.zone_id, str(r.period_start)): (r.sites, r.features, r.vehicle_count) for r in got} == {k: (len(s), c, t) for k, (s, c, t) in want.items()}
    assert len(got) == len(ZONES) * len(PERIODS)
    assert zone_volumes(features, zones.limit(0), PERIODS).count() == 0


def test_a_small_box_touches_few_files_of_a_date(spark):
    _, features = features_of(spark, random.Random(2), 4000)
    table = "placed_features"
    feature_table.ensure_feature_table(spark, table, overwrite=True)
    feature_table.replace_features(spark, features, table, rows_per_file=100)
    folder = next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r.col_name == "Location")
    touched, every = 0, 0
    for file in Path(folder.removeprefix("file:")).rglob("*.parquet"):
        group = pq.ParquetFile(file).metadata.row_group(0)
        stats = {group.column(k).path_in_schema: group.column(k).statistics for k in range(group.num_columns)}
        every += 1
        touched += all(stats[f"location.{c}"].has_min_max and stats[f"location.{c}"].max >= 2 and stats[f"location.{c}"].min <= 3 for c in ("lon", "lat"))
    assert every >= 30 and touched <= every / 3
    spark.sql(f"DROP TABLE {table}")

"""Sketches within their stated error against exact DuckDB values, and
properties of the model-based estimates."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from loopcount import catalog
from loopcount.operators.reference_sql import statement

from .conftest import data_dir, duck

PRELUDE = statement("site_slot_volumes").rsplit("SELECT site_no, slot_start, vehicle_count FROM site_slot", 1)[0]


def test_distinct_sites_per_day_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = dict(duck(base).execute(PRELUDE + " SELECT reading_date, count(DISTINCT site_no) FROM valid GROUP BY 1").fetchall())
    lines = dict(duck(base).execute(PRELUDE + " SELECT reading_date, count(*) FROM valid GROUP BY 1").fetchall())
    rows = catalog.approx_distinct_sites_per_day(spark, base).collect()
    assert {r.reading_date for r in rows} == set(exact)
    for r in rows:
        assert abs(r.approx_sites - exact[r.reading_date]) <= 0.05 * exact[r.reading_date]
        assert r.exact_lines == lines[r.reading_date]


def test_distinct_detectors_within_five_percent(spark):
    base = data_dir("odd")
    exact = {s: (d, n) for s, d, n in duck(base).execute(
        PRELUDE + " SELECT site_no, count(DISTINCT detector), count(DISTINCT reading_date) FROM valid GROUP BY 1").fetchall()}
    rows = catalog.approx_distinct_detectors_per_site(spark, base).collect()
    assert {r.site_no for r in rows} == set(exact)
    for r in rows:
        d, n = exact[r.site_no]
        assert abs(r.approx_detectors - d) <= 0.05 * d
        assert r.days == n


def test_quantiles_hit_their_rank(spark):
    base = data_dir("sf0.01")
    values = {}
    for s, v in duck(base).execute(PRELUDE + " SELECT site_no, vehicle_count FROM site_slot").fetchall():
        values.setdefault(s, []).append(v)
    rows = catalog.approx_slot_volume_quantiles(spark, base).collect()
    assert {r.site_no for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.site_no])
        n = len(vs)
        assert r.rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(vs) if x == got]
            assert positions, f"{got} is not a value of site {r.site_no}"
            assert min(abs(p - math.ceil(q * n)) for p in positions) <= 0.01 * n


def test_imputation_only_adds_where_cells_were_bad(spark):
    df = catalog.imputed_site_volumes(spark, data_dir("sf0.01"))
    bad = df.filter(
        (F.col("imputed_count") < F.col("vehicle_count"))
        | ((F.col("imputed_cells") == 0) & (F.col("imputed_count") != F.col("vehicle_count")))
    )
    assert bad.count() == 0
    assert df.count() == catalog.site_slot_volumes(spark, data_dir("sf0.01")).count()
    assert df.filter(F.col("imputed_cells") > 0).count() > 0


def test_forecast_covers_the_final_week(spark):
    df = catalog.volume_forecast(spark, data_dir("sf0.01"))
    days = df.select(F.to_date("slot_start").alias("d")).distinct().count()
    assert days == 7
    assert df.filter(F.col("forecast") < 0).count() == 0


def test_anomaly_scores_are_bounded(spark):
    df = catalog.detector_anomaly_scores(spark, data_dir("sf0.01"))
    assert df.count() == catalog.parse_reading_lines(spark, data_dir("sf0.01")).count()
    assert df.filter((F.col("shape_distance") < -1e-9) | (F.col("shape_distance") > 1 + 1e-9)).count() == 0


def test_clusters_assign_every_weekday_site(spark):
    base = data_dir("sf0.01")
    df = catalog.site_profile_clusters(spark, base)
    sites = catalog.weekday_profile(spark, base).select("site_no").distinct().count()
    assert df.count() == sites
    assert df.select("cluster").distinct().count() <= 4


def test_forecast_beats_a_flat_site_mean_on_the_held_out_week(spark):
    base = data_dir("sf0.01")
    fc = catalog.volume_forecast(spark, base).filter(F.col("actual").isNotNull())
    first = fc.agg(F.min(F.to_date("slot_start"))).first()[0]
    flat = catalog.site_slot_volumes(spark, base).filter(F.to_date("slot_start") < F.lit(first)).groupBy("site_no").agg(
        F.avg("vehicle_count").alias("flat")
    )
    j = fc.join(flat, "site_no")
    r = j.agg(
        F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("model"),
        F.avg(F.abs(F.col("actual") - F.col("flat"))).alias("flat"),
    ).first()
    assert r.model < r.flat

"""Raw files with numbered lines, withdrawn deliveries, GeoJSON, turning counts and
neighbours, each against values worked out by hand.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopcount.operators import movements, neighbours, spatial
from loopcount.plans import jobs
from loopcount.sinks import geojson
from loopcount.sources import scan_readings
from loopcount.tables import feature_table

from .test_safety import LINES, line


def test_lines_keep_their_place_in_split_files(spark, tmp_path):
    folder = tmp_path / "received_at=2024-03-05 02%3A00%3A00.5" / "file_name=007"
    folder.mkdir(parents=True)
    texts = [f"line {k} " + "é" * (k % 50) for k in range(2000)]
    texts[4], texts[10] = "", "  "
    ends = ["\n", "\r\n", "\r"]
    (folder / "a.txt").write_bytes("".join(t + ends[k % 3] for k, t in enumerate(texts)).encode())
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "5000")
    try:
        lines = scan_readings(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        rows = sorted(lines.collect(), key=lambda r: r.line_no)
    finally:
        spark.conf.set(key, before)
    assert [(r.line_no, r.value) for r in rows] == list(enumerate(texts, 1))
    assert {(r.file_name, r.received_at) for r in rows} == {("007", dt.datetime(2024, 3, 5, 2, 0, 0, 500000))}
    assert len({r.line_id for r in rows}) == len(texts)


def test_withdrawn_deliveries_leave_the_other_lines(spark):
    table = "withdrawn_features"
    good, faulty = dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6, 23, 59)
    sent = [(good, line("a", "2024-03-04", 1, 2)), (faulty, line("a", "2024-03-04", 1, 5)), (faulty, line("b", "2024-03-04", 1, 7)),
            (faulty, line("b", "2024-03-05", 1, 7)), (good, line("c", "2024-03-04", 1, 9)), (faulty, "bad")]
    lines = spark.createDataFrame([(k, "f.csv", k, at, text) for k, (at, text) in enumerate(sent)], LINES)
    feature_table.ensure_feature_table(spark, table, overwrite=True)
    jobs.feature_load_job(spark, lines, table)
    for _ in range(2):
        assert jobs.withdraw_deliveries(spark, lines, table, "2024-03-06") == 3 * 96
        left = spark.table(table).groupBy("site_no", "reading_date").agg(F.count("*"), F.min("vehicle_count"), F.max("vehicle_count"))
        day = dt.date(2024, 3, 4)
        assert sorted(map(tuple, left.collect())) == [("a", day, 96, 2, 2), ("c", day, 96, 9, 9)]
    jobs.feature_load_job(spark, lines, table)
    assert spark.table(table).count() == 4 * 96
    spark.sql(f"DROP TABLE {table}")


def test_geojson_keeps_texts_and_numbers(spark, tmp_path):
    at = dt.datetime(2024, 3, 4, 7, 15, 0, 25)
    ids = ['a "b" \\ c', " tab\tline\nß  ", "none", "nan"]
    points = [(144.9631234567891, -37.8), (50.0, 50.0), (None, 1.0), (float("nan"), 1.0)]
    rows = [(i, at, i, p, 2**40, at.date()) for i, p in zip(ids, points, strict=True)]
    features = spark.createDataFrame(rows, feature_table.FEATURE_SCHEMA)
    path = str(tmp_path / "out")
    assert geojson.write_geojson(features, path) == 4
    with pytest.raises(FileExistsError):
        geojson.write_geojson(features, path)
    got = {r.feature_id: r for r in geojson.read_geojson(spark, path).collect()}
    assert set(got) == set(ids)
    for i, place in zip(ids, [*points[:2], (None, None), (None, None)], strict=True):
        r = got[i]
        assert (r.lon, r.lat, r.timestamp, r.site_no, r.vehicle_count) == (*place, at, i, 2**40)
        told = json.loads(r.geojson)
        assert told["type"] == "Feature" and told["geometry"] == (place[0] and {"type": "Point", "coordinates": list(place)})


def test_every_line_counts_for_one_movement(spark):
    values = [line("s", "2024-03-04", f" {d}", 1) for d in (1, 2, 3, 4)] + ["s,2024-03-04"]
    lines = spark.createDataFrame([(k, "f", k, dt.datetime(2024, 3, 5), v) for k, v in enumerate(values)], LINES)
    layouts = spark.createDataFrame(
        [("s", "A  RD ", 1, "Thru", 1), ("s", "A RD", 1, None, 1), ("s", "A RD", 2, "LEFT", 1), ("s", "B RD", 1, "LEFT", 2)],
        "site_no string, approach string, lane_no int, movement string, link_id long")
    detectors = spark.createDataFrame(
        [("s", " 1", "A RD", 1), ("s", "1", "A RD ", 1), ("s", "2", "A RD", 1), ("s", "2", "A RD", 2), ("s", "3", "A RD", 2), ("s", "3", "B RD", 1)],
        "site_no string, detector string, approach string, lane_no int")
    got = movements.approach_movement_volumes(lines, layouts, detectors)
    sums = got.groupBy("approach", "movement").agg(F.count("*"), F.sum("volume")).collect()
    assert {tuple(r) for r in sums} == {("A RD", "THRU", 24, 96), ("A RD", None, 24, 96), (None, "LEFT", 24, 96), (None, None, 24, 96)}


def test_correlation_with_a_neighbour(spark):
    made = np.random.default_rng(5).integers(0, 50, (2, 3, 96))
    days = [dt.date(2024, 3, 4), dt.date(2024, 3, 11), dt.date(2024, 3, 18)]
    rows = [(s, d, made[k, j].tolist()) for k, s in enumerate("ab") for j, d in enumerate(days) if (k, j) != (1, 2)]
    rows += [("flat", d, [7] * 96) for d in days]
    series = spark.createDataFrame(rows, "site_no string, reading_date date, counts array<long>")
    nearest = spark.createDataFrame([("a", "b", 1), ("b", "a", 1), ("a", "flat", 2), ("a", "gone", 3)], "site_no string, neighbour string, rank int")
    got = {(r.site_no, r.neighbour): (r.common_slots, r.correlation) for r in neighbours.neighbour_volume_correlation(series, nearest).collect()}
    x, y = (made[0] - made[0].mean(axis=0))[:2], made[1, :2] - made[1, :2].mean(axis=0)
    want = np.corrcoef(x.ravel(), y.ravel())[0, 1]
    for pair in (("a", "b"), ("b", "a")):
        assert got[pair] == (192, pytest.approx(want))
    assert got["a", "flat"] == (288, None) and got["a", "gone"] == (0, None)


def test_a_far_site_does_not_widen_the_search(spark):
    at = np.random.default_rng(3).uniform(0, 0.5, (150, 2)) + [145, -38]
    rows = [(f"s{k}", *map(float, p)) for k, p in enumerate(at)]
    near = spark.createDataFrame(rows, "site_no string, lon double, lat double")
    all_sites = near.union(spark.createDataFrame([("far", 50.0, 50.0)], near.schema))
    assert spatial._first_edge_km(all_sites) <= 2 * spatial._first_edge_km(near) <= 40
    got = {}
    for r in spatial.nearest_sites(all_sites).collect():
        got.setdefault(r.site_no, {})[r["rank"]] = r.neighbour
    names, places = [r[0] for r in rows] + ["far"], np.radians(np.vstack([at, [50, 50]]))
    unit = np.stack([np.cos(places[:, 1]) * np.cos(places[:, 0]), np.cos(places[:, 1]) * np.sin(places[:, 0]), np.sin(places[:, 1])], axis=1)
    for k, name in enumerate(names):
        order = [j for j in np.argsort(-(unit @ unit[k])) if j != k][:3]
        assert [got[name][i] for i in (1, 2, 3)] == [names[j] for j in order]

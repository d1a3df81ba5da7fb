"""Streams whose batches are merged by level and may hold many deliveries.  All lines are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loopcount.operators import parsing, quality, volumes
from loopcount.session import setting
from loopcount.streaming import ingest
from loopcount.streaming.runs import BatchRuns
from loopcount.tables import feature_table

from .test_safety import LINES, line, lines_of


def test_few_runs_are_left_and_a_retry_changes_nothing(spark, tmp_path):
    schema = spark.createDataFrame([], "k int, n long").schema
    merge = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    open_runs = lambda: BatchRuns(spark, str(tmp_path / "runs"), schema, merge, fanout=3)
    runs = open_runs()
    total = lambda rows: {r.k: r.n for r in merge(rows).collect()}
    assert runs.read().count() == 0
    for batch in range(20):
        rows = spark.createDataFrame([(0, 1), (batch, 1)], schema)
        runs.write(rows, batch)
        if batch in (8, 13, 17):  # stopped before the batch was committed
            runs = open_runs()
            assert total(runs.read(before=batch)) == Counter([0] * batch + list(range(batch)))
            runs.write(rows, batch)
        assert total(runs.read()) == Counter([0] * (batch + 1) + list(range(batch + 1)))
    assert len(runs.cover()) == 2 + 0 + 2  # 20 = 2 * 9 + 0 * 3 + 2


@pytest.mark.parametrize("per_batch", [1, 4, 50])
def test_watermark_counts_deliveries_not_batches(spark, tmp_path, per_batch):
    rng = random.Random(7)
    landing, newest, kept, dropped = tmp_path / "landing", None, Counter(), 0
    landing.mkdir()
    first = dt.date(2024, 3, 4)
    for k in range(9):
        received = dt.datetime(2024, 3, 5) + dt.timedelta(days=k)
        days = [first + dt.timedelta(days=max(0, k - rng.choice([0, 1, 2, 3, 4, 6]))) for _ in range(6)]
        rows = [(10 * k + i, f"{k}.csv", i, received, line("a", d, i, 1)) for i, d in enumerate(days)] + [(1000 + k, "x", 9, received, "bad")]
        part = tmp_path / f"part-{k}"
        spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(str(part))
        file = next(f for f in part.iterdir() if f.suffix == ".parquet")
        os.utime(file, (1_700_000_000 + k, 1_700_000_000 + k))
        file.rename(landing / f"{k}.parquet")
        for d in days:
            late = newest is not None and d < newest - dt.timedelta(days=3)
            dropped += late
            kept[d] += not late
        newest = max([*days, *([newest] if newest else [])])
    out = str(tmp_path / "out")
    ingest.start_hourly_watermark(ingest.read_deliveries(spark, str(landing), per_batch), out, str(tmp_path / "ckpt"))
    got = ingest.read_watermarked_hourly(spark, out).groupBy(F.to_date("hour_start").alias("d")).agg(F.sum("hourly_volume").alias("n")).collect()
    assert dropped > 0 and ingest.dropped_lines(spark, out) == dropped
    assert {r.d: r.n for r in got} == {d: 96 * n for d, n in kept.items() if n}


def test_hourly_totals_stay_small_enough_to_compile(spark, tmp_path, capsys):
    """The JVM interprets methods of more than 8,000 bytes, which takes many times as long."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(spark, landing, [(1, "a.csv", 1, dt.datetime(2024, 3, 5), line("a", dt.date(2024, 3, 4), 1, 1))])
    lines = spark.read.parquet(landing)
    ingest.start_hourly_watermark(ingest.read_deliveries(spark, landing), out, str(tmp_path / "ckpt"))
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        for hourly in (ingest.read_watermarked_hourly(spark, out), volumes.hourly_site_volume(lines)):
            capsys.readouterr()
            hourly.explain("codegen")
            sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
            assert sizes and max(sizes) < 8000


def test_plain_lines_are_told_from_those_that_need_cleaning(spark):
    cells = {"7": 7, "+7": 7, " 7 ": 7, "-0": 0, "-5": 0, "-x": 0, "": 0, "2147483647": 2147483647, "2147483648": None, "x": None, "\t7": None, "7\x01": None}
    rows = [(i, "a.csv", i, dt.datetime(2024, 3, 5), ",".join(["s", "2024-03-04", "1", cell, *["1"] * 95])) for i, cell in enumerate(cells)]
    found = {r.line_id: r.counts[0] for r in parsing.valid_lines(spark.createDataFrame(rows, LINES)).select("line_id", "counts").collect()}
    assert found == {i: n for i, n in enumerate(cells.values()) if n is not None}


def _land(spark, landing, rows) -> None:
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(str(landing))


def test_ingest_adds_late_lines_and_keeps_all_other_dates(spark, tmp_path):
    table, landing, bad = "streamed_features", tmp_path / "landing", str(tmp_path / "bad")
    days = [dt.date(2024, 3, 4) + dt.timedelta(days=k) for k in range(3)]
    feature_table.ensure_feature_table(spark, table, overwrite=True)
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
        for k, day in enumerate([*days, days[0]]):
            _land(spark, landing, [(k, "a.csv", 1, dt.datetime(2024, 3, 5 + k), line("a", day, 1, 2)), (10 + k, "a.csv", 2, dt.datetime(2024, 3, 5 + k), "bad")])
            ingest.start_feature_ingest(spark, ingest.read_deliveries(spark, str(landing)), table, str(tmp_path / "ckpt"), bad)
    got = spark.table(table).groupBy("reading_date").agg(F.count(F.lit(1)).alias("n"), F.sum("vehicle_count").alias("v")).collect()
    assert {r.reading_date: (r.n, r.v) for r in got} == {days[0]: (96, 384), days[1]: (96, 192), days[2]: (96, 192)}
    assert sorted(r.line_id for r in spark.read.parquet(bad).collect()) == [10, 11, 12, 13]


def test_small_batches_without_repeats_leave_one_file(spark, tmp_path):
    rows = [(k, "a.csv", k, dt.datetime(2024, 3, 5), line(f"s{k // 2}", "2024-03-04", 1, 1)) for k in range(40)]
    _land(spark, tmp_path / "landing", rows)
    out = tmp_path / "out"
    ingest.start_slot_totals(ingest.read_deliveries(spark, str(tmp_path / "landing")), str(out), str(tmp_path / "ckpt"), dedup_texts=True)
    assert len(list(out.glob("*/part-*.parquet"))) == 1
    assert {(r.lines, r.counts[0]) for r in ingest.read_slot_totals_series(spark, str(out)).collect()} == {(1, 1)}


@pytest.mark.parametrize("length", [1, 4, 16])
def test_lines_with_long_gaps_are_all_looked_at(spark, length):
    rng = random.Random(length)
    values = []
    for k in range(300):
        cells = ["7"] * rng.choice([96, 96, 96, 90, 97, 100])
        at, n = rng.randrange(96), rng.choice([0, length - 1, length, length + 1])
        cells[at : at + n] = [rng.choice(["", " ", "-1022", ' "-3" ', " - 4 5"]) for _ in cells[at : at + n]]
        values.append(",".join(["1", "2024-03-04", str(k), *cells]))
    values.append(line("1", "2024-03-04", 1, 5))
    lines = lines_of(spark, values)
    gaps = lambda rows: {r.line_id for r in quality.fault_profile(parsing.valid_lines(rows)).filter(F.col("longest_gap") >= length).collect()}
    looked_at = quality.gap_candidates(lines, length)
    assert gaps(lines) == gaps(looked_at) and len(gaps(lines)) > 50
    assert looked_at.filter("line_id = 300").count() == 0

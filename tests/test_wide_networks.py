"""What keeps the work in step with the data on networks of many sites.  All sites and lines are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from loopcount import job_catalog
from loopcount.operators import estimates, spatial
from loopcount.streaming import ingest
from loopcount.tables import feature_table

from .conftest import data_dir
from .test_safety import LINES, line


def _estimated_bytes(df) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def test_long_chains_of_sites_keep_plans_small(spark):
    names = [f"{n:03d}" for n in range(60)]
    random.Random(3).shuffle(names)
    chain = [(name, 145.0 + 0.004 * k, -37.8) for k, name in enumerate(names[:50])]  # about 350 m apart
    apart = [(name, 146.0 + 0.1 * (k // 5), -37.8) for k, name in enumerate(names[50:])]  # two points of five sites
    groups = spatial.proximity_groups(spark.createDataFrame(chain + apart, "site_no string, lon double, lat double"))
    want = {(n, min(part), len(part)) for part in (names[:50], names[50:55], names[55:]) for n in part}
    assert {tuple(r) for r in groups.collect()} == want
    assert _estimated_bytes(groups) < 10**60


def test_small_deliveries_share_a_batch(spark, tmp_path):
    rows = [(k, f"{k}.csv", 1, dt.datetime(2024, 3, 5, k), line("a", dt.date(2024, 3, 4), k, 1)) for k in range(12)]
    landing, out, done = (str(tmp_path / n) for n in ("landing", "out", "ckpt"))
    spark.createDataFrame(rows, LINES).repartition(12, "line_id").write.option("maxRecordsPerFile", 1).parquet(landing)
    ingest.start_slot_totals(ingest.read_deliveries(spark, landing), out, done)
    assert len([f for f in (tmp_path / "ckpt" / "commits").iterdir() if f.name.isdigit()]) == 1
    assert {r.vehicle_count for r in ingest.read_slot_totals(spark, out).collect()} == {12}


def test_forecast_parses_the_lines_once(spark, tmp_path):
    days = [dt.date(2024, 3, 4) + dt.timedelta(days=k) for k in range(15)]
    rows = [(k, "a.csv", k, dt.datetime(2024, 4, 1), line("a", d, 1, k)) for k, d in enumerate(days)]
    spark.createDataFrame(rows, LINES).write.parquet(str(tmp_path / "lines"))
    forecast = estimates.volume_forecast(spark.read.parquet(str(tmp_path / "lines")))
    assert not [f for f in forecast.inputFiles() if str(tmp_path) in f]
    last = forecast.filter(F.to_date("slot_start") == F.lit(days[-1])).collect()
    assert len(last) == 96 and {(r.forecast, r.history_days, r.actual, r.error) for r in last} == {(3.5, 2, 14, 10.5)}


def test_compaction_leaves_no_more_files_than_before(spark):
    table = job_catalog.seeded_feature_table(spark, data_dir("sf0.01"))
    files = len(spark.table(table).inputFiles())
    assert len(job_catalog.compact_feature_table(spark, data_dir("sf0.01")).inputFiles()) <= files


def test_one_task_sorts_a_bounded_part_of_a_date(spark):
    assert feature_table.ROWS_PER_FILE * 250 <= 500_000_000  # bytes

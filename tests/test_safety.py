"""Jobs check before they change anything, large counts stay exact, and new sites and detectors are treated fairly.  All lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopcount.operators import estimates, quality, volumes
from loopcount.plans import jobs
from loopcount.tables import feature_table

LINES = "line_id long, file_name string, line_no int, received_at timestamp_ntz, value string"


def lines_of(spark, values):
    rows = [(i, "f.csv", i + 1, dt.datetime(2024, 3, 5), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LINES)


def line(site, date, detector, count, *more):
    return ",".join(map(str, [site, date, detector, *[count] * 96, *more]))


def test_large_counts_are_summed_exactly(spark):
    lines = lines_of(spark, [line("1", "2024-03-04", 1, 2147483647, "NTH", 96, "9" * 25, 0), line("1", "2024-03-04", 2, 0)])
    total = 96 * 2147483647
    assert {r.volume for r in volumes.detector_daily_volume(lines).collect()} == {total, 0}
    assert [tuple(r)[-2:] for r in quality.declared_total_mismatch(lines).collect()] == [(None, total)]
    assert [r.site_volume for r in quality.dead_detector_lines(lines).collect()] == [total]


def test_failed_jobs_leave_everything_as_it_was(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(line("1", "2024-03-04", 1, 2) + "\nbad\n")
    (tmp_path / "twice.csv").write_text("1,145,-37\n1,145,-37\n")
    table = "safe_features"
    jobs.run_volume_job(spark, str(tmp_path / "in"), table=table, overwrite=True)
    with pytest.raises(ValueError):
        jobs.run_volume_job(spark, str(tmp_path / "in"), table=table, overwrite=True, dictionary_path=str(tmp_path / "twice.csv"))
    assert spark.table(table).count() == 96
    (tmp_path / "out").mkdir()
    bad = str(tmp_path / "bad")
    with pytest.raises(FileExistsError):
        jobs.run_volume_job(spark, str(tmp_path / "in"), output_path=str(tmp_path / "out"), quarantine_path=bad)
    assert not (tmp_path / "bad").exists()
    for name in ("first", "second"):
        jobs.run_volume_job(spark, str(tmp_path / "in"), output_path=str(tmp_path / name), quarantine_path=bad)
    assert spark.read.parquet(bad).count() == 1
    spark.sql(f"DROP TABLE {table}")


def test_feature_files_are_few_and_sorted(spark):
    table = "sorted_features"
    days = [f"2024-03-{d:02d}" for d in range(4, 9)]
    lines = lines_of(spark, [line(s, d, 1, s) for d in days for s in range(9)]).repartition(8)
    feature_table.ensure_feature_table(spark, table, overwrite=True)
    jobs.feature_load_job(spark, lines, table)
    jobs.feature_load_job(spark, lines.filter(F.col("value").contains(days[0])), table)
    feature_table.compact_feature_table(spark, table, rows_per_file=300)
    rows = spark.table(table).select("reading_date", "site_no", "timestamp", F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at")).collect()
    assert len(rows) == 5 * 9 * 96
    files = {}
    for r in sorted(rows, key=lambda r: r["at"]):
        files.setdefault(r.file, []).append((r.reading_date, r.site_no, r.timestamp))
    assert len(files) <= 5 * 3 and all(keys == sorted(keys) for keys in files.values())
    spark.sql(f"DROP TABLE {table}")


def test_new_sites_get_a_forecast_and_new_detectors_no_alarm(spark):
    days = [dt.date(2024, 3, 4) + dt.timedelta(days=k) for k in range(14)]
    values = [line("old", d, 1, 10) for d in days] + [line("new", days[-1], 1, 30)]
    got = estimates.volume_forecast(lines_of(spark, values)).groupBy("site_no").agg(F.count("*").alias("n"), F.avg("forecast").alias("mean")).collect()
    assert {r.site_no: (r.n, r["mean"]) for r in got} == {"old": (672, 10.0), "new": (672, 10.0)}
    values = [line("a", d, 1, 100 + k % 3) for k, d in enumerate(days[:-1])] + [line("a", days[-1], 1, 0), line("a", days[0], 2, 100), line("a", days[1], 2, 110)]
    scores = estimates.detector_anomaly_scores(lines_of(spark, values)).orderBy(F.desc("anomaly_score")).collect()
    assert (scores[0].detector, scores[0].daily_total) == ("1", 0)
    assert max(r.anomaly_score for r in scores if r.detector == "2") < 1

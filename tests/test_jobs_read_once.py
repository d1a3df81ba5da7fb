"""Jobs read their lines once, replace a table in one step, and count what they did.  All lines are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopcount.plans import jobs
from loopcount.plans.tally import tally_rows, tallied
from loopcount.tables import feature_table

from .test_safety import LINES, line, lines_of


def test_tally_parses_once(spark):
    lines = lines_of(spark, [line("a", "2024-03-04", 1, 2), line("a", "2024-03-04", 2, 3), "bad", "bad", "", line("b", "2024-03-04", 1, "x")])
    plan = tally_rows(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("as array<int>") == 1 and plan.count("split(_zeroed") == 1 and plan.count("hashpartitioning(") == 1
    with tallied(lines) as tally:
        assert [(r.site_no, r.lines, r.counts) for r in tally.series.collect()] == [("a", 2, [5] * 96)]
        assert sorted((r.line_no, r.value[:3], r.reason, r.bad_field) for r in tally.invalid.collect()) == [
            (3, "bad", "too_few_fields", None), (4, "bad", "too_few_fields", None), (6, "b,2", "bad_cell", 3)]
        same = lines.limit(0).union(lines.filter("line_id = 2")).union(lines.filter("line_id = 2"))
    with tallied(same) as tally:
        assert tally.invalid.count() == 2 and tally.series.count() == 0
    with tallied(lines.limit(0)) as tally:
        assert tally.invalid.count() == 0 and tally.series.count() == 0


def test_jobs_count_and_set_aside_each_delivery(spark, tmp_path):
    lines = lines_of(spark, [line("a", "2024-03-04", 1, 2), "bad", "bad"])
    again = lines.withColumn("received_at", F.lit(dt.datetime(2024, 3, 9)))
    bad = str(tmp_path / "bad")
    got = [jobs.volume_text_job(x, str(tmp_path / name), bad) for name, x in (("1", lines), ("2", lines), ("3", again))]
    assert [(r.written, r.quarantined) for r in got] == [(96, 2), (96, 0), (96, 2)]


def test_failed_replacement_leaves_the_table(spark, monkeypatch, tmp_path):
    table = "replaced_features"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    old = lines_of(spark, [line("old", "2024-03-04", 1, 2), line("old", "2024-03-05", 1, 2)])
    new = lines_of(spark, [line("new", "2024-03-05", 1, 3), "bad", " "])
    assert jobs.replace_feature_table_job(spark, old, table, strict=True).written == 2 * 96
    before = sorted(spark.table(table).collect())
    with pytest.raises(jobs.InvalidLinesError, match="f.csv, line 2: too_few_fields"):
        jobs.replace_feature_table_job(spark, new, table, strict=True)
    assert sorted(spark.table(table).collect()) == before
    boom = F.when(F.col("site_no") == "new", F.raise_error(F.lit("disk full"))).otherwise(F.col("site_no"))  # fails while the files are written
    with monkeypatch.context() as m:
        arranged = feature_table._arranged
        m.setattr(feature_table, "_arranged", lambda rows, n: arranged(rows, n).withColumn("site_no", boom.cast("string")))
        with pytest.raises(Exception, match="disk full"):
            jobs.replace_feature_table_job(spark, new, table)
    assert sorted(spark.table(table).collect()) == before
    reader = spark.table(table)  # has begun before the replacement
    reader.count()
    got = jobs.replace_feature_table_job(spark, new, table, str(tmp_path / "bad"))
    assert (got.written, got.quarantined) == (96, 1)
    assert {r.site_no for r in spark.table(table).select("site_no").distinct().collect()} == {"new"}
    assert sorted(reader.collect()) == before
    jobs.feature_load_job(spark, old, table)
    assert spark.table(table).count() == 3 * 96
    jobs.withdraw_deliveries(spark, old, table, "2024-03-05")
    assert spark.table(table).count() == 96
    feature_table.ensure_feature_table(spark, table, overwrite=True)
    assert spark.table(table).count() == 0
    spark.sql(f"DROP TABLE {table}")

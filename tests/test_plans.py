"""Physical plans of the core path: one hash exchange, scan of the line
text only, no Python evaluation and no interpreted fallback."""

from __future__ import annotations

from loopcount import catalog

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_path_shuffles_once_and_reads_one_column(spark):
    df = catalog.site_slot_volumes(spark, data_dir("sf0.01"))
    plan = _plan(df)
    assert plan.count("hashpartitioning(") == 1
    scans = [n for n in plan.split("\n") if "FileScan" in n]
    assert scans and all("ReadSchema: struct<value:string>" in n for n in scans)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_daily_reports_reuse_the_single_aggregation(spark):
    for name in ("daily_site_volume", "hourly_site_volume", "hourly_pivot", "site_peak_hour"):
        plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.01")))
        assert plan.count("hashpartitioning(") == 1, name


def test_validity_filter_is_not_pushed_below_the_parse(spark):
    plan = _plan(catalog.parse_reading_lines(spark, data_dir("sf0.01")))
    assert plan.count("split(replace(value") == 1
    assert plan.count("split(_zeroed") == 1
    assert plan.count("as array<int>") == 1

"""Grades of site-days and counts of invalid lines, worked out by hand.  All lines are made up."""

from __future__ import annotations

import pytest

from loopcount import catalog
from loopcount.operators import quality

from .test_safety import line, lines_of


def test_faults_of_a_site_day_lower_its_grade(spark):
    busy = ",".join(str(i % 7) for i in range(96))
    total = sum(i % 7 for i in range(96))
    lines = lines_of(spark, [
        f"1,2024-03-04,1,{busy}", f"1,2024-03-04,2,{busy},NTH,96,{total}",  # without a fault
        line("1", "2024-03-04", 3, 0),  # dead
        line("1", "2024-03-04", 4, 5, "NTH", 96, "9" * 25),  # stuck, and a wrong declared total
        line("2", "2024-03-04", 1, 0), line("2", "2024-03-04", 2, 0, "NTH", 96, 1),  # nothing counted anywhere: not dead
        "3,2024-03-04,1," + ",".join(["1", "2"] * 24),  # half a day
        "bad", "",
    ])
    got = {r.site_no: tuple(r)[2:] for r in quality.site_day_quality_score(lines).collect()}
    assert got == {"1": (4, 1.0, 1, 1, 1, 2, 0.5), "2": (2, 1.0, 0, 0, 1, 1, 0.5), "3": (1, 0.5, 0, 0, 0, 0, 0.5)}


def test_invalid_lines_are_counted_per_reason(spark):
    got = quality.quarantine_summary(lines_of(spark, ["7", "7", "7,2020-02-30,1,3", "7,2020-01-02,1,5.0", "", "7,2020-01-02,1,5"])).collect()
    assert {(r.file_name, str(r.received_date), r.reason, r.bad_lines) for r in got} == {
        ("f.csv", "2024-03-05", "too_few_fields", 2), ("f.csv", "2024-03-05", "bad_date", 1), ("f.csv", "2024-03-05", "bad_cell", 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_grades_agree_with_the_single_reports(spark, scale):
    from .conftest import data_dir

    base = data_dir(scale)
    grades = catalog.site_day_quality_score(spark, base).collect()
    complete = {(r.site_no, r.reading_date): (r.lines, r.completeness) for r in catalog.site_day_completeness(spark, base).collect()}
    assert {(r.site_no, r.reading_date): (r.lines, r.completeness) for r in grades} == complete
    stuck = catalog.stuck_detector_runs(spark, base).select("line_id", "site_no", "reading_date").distinct()
    assert sum(r.stuck_lines for r in grades) == stuck.count()
    assert sum(r.dead_lines for r in grades) == catalog.dead_detector_lines(spark, base).count()
    assert sum(r.mismatched_lines for r in grades) == catalog.declared_total_mismatch(spark, base).count()
    assert sum(r.bad_lines for r in catalog.quarantine_summary(spark, base).collect()) == catalog.quarantine_bad_lines(spark, base).count()

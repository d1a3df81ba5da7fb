"""Past reports can be repeated from the history of counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loopcount import job_catalog, sources
from loopcount.operators.volumes import site_slot_volumes
from loopcount.tables.history import count_versions, counts_as_of, extend_history

from .conftest import data_dir, rows_of_spark


def test_any_past_day_can_be_repeated(spark):
    lines = sources.reading_lines(spark, data_dir("sf0.001"))
    table = job_catalog.new_table(spark, "history")
    days = [r[0] for r in lines.select(F.to_date("received_at")).distinct().orderBy(F.to_date("received_at")).collect()]
    middle = days[len(days) // 2]
    early, late = (lines.filter(F.to_date("received_at") <= middle), lines.filter(F.to_date("received_at") > middle))
    extend_history(spark, early, table)
    extend_history(spark, late, table)
    versions = count_versions(spark.table(table))
    for day, upto in ((middle, early), (days[-1], lines)):
        want = rows_of_spark(site_slot_volumes(upto))
        assert rows_of_spark(counts_as_of(spark.table(table), str(day))) == want
        then = versions.filter((F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day))))
        assert rows_of_spark(then.select("site_no", "timestamp", "vehicle_count")) == want


def test_days_come_in_order_and_can_be_repeated(spark):
    """The lines are made up for the test."""
    def lines(*rows):
        return spark.createDataFrame([("f", k, k, day, f"7,2024-03-01,1,{cell}") for k, (day, cell) in enumerate(rows)],
                                     "file_name string, line_id long, line_no long, received_at string, value string").withColumn("received_at", F.to_timestamp_ntz("received_at"))

    def first_slot():
        got = count_versions(spark.table(table)).filter("timestamp = '2024-03-01 00:00:00'").orderBy("known_from")
        return [(r.vehicle_count, str(r.known_from), r.known_until and str(r.known_until)) for r in got.collect()]

    table = job_catalog.new_table(spark, "history")
    assert extend_history(spark, lines(), table) == 0
    extend_history(spark, lines(("2024-03-02 23:59:59", "0"), ("2024-03-03 00:00:00", "-1"), ("2024-03-04 10:00:00", "5"), ("2024-03-04 11:00:00", "x")), table)
    assert first_slot() == [(0, "2024-03-02", "2024-03-04"), (5, "2024-03-04", None)]
    for _ in range(2):
        assert extend_history(spark, lines(("2024-03-06 10:00:00", "2"), ("2024-03-06 10:00:00", "2")), table) == 1
        assert first_slot() == [(0, "2024-03-02", "2024-03-04"), (5, "2024-03-04", "2024-03-06"), (9, "2024-03-06", None)]
    with pytest.raises(ValueError, match="order"):
        extend_history(spark, lines(("2024-03-05 10:00:00", "2")), table)
    assert len(first_slot()) == 3

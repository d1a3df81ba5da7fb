"""Line rules, keys and table behaviour on small rows built here,
including the awkward ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loopcount.operators import features, parsing, volumes
from loopcount.tables import feature_table

LINES = [
    # (value, expected status, reason, bad_field, leading counts)
    ('"100","2009-06-26 00:00:00","1","30","30","21","21"', "valid", None, None, [30, 30, 21, 21]),
    ("7,2020-01-02,1,4,,6", "valid", None, None, [4, 0, 6]),
    ("7,2020-01-02,1,-3,-,-abc,2", "valid", None, None, [0, 0, 0, 2]),
    ("7,2020-01-02,1,+5,007", "valid", None, None, [5, 7]),
    ("7,2020-01-02,1, 5, -5, ,1", "valid", None, None, [5, 0, 0, 1]),
    ("7,2020-1-2,1,3", "valid", None, None, [3]),
    ('7,2020-01-02,1,"1,200",8', "valid", None, None, [1, 200, 8]),
    ("A-1,2020-01-02,1,3", "valid", None, None, [3]),
    ("A 1,2020-01-02,1,3", "valid", None, None, [3]),
    ("7,2020-01-02,1,2147483647", "valid", None, None, [2147483647]),
    ("7,2020-01-02", "valid", None, None, [0]),
    ("7,2020-01-02,1,5.0", "invalid", "bad_cell", 3, None),
    ("7,2020-01-02,1,2147483648", "invalid", "bad_cell", 3, None),
    ("7,2020-01-02,1,1,2,5 7", "invalid", "bad_cell", 5, None),
    ("7,2020-01-02,1,1,n/a", "invalid", "bad_cell", 4, None),
    ("site,date,detector,v00", "invalid", "bad_date", None, None),
    ("7,2020-02-30,1,3", "invalid", "bad_date", None, None),
    ("7,04/03/2024,1,3", "invalid", "bad_date", None, None),
    ("7", "invalid", "too_few_fields", None, None),
    ("7,2020-01-02,1,1,\t5", "invalid", "bad_cell", 4, None),
    ("7,2020-01-02,1,-\t,2", "valid", None, None, [0, 2]),
    ("", "blank", None, None, None),
    ("   ", "blank", None, None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, "f.csv", i + 1, dt.datetime(2020, 1, 3), v) for i, (v, *_) in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, value string")
    out = parsing.parse_lines(df).select("line_id", "status", "reason", "bad_field", "counts", "site_no").collect()
    return {r.line_id: r for r in out}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_line(parsed, i):
    value, status, reason, bad_field, leading = LINES[i]
    r = parsed[i]
    assert r.status == status
    assert r.reason == reason
    assert r.bad_field == bad_field
    if leading is not None:
        assert len(r.counts) == 96
        assert r.counts[: len(leading)] == leading
        assert all(c == 0 for c in r.counts[len(leading):])


def test_long_lines_ignore_fields_after_the_96_cells(spark):
    cells = ",".join(["1"] * 96)
    df = spark.createDataFrame(
        [(1, "f", 1, dt.datetime(2020, 1, 3), f"7,2020-01-02,1,{cells},x,abc")],
        "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, value string",
    )
    r = parsing.parse_lines(df).select("status", "counts").first()
    assert r.status == "valid" and sum(r.counts) == 96


def test_repeated_lines_count_twice_and_dates_normalise(spark):
    df = spark.createDataFrame(
        [(1, "f", 1, dt.datetime(2020, 1, 3), "7,2020-01-02,1,3"),
         (2, "f", 2, dt.datetime(2020, 1, 3), "7,2020-01-02,1,3"),
         (3, "f", 3, dt.datetime(2020, 1, 3), "7,2020-1-2,2,4")],
        "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, value string",
    )
    rows = volumes.site_slot_volumes(df).collect()
    assert len(rows) == 96
    first = [r for r in rows if r.slot_start == dt.datetime(2020, 1, 2, 0, 0)][0]
    assert first.vehicle_count == 10


def test_sum_beyond_32_bits_is_exact(spark):
    df = spark.createDataFrame(
        [(1, "f", 1, dt.datetime(2020, 1, 3), "7,2020-01-02,1,2147483647"),
         (2, "f", 2, dt.datetime(2020, 1, 3), "7,2020-01-02,2,1")],
        "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, value string",
    )
    assert volumes.site_slot_volumes(df).agg(F.max("vehicle_count")).first()[0] == 2147483648


def test_daylight_saving_day_keeps_96_wall_clock_slots(spark):
    spark.conf.set("spark.sql.session.timeZone", "Australia/Melbourne")
    try:
        df = spark.createDataFrame(
            [(1, "f", 1, dt.datetime(2009, 10, 5), "7,2009-10-04,1,3")],
            "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, value string",
        )
        starts = sorted(r.slot_start for r in volumes.site_slot_volumes(df).collect())
        assert len(starts) == 96
        assert starts[0] == dt.datetime(2009, 10, 4, 0, 0)
        assert starts[-1] == dt.datetime(2009, 10, 4, 23, 45)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_keys_round_trip_with_hyphens_and_spaces(spark):
    df = spark.createDataFrame(
        [("T-10001", dt.datetime(2024, 3, 4, 7, 15), 5), ("P 10005", dt.datetime(2024, 3, 4, 23, 45), 9)],
        "site_no string, slot_start timestamp_ntz, vehicle_count bigint",
    )
    keyed = features.slot_keys(df)
    assert sorted(r.slot_key for r in keyed.collect()) == ["P 10005-2024-03-04-23-4", "T-10001-2024-03-04-7-2"]
    back = features.keys_to_series(keyed)
    assert sorted(back.collect()) == sorted(df.collect())


def test_bad_key_fails(spark):
    df = spark.createDataFrame([("7-2024-03-04-7-5", 1)], "slot_key string, vehicle_count bigint")
    with pytest.raises(Exception, match="not a slot key"):
        features.keys_to_series(df).collect()


def test_upsert_refuses_a_missing_table_and_is_idempotent(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS loopcount_test")
    table = "loopcount_test.features_upsert"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    vol = spark.createDataFrame(
        [("7", dt.datetime(2024, 3, 4, 0, 0), 3), ("7", dt.datetime(2024, 3, 5, 0, 15), 4)],
        "site_no string, slot_start timestamp_ntz, vehicle_count bigint",
    )
    batch = features.point_features(vol)
    with pytest.raises(ValueError, match="does not exist"):
        feature_table.upsert_features(spark, batch, table)
    assert feature_table.open_feature_table(spark, table) is None
    feature_table.ensure_feature_table(spark, table)
    assert feature_table.upsert_features(spark, batch, table) == 2
    once = sorted(spark.table(table).collect())
    assert feature_table.upsert_features(spark, batch, table) == 2
    assert sorted(spark.table(table).collect()) == once
    newer = features.point_features(vol.limit(1).withColumn("vehicle_count", F.lit(30).cast("bigint")))
    feature_table.upsert_features(spark, newer, table)
    got = {r.feature_id: r.vehicle_count for r in spark.table(table).collect()}
    assert got == {"7-2024-03-04-0-1": 30, "7-2024-03-05-0-2": 4}
    loc = spark.table(table).schema["location"]
    assert loc.metadata.get("srid") == 4326
    spark.sql(f"DROP TABLE IF EXISTS {table}")

"""Raw files in, text and tables out: the end-to-end job on files this
test writes (the readings are made up for the test)."""

from __future__ import annotations

import pytest

from loopcount.plans.jobs import run_volume_job
from loopcount.sinks import text
from loopcount.sources import scan_readings, scan_site_layouts

READINGS = [
    '"100","2009-06-26 00:00:00","1","30","30","21","21"',
    '"100","2009-06-26 00:00:00","2","5","","-1022","4","9"',
    '"205","2009-06-27","1"',
]

LAYOUTS = (
    '"100","ALPHA RD N OF FIRST ST","1","LEFT AND THRU","11"\r\n'
    '"100","ALPHA RD N OF FIRST ST","2","RIGHT","11"\r\n'
    '"100","ALPHA RD S OF FIRST ST","1","THRU","12"\r\n'
)


@pytest.fixture()
def readings(tmp_path):
    p = tmp_path / "in"
    p.mkdir()
    (p / "vs_c00001_20090627.csv").write_text("\n".join(READINGS) + "\n")
    return str(p)


def test_scan_and_pair_text(spark, readings, tmp_path):
    out = str(tmp_path / "out")
    n = run_volume_job(spark, readings, output_path=out, partitions=3)
    lines = {r.line for r in text.read_lines(spark, out).collect()}
    assert n == 192 and len(lines) == 192
    assert "(100-2009-06-26-0-1,35)" in lines
    assert "(100-2009-06-26-1-1,9)" in lines
    assert "(205-2009-06-27-23-4,0)" in lines
    total = sum(int(x.rsplit(",", 1)[1][:-1]) for x in lines)
    assert total == 120
    with pytest.raises(Exception):
        run_volume_job(spark, readings, output_path=out)


def test_sorted_tsv_order(spark, readings, tmp_path):
    out = str(tmp_path / "tsv")
    run_volume_job(spark, readings, output_path=out, output_format="sorted_tsv")
    got = [r.line.split("\t")[0] for r in text.read_lines_in_order(spark, out).orderBy("position").collect()]
    assert got == sorted(got)
    assert got.index("100-2009-06-26-10-1") < got.index("100-2009-06-26-2-1")


def test_order_is_kept_over_split_files(spark, tmp_path, monkeypatch):
    texts = [f"{k:05d} " + "x" * (k % 90) for k in range(3000)]
    out = tmp_path / "parts"
    out.mkdir()
    for part in range(3):
        (out / f"part-{part}.txt").write_text("\n".join(texts[1000 * part:1000 * part + 1000]) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "9000")
    try:
        for most in (0, 1000):  # joined by shuffling, and sent to all
            monkeypatch.setattr("loopcount.sources.tables.MOST_SENT", most)
            lines = text.read_lines_in_order(spark, str(out))
            assert lines.rdd.getNumPartitions() > 3
            assert sorted(map(tuple, lines.collect())) == list(enumerate(texts, 1))
    finally:
        spark.conf.set(key, before)


def test_overwrite_replaces_and_bad_scheme_raises(spark, readings, tmp_path):
    out = str(tmp_path / "ow")
    run_volume_job(spark, readings, output_path=out)
    run_volume_job(spark, readings, output_path=out, overwrite=True)
    assert text.read_lines(spark, out).count() == 192
    with pytest.raises(Exception):
        run_volume_job(spark, readings, output_path="nosuchscheme://bucket/out", overwrite=True)


def test_scan_readings_keeps_file_names(spark, readings):
    df = scan_readings(spark, readings)
    assert {r.file_name for r in df.collect()} == {"vs_c00001_20090627.csv"}
    assert df.count() == 3


def test_layout_csv(spark, tmp_path):
    p = tmp_path / "layouts.csv"
    p.write_bytes(LAYOUTS.encode())
    rows = scan_site_layouts(spark, str(p)).collect()
    assert len(rows) == 3
    assert rows[0].approach == "ALPHA RD N OF FIRST ST" and rows[0].lane_no == 1 and rows[0].link_id == 11
    assert rows[1].movement == "RIGHT"

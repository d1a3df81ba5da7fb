"""Batch jobs: raw count lines to stored totals.

Every job reads and parses its lines once (see ``tally``): the totals of the
valid ones go to the chosen sink, the invalid ones are set aside in a folder of
their own, so good lines always load and bad ones can be inspected.  Rows are
counted in the same pass as they are written, and each job returns and logs its
counts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import dictionaries, features, parsing, volumes
from ..sinks import text
from ..staging import staged_rows
from ..tables import feature_table
from .tally import SET_ASIDE, tallied

log = logging.getLogger(__name__)


@dataclass
class JobResult:
    written: int
    quarantined: int


def _done(job: str, written: int, quarantined: int) -> JobResult:
    log.info("%s: %d rows written, %d invalid lines set aside", job, written, quarantined)
    return JobResult(written, quarantined)


def _set_aside(invalid: DataFrame, path: str | None) -> int:
    """Add ``invalid`` lines to ``path`` as Parquet and return how many were new
    there; nothing is written without a path.  A line is known by its file, the
    file's arrival, its number and its text, so a repeated run adds nothing."""
    if not path:
        return 0
    spark = invalid.sparkSession
    bad = invalid.select(*SET_ASIDE)
    if text.path_exists(spark, path):
        known = spark.read.schema(bad.schema).parquet(path)
        same = [bad[c].eqNullSafe(known[c]) for c in ("file_name", "received_at", "line_no", "value")]
        bad = bad.join(known, same, "left_anti")
    obs = Observation("quarantine")
    bad.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])


def quarantine_lines(lines: DataFrame, path: str) -> int:
    """Add the invalid ones of ``lines`` to ``path`` (see ``SET_ASIDE`` for the
    columns) and return how many were new there."""
    return _set_aside(parsing.parse_lines(lines).filter(F.col("status") == parsing.INVALID), path)


def _totals(series: DataFrame) -> DataFrame:
    return volumes.explode_slots(series, ["site_no"])


def _text_job(name: str, write, lines: DataFrame, output_path: str, quarantine_path: str | None) -> JobResult:
    with tallied(lines) as tally:
        q = _set_aside(tally.invalid, quarantine_path)
        return _done(name, write(features.slot_keys(_totals(tally.series)), output_path), q)


def volume_text_job(lines: DataFrame, output_path: str, quarantine_path: str | None = None) -> JobResult:
    """Totals as ``(key,count)`` lines into a new folder (fails if it
    exists, before anything is written)."""
    text.require_new_folder(lines.sparkSession, output_path)
    return _text_job("volume text", text.write_pair_text, lines, output_path, quarantine_path)


def volume_sorted_tsv_job(lines: DataFrame, output_path: str, quarantine_path: str | None = None) -> JobResult:
    """Totals as ``key<TAB>count`` lines sorted by key as text, into a new
    folder (fails if it exists, before anything is written)."""
    text.require_new_folder(lines.sparkSession, output_path)
    return _text_job("sorted volume text", text.write_sorted_tsv, lines, output_path, quarantine_path)


def volume_overwrite_text_job(lines: DataFrame, output_path: str, quarantine_path: str | None = None) -> JobResult:
    """Totals as ``(key,count)`` lines replacing the folder's content."""
    return _text_job("volume text", text.overwrite_pair_text, lines, output_path, quarantine_path)


def _feature_batch(series: DataFrame, points: DataFrame | None) -> DataFrame:
    batch = features.point_features(_totals(series))
    return batch if points is None else features.locate_sites(batch, points)


def feature_load_job(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    quarantine_path: str | None = None,
    points: DataFrame | None = None,
) -> JobResult:
    """Raw lines to point features upserted into the feature table (created
    if absent).  With a site dictionary, features get their site's point;
    a dictionary listing a site twice is rejected before anything is
    written."""
    if points is not None:
        dictionaries.require_unique_sites(points)
    with tallied(lines) as tally:
        feature_table.ensure_feature_table(spark, table)
        q = _set_aside(tally.invalid, quarantine_path)
        return _done("feature load", feature_table.upsert_features(spark, _feature_batch(tally.series, points), table), q)


class InvalidLinesError(ValueError):
    """A strict load met lines that are neither blank nor valid."""


def replace_feature_table_job(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    quarantine_path: str | None = None,
    points: DataFrame | None = None,
    strict: bool = False,
) -> JobResult:
    """The whole feature table (created if absent) replaced by the features of
    ``lines``, in one step once they are all written.  If anything fails, the
    table stays exactly as it was.  A ``strict`` load fails on any invalid line."""
    if points is not None:
        dictionaries.require_unique_sites(points)
    with tallied(lines) as tally:
        if strict and (first := tally.invalid.first()):
            raise InvalidLinesError(f"{first.file_name}, line {first.line_no}: {first.reason}; {tally.invalid.count()} lines are invalid")
        q = _set_aside(tally.invalid, quarantine_path)
        feature_table.ensure_feature_table(spark, table)
        return _done("feature table replacement", feature_table.replace_features(spark, _feature_batch(tally.series, points), table), q)


def pending_file_names(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct delivered file names without a ``SUCCEEDED`` run."""
    ok = log.filter(F.col("status") == "SUCCEEDED").select("file_name")
    return lines.select("file_name").distinct().join(ok, "file_name", "left_anti")


def restart_feature_load(
    spark: SparkSession,
    lines: DataFrame,
    points: DataFrame,
    table: str,
    log_table: str,
    quarantine_path: str | None = None,
) -> JobResult:
    """Resume loading after a stop.

    Pending files are those without a successful run in the load log.  The
    site-days they touch are recomputed from all valid lines of those
    site-days, whatever file brought them, so totals stay complete; only
    those features are upserted.  One ``SUCCEEDED`` run is appended to the
    log per pending file.  Rerunning after success finds nothing pending
    and changes nothing."""
    dictionaries.require_unique_sites(points)
    with staged_rows(pending_file_names(lines, spark.table(log_table)), "pending-files") as (pending, n):
        if n == 0:
            return JobResult(0, 0)
        marked = lines.join(pending.withColumn("_pending", F.lit(True)), "file_name", "left")
        with tallied(marked, F.max("_pending").alias("touched")) as tally:
            q = _set_aside(tally.invalid.filter("touched"), quarantine_path)
            feature_table.ensure_feature_table(spark, table)
            n = feature_table.upsert_features(spark, _feature_batch(tally.series.filter("touched"), points), table)
        _record_runs(spark, pending, log_table)
    return _done("restarted feature load", n, q)


def _record_runs(spark: SparkSession, pending: DataFrame, log_table: str) -> None:
    """Append one SUCCEEDED run per loaded file, with new run ids above the
    log's largest."""
    top = F.coalesce(spark.table(log_table).select(F.max("run_id")).scalar(), F.lit(0))
    now = F.localtimestamp()
    runs = pending.select(
        (top + 1 + F.monotonically_increasing_id()).cast("bigint").alias("run_id"),
        "file_name",
        now.alias("started_at"),
        now.alias("finished_at"),
        F.lit("SUCCEEDED").alias("status"),
        F.lit(None).cast("string").alias("message"),
    )
    runs.select(*spark.table(log_table).columns).write.insertInto(log_table)


def _late(since: str, min_lag_days: int) -> Column:
    arrived = F.col("received_at") >= F.lit(since).cast("timestamp_ntz")
    return arrived & (F.datediff(F.to_date("received_at"), F.col("reading_date")) >= min_lag_days)


def late_dates(lines: DataFrame, since: str, min_lag_days: int = 2) -> DataFrame:
    """Reading dates of valid lines received at or after ``since`` and at
    least ``min_lag_days`` after their reading date."""
    return parsing.valid_lines(lines).filter(_late(since, min_lag_days)).select("reading_date").distinct()


def reload_late_dates(spark: SparkSession, lines: DataFrame, table: str, since: str, min_lag_days: int = 2) -> JobResult:
    """Recompute every site-day of the dates that received late lines since
    ``since`` from all valid lines of those dates, and upsert them; only
    those date partitions are rewritten."""
    late = F.max(F.when(F.col("status") == parsing.VALID, _late(since, min_lag_days))).alias("late")
    with tallied(lines, late) as tally:
        dates = tally.series.filter("late").select("reading_date").distinct()
        feature_table.ensure_feature_table(spark, table)
        batch = _feature_batch(tally.series.join(dates, "reading_date", "left_semi"), None)
        return _done("reload of late dates", feature_table.upsert_features(spark, batch, table), 0)


def withdraw_deliveries(spark: SparkSession, lines: DataFrame, table: str, day: str) -> int:
    """Take the lines received on ``day`` out of the feature table again.

    Every site and date that they touched is summed anew from its lines of all
    other days, with the placeholder point; where none is left, its features
    go.  Other features, and the files of other dates, stay as they are.
    Returns how many features were replaced or removed."""
    v = parsing.valid_lines(lines).select("site_no", "reading_date", "counts", (F.to_date("received_at") == F.lit(day).cast("date")).alias("_gone"))
    counts = F.when(~F.col("_gone"), F.col("counts"))
    v = v.select("site_no", "reading_date", counts.alias("counts"), F.col("_gone").cast("int").alias("_gone"))
    touched = volumes.sum_slots(v, ["site_no", "reading_date"], F.max("_gone").alias("_gone")).filter("_gone = 1")
    return feature_table.upsert_features(spark, features.point_features(volumes.explode_slots(touched, ["site_no"])), table)


OUTPUT_FORMATS = ("pairs", "sorted_tsv")


def run_volume_job(
    spark: SparkSession,
    readings_path: str,
    *,
    output_path: str | None = None,
    output_format: str = "pairs",
    table: str | None = None,
    overwrite: bool = False,
    partitions: int | None = None,
    dictionary_path: str | None = None,
    quarantine_path: str | None = None,
) -> int:
    """Raw count files to stored totals in one call.

    Reads the files at ``readings_path`` (optionally into ``partitions``
    splits) once, then writes ``(key,count)`` or sorted ``key<TAB>count`` text to
    ``output_path`` (replacing it when ``overwrite``), and/or upserts point
    features into ``table`` (with ``overwrite``, they replace its content in one
    step), located from the site dictionary CSV at ``dictionary_path`` when given
    (``site_no, lon, lat``).  A wrong argument, an existing output folder or a
    dictionary that lists a site twice stops the job before it changes
    anything.  Returns the number of totals written."""
    from ..sources import scan_readings
    from ..sources.tables import scan_coordinates

    if output_format not in OUTPUT_FORMATS:
        raise ValueError(f"output_format must be one of {OUTPUT_FORMATS}, not {output_format!r}")
    if not output_path and not table:
        raise ValueError("give an output_path, a table, or both")
    if output_path and output_format == "sorted_tsv" and overwrite:
        raise ValueError("the sorted text form never replaces an existing folder")
    lines = scan_readings(spark, readings_path, partitions)
    points = scan_coordinates(spark, dictionary_path) if dictionary_path else None
    if points is not None:
        dictionaries.require_unique_sites(points)
    if output_path and not overwrite:
        text.require_new_folder(spark, output_path)
    written = 0
    with tallied(lines) as tally:
        q = _set_aside(tally.invalid, quarantine_path)
        if output_path:
            write = text.write_sorted_tsv if output_format == "sorted_tsv" else text.overwrite_pair_text if overwrite else text.write_pair_text
            written = write(features.slot_keys(_totals(tally.series)), output_path)
        if table:
            feature_table.ensure_feature_table(spark, table)
            load = feature_table.replace_features if overwrite else feature_table.upsert_features
            written = load(spark, _feature_batch(tally.series, points), table)
    return _done("volume job", written, q).written

"""Structured Streaming forms of the core jobs.

Deliveries land as files in a folder; ``read_deliveries`` reads them as a
stream in arrival order (file modification time), as many per micro-batch
as make a fair amount of work.  Results are written per micro-batch into a folder named
after the batch id, replacing that folder if the batch is retried, so a
restart from the checkpoint never counts a line twice and never loses one.

* ``start_slot_totals``: partial sums per site-day, merged by level (no state
  in the engine; readers add up the few runs that are left), invalid lines
  quarantined per batch; optional de-duplication of line texts keeps the seen
  texts in the checkpointed state store.
* ``start_hourly_watermark``: a watermark three days behind the newest
  reading date of earlier deliveries, however many of them a batch takes;
  older lines are dropped and counted.
* ``start_fault_alerts``: an exactly-once file sink of alerts.
* ``start_feature_ingest``: running site-day totals, kept like those above,
  upserted into the feature table after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import features, parsing, quality, volumes
from ..plans.tally import tallied
from ..session import setting
from ..staging import staged_rows
from ..tables import feature_table
from .runs import BatchRuns

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

SERIES_SCHEMA = T.StructType(
    [
        T.StructField("site_no", T.StringType()),
        T.StructField("reading_date", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)


#: Bytes of landed files that one micro-batch takes, about.  Every batch has fixed costs, so their number must
#: follow the amount of data: a wide network lands thousands of small files a month.
BATCH_BYTES = 128 * 1024 * 1024


#: The same for batches that are folded into a feature table.  Each of them rewrites all the dates that it touches,
#: some fifteen with the late lines, so what waits is better folded in at once; a batch is never held in memory.
TABLE_BATCH_BYTES = 1024 * 1024 * 1024


def read_deliveries(spark: SparkSession, landing: str, files_per_trigger: int | None = None, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream of stored-layout lines from Parquet files landing in a folder,
    oldest file first.  A micro-batch takes whole files of ``batch_bytes`` in
    all, or ``files_per_trigger`` files if that is given."""
    size = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", batch_bytes)
    return spark.readStream.schema(LINE_SCHEMA).option(*size).option("maxFileAge", "36500d").parquet(landing)


def _run(query, available_now: bool):
    if available_now:
        query.awaitTermination()
    return query


def start_slot_totals(
    lines: DataFrame,
    totals_path: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    dedup_texts: bool = False,
    available_now: bool = True,
):
    """Start the streaming totals.  Each micro-batch parses its lines once and
    writes its site-day partial sums to ``totals_path`` and its invalid lines
    to ``quarantine_path``; ``read_slot_totals`` adds the partial sums up.
    With ``dedup_texts`` each distinct line text counts once, whichever
    delivery brings it first (use the RocksDB state store provider for
    large histories)."""
    if dedup_texts:
        # the state store remembers each text seen, across restarts; keying it
        # on a SHA-256 digest keeps 32 bytes per distinct line instead of the
        # whole text (a collision needs ~2^128 lines)
        src = lines.withColumn("_text_key", F.sha2(F.col("value"), 256)).dropDuplicates(["_text_key"]).drop("_text_key")
    else:
        src = lines

    totals = _series_runs(lines.sparkSession, totals_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # a stream that keeps state plans without adaptive execution, which would leave a small file per shuffle partition
        with setting(batch.sparkSession, "spark.sql.adaptive.enabled", "true"), tallied(batch) as tally:
            if quarantine_path:
                tally.invalid.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id:012d}")
            totals.write(tally.series, batch_id)

    w = src.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return _run(w.start(), available_now)


def read_slot_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """Current totals per site and quarter hour."""
    return volumes.explode_slots(read_slot_totals_series(spark, totals_path), ["site_no"])


MARK_SCHEMA = T.StructType([T.StructField("newest", T.DateType()), T.StructField("dropped", T.LongType())])


def _series_runs(spark: SparkSession, path: str) -> BatchRuns:
    return BatchRuns(spark, path, SERIES_SCHEMA, volumes.added_series)


def _hour_runs(spark: SparkSession, path: str) -> BatchRuns:
    """Runs of series with one sum per clock hour."""
    return BatchRuns(spark, path, SERIES_SCHEMA, lambda parts: volumes.added_series(parts, volumes.HOURS))


def _mark_runs(spark: SparkSession, path: str) -> BatchRuns:
    return BatchRuns(spark, path, MARK_SCHEMA, lambda marks: marks.agg(F.max("newest").alias("newest"), F.sum("dropped").alias("dropped")))


def start_hourly_watermark(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    delay_days: int = 3,
    available_now: bool = True,
):
    """Hourly totals per site that refuse lines more than ``delay_days``
    behind the newest reading date seen in earlier deliveries.

    Deliveries are told apart by ``received_at``; a batch may take many, but
    each must come whole in one batch.  A batch's lines are parsed once, into
    hourly sums per delivery, site and day.  A running maximum over the deliveries in
    order, from the newest date of all earlier batches on, says which of the
    sums are too late.  The others go to ``out_path/hours``; the newest date and
    the number of dropped lines to ``out_path/marks``.  Both are written per
    batch, so a retried batch rewrites exactly its own output.  (Spark's
    built-in watermark filters late rows with the watermark of the batch before
    the previous one, later than this rule requires.)"""
    spark = lines.sparkSession
    hours, marks = _hour_runs(spark, f"{out_path}/hours"), _mark_runs(spark, f"{out_path}/marks")
    reached: list = []  # the newest date of all batches so far, read from the marks when the query (re)starts

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and not hours.cover(last=batch_id - 1):
            raise ValueError(f"{hours.path} lacks the sums of earlier batches; load all files again with a new checkpoint")
        if not reached:
            reached.append(marks.read(before=batch_id).agg(F.max("newest")).first()[0])
        sums = volumes.sum_hours(parsing.valid_lines(batch), ["received_at", "site_no", "reading_date"])
        with staged_rows(sums, "delivery-sums") as (sums, _):
            earlier = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
            newest = F.greatest(F.max("newest").over(earlier), F.lit(reached[0]).cast("date"))
            deliveries = sums.groupBy("received_at").agg(F.max("reading_date").alias("newest"))  # a batch takes few
            judged = sums.join(deliveries.select("received_at", F.date_sub(newest, delay_days).alias("watermark")), "received_at")
            late = F.coalesce(F.col("reading_date") < F.col("watermark"), F.lit(False))
            hours.write(volumes.added_series(judged.filter(~late), volumes.HOURS), batch_id)
            mark = judged.agg(F.max("reading_date").alias("newest"), F.coalesce(F.sum(F.when(late, F.col("lines"))), F.lit(0)).alias("dropped"))
            marks.write(mark, batch_id)
            reached[0] = marks.read().agg(F.max("newest")).first()[0]

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return _run(w.start(), available_now)


def dropped_lines(spark: SparkSession, out_path: str) -> int:
    """Lines refused as too late so far."""
    return int(_mark_runs(spark, f"{out_path}/marks").read().agg(F.sum("dropped")).first()[0] or 0)


def read_watermarked_hourly(spark: SparkSession, out_path: str) -> DataFrame:
    """Hourly totals per site over the kept lines."""
    series = volumes.added_series(_hour_runs(spark, f"{out_path}/hours").read(), volumes.HOURS)
    e = series.select("site_no", "reading_date", F.posexplode("counts").alias("h", "hourly_volume"))
    start = F.col("reading_date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("h"))
    return e.select("site_no", start.alias("hour_start"), "hourly_volume")


def read_slot_totals_series(spark: SparkSession, totals_path: str) -> DataFrame:
    """The partial sums of all batches added up per site-day."""
    return volumes.added_series(_series_runs(spark, totals_path).read())


ALERT_COLUMNS = ["line_id", "file_name", "received_at", "site_no", "reading_date", "detector", "longest_gap", "gap_start"]


def start_fault_alerts(
    lines: DataFrame, alerts_path: str, checkpoint: str, min_gap: int = 16, available_now: bool = True
):
    """Append one alert per valid line whose longest run of bad positions is
    ``min_gap`` quarter hours (four hours) or more.  The file sink commits
    each batch once, so a restart neither repeats nor loses alerts."""
    p = quality.fault_profile(parsing.valid_lines(quality.gap_candidates(lines, min_gap))).filter(F.col("longest_gap") >= min_gap)
    alerts = p.select(
        "line_id", "file_name", "received_at", "site_no", "reading_date", "detector",
        F.col("longest_gap").cast("int").alias("longest_gap"), F.col("gap_start").cast("int").alias("gap_start"),
    )
    w = alerts.writeStream.format("parquet").option("path", alerts_path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return _run(w.start(), available_now)


def start_feature_ingest(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    checkpoint: str,
    quarantine_path: str | None = None,
    available_now: bool = True,
):
    """Fold landing count files into the feature table.

    A batch's lines are parsed once, into sums per site and day and the invalid
    lines, which are quarantined.  The sums join the running totals beside the
    checkpoint; the batch then upserts the 96 features of every site-day it
    changed, so a late line adds to its site-day's total instead of replacing
    it.  A retried batch rewrites its own part of the totals."""
    feature_table.ensure_feature_table(spark, table)
    totals = _series_runs(spark, checkpoint.rstrip("/") + "-totals")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and not totals.cover(last=batch_id - 1):
            raise ValueError(f"{totals.path} lacks the totals of earlier batches; load all files again with a new checkpoint")
        with tallied(batch) as tally:
            if quarantine_path:
                bad = tally.invalid.select("line_id", "file_name", "line_no", "value", "reason", "bad_field")
                bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id:012d}")
            totals.write(tally.series, batch_id)
            changed = totals.read().join(tally.series.select("site_no", "reading_date"), ["site_no", "reading_date"], "left_semi")
            series = volumes.added_series(changed)
            feature_table.upsert_features(spark, features.point_features(volumes.explode_slots(series, ["site_no"])), table)

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return [_run(w.start(), available_now)]

"""Named jobs over a folder of tables.

Each function takes a session and the folder holding the Parquet tables and runs
a whole job on a feature table, text folder or load log of its own, made under
the shared checkpoint folder.  Those on the feature table start from the stored
features.  What the job leaves behind is returned; its counts are logged.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import sources as S
from .operators import features, volumes
from .plans import jobs
from .session import checkpoint_root, scratch_path
from .sinks import text
from .tables import feature_table as T
from .tables.history import count_versions, extend_history

log = logging.getLogger(__name__)

WORK_DB = "loopcount_work"


def _work_db(spark: SparkSession) -> str:
    root = checkpoint_root(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DB} LOCATION '{root}/warehouse'")
    return WORK_DB


def new_table(spark: SparkSession, stem: str) -> str:
    """An unused table name in the work database."""
    return f"{_work_db(spark)}.{stem}_{uuid.uuid4().hex[:10]}"


def seeded_feature_table(spark: SparkSession, base: str, name: str | None = None) -> str:
    """A new feature table holding the stored features."""
    t = name or new_table(spark, "features")
    T.ensure_feature_table(spark, t)
    T.replace_features(spark, S.volume_features(spark, base), t)
    return t


def open_feature_table(spark: SparkSession, base: str) -> DataFrame:
    t = seeded_feature_table(spark, base)
    missing = T.open_feature_table(spark, new_table(spark, "absent"))
    assert missing is None
    return T.open_feature_table(spark, t)


def ensure_feature_table(spark: SparkSession, base: str) -> DataFrame:
    t = seeded_feature_table(spark, base)
    return T.ensure_feature_table(spark, t, overwrite=False)


def ensure_feature_table_overwrite(spark: SparkSession, base: str) -> DataFrame:
    t = seeded_feature_table(spark, base)
    return T.ensure_feature_table(spark, t, overwrite=True)


def upsert_features(spark: SparkSession, base: str) -> DataFrame:
    t = seeded_feature_table(spark, base)
    batch = features.point_features(volumes.site_slot_volumes(S.reading_lines(spark, base)))
    batch = batch.filter(F.col("reading_date").between(F.lit("2024-03-04").cast("date"), F.lit("2024-03-06").cast("date")))
    loaded = T.upsert_features(spark, batch, t)
    return spark.table(t).withColumn("loaded", F.lit(loaded).cast("bigint"))


def feature_load_job(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    t = seeded_feature_table(spark, base, name)
    jobs.feature_load_job(spark, S.reading_lines(spark, base), t, scratch_path(spark, "quarantine"))
    return spark.table(t)


def located_feature_load_job(spark: SparkSession, base: str) -> DataFrame:
    t = seeded_feature_table(spark, base)
    jobs.feature_load_job(spark, S.reading_lines(spark, base), t, scratch_path(spark, "quarantine"),
                          points=S.site_points(spark, base))
    return spark.table(t)


def restart_feature_load(spark: SparkSession, base: str) -> DataFrame:
    t = seeded_feature_table(spark, base)
    log = new_table(spark, "load_log")
    S.load_log(spark, base).write.format("parquet").saveAsTable(log)
    jobs.restart_feature_load(spark, S.reading_lines(spark, base), S.site_points(spark, base), t, log,
                              scratch_path(spark, "quarantine"))
    return spark.table(t)


def reload_late_dates(spark: SparkSession, base: str) -> DataFrame:
    t = seeded_feature_table(spark, base)
    lines = S.reading_lines(spark, base)
    since = "2024-04-01 00:00:00"
    jobs.reload_late_dates(spark, lines, t, since)
    dates = jobs.late_dates(lines, since)
    return spark.table(t).join(dates, "reading_date", "left_semi").select(*features.FEATURE_COLUMNS)


def compact_feature_table(spark: SparkSession, base: str) -> DataFrame:
    t = seeded_feature_table(spark, base)
    T.compact_feature_table(spark, t)
    return T.compact_feature_table(spark, t)


def volume_text_job(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "volume-text")
    jobs.volume_text_job(S.reading_lines(spark, base), out, scratch_path(spark, "quarantine"))
    return text.read_lines(spark, out)


def volume_sorted_tsv_job(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "volume-tsv")
    jobs.volume_sorted_tsv_job(S.reading_lines(spark, base), out, scratch_path(spark, "quarantine"))
    return text.read_lines_in_order(spark, out)


def withdraw_deliveries_job(spark: SparkSession, base: str) -> DataFrame:
    """The loaded feature table without the deliveries of 20 March 2024."""
    t = new_table(spark, "features")
    feature_load_job(spark, base, t)
    jobs.withdraw_deliveries(spark, S.reading_lines(spark, base), t, "2024-03-20")
    return spark.table(t)


def replace_feature_table_job(spark: SparkSession, base: str) -> DataFrame:
    """The table's rows after a strict load of all lines (``after_load`` 1), which
    fails on an invalid one, and after a load that sets such lines aside (2)."""
    t = seeded_feature_table(spark, base)
    lines = S.reading_lines(spark, base)
    try:
        jobs.replace_feature_table_job(spark, lines, t, strict=True)
    except jobs.InvalidLinesError as error:
        log.warning("the strict load failed, the table is as it was: %s", error)
    first = spark.table(t)  # keeps reading the files of this content
    jobs.replace_feature_table_job(spark, lines, t, scratch_path(spark, "quarantine"))
    after = lambda rows, load: rows.select(F.lit(load).alias("after_load"), *features.FEATURE_COLUMNS)
    return after(first, 1).unionByName(after(spark.table(t), 2))


def feature_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each count.  The last delivery day is added to the history of the others from its own lines."""
    t = new_table(spark, "history")
    lines = S.reading_lines(spark, base)
    last = lines.agg(F.to_date(F.max("received_at"))).first()[0]
    extend_history(spark, lines.filter(F.col("received_at") < F.lit(last).cast("timestamp_ntz")), t)
    extend_history(spark, lines.filter(F.col("received_at") >= F.lit(last).cast("timestamp_ntz")), t)
    return count_versions(spark.table(t))

"""The point-feature table: a managed Parquet table in the session catalog,
partitioned by ``reading_date``.

Loads are upserts by ``feature_id``.  Parquet tables have no ``MERGE``, so
an upsert stages the batch, takes the stored rows of the dates it touches
(partition pruning reads only those folders), keeps the stored rows whose
id the batch does not replace, and overwrites just those date partitions
(dynamic partition overwrite).  Every other partition is left untouched
and stays readable throughout.

A load that replaces everything writes its files to a folder of their own and
then points the table there, which is one step in the catalog: readers see all
of the old content or all of the new.  For this the catalog keeps no list of
partitions; Spark finds them in the table's folder.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.places import place_key
from ..operators.features import FEATURE_COLUMNS, FEATURE_SCHEMA, conform
from ..session import setting
from ..staging import discard, make_folder, staged_rows

log = logging.getLogger(__name__)


def open_feature_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The table's rows, or None when it does not exist; creates nothing."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.table(table)


def _described(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def _move_to(spark: SparkSession, table: str, path: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def _new_folder(spark: SparkSession, location: str) -> str:
    """An unused path beside the table's present folder."""
    stem = location.rstrip("/").split("-version-")[0]
    return f"{stem}-version-{uuid.uuid4().hex[:12]}"


def ensure_feature_table(spark: SparkSession, table: str, overwrite: bool = False) -> DataFrame:
    """Create the table empty with the feature schema if absent; with
    ``overwrite`` drop it first (a managed table's files go with it)."""
    if overwrite:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    if not spark.catalog.tableExists(table):
        empty = spark.createDataFrame([], FEATURE_SCHEMA)
        with setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            empty.write.format("parquet").partitionBy("reading_date").saveAsTable(table)
        # leave the table's default folder free, so that the name can be used again after a replacement
        first = _described(spark, table)["Location"]
        path = _new_folder(spark, first)
        make_folder(spark, path)
        _move_to(spark, table, path)
        discard(spark, first)
    return spark.table(table)


#: Rows that one file of a date holds at most, about.  One task sorts them, in some 250 bytes a row.
ROWS_PER_FILE = 1_000_000


def _arranged(rows: DataFrame, files: int) -> DataFrame:
    """``rows`` by date, and within a date by place, site and time, in about ``files`` files.

    A date's files cover areas that hardly overlap, so a search on the map skips
    most of them, and most parts of the others."""
    place = place_key(F.col("location.lon"), F.col("location.lat"))
    rows = rows.select(*FEATURE_COLUMNS)
    return rows.repartitionByRange(files, "reading_date", place, "site_no").sortWithinPartitions("reading_date", place, "site_no", "timestamp")


def _overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame, files: int) -> None:
    """Replace exactly the ``reading_date`` partitions present in ``rows``."""
    # the rows of a stream's batch belong to a session of their own, whose settings the write follows
    with setting(rows.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        _arranged(rows, files).write.insertInto(table, overwrite=True)


def _dates(df: DataFrame) -> list:
    """The reading dates of ``df``; a calendar, so few enough for the driver."""
    return sorted(r[0] for r in df.select("reading_date").distinct().collect())


def upsert_features(spark: SparkSession, batch: DataFrame, table: str) -> int:
    """Merge ``batch`` into the table by ``feature_id``: batch rows replace
    stored rows with the same id; all other stored rows survive.  A batch row
    whose ``vehicle_count`` is null takes the stored row away and leaves none.
    Returns the number of batch rows, counted while the batch is staged.
    Loading the same batch twice gives the same table."""
    if not spark.catalog.tableExists(table):
        raise ValueError(f"feature table {table!r} does not exist; create it with ensure_feature_table first")
    with staged_rows(conform(batch), "feature-batch") as (new, loaded):
        if loaded == 0:
            return 0
        dates = _dates(new)
        stored = spark.table(table).filter(F.col("reading_date").isin(dates))
        kept = stored.join(new.select("feature_id"), "feature_id", "left_anti")
        merged = new.filter("vehicle_count IS NOT NULL").unionByName(conform(kept))
        with staged_rows(merged, "feature-merge") as (rows, n):
            _overwrite_partitions(spark, table, rows, max(len(dates), -(-n // ROWS_PER_FILE)))
            nothing = spark.createDataFrame([], FEATURE_SCHEMA).drop("reading_date")
            for date in set(dates) - set(_dates(rows)):  # an overwrite leaves dates without any row as they were
                spark.sql(f"INSERT OVERWRITE {table} PARTITION (reading_date = DATE '{date}') SELECT * FROM {{nothing}}", nothing=nothing)
        spark.catalog.refreshTable(table)
        log.info("%s: %d features loaded", table, loaded)
        return loaded


def replace_features(spark: SparkSession, batch: DataFrame, table: str, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Make ``batch`` the whole content of the table and return its number of rows.

    The new content is complete before the table changes, in one step.  Until
    then, and if anything fails, the table is as it was.  The files of the old
    content stay for readers that have begun; their folder is logged, to be
    removed once no reader is left."""
    if not spark.catalog.tableExists(table):
        raise ValueError(f"feature table {table!r} does not exist; create it with ensure_feature_table first")
    known = _described(spark, table)
    if known.get("Partition Provider") == "Catalog":
        raise ValueError(f"the catalog lists the partitions of {table!r}, so they can't be replaced in one step; create it with ensure_feature_table")
    path = _new_folder(spark, known["Location"])
    with staged_rows(conform(batch), "feature-load") as (rows, loaded):
        files = max(len(_dates(rows)), -(-loaded // rows_per_file), 1)
        try:
            _arranged(rows, files).write.partitionBy("reading_date").parquet(path)
            _move_to(spark, table, path)
        except BaseException:
            if _described(spark, table)["Location"] == known["Location"]:
                discard(spark, path)
            raise
    log.info("%s: %d features loaded; the old content is left in %s", table, loaded, known["Location"])
    return loaded


def compact_feature_table(spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the table date by date into fewer files sorted by place, site
    and time.  Content and partitioning are unchanged; each date is one commit,
    so readers of other dates are never disturbed and a stopped run can
    simply be started again."""
    for date in _dates(spark.table(table)):
        with staged_rows(spark.table(table).filter(F.col("reading_date") == F.lit(date)), "feature-compact") as (rows, n):
            _overwrite_partitions(spark, table, rows, max(1, -(-n // rows_per_file)))
            spark.catalog.refreshTable(table)
    return spark.table(table)

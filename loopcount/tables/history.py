"""The history of every count, so that a report can be repeated as it stood on any past day.

The table has one row per site, reading date and delivery day on which lines for
them came: the 96 totals known at the end of that day.  It is partitioned by
delivery day and only ever grows by new ones.  A further day needs its own lines
and the latest totals of the site-dates that they touch, never the earlier lines.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions.cells import SLOTS
from ..operators.parsing import parse_lines
from ..operators.volumes import sum_valid_slots
from ..session import setting
from ..staging import staged_rows

log = logging.getLogger(__name__)

#: ``counts`` are the totals of all lines received up to the end of ``known_from``.
HISTORY_SCHEMA = "site_no string, reading_date date, counts array<bigint>, known_from date"


def extend_history(spark: SparkSession, lines: DataFrame, table: str) -> int:
    """Add the delivery days of ``lines`` to the history and return the number of rows added.

    The table is made if absent.  ``lines`` must hold all lines of their days, and
    the table no later day than the first of these, or a ValueError is raised.  Days
    that the table has already are replaced, so a load that was stopped can be run
    again.  Invalid and blank lines count nothing.
    """
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], HISTORY_SCHEMA).write.format("parquet").partitionBy("known_from").saveAsTable(table)
    parsed = parse_lines(lines).withColumn("known_from", F.to_date("received_at"))
    new = sum_valid_slots(parsed, ["site_no", "reading_date", "known_from"]).drop("lines")
    with staged_rows(new, "delivery-days") as (days, n):
        if n == 0:
            return 0
        first, last, dates = days.agg(F.min("known_from"), F.max("known_from"), F.collect_set("reading_date")).first()  # a calendar
        history = spark.table(table)
        if not history.filter(F.col("known_from") > F.lit(last)).isEmpty():
            raise ValueError(f"{table} has deliveries after {last}; days must be added in their order")
        # the latest totals of the site-dates that get new lines stand before these like a first delivery
        earlier = history.filter((F.col("known_from") < F.lit(first)) & F.col("reading_date").isin(dates))
        earlier = earlier.join(days.select("site_no", "reading_date").distinct(), ["site_no", "reading_date"], "left_semi")
        earlier = earlier.groupBy("site_no", "reading_date").agg(F.max_by("counts", "known_from").alias("counts"), F.max("known_from").alias("known_from"))
        so_far = Window.partitionBy("site_no", "reading_date").orderBy("known_from")
        totals = F.array(*[F.sum(F.get("counts", F.lit(s))).over(so_far) for s in range(SLOTS)])
        known = earlier.unionByName(days).select("site_no", "reading_date", totals.alias("counts"), "known_from")
        with staged_rows(known.filter(F.col("known_from") >= F.lit(first)), "known-totals") as (rows, added):
            arranged = rows.repartitionByRange("known_from", "reading_date", "site_no").sortWithinPartitions("known_from", "reading_date", "site_no")
            with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
                arranged.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    log.info("%s: %d site-dates added for the deliveries from %s to %s", table, added, first, last)
    return added


def count_versions(history: DataFrame) -> DataFrame:
    """One row per feature and version: ``feature_id, timestamp, site_no, vehicle_count, known_from, known_until``.

    A version starts on the first delivery day of its site and date, or on a later
    one that changes the count.  ``known_until`` is the day the next one starts,
    null for the latest.  The totals are compared as whole arrays of a site-date,
    so only those that changed become rows.
    """
    days = Window.partitionBy("site_no", "reading_date").orderBy("known_from")
    before = F.coalesce(F.lag("counts").over(days), F.array_repeat(F.lit(None).cast("bigint"), SLOTS))
    pairs = history.withColumn("before", before).select(
        "site_no", "reading_date", "known_from", F.posexplode(F.arrays_zip("counts", "before")).alias("slot", "count"))
    versions = pairs.filter(~F.col("count.counts").eqNullSafe(F.col("count.before")))
    later = Window.partitionBy("site_no", "reading_date", "slot").orderBy("known_from")
    start = K.slot_start(F.col("reading_date"), F.col("slot"))
    return versions.select(
        K.slot_key(F.col("site_no"), start).alias("feature_id"), start.alias("timestamp"), "site_no",
        F.col("count.counts").alias("vehicle_count"), "known_from", F.lead("known_from").over(later).alias("known_until"))


def counts_as_of(history: DataFrame, day: str) -> DataFrame:
    """``site_no, slot_start, vehicle_count`` as they were known at the end of ``day`` (``yyyy-MM-dd``)."""
    known = history.filter(F.col("known_from") <= F.lit(day).cast("date"))
    latest = known.groupBy("site_no", "reading_date").agg(F.max_by("counts", "known_from").alias("counts"))
    slots = latest.select("site_no", "reading_date", F.posexplode("counts").alias("slot", "vehicle_count"))
    return slots.select("site_no", K.slot_start(F.col("reading_date"), F.col("slot")).alias("slot_start"), "vehicle_count")

"""Slot keys and point features.

A total becomes a point feature whose id is its slot key, with the start
of its quarter hour, the site, a point location and the count.  The
feature schema is fixed; the location is a ``struct<lon, lat>`` in WGS 84
(the field carries ``{"srid": 4326}`` metadata, which Parquet keeps).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import keys as K
from .dictionaries import PLACEHOLDER, located_sites

LOCATION_TYPE = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("site_no", T.StringType()),
        T.StructField("location", LOCATION_TYPE, metadata={"srid": 4326}),
        T.StructField("vehicle_count", T.LongType()),
        T.StructField("reading_date", T.DateType()),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]


def slot_keys(volumes: DataFrame) -> DataFrame:
    """``slot_key, vehicle_count`` for each per-site quarter-hour total."""
    return volumes.select(K.slot_key(F.col("site_no"), F.col("slot_start")).alias("slot_key"), "vehicle_count")


def keys_to_series(keyed: DataFrame) -> DataFrame:
    """Keyed totals back to ``site_no, slot_start, vehicle_count``.

    The key is read from the right, so sites containing hyphens survive; a
    key that does not fit fails the query with the key named."""
    k = F.col("slot_key")
    ts = K.key_start(k)
    checked = F.when(K.key_matches(k) & ts.isNotNull(), ts).otherwise(
        F.raise_error(F.concat(F.lit("not a slot key: "), k)).cast("timestamp_ntz")
    )
    return keyed.select(K.key_site(k).alias("site_no"), checked.alias("slot_start"), "vehicle_count")


def location(lon, lat) -> F.Column:
    return F.struct(lon.cast("double").alias("lon"), lat.cast("double").alias("lat"))


def conform(features: DataFrame) -> DataFrame:
    """Features in schema order with the location metadata attached."""
    return features.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in FEATURE_SCHEMA.fields]
    )


def point_features(volumes: DataFrame, default: tuple[float, float] = PLACEHOLDER) -> DataFrame:
    """One feature per total with its key as id and the placeholder point."""
    ts = F.col("slot_start")
    return conform(
        volumes.select(
            K.slot_key(F.col("site_no"), ts).alias("feature_id"),
            ts.alias("timestamp"),
            "site_no",
            location(F.lit(default[0]), F.lit(default[1])).alias("location"),
            F.col("vehicle_count").cast("bigint").alias("vehicle_count"),
            F.to_date(ts).alias("reading_date"),
        )
    )


def locate_sites(features: DataFrame, points: DataFrame) -> DataFrame:
    """Features with the dictionary point of their site; unlisted sites and
    sites missing a coordinate keep their location.  Row count is kept: the
    dictionary side holds at most one row per site after the check
    ``require_unique_sites`` made by callers that must fail on repeats."""
    loc = located_sites(points).select("site_no", F.col("lon").alias("_lon"), F.col("lat").alias("_lat"))
    j = features.join(loc, "site_no", "left")
    new_loc = F.when(F.col("_lon").isNotNull(), location(F.col("_lon"), F.col("_lat"))).otherwise(F.col("location"))
    return conform(j.withColumn("location", new_loc))


def features_in_box_and_time(features: DataFrame, lon_min, lon_max, lat_min, lat_max, t_from, t_to) -> DataFrame:
    """Features whose point lies in the box (bounds included) during
    ``[t_from, t_to)``.  The time bounds are also turned into a
    ``reading_date`` range so a partitioned table prunes its folders."""
    lon, lat, ts = F.col("location.lon"), F.col("location.lat"), F.col("timestamp")
    t0 = F.lit(t_from).cast("timestamp_ntz")
    t1 = F.lit(t_to).cast("timestamp_ntz")
    return features.filter(
        (F.col("reading_date") >= F.to_date(t0)) & (F.col("reading_date") <= F.to_date(t1))
        & (ts >= t0) & (ts < t1)
        & lon.between(lon_min, lon_max) & lat.between(lat_min, lat_max)
    )


def stored_daily_volume(features: DataFrame) -> DataFrame:
    """Daily totals per site as stored in the feature table."""
    return features.groupBy("site_no", "reading_date").agg(
        F.sum("vehicle_count").cast("bigint").alias("daily_volume"), F.count(F.lit(1)).cast("int").alias("slots")
    )


def stored_vs_recomputed(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Stored and recomputed counts of the ids both have, and their
    difference."""
    s = stored.select("feature_id", "site_no", F.col("vehicle_count").alias("stored_count"))
    r = recomputed.select("feature_id", F.col("vehicle_count").alias("new_count"))
    j = s.join(r, "feature_id")
    return j.select("feature_id", "site_no", "stored_count", "new_count", (F.col("new_count") - F.col("stored_count")).alias("diff"))

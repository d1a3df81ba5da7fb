"""Stored features as GeoJSON text, one feature per line, for map tools."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import require_new_folder, write_lines

_LINE = ("id string, geometry struct<coordinates: array<double>>, "
         "properties struct<timestamp: string, siteNo: string, vehicleCount: bigint>")


def _finite(number: Column) -> Column:
    return number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))


def geojson_lines(features: DataFrame) -> DataFrame:
    """``value``: each feature as a GeoJSON Feature with its point (longitude
    first), time, site and count.  The geometry is null without a finite point."""
    lon, lat = F.col("location.lon"), F.col("location.lat")
    point = F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))
    properties = F.struct(
        F.translate(F.col("timestamp").cast("string"), " ", "T").alias("timestamp"),
        F.col("site_no").alias("siteNo"), F.col("vehicle_count").alias("vehicleCount"))
    feature = F.struct(
        F.lit("Feature").alias("type"), F.col("feature_id").alias("id"),
        F.when(_finite(lon) & _finite(lat), point).alias("geometry"), properties.alias("properties"))
    return features.select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def write_geojson(features: DataFrame, path: str) -> int:
    """Write ``geojson_lines`` into a new folder (fails if it exists) and return their number."""
    require_new_folder(features.sparkSession, path)
    return write_lines(geojson_lines(features), path, "errorifexists")


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Each line of a folder as ``geojson``, with the columns read from it; no geometry gives a null point."""
    parsed = spark.read.text(path).select(F.col("value").alias("geojson"), F.from_json("value", _LINE).alias("f"))
    place = F.col("f.geometry.coordinates")
    return parsed.select(
        F.col("f.id").alias("feature_id"), "geojson", F.get(place, F.lit(0)).alias("lon"), F.get(place, F.lit(1)).alias("lat"),
        F.col("f.properties.timestamp").cast("timestamp_ntz").alias("timestamp"),
        F.col("f.properties.siteNo").alias("site_no"), F.col("f.properties.vehicleCount").alias("vehicle_count"))

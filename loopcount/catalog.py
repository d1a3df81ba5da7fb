"""Named queries over a folder of tables.

Each function takes a session and the folder holding the Parquet tables
(``reading_lines``, ``site_points``, ``lane_layouts``, ``volume_features``,
``load_log``) and returns a DataFrame; nothing is collected.  They are thin:
the work lives in ``loopcount.operators`` and friends, which take and
return DataFrames and can be used on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import sources as S
from .operators import dictionaries, estimates, features, movements, neighbours, parsing, profiles, quality, spatial, volumes
from .plans import jobs
from .session import scratch_path
from .sinks import geojson


def site_slot_volumes(spark: SparkSession, base: str) -> DataFrame:
    """Total vehicles per site and quarter hour (the core aggregation)."""
    return volumes.site_slot_volumes(S.reading_lines(spark, base))


def parse_reading_lines(spark: SparkSession, base: str) -> DataFrame:
    """One typed wide record per valid line."""
    return parsing.wide_records(S.reading_lines(spark, base))


def slot_counts(spark: SparkSession, base: str) -> DataFrame:
    """96 cleaned counts per valid line, before aggregation."""
    return parsing.slot_counts(S.reading_lines(spark, base))


def quarantine_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Set the invalid lines aside in a table of their own, each with the first reason it fails."""
    path = scratch_path(spark, "quarantine")
    jobs.quarantine_lines(S.reading_lines(spark, base), path)
    return spark.read.parquet(path).drop("received_at")


def daily_site_volume(spark: SparkSession, base: str) -> DataFrame:
    return volumes.daily_site_volume(S.reading_lines(spark, base))


def hourly_site_volume(spark: SparkSession, base: str) -> DataFrame:
    return volumes.hourly_site_volume(S.reading_lines(spark, base))


def hourly_pivot(spark: SparkSession, base: str) -> DataFrame:
    return volumes.hourly_pivot(S.reading_lines(spark, base))


def detector_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    return volumes.detector_daily_volume(S.reading_lines(spark, base))


def deduplicated_site_volumes(spark: SparkSession, base: str) -> DataFrame:
    return volumes.deduplicated_site_volumes(S.reading_lines(spark, base))


# --- data quality -----------------------------------------------------------

def detector_fault_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.detector_fault_lines(S.reading_lines(spark, base))


def site_day_completeness(spark: SparkSession, base: str) -> DataFrame:
    return quality.site_day_completeness(S.reading_lines(spark, base))


def stuck_detector_runs(spark: SparkSession, base: str) -> DataFrame:
    return quality.stuck_detector_runs(S.reading_lines(spark, base))


def dead_detector_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.dead_detector_lines(S.reading_lines(spark, base))


def declared_total_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return quality.declared_total_mismatch(S.reading_lines(spark, base))


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_lines(S.reading_lines(spark, base))


def missing_site_days(spark: SparkSession, base: str) -> DataFrame:
    return quality.missing_site_days(S.reading_lines(spark, base))


def file_delivery_stats(spark: SparkSession, base: str) -> DataFrame:
    return quality.file_delivery_stats(S.reading_lines(spark, base))


def late_line_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_line_report(S.reading_lines(spark, base))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return quality.quarantine_summary(S.reading_lines(spark, base))


def site_day_quality_score(spark: SparkSession, base: str) -> DataFrame:
    return quality.site_day_quality_score(S.reading_lines(spark, base))


def approach_movement_volumes(spark: SparkSession, base: str) -> DataFrame:
    return movements.approach_movement_volumes(S.reading_lines(spark, base), S.lane_layouts(spark, base), S.detector_lanes(spark, base))


# --- traffic reports ------------------------------------------------------------

def weekday_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiles.weekday_profile(S.reading_lines(spark, base))


def average_daily_traffic(spark: SparkSession, base: str) -> DataFrame:
    return profiles.average_daily_traffic(S.reading_lines(spark, base))


def network_slot_totals(spark: SparkSession, base: str) -> DataFrame:
    return profiles.network_slot_totals(S.reading_lines(spark, base))


def top_sites_per_day(spark: SparkSession, base: str) -> DataFrame:
    return profiles.top_sites_per_day(S.reading_lines(spark, base))


def site_volume_percent_rank(spark: SparkSession, base: str) -> DataFrame:
    return profiles.site_volume_percent_rank(S.reading_lines(spark, base))


def rolling_7day_volume(spark: SparkSession, base: str) -> DataFrame:
    return profiles.rolling_7day_volume(S.reading_lines(spark, base))


def same_weekday_change(spark: SparkSession, base: str) -> DataFrame:
    return profiles.same_weekday_change(S.reading_lines(spark, base))


def daily_volume_outliers(spark: SparkSession, base: str) -> DataFrame:
    return profiles.daily_volume_outliers(S.reading_lines(spark, base))


def site_peak_hour(spark: SparkSession, base: str) -> DataFrame:
    return profiles.site_peak_hour(S.reading_lines(spark, base))


def region_hourly_rollup(spark: SparkSession, base: str) -> DataFrame:
    hourly = volumes.hourly_site_volume(S.reading_lines(spark, base))
    return profiles.hourly_rollup_levels(hourly, dictionaries.site_regions(S.site_points(spark, base)))


def site_share_of_region(spark: SparkSession, base: str) -> DataFrame:
    daily = volumes.daily_site_volume(S.reading_lines(spark, base))
    return profiles.daily_share_of_region(daily, dictionaries.site_regions(S.site_points(spark, base)))


# --- dictionaries, layouts and the load log ----------------------------------

def site_dictionary_coverage(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.site_dictionary_coverage(S.reading_lines(spark, base), S.site_points(spark, base))


def invalid_site_points(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.invalid_site_points(S.site_points(spark, base))


def lane_layout_table(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.lane_layout_table(S.lane_layouts(spark, base))


def lane_count_by_site(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.lane_count_by_site(S.lane_layouts(spark, base))


def approach_link_check(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.approach_link_check(S.lane_layouts(spark, base))


def load_run_status(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.load_run_status(S.load_log(spark, base))


def pending_files(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.pending_files(S.reading_lines(spark, base), S.load_log(spark, base))


# --- keys and features -----------------------------------------------------------

def slot_keys(spark: SparkSession, base: str) -> DataFrame:
    return features.slot_keys(volumes.site_slot_volumes(S.reading_lines(spark, base)))


def slot_keys_to_series(spark: SparkSession, base: str) -> DataFrame:
    return features.keys_to_series(features.slot_keys(volumes.site_slot_volumes(S.reading_lines(spark, base))))


def placeholder_point_features(spark: SparkSession, base: str) -> DataFrame:
    return features.point_features(volumes.site_slot_volumes(S.reading_lines(spark, base)))


def locate_site_features(spark: SparkSession, base: str) -> DataFrame:
    points = S.site_points(spark, base)
    dictionaries.require_unique_sites(points)
    return features.locate_sites(S.volume_features(spark, base), points)


def features_in_box_and_time(spark: SparkSession, base: str) -> DataFrame:
    return features.features_in_box_and_time(
        S.volume_features(spark, base), 144.90, 145.05, -37.90, -37.75,
        "2024-02-28 07:00:00", "2024-02-28 10:00:00",
    )


def stored_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    return features.stored_daily_volume(S.volume_features(spark, base))


def stored_vs_recomputed(spark: SparkSession, base: str) -> DataFrame:
    """Stored against recomputed counts.  Only the stored table's dates can
    share ids, so parsed lines are narrowed to those dates (a semi join on
    the table's partition column) before the totals are aggregated."""
    stored = S.volume_features(spark, base)
    dates = stored.select("reading_date").distinct()
    parsed = parsing.parse_lines(S.reading_lines(spark, base)).join(dates, "reading_date", "left_semi")
    series = volumes.sum_valid_slots(parsed, ["site_no", "reading_date"])
    recomputed = features.point_features(volumes.explode_slots(series, ["site_no"]))
    return features.stored_vs_recomputed(stored, recomputed)


def feature_geojson_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the stored features as GeoJSON lines to a new folder, and read them back."""
    path = scratch_path(spark, "geojson")
    geojson.write_geojson(S.volume_features(spark, base), path)
    return geojson.read_geojson(spark, path)


# --- spatial ------------------------------------------------------------------------

def spatial_grid_hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    hourly = volumes.hourly_site_volume(S.reading_lines(spark, base))
    return spatial.grid_hourly_volume(hourly, dictionaries.located_sites(S.site_points(spark, base)))


def nearest_sites(spark: SparkSession, base: str) -> DataFrame:
    return spatial.nearest_sites(dictionaries.located_sites(S.site_points(spark, base)))


def neighbour_volume_correlation(spark: SparkSession, base: str) -> DataFrame:
    """How closely each site's ups and downs follow those of its three nearest sites."""
    return neighbours.neighbour_volume_correlation(volumes.site_day_series(S.reading_lines(spark, base)), nearest_sites(spark, base))


def site_proximity_groups(spark: SparkSession, base: str) -> DataFrame:
    return spatial.proximity_groups(dictionaries.located_sites(S.site_points(spark, base)))


# --- approximate summaries and estimates ------------------------------------------

def approx_distinct_sites_per_day(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_distinct_sites_per_day(S.reading_lines(spark, base))


def approx_slot_volume_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_slot_volume_quantiles(S.reading_lines(spark, base))


def approx_distinct_detectors_per_site(spark: SparkSession, base: str) -> DataFrame:
    return estimates.approx_distinct_detectors_per_site(S.reading_lines(spark, base))


def detector_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    return estimates.detector_anomaly_scores(S.reading_lines(spark, base))


def imputed_site_volumes(spark: SparkSession, base: str) -> DataFrame:
    return estimates.imputed_site_volumes(S.reading_lines(spark, base))


def volume_forecast(spark: SparkSession, base: str) -> DataFrame:
    return estimates.volume_forecast(S.reading_lines(spark, base))


def site_profile_clusters(spark: SparkSession, base: str) -> DataFrame:
    return estimates.site_profile_clusters(S.reading_lines(spark, base))

"""Readers for count lines, the site dictionary, lane layouts,
detectors, stored features and the load log."""

from .tables import (
    read_table,
    reading_lines,
    scan_coordinates,
    scan_readings,
    scan_site_layouts,
    site_points,
    lane_layouts,
    detector_lanes,
    volume_features,
    load_log,
)

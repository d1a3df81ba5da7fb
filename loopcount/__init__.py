"""loopcount: road-traffic volume processing on Spark.

Raw daily count files from intersection controllers hold one line per site,
day and detector with 96 quarter-hour vehicle counts.  This package parses
and validates those lines, totals vehicles per site and quarter hour, keys
the totals for text sinks, turns them into point features for a
date-partitioned feature table, and derives the usual traffic reports and
data-quality checks -- all as Spark DataFrame plans built from built-in
expressions, so Catalyst and whole-stage code generation do the work.
"""

__version__ = "0.1.0"

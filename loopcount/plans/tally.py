"""One pass over raw lines that gives a job all it needs.

Valid lines are summed per site and date while the lines are read, and invalid
ones are carried along as groups of their own.  The result, small beside the
lines, is staged, so no job parses a line twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import SLOTS
from ..operators.parsing import INVALID, VALID, parse_lines
from ..staging import staged_rows

#: What is kept of an invalid line.
SET_ASIDE = ["line_id", "file_name", "line_no", "received_at", "value", "reason", "bad_field"]


@dataclass
class Tally:
    """``series`` has one row per site and date with a valid line: ``lines``, the
    96 quarter-hour totals ``counts``, and any further totals.  ``invalid`` has
    the ``SET_ASIDE`` columns of every invalid line, and the further totals."""

    series: DataFrame
    invalid: DataFrame


def tally_rows(lines: DataFrame, *more: Column) -> DataFrame:
    """Both parts of a tally in one relation; ``invalid`` is null in the rows of the series."""
    ok = F.col("status") == VALID
    bad = F.when(F.col("status") == INVALID, F.struct(*SET_ASIDE))
    sums = [F.sum(F.when(ok, F.get("counts", F.lit(s)))).alias(f"_s{s}") for s in range(SLOTS)]
    keyed = parse_lines(lines).groupBy(F.when(ok, F.col("site_no")).alias("site_no"), F.when(ok, F.col("reading_date")).alias("reading_date"), bad.alias("invalid"))
    found = keyed.agg(F.count(F.lit(1)).alias("lines"), *more, *sums).filter("site_no IS NOT NULL OR invalid IS NOT NULL")
    return found.select(*[c for c in found.columns if not c.startswith("_s")], F.array(*[f"_s{s}" for s in range(SLOTS)]).alias("counts"))


@contextmanager
def tallied(lines: DataFrame, *more: Column) -> Iterator[Tally]:
    """The tally of ``lines``, with ``more`` aggregates, for the length of the block."""
    with staged_rows(tally_rows(lines, *more), "line-tally") as (rows, _):
        further = [c for c in rows.columns if c not in ("site_no", "reading_date", "invalid", "lines", "counts")]
        again = F.explode(F.array_repeat(F.lit(0), F.col("lines").cast("int")))  # equal lines each count
        invalid = rows.filter("invalid IS NOT NULL").select("invalid.*", *further, again.alias("_")).drop("_")
        yield Tally(rows.filter("invalid IS NULL").drop("invalid"), invalid)

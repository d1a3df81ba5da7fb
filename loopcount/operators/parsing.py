"""Parse, validate and unpivot raw count lines.

``parse_lines`` adds typed columns to the raw line relation
(``line_id, file_name, line_no, received_at, value``).  All columns are
declared once; Catalyst prunes whatever a query does not use, so the
cheap questions (site, date) never pay for the 96-cell work and only the
quality reports compute the per-cell flags.

Validity, in the order the checks apply:

* blank -- empty after trimming; skipped, neither valid nor invalid;
* ``too_few_fields`` -- fewer than two fields after splitting;
* ``bad_date`` -- field 1's first token is not a real year-month-day date;
* ``bad_cell`` -- a cell of fields 3 to 98 is neither empty, nor starting
  with ``-``, nor an optional ``+`` and digits worth at most 2147483647.

Only valid lines count; invalid ones are set aside by ``quarantine``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from ..functions.keys import slot_start

VALID = "valid"
INVALID = "invalid"
BLANK = "blank"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Raw lines plus ``status`` (valid / invalid / blank), ``reason``,
    ``bad_field``, ``site_no``, ``reading_date``, ``detector``, ``counts``
    (96 cleaned ints), ``cells_present``, ``n_fields``, ``fields`` and
    ``flags`` (one character per cell: absent, empty, faulty, value).

    Extra input columns pass through unchanged.
    """
    staged = lines.withColumn("_text", C.unquoted(F.col("value")))
    staged = staged.withColumn("fields", C.split_fields(F.col("_text")))
    staged = staged.select(
        "*",
        C.is_blank(F.col("value")).alias("_blank"),
        F.size("fields").alias("n_fields"),
        C.field(F.col("fields"), 0).alias("site_no"),
        C.reading_date(F.col("fields")).alias("reading_date"),
        C.detector(F.col("fields")).alias("detector"),
        C.zeroed_cells(F.col("fields")).alias("_zeroed"),
        C.cell_flags(F.col("fields")).alias("flags"),
    )
    staged = staged.withColumn("counts", C.counts_of(F.col("_zeroed")))
    staged = staged.withColumn("_cells_ok", C.cells_good(F.col("counts"), F.col("_zeroed")))
    reason = (
        F.when(F.col("_blank"), F.lit(None).cast("string"))
        .when(F.col("n_fields") < 2, F.lit("too_few_fields"))
        .when(F.col("reading_date").isNull(), F.lit("bad_date"))
        .when(~F.col("_cells_ok"), F.lit("bad_cell"))
    )
    parsed = staged.select(
        *[c for c in staged.columns if c not in ("_zeroed", "_cells_ok", "_text", "_blank")],
        reason.alias("reason"),
        F.when(reason == "bad_cell", C.first_bad_field(F.col("_text"))).alias("bad_field"),
        F.least(F.greatest(F.col("n_fields") - C.FIRST_CELL, F.lit(0)), F.lit(C.SLOTS)).alias("cells_present"),
        F.col("_blank"),
    )
    # ``status`` comes out of a one-row generator.  Filters on it (``valid
    # lines only``) then stay above the parse: pushed below it, the
    # optimizer would inline the whole parse into the filter condition and
    # evaluate the split, the cast and the regular expressions again.
    status = F.when(F.col("_blank"), F.lit(BLANK)).when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(INVALID))
    return parsed.select("*", F.inline(F.array(F.struct(status.alias("status"))))).drop("_blank")


def valid_lines(lines: DataFrame) -> DataFrame:
    """Parsed valid lines only (repeated lines kept, each counts)."""
    return parse_lines(lines).filter(F.col("status") == VALID)


def quarantine(lines: DataFrame) -> DataFrame:
    """Every invalid line with the first reason it fails; blank and valid
    lines give no row."""
    return parse_lines(lines).filter(F.col("status") == INVALID).select(
        "line_id", "file_name", "line_no", "value", "reason", "bad_field"
    )


def wide_records(lines: DataFrame) -> DataFrame:
    """One typed wide record per valid line: site, date, detector text, the
    96 cleaned counts and how many of the 96 cell fields were present."""
    return valid_lines(lines).select(
        "line_id", "site_no", "reading_date", "detector", "counts", "cells_present"
    )


def slot_counts(lines: DataFrame) -> DataFrame:
    """Unpivot each valid line to 96 rows, one per quarter hour, before any
    aggregation.  ``raw_cell`` is the cell text after quote removal and
    before trimming (null where the line is short)."""
    v = valid_lines(lines).select(
        "line_id",
        "site_no",
        "reading_date",
        F.arrays_zip(
            F.col("counts").alias("vehicle_count"),
            F.slice(F.concat("fields", F.array_repeat(F.lit(None).cast("string"), C.SLOTS)), C.FIRST_CELL + 1, C.SLOTS).alias("raw_cell"),
        ).alias("cells"),
    )
    e = v.select("line_id", "site_no", "reading_date", F.posexplode("cells").alias("slot", "c"))
    return e.select(
        "line_id",
        F.col("slot").cast("int").alias("slot"),
        "site_no",
        slot_start(F.col("reading_date"), F.col("slot")).alias("slot_start"),
        F.col("c.vehicle_count").alias("vehicle_count"),
        F.col("c.raw_cell").alias("raw_cell"),
    )

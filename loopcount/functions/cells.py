"""Column expressions for the raw count-line grammar.

A line is comma-separated text: field 0 the site number (kept verbatim),
field 1 the reading date (anything after its first white space is
dropped), field 2 the detector number and fields 3 to 98 the counts of
the 96 quarter hours from 00:00 to 23:45.  Double quotes are deleted
before splitting, so a quoted thousands separator splits a cell in two.

The expressions are compact on purpose.  Unrolling 96 per-cell checks
produces generated code beyond the JVM's 64 KB method limit once it is
fused with the aggregation, and Spark then falls back to a far slower
path.  So empty and fault cells are zeroed by one regular-expression pass,
parsing and validation are one array cast, and cell kinds are a few regex
passes -- each a single built-in that loops over the cells inside the
JVM.  Higher-order
functions (``transform``/``aggregate``) are avoided as well: they run
outside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 96
"""Quarter hours per day; every line and every site-day has this many."""

FIRST_CELL = 3
"""0-based field index of the count of slot 0."""

DATE_PATTERN = "yyyy-M-d"
"""Reading dates are year-month-day; month and day may lack leading zeros."""

# A cell after quote removal: spaces, then either nothing, a '-' and
# anything (a fault code such as -1022), or an optional '+', leading zeros
# and a number from 0 to 2147483647; then spaces.  The number alternatives
# spell out the 32-bit bound digit by digit.
_INT_0_TO_MAX = (
    "(?:[0-9]{1,9}|1[0-9]{9}|20[0-9]{8}|21[0-3][0-9]{7}|214[0-6][0-9]{6}"
    "|2147[0-3][0-9]{5}|21474[0-7][0-9]{4}|214748[0-2][0-9]{3}"
    "|2147483[0-5][0-9]{2}|21474836[0-3][0-9]|214748364[0-7])"
)
CELL_RE = rf" *(?:-[^,]*|\+?0*{_INT_0_TO_MAX}|) *"
_HEAD_RE = "[^,]*,[^,]*,[^,]*"
_GOOD_CELL = rf",{CELL_RE}(?=,|$)"

_GOOD_PREFIX_RE = rf"^({_HEAD_RE}(?:{_GOOD_CELL})*+)"


def unquoted(value: Column) -> Column:
    """The line text with every double quote deleted."""
    return F.replace(value, F.lit('"'), F.lit(""))


def split_fields(text: Column) -> Column:
    """Split quote-free text on every comma, trailing empty fields kept."""
    return F.split(text, ",", -1)


def field(fields: Column, index: int) -> Column:
    """0-based field, or null when the line has fewer fields."""
    return F.get(fields, F.lit(index))


def is_blank(value: Column) -> Column:
    """Lines empty after trimming spaces are skipped, not counted as
    invalid."""
    return F.trim(value) == ""


def date_token(fields: Column) -> Column:
    """Field 1 up to its first white space."""
    return F.regexp_extract(field(fields, 1), r"^(\S*)", 1)


def reading_date(fields: Column) -> Column:
    """Parsed reading date, null when the token is not a real
    year-month-day date (``2024-02-30``, ``04/03/2024``, a header)."""
    return F.try_to_date(date_token(fields), DATE_PATTERN)


def detector(fields: Column) -> Column:
    """Field 2, trimmed; null when the line has fewer than three fields."""
    return F.trim(field(fields, 2))


def first_bad_field(text: Column) -> Column:
    """0-based field index of the first bad cell: the number of fields in
    the longest good prefix of the quote-free text (three head fields plus
    the good cells).  Meaningful only for lines whose cells are not all
    good."""
    prefix = F.regexp_extract(text, _GOOD_PREFIX_RE, 1)
    return F.size(F.split(prefix, ",", -1))


_BLANK_OR_FAULT = ",(?: *-[^,]*| *)(?=,|$)"
"""A cell that is empty after trimming or starts with ``-`` after trimming,
with its leading comma, in comma-prefixed cell text."""


def zeroed_cells(fields: Column) -> Column:
    """The cells of fields 3 to 98 as comma-prefixed text in which every
    empty or fault cell has become ``0`` (one regular-expression pass)."""
    cells = F.slice(fields, FIRST_CELL + 1, SLOTS)
    return F.regexp_replace(F.concat(F.lit(","), F.array_join(cells, ",")), _BLANK_OR_FAULT, ",0")


def counts_of(zeroed: Column) -> Column:
    """``array<int>`` of the 96 cleaned counts, null where a cell is bad.

    Absent cells are padded with ``0`` and one array cast parses all
    values in a loop; whatever is left null could not be read as a count
    from 0 to 2147483647 (an optional ``+``, digits, surrounding spaces)."""
    cells = F.slice(F.split(zeroed, ",", -1), 2, SLOTS)
    padded = F.slice(F.concat(cells, F.array_repeat(F.lit("0"), SLOTS)), 1, SLOTS)
    return padded.try_cast("array<int>")


def cells_good(counts: Column, zeroed: Column) -> Column:
    """True when every cell is good: no element of ``counts`` is null
    (``array_contains`` of a value that cannot occur is null exactly when
    the array holds a null), and no control character is left in a value
    cell -- the cast trims those, the line rule trims spaces only."""
    return F.array_contains(counts, F.lit(-1)).isNotNull() & ~zeroed.rlike("[\\x00-\\x1f]")


def cell_flags(fields: Column) -> Column:
    """One character per slot describing its cell, as a 96-character string:
    ``a`` absent, ``e`` empty after trimming, ``f`` faulty (starts with
    ``-`` after trimming), ``v`` anything else.  Run and count questions
    (longest gap, missing share) then become string functions on one short
    value per line.

    Quotes never survive into the fields, so ``"`` safely tags each cell
    while the kinds are decided in three regular-expression passes."""
    cells = F.slice(fields, FIRST_CELL + 1, SLOTS)
    t = F.concat(F.lit(","), F.array_join(cells, ","), F.lit(","))
    t = F.regexp_replace(t, ", *(?=,)", ',"e')
    t = F.regexp_replace(t, ", *-[^,]*(?=,)", ',"f')
    t = F.regexp_replace(t, ',(?!")[^,]*(?=,)', ',"v')
    t = F.regexp_replace(t, '[,"]', "")
    t = F.when(F.size(cells) == 0, F.lit("")).otherwise(t)
    return F.rpad(t, SLOTS, "a")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def may_have_run(text: Column, length: int) -> Column:
    """False only if the quote-free text has all 96 cells and nowhere
    ``length`` empty or faulty ones in a row."""
    commas = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))
    return (commas < FIRST_CELL + SLOTS - 1) | text.rlike(rf"(?:, *+(?:-[^,]*+)?+){{{max(length, 0)}}}(?:,|$)")


def longest_run(flags: Column, chars: str) -> Column:
    """The longest run of characters from ``chars`` in ``flags``, as a
    string of that many ``x``.

    After mapping the flagged characters to ``x`` every run is a string of
    ``x`` alone, so the lexicographic maximum of the runs is the longest
    one."""
    marked = F.translate(flags, chars, "x" * len(chars))
    return F.coalesce(F.array_max(F.split(marked, "[^x]+", -1)), F.lit(""))


def run_start(flags: Column, chars: str, run: Column) -> Column:
    """0-based slot where the first occurrence of ``run`` (a string of
    ``x``) begins -- the start of the earliest run of maximal length; null
    when ``run`` is empty."""
    marked = F.translate(flags, chars, "x" * len(chars))
    return F.when(F.length(run) > 0, F.position(run, marked) - 1)

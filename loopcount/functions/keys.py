"""Slot keys and quarter-hour timestamps.

Every sink and the feature table identify a total by the text key
``<site>-<yyyy-MM-dd>-<hour>-<quarter>``: the hour is 0 to 23 without
padding and the quarter is 1-based (``4001-2024-03-04-7-2`` is 07:15).
Timestamps are wall-clock ``timestamp_ntz`` values, so a daylight-saving
day still has 96 quarter hours from 00:00 to 23:45 in any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_PATTERN = r"^(.*)-([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})-([0-9]{1,2})-([1-4])$"
"""A key read from the right: site (hyphens allowed), year, month, day,
hour and quarter."""


def slot_start(reading_date: Column, slot: Column) -> Column:
    """Start of quarter hour ``slot`` (0 to 95) of ``reading_date``."""
    return reading_date.cast("timestamp_ntz") + F.make_dt_interval(mins=slot * 15)


def hour_start(ts: Column) -> Column:
    """Start of the clock hour holding ``ts``."""
    return F.date_trunc("hour", ts).cast("timestamp_ntz")


def slot_of(ts: Column) -> Column:
    """Quarter-hour index 0 to 95 of a timestamp within its day."""
    return F.hour(ts) * 4 + F.floor(F.minute(ts) / 15).cast("int")


def slot_key(site_no: Column, ts: Column) -> Column:
    """Text key of the quarter hour starting at ``ts`` for ``site_no``."""
    return F.concat_ws(
        "-",
        site_no,
        F.to_date(ts).cast("string"),
        F.hour(ts).cast("string"),
        (F.floor(F.minute(ts) / 15) + 1).cast("string"),
    )


def key_part(key: Column, group: int) -> Column:
    return F.regexp_extract(key, KEY_PATTERN, group)


def key_matches(key: Column) -> Column:
    return key.rlike(KEY_PATTERN)


def key_site(key: Column) -> Column:
    """Site part of a key: everything before the last five parts."""
    return key_part(key, 1)


def key_start(key: Column) -> Column:
    """Quarter-hour start encoded in a key (null if the parts are out of
    range)."""
    return F.try_make_timestamp_ntz(
        key_part(key, 2).cast("int"),
        key_part(key, 3).cast("int"),
        key_part(key, 4).cast("int"),
        key_part(key, 5).cast("int"),
        key_part(key, 6).cast("int") * 15 - 15,
        F.lit(0),
    )

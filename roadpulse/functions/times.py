"""Column expressions for wall-clock timestamps and dates.

Readings use local timestamps without a time zone. ``date_trunc``, ``timestampdiff`` and
``unix_timestamp`` convert through the session time zone and shift values that fall in its
daylight-saving gap, so this module never applies them to timestamps.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    lit,
    replace,
    rlike,
    trunc,
    try_to_date,
    when,
    window,
)

from roadpulse.domain import SLOT_MINUTES

# All accepted formats for the date part of a reading timestamp.
DATE_FORMATS = tuple(
    map("".join, product(["yyyy"], "/-", ["M", "MM"], "/-", ["d", "dd"]))
)

_READING_TIME_PATTERN = (
    r"\A(?!0000)\d\d\d\d[/-]\d\d?+[/-]\d\d?+ \d\d?+:\d\d(?:\z|:\d\d\z)"
)
_COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_reading_time(text: Column | str) -> Column:
    """The time in ``2020/03/09 07:05``, ``2020/3/9 7:05`` or ``2020-03-09 07:05:00``, else null.

    The pattern is needed because a cast alone also accepts padding, zones and a bare year.
    """
    iso_text = replace(text, lit("/"), lit("-"))
    return when(
        rlike(text, lit(_READING_TIME_PATTERN)), iso_text.try_cast("timestamp_ntz")
    )


def parse_compact_date(value: Column) -> Column:
    """Parse a yyyyMMdd string or number as a date; null if it is invalid."""
    text = value.cast("string")
    return when(text.rlike(_COMPACT_DATE_PATTERN), try_to_date(text, "yyyyMMdd"))


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal for the given number of minutes."""
    return expr(f"INTERVAL {int(minutes)} MINUTES")


def slot_start(time: Column | str) -> Column:
    """Truncate ``time`` to its five-minute slot; see ``hour_start`` for limitations."""
    return window(time, f"{SLOT_MINUTES} minutes")["start"]


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the hour.

    A tumbling window compiles to plain integer arithmetic. Spark allows only one per projection
    and drops rows with a null timestamp.
    """
    return window(time, "1 hour")["start"]


def date_of(time: str) -> Column:
    """Cast the ``time`` column to a date."""
    return col(time).cast("date")


def month_start(time: str) -> Column:
    """Truncate the date or timestamp column ``time`` to the first day of the month."""
    return trunc(date_of(time), "month")


def quarter_start(time: str) -> Column:
    """Truncate the date or timestamp column ``time`` to the first day of the calendar quarter."""
    return trunc(date_of(time), "quarter")


def weekday(date: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, floored even when negative."""
    interval = end - start
    truncated = interval.cast("bigint")
    return truncated - (interval < truncated.cast("interval second")).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Convert ``time`` to whole wall-clock seconds since 1970-01-01."""
    return (time - expr(_EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock timestamp; the inverse of ``epoch_seconds``."""
    return expr(_EPOCH) + seconds.cast("interval second")

"""Date and timestamp expressions.

ISO-8601 weeks start on Monday and week 1 holds the year's first Thursday, so the week
number alone repeats every year: ``iso_week_year`` keeps weeks of different years apart
(2016-01-01 is week 53 of 2015).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = re.compile("([hHkKmsSan](?:[^A-Za-z']*[hHkKmsSan])*)")  #: pattern letters of the time of day, with what stands between


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_week(col) -> Column:
    return F.weekofyear(_c(col))


def iso_week_year(col) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), _c(col)).cast("int")


def canonical_text(col) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus the fraction with trailing zeros removed (none when zero)."""
    return _c(col).cast("string")


def parse_canonical(col) -> Column:
    """Parse canonical timestamp text back to the microsecond; bad text gives NULL.

    No time zone is involved, so times that a zone skips in spring come back as they were.
    """
    return _c(col).try_cast("timestamp_ntz")


def format_ts(col, pattern: str) -> Column:
    """A timestamp without time zone as text.

    ``date_format`` takes it through the session's zone, where a time that the zone skips in spring
    moves on an hour. So the day is formatted at noon, and the time of day on a day without a change.
    """
    value = _c(col).cast("timestamp_ntz")
    day = value.cast("date").cast("timestamp_ntz")
    noon = day + F.expr("INTERVAL 12 HOURS")
    clock = F.lit("2001-01-10").cast("timestamp_ntz") + (value - day)
    pieces = [(piece, clock if i % 2 else noon) for i, piece in enumerate(_CLOCK.split(pattern)) if piece]
    return F.concat(*(F.date_format(of, piece) for piece, of in pieces))


def parse_date(col, pattern: str) -> Column:
    """The date of text parsed with ``pattern``; text that does not fit gives NULL."""
    return F.to_date(F.try_to_timestamp(_c(col), F.lit(pattern)))


def ts_literal(value) -> Column:
    """A timestamp-without-time-zone literal that never shifts with a time zone.

    Python datetimes go through their text form; the process's or the session's time zone
    plays no part, so a mark keeps its exact microseconds.
    """
    import datetime as dt

    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")

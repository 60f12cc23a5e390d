"""Date and time arithmetic on timezone-naive UTC timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``timestampdiff`` and ``unix_micros`` convert through the session time zone and give
wrong results around DST transitions. These functions do not depend on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    expr,
    hour,
    lit,
    substring,
    to_date,
    trunc,
    when,
)

from funnelworks.functions import ColumnOrName, column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
UNITS = ("hour", "day", "week", "month")


def timestamp_lit(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal."""
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECOND")


def in_date_range(ts: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Return an inclusive date range filter on ``ts`` that supports predicate pushdown."""
    ts = column(ts)
    return (ts >= timestamp_lit(start_date)) & (ts < timestamp_lit(end_date + DAY))


def elapsed_whole_units(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Return the number of whole units from ``start`` to ``end``."""
    return call_function("div", column(end) - column(start), interval_lit(unit))


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in fractional units."""
    return elapsed_whole_units(start, end, MICROSECOND) / (unit / MICROSECOND)


def time_bucket(ts: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``ts``."""
    return elapsed_whole_units(timestamp_lit(date.min), ts, width)


def first_day_of(unit: str, ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the start date of its day, week (starting Monday) or month."""
    if unit not in ("day", "week", "month"):
        raise ValueError(f"unknown calendar unit {unit!r}")
    return to_date(ts) if unit == "day" else trunc(to_date(ts), unit)


def period_start(unit: str, ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the start timestamp of its hour, day, week or month."""
    if unit == "hour":
        return period_start("day", ts) + hour(ts) * interval_lit(HOUR)
    return first_day_of(unit, ts).cast("timestamp_ntz")


def local_day(ts: ColumnOrName, time_zone: str) -> Column:
    """Convert the UTC timestamp ``ts`` to a local date in ``time_zone``."""
    return to_date(convert_timezone(lit("UTC"), lit(time_zone), ts))


def day_label(day: ColumnOrName) -> Column:
    """Format a date as an MM-dd chart label. It has no year, so it is never used as a key."""
    return substring(column(day).cast("string"), -5, 5)


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse ``text`` as a date in exactly yyyy-MM-dd format, returning null if invalid."""
    text = column(text)
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_iso_date_part(iso_text: ColumnOrName) -> Column:
    """Parse the date part of an ISO 8601 timestamp, ignoring its offset; null if invalid."""
    return parse_strict_date(substring(iso_text, 1, len("yyyy-MM-dd")))

"""Date, timestamp and season helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtline.functions.columns import ColumnOrName, as_column

# Game dates use Eastern time; snapshot and ingest run dates use Pacific time.
EASTERN = "America/New_York"
PACIFIC = "America/Los_Angeles"

_FIRST_MONTH_OF_SEASON = 7
_SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def instant(text: ColumnOrName) -> Column:
    """Parse ISO 8601 text with ``Z`` or a UTC offset as a timestamp; return null for anything else."""
    text = as_column(text)
    with_seconds = F.regexp_replace(text, r"(T\d{2}:\d{2})(?!:)", "$1:00")
    parsed = F.coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp"))
    return F.when(
        text.rlike(rf"^ *{_DATE_PATTERN}T{_TIME_PATTERN}{_UTC_OFFSET_PATTERN} *\z"),
        parsed,
    )


def calendar_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format; return null for anything else."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def leading_date(text: ColumnOrName) -> Column:
    """Parse a date like :func:`calendar_date`, ignoring surrounding spaces and a trailing time component."""
    return F.regexp_extract(
        text, rf"^ *({_DATE_PATTERN})(?:(?:T| +)\d\d?:\d\d.*)? *\z", 1
    ).try_cast("date")


def local_date(ts: ColumnOrName, tz: str) -> Column:
    """Return the calendar date of a timestamp in time zone ``tz``."""
    seconds = F.unix_seconds(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def make_local_timestamp(day: ColumnOrName, tz: str, hour: int = 0) -> Column:
    """Build the timestamp for the start of ``hour`` on ``day`` in time zone ``tz``."""
    zero = F.lit(0)
    return F.make_timestamp_ltz(
        F.year(day), F.month(day), F.day(day), F.lit(hour), zero, zero, F.lit(tz)
    )


def day_bounds(
    first_day: date | None, last_day: date | None, tz: str
) -> tuple[datetime | None, datetime | None]:
    """Return the start of ``first_day`` and the end of ``last_day`` in ``tz``. With DST, days last 23 to 25 hours."""
    start, end = (
        day and datetime.combine(day, time(), ZoneInfo(tz))
        for day in (first_day, last_day)
    )
    return start, end and end + timedelta(days=1)


def to_local_timestamp_ntz(ts: ColumnOrName, tz: str) -> Column:
    """Convert a timestamp to local time in ``tz``, as a ``TIMESTAMP_NTZ``."""
    micros = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.timestamp_add(
        "MICROSECOND", micros, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def truncate_to_seconds(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(ts))


def format_iso_timestamp(ts: ColumnOrName, tz: str) -> Column:
    """Format a timestamp as ISO 8601 in ``tz``, ending in the UTC offset in effect at that time or ``Z``."""
    offset_minutes = (
        (F.unix_seconds(F.from_utc_timestamp(ts, tz)) - F.unix_seconds(ts)) / 60
    ).cast("int")
    sign = F.when(offset_minutes < 0, "-").otherwise("+")
    offset = F.format_string(
        "%s%02d:%02d",
        sign,
        F.floor(F.abs(offset_minutes) / 60),
        F.abs(offset_minutes) % 60,
    )
    local_iso = F.translate(to_local_timestamp_ntz(ts, tz).cast("string"), " ", "T")
    return F.concat(local_iso, F.when(offset_minutes == 0, "Z").otherwise(offset))


def season_of(day: ColumnOrName) -> Column:
    """Return the season for a date. A season starts on 1 July and is identified by the year in which it ends."""
    return F.year(day) + (F.month(day) >= _FIRST_MONTH_OF_SEASON).cast("int")


def seasons_between(first: Column, last: Column) -> Column:
    """Return the array of seasons ``first`` through ``last``; empty rather than descending if ``last`` is earlier."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(
        F.array().cast("array<int>")
    )

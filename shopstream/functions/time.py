"""Time expressions: epoch milliseconds, UTC days and report-day labels.

All day and hour arithmetic works on epoch numbers, so results do not depend
on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
MILLIS_PER_HOUR = 3_600_000

# Java-style date pattern letters and their strftime equivalents.
_PATTERN_TOKENS = [("yyyy", "%Y"), ("MM", "%m"), ("dd", "%d"),
                   ("HH", "%H"), ("mm", "%M"), ("ss", "%S")]


def parse_as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    """Normalise an ``as_of`` argument to an aware UTC datetime.

    ``None`` means now; naive datetimes and ISO strings without an offset are
    taken as UTC.
    """
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc)
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def _strftime_pattern(pattern: str) -> str:
    out = pattern
    for java, py in _PATTERN_TOKENS:
        out = out.replace(java, py)
    return out


def report_day(as_of: dt.datetime | str | None, days_back: int = 0,
               pattern: str = "yyyyMMdd") -> str:
    """The UTC day ``days_back`` days before ``as_of`` as text.

    Computed once per run (a constant of the plan), like a job's start-up day;
    it labels rows and never filters them.
    """
    day = parse_as_of(as_of).date() - dt.timedelta(days=days_back)
    return day.strftime(_strftime_pattern(pattern))


def load_time_literal(as_of: dt.datetime | str | None) -> Column:
    """``as_of`` as a TIMESTAMP literal (an instant, independent of time zone)."""
    micros = int(parse_as_of(as_of).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def as_of_millis(as_of: dt.datetime | str | None) -> int:
    """``as_of`` as epoch milliseconds."""
    stamp = parse_as_of(as_of)
    return int(stamp.timestamp() * 1000)


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds to TIMESTAMP."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def utc_day_of_millis(col: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds (floor division, so
    instants before 1970 land on the right day too)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(MILLIS_PER_DAY)).cast("int"))


def utc_hour_start_of_millis(col: Column | str) -> Column:
    """Epoch milliseconds truncated to the whole UTC hour, as TIMESTAMP."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c - F.pmod(c, F.lit(MILLIS_PER_HOUR)))


def utc_day_of_timestamp(col: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return utc_day_of_millis(F.unix_millis(c))


def with_processing_time(df, name: str = "ts"):
    """Stamp rows with the time they are processed (arrival time).

    Spark evaluates ``current_timestamp()`` once per query run, so on a
    stream all rows of one micro-batch share a stamp: windows are only as
    fine as the trigger interval.  Prefer a source timestamp when there is
    one; this serves sources that carry none.
    """
    return df.withColumn(name, F.current_timestamp())

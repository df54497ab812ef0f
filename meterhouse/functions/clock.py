"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Trip timestamps are local and are never converted. ``date_trunc`` and ``timestampdiff`` use the session time zone and
give incorrect results around daylight-saving transitions, so jobs use these expressions instead. Arguments are column
names.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOURS_OF_DAY = range(24)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def _ticks_sql(time: str, unit: timedelta) -> str:
    return f"(({time} - timestamp_ntz '0001-01-01') div interval {unit // MICROSECOND} microseconds)"


def ticks(time: str, unit: timedelta = MICROSECOND) -> Column:
    """Count whole ``unit`` intervals since 0001-01-01, e.g. to bucket timestamps by second, minute or hour."""
    return expr(_ticks_sql(time, unit))


def minutes_crossed(start: str, end: str) -> Column:
    """Count the minute boundaries between two timestamps. For example, 10:00:50 to 10:01:10 gives 1."""
    return expr(f"{_ticks_sql(end, MINUTE)} - {_ticks_sql(start, MINUTE)}")


def elapsed_seconds(start: str, end: str) -> Column:
    """Return the duration between two timestamps in fractional seconds."""
    return expr(
        f"(({end} - {start}) div interval 1 microsecond) / {SECOND // MICROSECOND}"
    )


def day_of(time: str) -> Column:
    """Return the calendar date."""
    return expr(f"date({time})")


def month_of(time: str) -> Column:
    """Return the first day of the month."""
    return expr(f"trunc(date({time}), 'month')")


def hour_of(time: str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return expr(f"bigint(hour({time}))")


def at_hour(day: str, hour: str) -> Column:
    """Return the wall-clock timestamp ``hour`` hours after the start of ``day``."""
    return expr(f"cast({day} as timestamp_ntz) + interval 1 hour * {hour}")


def hour_start(time: str) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(f"date({time})", f"hour({time})")


def weekday_number(time: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return expr(f"bigint(dayofweek(date({time})) - 1)")


def name_of_weekday(day_of_week: str) -> Column:
    """Return the full English name for a :func:`weekday_number`."""
    return expr(
        f"array({', '.join(map(repr, WEEKDAYS))})[int(({day_of_week} + 6) % 7)]"
    )


def weekday_name(time: str) -> Column:
    """Return the full English weekday name of a timestamp."""
    return name_of_weekday(f"dayofweek(date({time})) - 1")


def is_weekend(time: str) -> Column:
    """Return true for Saturday and Sunday, and false otherwise, including for null."""
    return expr(f"coalesce(weekday(date({time})) >= 5, false)")


def iso_week(time: str) -> Column:
    """Return the ISO 8601 week number."""
    return expr(f"bigint(weekofyear(date({time})))")


def iso_year(time: str) -> Column:
    """Return the ISO week-numbering year, which may differ from the calendar year around New Year."""
    return expr(f"bigint(extract(yearofweek from date({time})))")

"""Date and timestamp parsing, formatting and arithmetic.

The column functions operate on wall-clock time. They avoid Spark's ``date_format``, ``date_trunc``
and ``timestampdiff``, which convert timezone-naive timestamps through the session time zone and can
shift values around daylight saving time (DST) transitions.
"""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    expr,
    floor,
    least,
    lit,
    pmod,
    substring,
    substring_index,
    trunc,
    try_make_timestamp,
    unix_date,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DAY_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATETIME_PATTERN = (
    DAY_PATTERN + r"T([01][0-9]|2[0-3]):[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
)

DateLike = str | date
DateTimeLike = str | datetime


def parse_day(day: DateLike) -> date:
    """Parse a valid, zero-padded ``yyyy-MM-dd`` date, raising ValueError for anything else."""
    error_message = f"{day!r} is not a real day of the form yyyy-MM-dd"
    if not re.fullmatch(DAY_PATTERN, str(day)):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(str(day))
    except ValueError as error:
        raise ValueError(error_message) from error


def parse_datetime(value: DateTimeLike) -> datetime:
    """Parse a timezone-naive ISO datetime, raising ValueError for anything else."""
    error_message = (
        f"{value!r} is not an ISO local date-time such as 2024-01-31T09:30:00.250"
    )
    text = value.isoformat() if isinstance(value, datetime) else str(value)
    if not re.fullmatch(_DATETIME_PATTERN, text):
        raise ValueError(error_message)
    try:
        return datetime.fromisoformat(text)
    except ValueError as error:
        raise ValueError(error_message) from error


def at(value: date | datetime) -> Column:
    """Build a literal for comparison with a timestamp column. Dates are treated as midnight.

    Spark casts the string literal to the column's type, with or without a time zone. The column
    itself needs no cast, which allows predicate pushdown to the file or database.
    """
    return lit(value.isoformat())


def format_date(timestamp: Column) -> Column:
    """Format the date part as ``yyyy-MM-dd``."""
    # Use the same string cast as format_time so Spark formats each timestamp only once.
    return substring_index(timestamp.cast("string"), " ", 1)


def format_time(timestamp: Column) -> Column:
    """Format the time part as 24-hour ``HH:mm:ss``, truncating fractional seconds."""
    return substring(substring_index(timestamp.cast("string"), " ", -1), 1, 8)


def seconds(count: Column | int) -> Column:
    """Return an interval of ``count`` seconds."""
    return expr("INTERVAL 1 SECOND") * count


def floor_time(timestamp: Column, step_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``step_seconds`` since midnight."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    elapsed = (timestamp.cast("timestamp_ntz") - midnight).cast("long")
    return midnight + seconds(floor(elapsed / step_seconds) * step_seconds)


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")


def count_working_days(start_date: Column, end_date: Column) -> Column:
    """Count weekdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""

    def count_weekdays_before(day: Column) -> Column:
        # The Unix epoch (1970-01-01) was a Thursday, three days after Monday.
        days_since_monday = unix_date(day) + 3
        return 5 * floor(days_since_monday / 7) + least(
            pmod(days_since_monday, 7), lit(5)
        )

    return count_weekdays_before(date_add(end_date, 1)) - count_weekdays_before(
        start_date
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional hours."""
    return seconds_between(start, end) / HOUR


def is_valid_timezone(zone: Column) -> Column:
    """Return whether ``zone`` is a known IANA time zone in ``Area/Location`` format."""
    timestamp_parts = [lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    is_known = try_make_timestamp(*timestamp_parts, zone).isNotNull()
    # Exclude the offsets, abbreviations and obsolete SystemV names that Java also accepts.
    return zone.contains("/") & ~zone.startswith("SystemV/") & is_known

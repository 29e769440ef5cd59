"""Filter a table by day, date range or hour.

Every slice is a range predicate on the raw timestamp column, so Parquet can skip row groups and a
database can use an index. Rows with a null timestamp match no slice.
"""

import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, time, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from tallyboard.functions.times import (
    DateLike,
    DateTimeLike,
    at,
    format_date,
    parse_day,
    parse_datetime,
    format_time,
)

log = logging.getLogger(__name__)

ONE_HOUR = timedelta(hours=1)

# Maximum number of ranges or values pushed down individually; above it, one covering range is used.
MAX_PUSHDOWN_VALUES = 128


@dataclass(frozen=True)
class Slice:
    """An inclusive time range from ``start`` to ``end``; empty if ``start`` is after ``end``.

    The factory methods validate their arguments eagerly, so invalid input is rejected before any
    table is read.
    """

    start: datetime
    end: datetime

    @classmethod
    def day(cls, day: DateLike) -> "Slice":
        """Create a slice covering one calendar day."""
        return cls.days(day, day)

    @classmethod
    def days(cls, first_day: DateLike, last_day: DateLike) -> "Slice":
        """Create a slice covering an inclusive range of full calendar days."""
        start = datetime.combine(parse_day(first_day), time.min)
        return cls(start, datetime.combine(parse_day(last_day), time.max))

    @classmethod
    def rest_of_hour(cls, anchor: DateTimeLike) -> "Slice":
        """Create a slice from the anchor's minute to 59:59 of its hour, keeping microseconds."""
        timestamp = parse_datetime(anchor)
        return cls(timestamp.replace(second=0), timestamp.replace(minute=59, second=59))

    @classmethod
    def rolling_hour(cls, anchor: DateTimeLike) -> "Slice":
        """Create a slice from the anchor to exactly one hour later, which may cross midnight."""
        timestamp = parse_datetime(anchor)
        return cls(timestamp, timestamp + ONE_HOUR)

    @classmethod
    def look_back(cls, now: DateTimeLike, duration: timedelta = ONE_HOUR) -> "Slice":
        """Create a slice of the given ``duration`` ending at ``now``."""
        timestamp = parse_datetime(now)
        return cls(timestamp - duration, timestamp)

    @classmethod
    def today_so_far(cls, now: DateTimeLike) -> "Slice":
        """Create a slice from the start of the day to ``now``."""
        timestamp = parse_datetime(now)
        return cls(datetime.combine(timestamp, time.min), timestamp)

    def holds(self, column: Column | str) -> Column:
        """Return whether the timestamp in ``column`` is within the slice; null for null input."""
        timestamp = col(column) if isinstance(column, str) else column
        return timestamp.between(at(self.start), at(self.end))


class RowCounts(NamedTuple):
    """Row counts before and after a filter."""

    before: int
    after: int


# Whether to report a filter's row counts, or a callback that receives them.
Audit = bool | Callable[[RowCounts], None]


def get_current_time(spark: SparkSession) -> datetime:
    """Return the current time in the session time zone, as a fixed value for all later actions."""
    return spark.sql("SELECT localtimestamp()").first()[0]


def with_day_and_time(df: DataFrame, column: str) -> DataFrame:
    """Add the timestamp's date and time as strings in ``date_column`` and ``time_column``."""
    timestamp = _as_timestamp(df, column)
    return df.withColumns(
        {"date_column": format_date(timestamp), "time_column": format_time(timestamp)}
    )


def filter_by_period(
    df: DataFrame, column: str, period: Slice, audit: Audit = False
) -> DataFrame:
    """Return the rows within ``period``.

    Setting ``audit`` eagerly counts the rows before and after the filter. A callback receives the
    :class:`RowCounts`; ``True`` logs them, or prints them to stderr if INFO logging is disabled.
    """
    filtered_df = df.where(period.holds(_as_timestamp(df, column)))
    if callable(audit):
        audit(count_filtered(df, filtered_df))
    elif audit:
        before, after = count_filtered(df, filtered_df)
        description = f"{column} from {period.start} to {period.end}"
        message = f"{description}: {before} rows before the filter, {after} after"
        if log.isEnabledFor(logging.INFO):
            log.info(message)
        else:
            print(message, file=sys.stderr)
    return filtered_df


def is_on_days(column: str, days: Iterable[DateLike]) -> Column:
    """Return whether the timestamp falls on any of ``days``. Consecutive days form one range."""
    days = sorted(set(map(parse_day, days)))
    groups = groupby(enumerate(days), key=lambda pair: pair[1].toordinal() - pair[0])
    runs = [[day for _, day in run] for _, run in groups]
    if len(runs) <= MAX_PUSHDOWN_VALUES:
        return _any_of([Slice.days(run[0], run[-1]).holds(column) for run in runs])
    matches_day = (
        col(column).cast("date").cast("string").isin([day.isoformat() for day in days])
    )
    return Slice.days(days[0], days[-1]).holds(column) & matches_day


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches every value of ``column`` in ``df``.

    It lists the values if there are few, and otherwise uses their range. This runs one or two jobs.
    """
    value = col(column)
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StringType | IntegralType | DateType | TimestampNTZType):
        return lit(True)
    # Collect the values as strings to avoid time zone conversion.
    distinct_values = (
        df.select(value.cast("string"))
        .dropna()
        .distinct()
        .take(MAX_PUSHDOWN_VALUES + 1)
    )
    if len(distinct_values) <= MAX_PUSHDOWN_VALUES:
        return _any_of(
            [
                value.isNull(),
                *(value == lit(text).cast(dtype) for (text,) in distinct_values),
            ]
        )
    bounds = df.agg(F.min(value).cast("string"), F.max(value).cast("string")).first()
    return value.isNull() | value.between(*(lit(text).cast(dtype) for text in bounds))


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a long chain can overflow the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])


def count_filtered(df: DataFrame, filtered_df: DataFrame) -> RowCounts:
    """Count the rows before and after a filter in one job.

    The inputs are scanned separately, so the first reads no columns and the second keeps its
    pushed-down filter.
    """
    flagged = df.select(lit(False).alias("kept")).union(filtered_df.select(lit(True)))
    return RowCounts(*flagged.agg(count_if(~col("kept")), count_if("kept")).first())


def audit_slices(df: DataFrame, column: str, periods: dict[str, Slice]) -> DataFrame:
    """Return one row per named slice with its input, output and null-timestamp row counts.

    All slices share one scan of the timestamp column.
    """
    timestamp = _as_timestamp(df, column)
    slice_counts = [
        struct(
            lit(name).alias("slice_name"),
            count("*").alias("rows_before"),
            count_if(period.holds(timestamp)).alias("rows_after"),
            count_if(timestamp.isNull()).alias("rows_undated"),
        )
        for name, period in periods.items()
    ]
    return df.agg(array(*slice_counts).alias("lines")).select(inline("lines"))


def _as_timestamp(df: DataFrame, column: str) -> Column:
    """Cast the column to a timestamp if needed. Dates become midnight and strings are parsed."""
    ((_, dtype),) = df.select(column).dtypes
    value = col(column)
    return value if dtype.startswith("timestamp") else value.try_cast("timestamp_ntz")

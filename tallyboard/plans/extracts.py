"""Extracts by day, date range or hour, plus table previews, unions and deduplication.

Columns pass through unchanged and duplicate rows are preserved unless stated otherwise.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyboard.functions.times import DateLike, DateTimeLike
from tallyboard.operators.columns import serialize_nested_columns
from tallyboard.operators.latest import get_first_n_rows
from tallyboard.operators.merge import distinct_rows, union_all
from tallyboard.operators.slices import (
    ONE_HOUR,
    Audit,
    Slice,
    audit_slices,
    get_current_time,
    filter_by_period,
    with_day_and_time,
)
from tallyboard.periods import DEFAULT_ANCHOR, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from tallyboard.sources.tables import Location, Table, open_table, read_table
from tallyboard.workitem import UPDATES_TABLE


def extract_days(
    source: Table,
    column: str,
    first_day: DateLike,
    last_day: DateLike,
    audit: Audit = True,
) -> DataFrame:
    """Filter on timestamp ``column`` to an inclusive date range and add date and time columns.

    Row counts before and after the filter are reported, or passed to ``audit`` if it is callable.
    """
    period = Slice.days(first_day, last_day)
    return with_day_and_time(
        filter_by_period(source.read(), column, period, audit), column
    )


def extract_recent(
    source: Table,
    column: str,
    look_back: timedelta | None = None,
    now: DateTimeLike | None = None,
) -> DataFrame:
    """Return rows from the last midnight, or from ``look_back`` ago if given, up to ``now``.

    ``now`` defaults to the current time, captured when this function is called.
    """
    df = source.read()
    now = get_current_time(df.sparkSession) if now is None else now
    period = (
        Slice.today_so_far(now)
        if look_back is None
        else Slice.look_back(now, look_back)
    )
    return filter_by_period(df, column, period)


def updates_on_day(
    spark: SparkSession,
    location: Location,
    table: str = UPDATES_TABLE,
    column: str = "updateddate",
    day: DateLike = DEFAULT_LAST_DAY,
    audit: Audit = True,
) -> DataFrame:
    """Return rows updated on ``day``, with date and time columns added."""
    return extract_days(open_table(spark, location, table), column, day, day, audit)


def updates_in_date_range(
    spark: SparkSession,
    location: Location,
    first_day: DateLike = DEFAULT_FIRST_DAY,
    last_day: DateLike = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Return rows updated within an inclusive date range, with date and time columns added."""
    updates = open_table(spark, location, UPDATES_TABLE)
    return extract_days(updates, "updateddate", first_day, last_day, audit=False)


def managers_on_day(
    spark: SparkSession,
    location: Location,
    day: DateLike = DEFAULT_FIRST_DAY,
    audit: Audit = True,
) -> DataFrame:
    """Return manager records saved on ``day``, with date and time columns added."""
    return extract_days(
        open_table(spark, location, "managers"), "recorded_at", day, day, audit
    )


def updates_last_hour(
    spark: SparkSession, location: Location, now: DateTimeLike | None = None
) -> DataFrame:
    """Return rows updated in the hour ending at ``now`` (default: the current time)."""
    return extract_recent(
        open_table(spark, location, UPDATES_TABLE), "updateddate", ONE_HOUR, now
    )


def managers_today_so_far(
    spark: SparkSession, location: Location, now: DateTimeLike | None = None
) -> DataFrame:
    """Return manager records saved between midnight and ``now`` (default: the current time)."""
    return extract_recent(
        open_table(spark, location, "managers"), "recorded_at", now=now
    )


def hour_slice_rows(
    spark: SparkSession, location: Location, anchor: DateTimeLike = DEFAULT_ANCHOR
) -> DataFrame:
    """Return the input rows of both hourly effort reports, flagged by the periods they fall in."""
    in_rest_of_hour = Slice.rest_of_hour(anchor).holds("updateddate")
    in_rolling_hour = Slice.rolling_hour(anchor).holds("updateddate")
    return (
        read_table(spark, location, UPDATES_TABLE)
        .where(in_rest_of_hour | in_rolling_hour)
        .select("update_id", "id", "status", "story_point", "hours", "updateddate")
        .withColumns(
            {"in_rest_of_hour": in_rest_of_hour, "in_rolling_hour": in_rolling_hour}
        )
    )


def manager_date_time_split(spark: SparkSession, location: Location) -> DataFrame:
    """Return all manager records with date and time columns derived from ``recorded_at``."""
    return with_day_and_time(read_table(spark, location, "managers"), "recorded_at")


def filter_audit(
    spark: SparkSession,
    location: Location,
    first_day: DateLike = DEFAULT_FIRST_DAY,
    last_day: DateLike = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Count the input, retained and dropped null-timestamp rows of each standard date filter."""
    update_periods = {
        "updates_day": Slice.day(last_day),
        "updates_range": Slice.days(first_day, last_day),
    }
    manager_periods = {"managers_day": Slice.day(first_day)}
    return audit_slices(
        read_table(spark, location, UPDATES_TABLE), "updateddate", update_periods
    ).union(
        audit_slices(
            read_table(spark, location, "managers"), "recorded_at", manager_periods
        )
    )


def table_preview(
    spark: SparkSession,
    location: Location,
    table: str = UPDATES_TABLE,
    order_by: str = "update_id",
    count: int = 20,
) -> DataFrame:
    """Return a deterministic preview: the first ``count`` rows by key, without truncating text."""
    return get_first_n_rows(read_table(spark, location, table), order_by, count)


def dedupe_workitems(
    spark: SparkSession, location: Location, table: str = "workitem"
) -> DataFrame:
    """Deduplicate work-item rows, serializing their custom fields as JSON strings."""
    # Equal maps serialize to equal JSON, and strings are cheaper to compare than arrays of entries.
    return distinct_rows(serialize_nested_columns(read_table(spark, location, table)))


def all_saved_versions(spark: SparkSession, location: Location) -> DataFrame:
    """Union the archive and the update log by column position, keeping duplicates."""
    archive = read_table(spark, location, "workitem_archive")
    return union_all(archive, read_table(spark, location, UPDATES_TABLE))

"""Activity and effort aggregates of the update log by status: per second, hour, day and plan.

Duplicate rows are counted. A null status forms its own group, and rows with a null timestamp are
excluded from time-based reports.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    isnotnull,
    lit,
    when,
)

from tallyboard.functions.times import (
    HOUR,
    MINUTE,
    DateLike,
    DateTimeLike,
    format_date,
    floor_time,
    is_valid_timezone,
    parse_day,
)
from tallyboard.operators.joins import join_on_keys
from tallyboard.operators.slices import (
    Audit,
    Slice,
    filter_by_period,
    with_day_and_time,
)
from tallyboard.operators.views import run_sql
from tallyboard.periods import DEFAULT_ANCHOR, DEFAULT_FIRST_DAY, DEFAULT_LAST_DAY
from tallyboard.sources.tables import Location, read_table, read_tables
from tallyboard.workitem import IN_PROGRESS, UPDATES_TABLE, is_in_progress

# Pre-aggregate per item to shrink the log before the tenants join and the two distinct counts.
ACTIVITY_BY_PLAN_SQL = """
    WITH items AS (
        SELECT tenantid, id, count(*) AS saves
        FROM workitem_updates
        WHERE status = :status
        GROUP BY tenantid, id
    )
    SELECT plan_name,
           sum(saves) AS item_count,
           count(DISTINCT id) AS distinct_items,
           count(DISTINCT tenantid) AS distinct_tenants
    FROM items LEFT JOIN tenants USING (tenantid)
    GROUP BY plan_name
"""


def build_effort_aggregates() -> list[Column]:
    """Build the aggregates shared by all effort reports. A sum of only null values is null."""
    return [
        F.sum("story_point").alias("story_points"),
        count("*").alias("status_count"),
        F.sum("hours").alias("estimated_time"),
    ]


def aggregate_effort_by_second(updates: DataFrame, period: Slice) -> DataFrame:
    """Total the story points, rows and estimated hours per status and second within ``period``."""
    labelled = with_day_and_time(
        filter_by_period(updates, "updateddate", period), "updateddate"
    )
    return labelled.groupBy("status", "time_column", "date_column").agg(
        *build_effort_aggregates()
    )


def aggregate_effort_by_hour(updates: DataFrame) -> DataFrame:
    """Total story points, rows and estimated hours per clock hour and status (batch or stream)."""
    hour_start = floor_time(col("updateddate"), HOUR).alias("hour_start")
    timestamped = updates.where(isnotnull("updateddate"))
    return timestamped.groupBy(hour_start, "status").agg(*build_effort_aggregates())


def effort_rest_of_hour(
    spark: SparkSession,
    location: Location,
    table: str = UPDATES_TABLE,
    anchor: DateTimeLike = DEFAULT_ANCHOR,
) -> DataFrame:
    """Report effort per status and second from the anchor's minute to the end of its hour."""
    period = Slice.rest_of_hour(anchor)
    return aggregate_effort_by_second(read_table(spark, location, table), period)


def effort_rolling_hour(
    spark: SparkSession,
    location: Location,
    table: str = UPDATES_TABLE,
    anchor: DateTimeLike = DEFAULT_ANCHOR,
) -> DataFrame:
    """Report effort per status and second for the hour starting at ``anchor``."""
    period = Slice.rolling_hour(anchor)
    return aggregate_effort_by_second(read_table(spark, location, table), period)


def count_by_status_and_day(
    df: DataFrame, column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute ``item_count`` and any ``extra_aggs`` per status and day present in the data."""
    day = col(column).cast("date").alias("date_column")
    counts = df.groupBy("status", day).agg(count("*").alias("item_count"), *extra_aggs)
    return counts.withColumn("date_column", format_date(col("date_column")))


def daily_status_counts(
    spark: SparkSession,
    location: Location,
    table: str = UPDATES_TABLE,
    column: str = "updateddate",
    first_day: DateLike = DEFAULT_FIRST_DAY,
    last_day: DateLike = DEFAULT_LAST_DAY,
    audit: Audit = True,
) -> DataFrame:
    """Count rows per status and day within an inclusive date range.

    Row counts before and after the filter are reported, or passed to ``audit`` if it is callable.
    """
    period = Slice.days(first_day, last_day)
    filtered = filter_by_period(
        read_table(spark, location, table), column, period, audit
    )
    return count_by_status_and_day(filtered, column)


def in_progress_story_points(
    spark: SparkSession,
    location: Location,
    table: str = UPDATES_TABLE,
    column: str = "updateddate",
    first_day: DateLike = DEFAULT_FIRST_DAY,
    last_day: DateLike = DEFAULT_LAST_DAY,
    audit: Audit = True,
) -> DataFrame:
    """Return the story points and count of in-progress rows within an inclusive date range.

    The result has one row, or none if nothing matches. Row counts before and after the date filter
    are reported, or passed to ``audit`` if it is callable.
    """
    period = Slice.days(first_day, last_day)
    return (
        filter_by_period(read_table(spark, location, table), column, period, audit)
        .where(is_in_progress())
        .groupBy("status")
        .agg(F.sum("story_point").alias("story_points"), count("*").alias("item_count"))
    )


def query_tables(
    spark: SparkSession,
    location: Location,
    sql: str,
    tables: Sequence[str],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a Spark SQL query with each of ``tables`` registered as a view.

    Each view is named after its table, without the schema prefix. ``parameters`` are bound to the
    ``:name`` markers as values and are never parsed as SQL.
    """
    views = {
        name.rpartition(".")[2]: read_table(spark, location, name) for name in tables
    }
    return run_sql(spark, sql, views, parameters)


def sql_over_views(
    spark: SparkSession, location: Location, status: str = IN_PROGRESS
) -> DataFrame:
    """Count rows, items and tenants with ``status`` per subscription plan, using SQL over views."""
    tables = [UPDATES_TABLE, "tenants"]
    return query_tables(
        spark, location, ACTIVITY_BY_PLAN_SQL, tables, {"status": status}
    )


def count_by_local_day(
    updates: DataFrame, tenants: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Count rows per tenant, status and tenant-local date, treating log timestamps as UTC.

    Unknown tenants and those without a valid IANA time zone default to UTC. Every UTC offset in use
    is a multiple of 15 minutes, so the log is pre-aggregated into 15-minute buckets, and only those
    are joined to the tenants and converted to local time.
    """
    start_date = parse_day(first_day)
    end_date = parse_day(last_day)
    # UTC offsets are under a day, so this padded range can be pushed down to the scan.
    padded_period = Slice.days(
        start_date - timedelta(days=1), end_date + timedelta(days=1)
    )
    quarter_hour = floor_time(col("updateddate"), 15 * MINUTE).alias("quarter")
    grouped = filter_by_period(updates, "updateddate", padded_period).groupBy(
        "tenantid", "status", quarter_hour
    )
    tenant_zones = tenants.where(is_valid_timezone(col("time_zone"))).select(
        "tenantid", "time_zone"
    )
    time_zone = coalesce("time_zone", lit("UTC"))
    # Applying the range as a filter would make Spark convert each timestamp three times.
    count_in_range = when(col("local_day").between(start_date, end_date), col("count"))
    return (
        join_on_keys(grouped.count(), tenant_zones, ["tenantid"], "left")
        .withColumn(
            "local_day", convert_timezone(lit("UTC"), time_zone, "quarter").cast("date")
        )
        .groupBy("tenantid", "local_day", "status")
        .agg(F.sum(count_in_range).alias("item_count"))
        .where(isnotnull("item_count"))
    )


def tenant_local_daily_counts(
    spark: SparkSession,
    location: Location,
    first_day: DateLike = DEFAULT_FIRST_DAY,
    last_day: DateLike = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Count updates per status and day in each tenant's local time zone."""
    updates, tenants = read_tables(spark, location, UPDATES_TABLE, "tenants")
    return count_by_local_day(updates, tenants, first_day, last_day)
